"""Data quality checks: definitions, failure counts, grading and row-level failure tracing."""
