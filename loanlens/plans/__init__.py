"""End-to-end jobs over a quality store: ingestion, the full quality run and backfills."""
