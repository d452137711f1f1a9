"""Portfolio and loan-level analysis across archived month-end snapshots."""
