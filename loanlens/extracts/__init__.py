"""CSV extracts from source systems: ingestion, auditing and reconciliation against the loan book."""
