"""Customer master data: referential integrity checks, ownership groups and duplicate detection."""
