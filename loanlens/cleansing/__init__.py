"""Data cleansing for raw loans: quarantine, category code repair and golden records."""
