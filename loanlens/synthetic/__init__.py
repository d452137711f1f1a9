"""Synthetic portfolios and defect injection, for testing rules and reports without customer data."""
