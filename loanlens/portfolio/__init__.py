"""Exposure, expected loss and concentration of the current loan portfolio."""
