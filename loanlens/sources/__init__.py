"""I/O for input tables, job outputs, CSV files and the shared scratch directory."""
