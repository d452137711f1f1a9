"""Data profiling and detection of anomalies that existing quality rules do not cover."""
