"""Data-quality monitoring and credit-risk analytics for loan books, on Apache Spark."""

__version__ = "0.1.0"
