"""Analysis of data quality run history: scorecards, trends, incidents and anomalies."""
