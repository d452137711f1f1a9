"""Models trained on the loan book: a default risk challenger, imputation and anomaly detection."""
