"""Batch change data capture (CDC) jobs: merge the change feed into the loan book and build an audit trail."""
