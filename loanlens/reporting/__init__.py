"""Reporting outputs of a data quality run: named views, dashboard datasets and the governance report."""
