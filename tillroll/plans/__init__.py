"""Analyses composed from the operators: reports, store, customer and basket
analytics, data quality checks and table maintenance."""
