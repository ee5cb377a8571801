"""Data quality checks run before modelling: keys, coverage, column profiles and drift."""
