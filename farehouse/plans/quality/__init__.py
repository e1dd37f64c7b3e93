"""Data quality checks for a dataset's files and trips."""
