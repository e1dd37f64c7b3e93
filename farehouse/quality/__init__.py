"""Data quality checks for raw files and loaded trips. Checks report issues without modifying the data."""
