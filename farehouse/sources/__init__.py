"""Data sources for trips and zones: monthly files, the zone CSV and consolidated tables."""
