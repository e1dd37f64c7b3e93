"""Models fitted to a dataset's trips."""
