"""Dashboard tables built from a dataset's trips."""
