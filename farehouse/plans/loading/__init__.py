"""End-to-end landing, staging, dimension and fact loads."""
