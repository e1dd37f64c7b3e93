"""Column expressions shared by all jobs: conversions, money, time and the trip key."""
