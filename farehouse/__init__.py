"""Farehouse: a Spark warehouse for taxi trip records, from monthly files to dashboards."""

__version__ = "0.1.0"
