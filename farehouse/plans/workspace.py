"""Temporary warehouse for tables written by the predefined queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from farehouse.scratch import create_scratch_folder
from farehouse.warehouse.layout import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch space."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
