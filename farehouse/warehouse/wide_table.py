"""Denormalized table for dashboards: every trip with its labels from all five dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.operators.zones import with_zone_attributes
from farehouse.warehouse.dimensions import CODE_DIMENSIONS, read_codes, read_locations
from farehouse.warehouse.layout import Warehouse
from farehouse.warehouse.table import ParquetTable


def with_dimension_labels(warehouse: Warehouse, trips_df: DataFrame) -> DataFrame:
    """Left join labels from the stored dimensions onto fact rows. Unknown codes get null labels."""
    labelled_df = trips_df
    for dim in CODE_DIMENSIONS:
        labelled_df = dim.label(labelled_df, read_codes(warehouse, dim))
    labelled_df = labelled_df.select(
        *trips_df.columns, *[dim.label_column for dim in CODE_DIMENSIONS]
    )
    zones_df = read_locations(warehouse)
    for prefix in ("pickup", "dropoff"):
        aliases = {
            f"{prefix}_borough": "borough",
            f"{prefix}_zone": "zone_name",
            f"{prefix}_service_zone": "service_zone",
        }
        labelled_df = with_zone_attributes(
            labelled_df, zones_df, f"{prefix}_location_id", **aliases
        )
    return labelled_df


def rebuild_wide_table(warehouse: Warehouse, trips_df: DataFrame) -> ParquetTable:
    """Overwrite ``trips_with_labels``. The dimensions are small enough to join without shuffling the trips."""
    table = warehouse.table("trips_with_labels")
    table.replace(with_dimension_labels(warehouse, trips_df))
    return table
