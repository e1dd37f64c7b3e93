"""Zone lookups by location ID.

The joins have no broadcast hint. Spark broadcasts the zone table when its stored size allows and
shuffles otherwise, and most reports aggregate trips before joining to zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_zone_attributes(
    df: DataFrame, zones: DataFrame, id_column: str, **attributes: str
) -> DataFrame:
    """Add zone attributes, given as ``new_name="zone column"``. Unmatched IDs get null attributes."""
    lookup_df = zones.selectExpr(
        "locationid AS _zone",
        *[f"{column} AS {alias}" for alias, column in attributes.items()],
    )
    return df.join(lookup_df, expr(f"{id_column} = _zone"), "left").drop("_zone")


def filter_known_zones(df: DataFrame, zones: DataFrame, *id_columns: str) -> DataFrame:
    """Return rows whose ``id_columns`` all match a location ID in ``zones``."""
    zone_ids = zones.selectExpr("locationid AS _zone")
    for column in id_columns:
        df = df.join(zone_ids, expr(f"{column} = _zone"), "left_semi")
    return df
