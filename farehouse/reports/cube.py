"""Revenue cube over the dashboard's filter dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    when,
    year,
)

from farehouse.functions.money import (
    sum_amounts,
    trip_revenue_rollup_aggs,
    trip_revenue_aggs,
)

CUBE_DIMENSIONS = (
    "taxi_type",
    "pickup_year",
    "vendor_id",
    "ratecodeid",
    "payment_type",
)


def revenue_cube(trips: DataFrame) -> DataFrame:
    """Compute trip counts, exact distinct trip key counts and revenue for all 32 grouping sets.

    ``rolled_up`` has a bit set for each rolled-up dimension, which distinguishes "all" from null.

    A naive cube would shuffle every trip key 32 times. Nearly every key belongs to a single cube
    cell, so those distinct counts are additive and can be pre-aggregated. Only keys that span
    cells, such as a trip restated with another payment type, need a distinct count in the cube.
    """
    with_year_df = trips.withColumn("pickup_year", year("pickup_datetime"))
    cells_per_key = count("*").over(Window.partitionBy("code_trip"))
    preaggregated_df = (
        with_year_df.groupBy(*CUBE_DIMENSIONS, "code_trip")
        .agg(*trip_revenue_aggs())
        .withColumn("shared_key", when(cells_per_key > 1, col("code_trip")))
        .groupBy(*CUBE_DIMENSIONS, "shared_key")
        .agg(
            expr("count_if(shared_key IS NULL) AS own_keys"),
            *trip_revenue_rollup_aggs(),
        )
    )
    cube_df = preaggregated_df.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("trips").alias("trips"),
        (F.sum("own_keys") + count_distinct("shared_key")).alias("distinct_trips"),
        sum_amounts("revenue").alias("revenue"),
    )
    return cube_df.select(
        "rolled_up", *CUBE_DIMENSIONS, "trips", "distinct_trips", "revenue"
    )
