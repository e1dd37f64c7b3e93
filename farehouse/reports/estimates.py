"""Low-cost estimates with documented error: sketches, quantiles, heavy hitters and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from farehouse.functions.conversions import finite_or_null
from farehouse.functions.times import pickup_month
from farehouse.functions.trips import ROUTE, has_route
from farehouse.operators.sampling import stratified_sample
from farehouse.operators.zones import with_zone_attributes

# 2^14 registers give a sketch of about 8 KB with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of trip keys and routes per service and pickup month."""
    route_key = expr(
        "shiftleft(bigint(pickup_location_id), 32) | (dropoff_location_id & 4294967295)"
    )
    by_month = trips.filter("pickup_datetime IS NOT NULL").groupBy(
        "taxi_type", pickup_month()
    )
    return by_month.agg(
        count("*").alias("row_count"),
        hll_sketch_agg("code_trip", SKETCH_BITS).alias("trip_sketch"),
        hll_sketch_agg(route_key, SKETCH_BITS).alias("route_sketch"),
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct trips and routes per month, per year and overall (``all``)."""
    period = expr(
        "explode(array(date_format(pickup_month, 'yyyy-MM'), date_format(pickup_month, 'yyyy'), 'all'))"
    )
    by_period = sketches_df.withColumn("period", period).groupBy("taxi_type", "period")
    return by_period.agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("trip_sketch")).alias("distinct_trips"),
        hll_sketch_estimate(hll_union_agg("route_sketch")).alias("distinct_routes"),
    )


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 fares per service and pickup zone, with a rank error of 0.1%."""
    valid_df = trips.filter(finite_or_null("fare_amount").isNotNull())
    quantiles_df = valid_df.groupBy("pickup_location_id", "taxi_type").agg(
        count("*").alias("fares"),
        percentile_approx("fare_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "picks"
        ),
    )
    quantile_exprs = ["picks[0] AS p50", "picks[1] AS p90", "picks[2] AS p99"]
    return quantiles_df.selectExpr(
        "taxi_type", "pickup_location_id", "fares", *quantile_exprs
    )


def heavy_routes(trips: DataFrame, one_in: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / one_in`` of trips.

    Route cardinality is low enough for map-side aggregation before the shuffle, so exact
    counts cost no more than a sketch would.
    """
    route_counts_df = (
        trips.filter(has_route())
        .groupBy(*ROUTE)
        .agg(count("*").alias("estimated_trips"))
    )
    total_trips = route_counts_df.select(F.sum("estimated_trips")).scalar()
    return route_counts_df.withColumn("total_trips", total_trips).filter(
        f"estimated_trips * {one_in} >= total_trips"
    )


def trip_sample(
    trips: DataFrame, zones: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample stratified by service and pickup borough. Weights sum to the total trip count."""
    with_borough_df = with_zone_attributes(
        trips, zones, "pickup_location_id", pickup_borough="borough"
    )
    return stratified_sample(
        with_borough_df, ["taxi_type", "pickup_borough"], one_in, seed
    )
