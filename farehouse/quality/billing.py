"""Data quality checks for fares and charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from farehouse.functions.money import CHARGES, cents_to_amount, to_cents, sum_amounts
from farehouse.functions.trips import ROUTE, has_route
from farehouse.operators.ordered import percentiles
from farehouse.scratch import materialize
from farehouse.services import FILE_COLUMNS

STAGED_CHARGES = (*CHARGES, "ehail_fee")
MIN_TRIPS_PER_ROUTE = 8


def find_total_mismatches(staged_df: DataFrame) -> DataFrame:
    """Summarize rows whose total differs from the sum of their charges by over a cent, per vendor and file."""
    charge_cents = sum(
        coalesce(to_cents(name), lit(0))
        for name in STAGED_CHARGES
        if name in staged_df.columns
    )
    billed_df = staged_df.withColumns(
        {"total": to_cents("total_amount"), "charges": charge_cents}
    ).filter("total IS NOT NULL")
    # Subtract as decimal because the difference between extreme amounts can overflow 64 bits.
    gap_sql = "CASE WHEN total NOT BETWEEN charges - 1 AND charges + 1 THEN CAST(total AS decimal(20, 0)) - charges END"
    group_cols = ["taxi_type", "vendorid", *FILE_COLUMNS]
    gap_counts_df = billed_df.groupBy(
        *group_cols, cents_to_amount(expr(gap_sql), 28).alias("gap")
    ).count()
    return gap_counts_df.groupBy(*group_cols).agg(
        expr("sum(count) AS checked_rows"),
        expr("sum(IF(gap IS NULL, 0, count)) AS mismatched_rows"),
        sum_amounts(expr("gap * count")).alias("net_gap"),
        expr("coalesce(max(abs(gap)), 0) AS largest_gap"),
    )


def fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose fare is more than 3 * IQR below Q1 or above Q3 for their route."""
    route_cols = ["taxi_type", *ROUTE]
    fares_df = (
        trips.filter(has_route())
        .select("code_trip", *route_cols, to_cents("fare_amount").alias("fare"))
        .filter("fare > 0")
    )
    quartiles_df = percentiles(fares_df, route_cols, "fare", {"q1": 25, "q3": 75})
    baseline_df = materialize(
        quartiles_df.filter(col("row_count") >= MIN_TRIPS_PER_ROUTE)
    )
    outliers_df = fares_df.join(baseline_df, route_cols).filter(
        "fare - q3 > 3 * (q3 - q1) OR q1 - fare > 3 * (q3 - q1)"
    )
    return outliers_df.select(
        "code_trip",
        *route_cols,
        *[cents_to_amount(name).alias(name) for name in ("fare", "q1", "q3")],
    )
