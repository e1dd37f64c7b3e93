"""Completeness and timeliness checks for trip feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lit,
    product,
    unix_micros,
)

from farehouse.functions.money import trip_revenue_aggs
from farehouse.functions.times import (
    HOUR,
    file_month_number,
    month_number,
    pickup_month,
)
from farehouse.operators.intervals import build_pickup_spans
from farehouse.scratch import materialize


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Aggregate trips by publication lag in months, with each pickup month's cumulative completeness.

    ``trips`` must contain fact rows with ``file_year`` and ``file_month``.
    """
    lag_months = (file_month_number() - month_number("pickup_datetime")).alias(
        "lag_months"
    )
    valid_df = trips.filter("pickup_datetime IS NOT NULL")
    lag_totals_df = valid_df.groupBy("taxi_type", pickup_month(), lag_months).agg(
        *trip_revenue_aggs()
    )
    month_window = Window.partitionBy("taxi_type", "pickup_month")
    cumulative_trips = F.sum("trips").over(month_window.orderBy("lag_months"))
    return lag_totals_df.withColumn(
        "cumulative_share", cumulative_trips / F.sum("trips").over(month_window)
    )


def expected_late_trips(trips: DataFrame) -> DataFrame:
    """Estimate each published month's trip count including late arrivals, using the chain-ladder method.

    ``trips`` must contain fact rows with ``file_year`` and ``file_month``. Development factors between
    consecutive lags are estimated from older months, and each month is scaled by the factors for
    its remaining lags. There is no lateness cutoff. Only pickups after their file's month or before
    the first published month are excluded as clock errors.
    """
    counts_df = materialize(
        trips.groupBy(
            "taxi_type",
            file_month_number().alias("file"),
            month_number("pickup_datetime").alias("month"),
        )
        .count()
        .withColumn("lag", expr("file - month"))
    )
    file_range_df = counts_df.groupBy("taxi_type").agg(
        F.min("file").alias("oldest"), F.max("file").alias("newest")
    )
    valid_df = counts_df.join(file_range_df, "taxi_type").filter(
        "month >= oldest AND lag >= 0"
    )
    with_age_df = valid_df.withColumn("age", expr("newest - month"))

    by_step = with_age_df.withColumn(
        "step", expr("explode(sequence(lag, age))")
    ).groupBy("taxi_type", "step")
    factors_df = by_step.agg(
        expr("try_divide(sum(count), sum(IF(lag < step, count, 0))) AS factor")
    )
    later_steps_window = (
        Window.partitionBy("taxi_type")
        .orderBy(desc("step"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_factor = coalesce(product("factor").over(later_steps_window), lit(1.0))
    growth_df = factors_df.select(
        "taxi_type", col("step").alias("age"), cumulative_factor.alias("growth")
    )

    monthly_df = with_age_df.groupBy("taxi_type", "month", "age").agg(
        F.sum("count").alias("trips_so_far")
    )
    return monthly_df.join(growth_df, ["taxi_type", "age"]).selectExpr(
        "taxi_type",
        "make_date(month div 12, month % 12 + 1, 1) AS pickup_month",
        "trips_so_far",
        "1 / growth AS completeness",
        "trips_so_far * growth AS expected_trips",
    )


def feed_gaps(trips: DataFrame, longer_than: int = 6 * HOUR) -> DataFrame:
    """Find gaps of more than ``longer_than`` microseconds between a vendor's consecutive pickups."""
    feed_cols = ["taxi_type", "vendor_id"]
    spans_df = build_pickup_spans(
        trips.dropna(subset=["vendor_id", "pickup_datetime"]), feed_cols, longer_than
    )
    previous_pickup = lag("last_pickup").over(
        Window.partitionBy(*feed_cols).orderBy("first_pickup")
    )
    gaps_df = spans_df.select(
        *feed_cols,
        previous_pickup.alias("gap_start"),
        col("first_pickup").alias("gap_end"),
    )
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    return gaps_df.filter(gap_micros > longer_than).withColumn(
        "gap_hours", gap_micros / HOUR
    )
