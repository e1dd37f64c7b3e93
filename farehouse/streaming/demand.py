"""Streaming demand aggregates: hourly pickups, seven-day sliding revenue and pickup sessions.

Late rows are never dropped, and results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, expr, window

from farehouse.functions.money import trip_revenue_rollup_aggs, trip_revenue_aggs
from farehouse.functions.times import MINUTE, month_partition
from farehouse.operators.intervals import build_pickup_spans, merge_spans
from farehouse.operators.zones import with_zone_attributes
from farehouse.streaming.feed import Feed
from farehouse.streaming.live_table import MONTH_COLUMN, LiveTable
from farehouse.warehouse.dimensions import read_locations

ZONE_ID_COLUMN = "pickup_location_id"


class _PickupSummary(LiveTable):
    def select(self, feed: Feed) -> DataFrame:
        pickups_df = feed.trips(self.spark).filter("pickup_datetime IS NOT NULL")
        return pickups_df.select(
            ZONE_ID_COLUMN, "pickup_datetime", "passenger_count", "total_amount"
        )


class HourlyDemand(_PickupSummary):
    """Trips, passengers and revenue per pickup zone and hour."""

    name = "hourly_zone_demand"
    schema = f"{ZONE_ID_COLUMN} int, hour_start timestamp, trips bigint, passengers bigint, revenue decimal(28, 2)"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        by_hour = batch_df.groupBy(
            ZONE_ID_COLUMN, date_trunc("hour", "pickup_datetime").alias("hour_start")
        )
        hourly_df = by_hour.agg(
            *trip_revenue_aggs(),
            expr("coalesce(sum(passenger_count), 0) AS passengers"),
        )
        return hourly_df.select("*", month_partition("hour_start"))

    def combine(self, partials_df: DataFrame) -> DataFrame:
        by_hour = partials_df.groupBy(MONTH_COLUMN, ZONE_ID_COLUMN, "hour_start")
        return by_hour.agg(
            *trip_revenue_rollup_aggs(), F.sum("passengers").alias("passengers")
        )


class WeeklyRevenue(_PickupSummary):
    """Trips and revenue per pickup borough over seven-day sliding windows starting at each midnight.

    Each batch is pre-aggregated by zone and day, joined to the stored location dimension, and then
    expanded into the seven windows that contain each day.
    """

    name = "borough_weekly_revenue"
    schema = (
        "borough string, period_start timestamp, trips bigint, revenue decimal(28, 2)"
    )

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        daily_df = batch_df.groupBy(
            ZONE_ID_COLUMN, date_trunc("day", "pickup_datetime").alias("day")
        ).agg(*trip_revenue_aggs())
        enriched_df = with_zone_attributes(
            daily_df, read_locations(self.warehouse), ZONE_ID_COLUMN, borough="borough"
        )
        windowed_df = enriched_df.select(
            "borough", window("day", "7 days", "1 day"), "trips", "revenue"
        )
        periods_df = windowed_df.withColumn("period_start", col("window.start")).drop(
            "window"
        )
        return periods_df.select("*", month_partition("period_start"))

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(MONTH_COLUMN, "borough", "period_start").agg(
            *trip_revenue_rollup_aggs()
        )


class BusySpells(_PickupSummary):
    """Pickup sessions per zone, with a 30-minute inactivity gap.

    New pickups extend and merge the stored sessions for their month. Sessions are stored split at
    month boundaries, so a late row rewrites only one partition, and are merged on read.
    """

    name = "zone_busy_spells"
    schema = f"{ZONE_ID_COLUMN} int, first_pickup timestamp, last_pickup timestamp, trips bigint, revenue decimal(28, 2)"
    gap = 30 * MINUTE

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        pickups_df = batch_df.filter(f"{ZONE_ID_COLUMN} IS NOT NULL").select(
            "*", month_partition("pickup_datetime")
        )
        return build_pickup_spans(
            pickups_df, [ZONE_ID_COLUMN, MONTH_COLUMN], self.gap, *trip_revenue_aggs()
        )

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return merge_spans(
            partials_df,
            [ZONE_ID_COLUMN, MONTH_COLUMN],
            self.gap,
            *trip_revenue_rollup_aggs(),
        )

    def read(self) -> DataFrame:
        """Merge sessions across month boundaries and return those with at least two pickups."""
        return merge_spans(
            super().read(), [ZONE_ID_COLUMN], self.gap, *trip_revenue_rollup_aggs()
        ).filter("trips > 1")
