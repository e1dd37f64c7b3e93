"""Reports on demand by time and zone, trip concurrency and wait times."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_trunc,
    desc,
    expr,
    hour,
    to_date,
    unix_date,
    unix_micros,
    when,
)

from farehouse.functions.money import trip_revenue_aggs
from farehouse.functions.times import (
    HOUR,
    SECOND,
    duration_micros,
    pickup_date,
    time_bucket,
)
from farehouse.functions.trips import (
    has_possible_duration,
    is_ordinary_ride,
    explode_trip_endpoints,
)
from farehouse.operators.conform import union_all
from farehouse.operators.intervals import daily_peak_concurrency
from farehouse.scratch import materialize
from farehouse.services import SERVICES
from farehouse.session import create_local_df

BASELINE_DAYS = 28
SPIKE_LIFT = 3
SPIKE_MIN_TRIPS = 3
WAITS_PER_BLOCK = 12


def weekly_pattern(trips: DataFrame) -> DataFrame:
    """Return trip counts, revenue and average speed for all 168 hours of the week. Monday is day 1."""
    group_cols = ["taxi_type", "pickup_weekday", "pickup_hour"]
    enriched_df = trips.filter("pickup_datetime IS NOT NULL").withColumns(
        {
            "pickup_weekday": expr("weekday(pickup_datetime) + 1"),
            "pickup_hour": hour("pickup_datetime"),
            "miles": when(is_ordinary_ride(), col("trip_distance")),
            "hours": when(is_ordinary_ride(), duration_micros() / HOUR),
        }
    )
    hourly_df = enriched_df.groupBy(*group_cols).agg(
        *trip_revenue_aggs(), expr("sum(miles) / sum(hours) AS avg_mph")
    )
    spine_rows = product(
        [service.label for service in SERVICES], range(1, 8), range(24)
    )
    spine_df = create_local_df(
        trips.sparkSession,
        spine_rows,
        "taxi_type string, pickup_weekday int, pickup_hour int",
    )
    return spine_df.join(hourly_df, group_cols, "left").fillna(0, ["trips", "revenue"])


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return net inflow (drop-offs minus pickups) per zone and hour, with a running total since midnight."""
    endpoints_df = trips.select(explode_trip_endpoints()).dropna()
    hourly_df = endpoints_df.groupBy(
        "location_id", date_trunc("hour", "at").alias("hour_start")
    ).agg(
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    )
    day_window = Window.partitionBy("location_id", to_date("hour_start")).orderBy(
        "hour_start"
    )
    flows_df = hourly_df.withColumn("net_inflow", expr("dropoffs - pickups"))
    return flows_df.withColumn("day_balance", F.sum("net_inflow").over(day_window))


def demand_spikes(trips: DataFrame) -> DataFrame:
    """Find days when a zone's pickups exceeded three times its daily average over the previous four weeks."""
    valid_df = trips.dropna(subset=["pickup_datetime", "pickup_location_id"])
    daily_df = valid_df.groupBy("pickup_location_id", pickup_date()).agg(
        count("*").alias("trips")
    )
    zone_window = Window.partitionBy("pickup_location_id").orderBy(
        unix_date("pickup_date")
    )
    with_baseline_df = daily_df.withColumn(
        "prior_trips", F.sum("trips").over(zone_window.rangeBetween(-BASELINE_DAYS, -1))
    )
    spikes_df = with_baseline_df.filter(
        f"trips >= {SPIKE_MIN_TRIPS} AND trips * {BASELINE_DAYS} > {SPIKE_LIFT} * prior_trips"
    )
    return spikes_df.withColumn("lift", expr(f"trips * {BASELINE_DAYS} / prior_trips"))


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return peak concurrent trips per service and day. A trip with duplicates or reversals counts once."""
    valid_df = trips.filter(has_possible_duration())
    deduplicated_df = valid_df.select(
        "taxi_type", "code_trip", "pickup_datetime", "dropoff_datetime"
    ).distinct()
    peaks_df = daily_peak_concurrency(
        deduplicated_df,
        ["taxi_type"],
        "pickup_datetime",
        "dropoff_datetime",
        size=trips.count(),
    )
    return peaks_df.withColumnsRenamed({"day": "trip_date", "peak": "peak_trips"})


def waits_for_pickup(trips: DataFrame, longest_wait: int = HOUR) -> DataFrame:
    """Return the average wait from a drop-off to the next pickup per service, zone and hour of day.

    This is an as-of join implemented with window functions. Pickups and drop-offs are aggregated per
    timestamp, then partitioned by zone and time bucket. Pickups near the start of a bucket are
    replicated to the previous bucket, so no match within ``longest_wait`` microseconds is missed.
    Timestamps with fractional seconds are matched within each second first and contribute one row
    per second to their bucket, so bursts cannot cause partition skew.
    """
    zone_cols = ["taxi_type", "location_id"]
    event_counts_df = (
        trips.select("taxi_type", explode_trip_endpoints())
        .dropna()
        .groupBy(*zone_cols, "at")
        .agg(
            expr("count_if(NOT is_pickup) AS dropoffs"),
            expr("bool_or(is_pickup) AS has_pickup"),
        )
    )
    events_df = event_counts_df.withColumns(
        {
            "pickup": expr("IF(has_pickup, at, NULL)"),
            "second": time_bucket("at", SECOND),
        }
    )
    is_whole_second = unix_micros("at") % SECOND == 0
    zone_second_cols = [*zone_cols, "second"]
    subsecond_df = materialize(
        events_df.filter(~is_whole_second).withColumn(
            "next_pickup", _next_pickup(*zone_second_cols)
        )
    )
    per_second_df = subsecond_df.groupBy(*zone_second_cols).agg(
        F.min("at").alias("at"), F.min("pickup").alias("pickup")
    )

    bucket_micros = WAITS_PER_BLOCK * longest_wait
    is_near_start = f"pickup IS NOT NULL AND pmod(unix_micros(at), {bucket_micros}) < {longest_wait}"
    windowed_df = (
        union_all([events_df.filter(is_whole_second), per_second_df])
        .withColumn(
            "back", expr(f"explode(IF({is_near_start}, array(0, 1), array(0)))")
        )
        .withColumn(
            "later_pickup",
            _next_pickup(
                time_bucket("at", bucket_micros) - col("back"),
                "location_id",
                "taxi_type",
            ),
        )
        .filter("back = 0")
    )
    if not subsecond_df.isEmpty():
        subsecond_df = subsecond_df.join(
            windowed_df.filter("dropoffs IS NULL").select(
                *zone_second_cols, "later_pickup"
            ),
            zone_second_cols,
        )
    waits_df = (
        union_all([windowed_df, subsecond_df])
        .filter("dropoffs > 0")
        .withColumn(
            "wait",
            expr("unix_micros(coalesce(next_pickup, later_pickup)) - unix_micros(at)"),
        )
        .withColumn("matched", expr(f"IF(wait <= {longest_wait}, dropoffs, 0)"))
    )
    group_cols = [
        "taxi_type",
        col("location_id").alias("dropoff_location_id"),
        hour("at").alias("dropoff_hour"),
    ]
    return waits_df.groupBy(*group_cols).agg(
        expr("sum(dropoffs) AS dropoffs"),
        expr("sum(matched) AS matched_dropoffs"),
        expr(
            f"try_divide(sum(wait / {SECOND} * matched), sum(matched)) AS avg_wait_seconds"
        ),
    )


def _next_pickup(*partition_cols: Column | str) -> Column:
    """Return the earliest ``pickup`` after each row's timestamp within its window partition."""
    later_events_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min("pickup").over(later_events_window)
