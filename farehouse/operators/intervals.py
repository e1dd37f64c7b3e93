"""Time interval operators for merging events into spans and counting overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    lead,
    least,
    unix_micros,
    xxhash64,
)

from farehouse.functions.times import MINUTE, time_bucket
from farehouse.session import num_partitions_for


def build_pickup_spans(
    trips: DataFrame, group_cols: Sequence[str], max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate pickups into one span, ``first_pickup`` to ``last_pickup``, per group and ``max_gap`` time bucket.

    Pickups within a span are at most ``max_gap`` microseconds apart, so longer gaps are preserved.
    A group's output size is bounded by its time range, regardless of its row count.
    """
    buckets = trips.groupBy(
        *group_cols, time_bucket("pickup_datetime", max_gap).alias("_slot")
    )
    bounds = [
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    ]
    return buckets.agg(*bounds, *agg_exprs).drop("_slot")


def drop_isolated_instants(
    spans: DataFrame, group_cols: Sequence[str], max_gap: int
) -> DataFrame:
    """Drop most zero-length spans that have no other span of their group within ``max_gap``.

    Sorting on one hash is much cheaper than on all grouping columns, and hash collisions only retain
    a few extra spans. ``spans`` must come from :func:`build_pickup_spans` with the same ``max_gap``.
    """
    group_window = Window.partitionBy(xxhash64(*group_cols)).orderBy("first_pickup")
    start = unix_micros("first_pickup")
    nearest_gap = least(
        start - lag(start).over(group_window), lead(start).over(group_window) - start
    )
    with_gap = spans.withColumn("_nearest", nearest_gap)
    return with_gap.filter(
        f"first_pickup < last_pickup OR _nearest <= {2 * max_gap}"
    ).drop("_nearest")


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Transitively merge spans within a group that overlap or are at most ``max_gap`` microseconds apart."""
    group_window = Window.partitionBy(*group_cols).orderBy(
        "first_pickup", "last_pickup"
    )
    previous_max_end = F.max(unix_micros("last_pickup")).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", unix_micros("first_pickup") - previous_max_end > max_gap
    )
    with_span_id = flagged.withColumn("_span", count_if("_opens").over(group_window))
    bounds = [
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    ]
    return (
        with_span_id.groupBy(*group_cols, "_span")
        .agg(*bounds, *agg_exprs)
        .drop("_span")
    )


def daily_peak_concurrency(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    size: int | None = None,
) -> DataFrame:
    """Return the ``peak`` number of concurrent intervals per group and ``day``, and when it first occurs.

    Intervals are half-open, [start, end), and are split at midnight so that days are independent.
    A sweep line runs over each minute separately, then the minutes are combined per day.
    The partition count scales with the number of intervals. Pass an upper bound as ``size`` to skip counting them.
    """
    daily_intervals = intervals.filter(f"{start_col} < {end_col}").selectExpr(
        *group_cols,
        f"{start_col} AS _start",
        f"{end_col} AS _end",
        f"explode(sequence(unix_date(date({start_col})), unix_date(date({end_col})))) AS _day",
    )
    events = daily_intervals.selectExpr(
        *group_cols,
        "_day",
        """inline(array(
               named_struct('at', greatest(_start, timestamp_seconds(_day * 86400L)), 'step', 1),
               named_struct('at', least(_end, timestamp_seconds((_day + 1) * 86400L)), 'step', -1)
           ))""",
    )
    num_partitions = num_partitions_for(
        intervals.sparkSession, 2 * (intervals.count() if size is None else size)
    )
    by_minute = events.withColumn("_minute", time_bucket("at", MINUTE)).repartition(
        num_partitions, "_minute", "_day", *group_cols
    )
    net_changes = by_minute.groupBy("_minute", "_day", *group_cols, "at").agg(
        F.sum("step").alias("step")
    )
    minute_window = Window.partitionBy("_minute", "_day", *group_cols).orderBy("at")
    running_sums = net_changes.withColumn("rise", F.sum("step").over(minute_window))
    minute_stats = running_sums.groupBy("_minute", "_day", *group_cols).agg(
        F.sum("step").alias("step"), expr("min(struct(-rise AS depth, at)) AS best")
    )
    day_window = Window.partitionBy(*group_cols, "_day").orderBy("_minute")
    minute_peaks = minute_stats.withColumn(
        "depth", col("best.depth") + col("step") - F.sum("step").over(day_window)
    )
    daily_peaks = minute_peaks.groupBy(*group_cols, "_day").agg(
        expr("min(struct(depth, best.at AS at)) AS best")
    )
    peaks = daily_peaks.selectExpr(
        *group_cols,
        "date_from_unix_date(_day) AS day",
        "-best.depth AS peak",
        "best.at AS peak_at",
    )
    return peaks.filter("peak > 0")
