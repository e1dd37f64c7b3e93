"""Infer plausible cab shifts by chaining trips, since the records have no cab identifier.

Each pickup is assigned to the most recently freed cab of the same service in its zone, falling back to
one elsewhere in the borough and then to a cab starting a new shift. A shift ends after an hour of idle
time. A cab that stays busy starts a new shift every twelve hours, counted from its first pickup.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    every,
    explode,
    expr,
    lag,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    to_date,
    when,
)

from farehouse.functions.keys import fingerprint
from farehouse.functions.money import revenue, sum_amounts
from farehouse.functions.times import HOUR, MINUTE, duration_micros, time_bucket
from farehouse.functions.trips import ROUTE, has_possible_duration
from farehouse.models.dispatch import chain_sweep
from farehouse.operators.conform import union_all
from farehouse.operators.graphs import find_chain_heads
from farehouse.operators.intervals import daily_peak_concurrency
from farehouse.operators.keyed import join_lookup
from farehouse.operators.ordered import running_totals
from farehouse.operators.zones import with_zone_attributes
from farehouse.scratch import materialize
from farehouse.session import to_ddl, num_partitions_for

LONGEST_SHIFT = 12 * HOUR
# Width of a sweep, the time bucket that one task scans for handovers. Does not affect the result.
SWEEP = 24 * HOUR
# Maximum trips per service and sweep that a task holds in memory. Does not affect the result.
MOST_PER_SWEEP = 2_000_000
RIDE_COLUMNS = ["taxi_type", "code_trip", "pickup_datetime", "dropoff_datetime", *ROUTE]
# Sort order for simultaneous rides. Adjacent sweeps must agree on it, or both could assign the same cab.
TIEBREAK_COLUMNS = RIDE_COLUMNS[1:]
KEPT = [*RIDE_COLUMNS, "revenue", "chained"]


@dataclass(frozen=True)
class DispatchRule:
    """The area columns and the minimum and maximum gap for matching a dropoff to the cab's next pickup."""

    pickup_area: str
    dropoff_area: str
    least_minutes: int
    most_minutes: int


DISPATCH_RULES = (
    DispatchRule(*ROUTE, 1, 60),
    DispatchRule("pickup_borough", "dropoff_borough", 10, 60),
)


def chain_rides(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each ride a ``cab`` and ``shift``, after dropping exact duplicates and netting out reversals.

    A ride without a valid duration cannot be matched, so it has ``chained`` set to false and its own cab id.
    """
    records = trips.select(*RIDE_COLUMNS, "total_amount", fingerprint(trips.columns))
    records = records.withColumn("chained", has_possible_duration().eqNullSafe(True))
    sweep_records = records.filter("chained").withColumn(
        "sweep", explode(_dependent_sweeps())
    )
    sweep_counts = sweep_records.groupBy("taxi_type", "sweep").count()
    fits_in_memory = col("count") <= MOST_PER_SWEEP
    in_memory_count, oversized_sweeps = sweep_counts.agg(
        F.sum(when(fits_in_memory, col("count"))),
        collect_set(when(~fits_in_memory, sweep_counts.sweep)),
    ).first()
    is_oversized = col("sweep").isin(oversized_sweeps)
    num_partitions = num_partitions_for(trips.sparkSession, in_memory_count or 0)
    partitioned = sweep_records.filter(~is_oversized).repartition(
        num_partitions, "taxi_type", "sweep"
    )
    singletons = _as_singleton_chains(
        _prepare_rides(records.filter("NOT chained"), zones)
    )
    partial_chains = [
        _chain_by_sweeps(_rides_by_sweep(partitioned, zones), dict(singletons.dtypes)),
        singletons,
    ]
    if oversized_sweeps:
        partial_chains.append(
            _chain_by_joins(_rides_by_sweep(sweep_records.filter(is_oversized), zones))
        )
    # Each branch generates disjoint cab ids. The ids are non-deterministic, so materialize to keep them stable.
    return _merge_cross_sweep_chains(materialize(union_all(partial_chains)))


def _prepare_rides(records: DataFrame, zones: DataFrame, *keep: str) -> DataFrame:
    rides = records.distinct().groupBy(*RIDE_COLUMNS, "chained", *keep).agg(revenue())
    rides = with_zone_attributes(
        rides, zones, "pickup_location_id", pickup_borough="borough"
    )
    return with_zone_attributes(
        rides, zones, "dropoff_location_id", dropoff_borough="borough"
    )


def _rides_by_sweep(shown: DataFrame, zones: DataFrame) -> DataFrame:
    """Prepare the rides for each sweep, flagging those picked up in a different sweep as ``guest``."""
    return _prepare_rides(shown, zones, "sweep").withColumn(
        "guest", time_bucket("pickup_datetime", SWEEP) != col("sweep")
    )


def _dependent_sweeps() -> Column:
    """Return the sweeps whose cab assignments may depend on this ride.

    Each dispatch rule looks back by its maximum wait. Later rules also need to know which cabs the
    earlier rules assign, so they look ahead as well.
    """
    max_waits = [rule.most_minutes for rule in DISPATCH_RULES]
    sweep_ranges = [
        sequence(
            *[
                time_bucket(f"{time_col} + INTERVAL {minutes} MINUTES", SWEEP)
                for minutes in (-sum(max_waits[:-1]), sum(max_waits))
            ]
        )
        for time_col in ("pickup_datetime", "dropoff_datetime")
    ]
    return array_union(*sweep_ranges)


def _as_singleton_chains(unchained_rides: DataFrame) -> DataFrame:
    return unchained_rides.selectExpr(
        *KEPT,
        "4 * monotonically_increasing_id() + 1 AS cab",
        "pickup_datetime AS since",
        "false AS guest",
        "false AS continues",
    )


def _chain_by_sweeps(sweep_rides: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Chain each sweep's rides in memory, within their existing partition."""
    rules = [
        (
            r.pickup_area,
            r.dropoff_area,
            r.least_minutes * MINUTE,
            r.most_minutes * MINUTE,
        )
        for r in DISPATCH_RULES
    ]

    def chain_group(key: tuple[pa.Scalar, ...], rides: pa.Table) -> pa.Table:
        return chain_sweep(rides, key[1].as_py(), rules, TIEBREAK_COLUMNS).select(
            list(columns)
        )

    return sweep_rides.groupBy("taxi_type", "sweep").applyInArrow(
        chain_group, to_ddl(columns)
    )


def _merge_cross_sweep_chains(partial_chains: DataFrame) -> DataFrame:
    """Merge chains that cross a sweep boundary, without shuffling the other chains."""
    local_rides = partial_chains.filter("NOT guest")
    chain_key = struct("taxi_type", "cab", "since")
    idle_deadline = f"dropoff_datetime + INTERVAL {max(rule.most_minutes for rule in DISPATCH_RULES)} MINUTES"
    outgoing = local_rides.filter("chained").filter(
        time_bucket(idle_deadline, SWEEP) > time_bucket("pickup_datetime", SWEEP)
    )
    incoming = partial_chains.filter("guest").select(
        *RIDE_COLUMNS, chain_key.alias("node")
    )
    links = join_lookup(
        incoming,
        outgoing.select(*RIDE_COLUMNS, chain_key.alias("before")),
        RIDE_COLUMNS,
    )
    heads = find_chain_heads(links).select("node.taxi_type", "node.cab", "head")
    continued_chains = join_lookup(
        local_rides.filter("continues"), heads, ["taxi_type", "cab"]
    )
    new_chains = local_rides.filter("NOT continues").select(*KEPT, "cab", "since")
    return _with_shift(
        new_chains.unionByName(continued_chains.select(*KEPT, "head.cab", "head.since"))
    )


def _with_shift(rides: DataFrame) -> DataFrame:
    shift_expr = f"coalesce((unix_micros(pickup_datetime) - unix_micros(since)) div {LONGEST_SHIFT}, 0) AS shift"
    return rides.selectExpr(*KEPT, "cab", shift_expr)


def _chain_by_joins(rides: DataFrame) -> DataFrame:
    """Chain oversized sweeps like :func:`chain_sweep`. Shuffles far more, but no task holds a whole sweep."""
    # Node ids follow the tiebreak order within each trip key, and are materialized before they are referenced.
    sorted_rides = rides.repartition("code_trip").sortWithinPartitions(
        *map(asc_nulls_last, TIEBREAK_COLUMNS)
    )
    rides = materialize(
        sorted_rides.withColumn("node", 4 * monotonically_increasing_id() + 3)
    )
    links = None
    unmatched_dropoffs = rides
    unmatched_pickups = rides
    for rule in DISPATCH_RULES:
        new_links = materialize(
            _link_handovers(unmatched_dropoffs, unmatched_pickups, rule)
        )
        links = new_links if links is None else links.unionByName(new_links)
        unmatched_dropoffs = rides.join(
            links.selectExpr("before AS node"), "node", "left_anti"
        )
        unmatched_pickups = rides.join(links, "node", "left_anti")
    local_links = links.filter("NOT guest")
    incoming = rides.filter("guest").join(
        local_links.selectExpr("before AS node"), "node", "left_semi"
    )
    head_attributes = rides.selectExpr(
        "node AS head", "pickup_datetime AS since", "guest AS continues"
    )
    with_heads = (
        rides.filter("NOT guest")
        .unionByName(incoming)
        .join(
            find_chain_heads(local_links).join(head_attributes, "head"), "node", "left"
        )
    )
    return with_heads.selectExpr(
        *KEPT,
        "coalesce(head, node) AS cab",
        "coalesce(since, pickup_datetime) AS since",
        "guest",
        "coalesce(continues, guest) AS continues",
    )


def _link_handovers(
    dropoffs: DataFrame, pickups: DataFrame, rule: DispatchRule
) -> DataFrame:
    """Link each pickup (``node``) to the ride (``before``) that most recently freed a cab in its area.

    Free cabs form a stack, so this reduces to bracket matching: count +1 for a freed cab and -1 for
    a pickup, then match each pickup to the latest cab at the same stack depth. This needs only a
    running total and a lag, and avoids generating candidate pairs.
    """
    common_cols = ["taxi_type", "sweep", "code_trip", "node", "guest"]
    available_at = f"dropoff_datetime + INTERVAL {rule.least_minutes} MINUTES"
    events = dropoffs.selectExpr(
        *common_cols,
        f"{rule.dropoff_area} AS area",
        f"{available_at} AS at",
        "1 AS step",
    ).unionByName(
        pickups.selectExpr(
            *common_cols,
            f"{rule.pickup_area} AS area",
            "pickup_datetime AS at",
            "-1 AS step",
        )
    )
    partition_cols = ["area", "taxi_type", "sweep"]
    order_cols = ["at", desc("step"), "code_trip", "node"]
    with_depth = running_totals(
        events.filter("area IS NOT NULL"), partition_cols, order_cols, ["step"]
    )
    max_wait_minutes = rule.most_minutes - rule.least_minutes
    depth_window = Window.partitionBy(
        *partition_cols, expr("step_so_far - least(step, 0)")
    ).orderBy(*order_cols)
    paired = with_depth.withColumns(
        {
            "before": lag("node").over(depth_window),
            "since": lag("at").over(depth_window),
        }
    )
    return paired.filter(
        f"step = -1 AND at <= since + INTERVAL {max_wait_minutes} MINUTES"
    ).select("node", "before", "guest")


def cab_shifts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per shift, identified by its first trip's key, with its occupied and empty time.

    Each ride that is not ``chained`` gets a row with a null ``shift_end``, so trip and revenue totals reconcile.
    """
    shifts = (
        chain_rides(trips, zones)
        .groupBy("taxi_type", "cab", "shift")
        .agg(
            min_by("code_trip", struct("pickup_datetime")).alias("shift_id"),
            F.min("pickup_datetime").alias("shift_start"),
            F.max(when(col("chained"), col("dropoff_datetime"))).alias("shift_end"),
            count("*").alias("trips"),
            sum_amounts("revenue").alias("revenue"),
            F.sum(when(col("chained"), duration_micros())).alias("occupied"),
            every("chained").alias("chained"),
        )
    )
    with_durations = shifts.selectExpr(
        "*",
        f"occupied / {MINUTE} AS occupied_minutes",
        f"(unix_micros(shift_end) - unix_micros(shift_start) - occupied) / {MINUTE} AS empty_minutes",
    )
    return with_durations.drop("cab", "shift", "occupied")


def daily_fleet(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the peak number of cabs on shift per service and day, with totals for shifts starting that day.

    ``unchained_trips`` counts rides that could not be assigned to a shift; those without a pickup time have a null day.
    """
    shifts = materialize(cab_shifts(trips, zones))
    daily_totals = shifts.groupBy("taxi_type", to_date("shift_start").alias("day")).agg(
        expr("count_if(chained) AS shifts"),
        expr("sum(IF(chained, trips, 0)) AS trips"),
        expr("count_if(NOT chained) AS unchained_trips"),
        expr("sum(occupied_minutes) / 60 AS occupied_hours"),
        expr("sum(empty_minutes) / 60 AS empty_hours"),
    )
    daily_stats = daily_peak_concurrency(
        shifts, ["taxi_type"], "shift_start", "shift_end"
    ).join(daily_totals, ["taxi_type", "day"], "full")
    renamed = daily_stats.fillna(0).withColumnsRenamed(
        {"day": "shift_date", "peak": "cabs_needed"}
    )
    return renamed.withColumn(
        "empty_share", expr("try_divide(empty_hours, occupied_hours + empty_hours)")
    )
