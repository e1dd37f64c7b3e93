"""Duplicate trip detection: exact duplicates, restatements, reversals and clock-skewed near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from farehouse.functions.money import cents_to_amount, to_cents, revenue, sum_amounts
from farehouse.functions.times import MINUTE, pickup_month
from farehouse.functions.trips import ROUTE
from farehouse.operators.conform import FACT_COLUMNS, IDENTITY_COLUMNS
from farehouse.operators.intervals import (
    build_pickup_spans,
    merge_spans,
    drop_isolated_instants,
)
from farehouse.scratch import materialize

DUPLICATE_MATCH_COLUMNS = (
    "taxi_type",
    "vendor_id",
    *ROUTE,
    "trip_distance",
    "total_amount",
)


def repeated_keys(trips: DataFrame) -> DataFrame:
    """Classify each duplicate trip key as ``exact_copies``, ``restated`` or ``collision``.

    Duplicate keys are found first by scanning two columns; full rows are compared only for those keys.
    """
    key_counts_df = trips.groupBy("code_trip").agg(
        count("*").alias("row_count"), revenue().alias("net_total")
    )
    duplicate_keys_df = materialize(key_counts_df.filter("row_count > 1"))
    distinct_rows_df = (
        trips.select(*FACT_COLUMNS).join(duplicate_keys_df, "code_trip").distinct()
    )
    identities_df = distinct_rows_df.groupBy(
        *duplicate_keys_df.columns, *IDENTITY_COLUMNS
    ).count()
    key_stats_df = identities_df.groupBy(*duplicate_keys_df.columns).agg(
        F.sum("count").alias("distinct_rows"), count("*").alias("distinct_identities")
    )
    kind = """CASE WHEN distinct_identities > 1 THEN 'collision'
                   WHEN distinct_rows = 1 THEN 'exact_copies'
                   ELSE 'restated' END AS kind"""
    return key_stats_df.selectExpr(
        "code_trip",
        "row_count",
        "distinct_rows",
        "distinct_identities",
        kind,
        "net_total",
    )


def net_reversals(trips: DataFrame) -> DataFrame:
    """Summarize cancelled charges and unmatched charges and reversals per service and month.

    A reversal cancels one charge with the same key and the opposite amount. The number of pairs
    is derived from the charge and reversal counts, without joining individual rows.
    """
    billed_df = trips.select(
        "taxi_type",
        pickup_month(),
        "code_trip",
        to_cents("total_amount").alias("cents"),
    )
    key_counts_df = billed_df.groupBy(
        "taxi_type", "pickup_month", "code_trip", F.abs("cents").alias("size")
    ).agg(
        expr("count_if(cents > 0) AS charges"), expr("count_if(cents < 0) AS reversals")
    )
    amount_counts_df = key_counts_df.groupBy("taxi_type", "pickup_month", "size").agg(
        expr("sum(least(charges, reversals)) AS pairs"),
        expr("sum(charges) AS charges"),
        expr("sum(reversals) AS reversals"),
    )
    return amount_counts_df.groupBy("taxi_type", "pickup_month").agg(
        expr("sum(pairs) AS cancelled_pairs"),
        sum_amounts(cents_to_amount("size") * col("pairs")).alias("cancelled_amount"),
        expr("sum(charges - pairs) AS open_charges"),
        expr("sum(reversals - pairs) AS open_reversals"),
        sum_amounts(cents_to_amount("size") * expr("charges - reversals")).alias(
            "net_revenue"
        ),
    )


def near_duplicates(trips: DataFrame, gap: int = MINUTE) -> DataFrame:
    """Find groups of matching rows with different pickup times, each within ``gap`` of the previous one.

    These rows get different trip keys, so the load cannot deduplicate them.
    """
    cents_df = trips.withColumn("total_amount", to_cents("total_amount"))
    non_null_df = cents_df.dropna(subset=[*DUPLICATE_MATCH_COLUMNS, "pickup_datetime"])
    spans_df = build_pickup_spans(
        non_null_df, DUPLICATE_MATCH_COLUMNS, gap, count("*").alias("row_count")
    )
    groups_df = merge_spans(
        drop_isolated_instants(spans_df, DUPLICATE_MATCH_COLUMNS, gap),
        DUPLICATE_MATCH_COLUMNS,
        gap,
        F.sum("row_count").alias("row_count"),
    )
    return groups_df.filter("first_pickup < last_pickup").withColumn(
        "total_amount", cents_to_amount("total_amount")
    )
