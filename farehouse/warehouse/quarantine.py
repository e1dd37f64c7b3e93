"""Validate trips before loading them into the fact table and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, when

from farehouse.functions.money import to_cents, revenue
from farehouse.functions.times import DAY, duration_micros
from farehouse.operators.zones import with_zone_attributes
from farehouse.session import run_in_parallel
from farehouse.warehouse.layout import Warehouse

MAX_MILES = 500


def with_rejection_reason(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule a row fails, or null. Reversals are not treated as invalid."""
    enriched_df = with_zone_attributes(
        trips_df, zones_df, "pickup_location_id", _from="locationid"
    )
    enriched_df = with_zone_attributes(
        enriched_df, zones_df, "dropoff_location_id", _to="locationid"
    )
    reason = (
        when(duration_micros().isNull(), "missing_time")
        .when(~duration_micros().between(0, DAY), "bad_duration")
        .when(expr("_from IS NULL OR _to IS NULL"), "unknown_zone")
        .when(
            expr(f"(trip_distance BETWEEN 0 AND {MAX_MILES}) IS NOT TRUE"),
            "bad_distance",
        )
        .when(
            to_cents("fare_amount").isNull() | to_cents("total_amount").isNull(),
            "missing_amount",
        )
    )
    return enriched_df.withColumn("reason", reason).drop("_from", "_to")


def load_validated(
    warehouse: Warehouse, trips_df: DataFrame, zones_df: DataFrame
) -> None:
    """Append new valid trips to the fact table and invalid ones, with all columns, to the quarantine table.

    Each table skips existing keys, so a run that wrote to only one of them is safe to retry.
    Rows now in the fact table, e.g. because their zone has since been added, are deleted from quarantine.
    """
    validated_df = with_rejection_reason(trips_df, zones_df)
    tables_by_condition = {
        "reason IS NULL": warehouse.fact,
        "reason IS NOT NULL": warehouse.quarantine,
    }
    run_in_parallel(
        warehouse.spark,
        lambda condition: tables_by_condition[condition].append_new(
            validated_df.filter(condition)
        ),
        tables_by_condition,
    )
    warehouse.quarantine.remove(warehouse.fact.read())


def validation_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return row count and revenue per service and outcome (``accepted`` or the rejection reason)."""
    accepted_df = (
        warehouse.fact.read()
        .drop(*warehouse.fact.fees)
        .withColumn("reason", lit("accepted"))
    )
    outcomes_df = accepted_df.unionByName(
        warehouse.quarantine.read()
    ).withColumnRenamed("reason", "outcome")
    return outcomes_df.groupBy("taxi_type", "outcome").agg(
        count("*").alias("row_count"), revenue()
    )
