"""Zone history as a type 2 slowly changing dimension, so historical trips keep their original labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from farehouse.errors import InvalidRequestError
from farehouse.operators.keyed import first_row_per_key
from farehouse.scratch import materialize
from farehouse.session import to_ddl, create_local_df
from farehouse.sources.zones import ZONE_COLUMNS
from farehouse.warehouse.layout import Warehouse

LABEL_COLUMNS = ["borough", "zone_name", "service_zone"]
CHANGE_COLUMNS = ZONE_COLUMNS | {"valid_from": "timestamp", "is_listed": "boolean"}
TRIP_ENDPOINTS = ("pickup", "dropoff")


class ZoneHistory:
    """Append-only change log with one row per zone change, so existing versions are never overwritten."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("dim_location_history")

    def apply(self, zones_df: DataFrame, effective_micros: int | None = None) -> None:
        """Record the changes in a full snapshot (one row per zone). The first snapshot needs no effective time.

        Reapplying the latest snapshot is a no-op. New changes must take effect after those already recorded.
        """
        changes_df = self._changes()
        effective_at = timestamp_micros(lit(effective_micros).cast("bigint"))
        latest_df = first_row_per_key(
            changes_df, ["locationid"], [desc_nulls_last("valid_from")]
        ).filter("is_listed")
        old_df = latest_df.select("locationid", struct(*LABEL_COLUMNS).alias("old"))
        new_df = zones_df.select(
            col("locationid").cast("bigint"), struct(*LABEL_COLUMNS).alias("new")
        )
        diff_df = new_df.join(old_df, "locationid", "full").filter("NOT old <=> new")
        updates_df = diff_df.select(
            "locationid",
            "new.*",
            effective_at.alias("valid_from"),
            isnotnull("new").alias("is_listed"),
        )
        if not changes_df.filter(
            effective_at.isNull() | (col("valid_from") >= effective_at)
        ).isEmpty():
            if not updates_df.isEmpty():
                raise InvalidRequestError(
                    "a changed zone list must take effect after the changes recorded so far"
                )
            return
        self.table.append(updates_df.repartition(1))

    def apply_editions(self, snapshots_df: DataFrame) -> None:
        """Apply snapshots in ``effective_at`` order, deduplicating each to the highest ``entry_id`` per zone."""
        timestamped_df = snapshots_df.withColumn(
            "micros", unix_micros(col("effective_at").cast("timestamp"))
        )
        deduped_df = materialize(
            first_row_per_key(
                timestamped_df, ["micros", "locationid"], [desc("entry_id")]
            )
        )
        for (micros,) in sorted(deduped_df.select("micros").distinct().collect()):
            self.apply(deduped_df.filter(col("micros") == micros), micros)

    def versions(self) -> DataFrame:
        """Return each zone's versions, numbered from 1 and valid over ``[valid_from, valid_to)``; null is unbounded."""
        window = Window.partitionBy("locationid").orderBy("valid_from")
        versions_df = self._changes().withColumns(
            {
                "version": count_if("is_listed").over(window).cast("int"),
                "valid_to": lead("valid_from").over(window),
            }
        )
        return versions_df.filter("is_listed").select(
            "locationid", "version", *LABEL_COLUMNS, "valid_from", "valid_to"
        )

    def label(self, trips_df: DataFrame) -> DataFrame:
        """Add ``pickup_zone`` and ``dropoff_zone`` with a point-in-time join on pickup time; null if unmatched."""
        versions_df = materialize(self.versions())
        for endpoint in TRIP_ENDPOINTS:
            condition = f"""{endpoint}_location_id = {endpoint}_zone.locationid AND pickup_datetime IS NOT NULL
                         AND (pickup_datetime < {endpoint}_zone.valid_from) IS NOT TRUE
                         AND (pickup_datetime >= {endpoint}_zone.valid_to) IS NOT TRUE"""
            trips_df = trips_df.join(
                versions_df.select(struct("*").alias(f"{endpoint}_zone")),
                expr(condition),
                "left",
            )
        return trips_df

    def usage(self, trips_df: DataFrame) -> DataFrame:
        """Return each zone version with its ``pickups`` and ``dropoffs`` counts."""
        endpoints_df = self.label(trips_df).selectExpr(
            "stack(2, pickup_zone, 1, 0, dropoff_zone, 0, 1) AS (zone, up, off)"
        )
        counts_df = endpoints_df.groupBy("zone.locationid", "zone.version").agg(
            F.sum("up").alias("pickups"), F.sum("off").alias("dropoffs")
        )
        return (
            self.versions()
            .join(counts_df, ["locationid", "version"], "left")
            .fillna(0, ["pickups", "dropoffs"])
        )

    def _changes(self) -> DataFrame:
        return (
            self.table.read(CHANGE_COLUMNS)
            if self.table.is_complete()
            else create_local_df(self.table.spark, [], to_ddl(CHANGE_COLUMNS))
        )
