"""Dashboard table of trips and revenue per day and pickup zone, refreshed incrementally as files change.

Any file may contain pickups for any day, so recomputing a day from trips would require scanning the
full history. Partial aggregates are therefore also stored per source file, and a refresh reads only
the resent files and those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farehouse.functions.keys import matches_any_key
from farehouse.functions.money import trip_revenue_rollup_aggs, trip_revenue_aggs
from farehouse.functions.times import month_partition, pickup_date
from farehouse.scratch import materialize
from farehouse.services import FILE_COLUMNS
from farehouse.sources.resends import file_months
from farehouse.warehouse.layout import Warehouse

COLUMNS = {
    "pickup_date": "date",
    "pickup_location_id": "int",
    "trips": "bigint",
    "revenue": "decimal(28, 2)",
}


class DailySummary:
    """One service's daily summary table ``name``, built from fact rows with ``file_year`` and ``file_month``."""

    def __init__(self, warehouse: Warehouse, name: str = "daily_zone_summary"):
        self.summary = warehouse.table(name, {"trip_month": "int"})
        self.shares = warehouse.table(f"{name}_by_file", FILE_COLUMNS)

    def read(self) -> DataFrame:
        return self.summary.read(COLUMNS)

    def build(self, trips_df: DataFrame) -> None:
        """Fully rebuild the summary from all files."""
        self.shares.replace(self.shares.clustered(_aggregate_by_file(trips_df)))
        self.summary.replace(
            self.summary.clustered(
                _merge_partial_aggregates(self.shares.read(COLUMNS | FILE_COLUMNS))
            )
        )

    def refresh(self, trips_df: DataFrame) -> None:
        """Apply complete new or resent files, rewriting only the affected month partitions.

        The partial aggregates are replaced last, so a retried refresh still finds the days that
        appeared only in the old files.
        """
        new_partials_df = materialize(_aggregate_by_file(trips_df))
        existing_partials_df = self.shares.read(COLUMNS | FILE_COLUMNS)
        is_replaced = matches_any_key(list(FILE_COLUMNS), file_months(new_partials_df))
        changed_df = existing_partials_df.filter(is_replaced).unionByName(
            new_partials_df
        )
        months = changed_df.select(month_partition("pickup_date")).distinct().collect()
        summary_df = _merge_partial_aggregates(
            existing_partials_df.filter(~is_replaced).unionByName(new_partials_df)
        )
        self.summary.replace_partitions(
            self.summary.clustered(
                summary_df.filter(matches_any_key(["trip_month"], months))
            ),
            months,
        )
        self.shares.replace_partitions(self.shares.clustered(new_partials_df))


def _aggregate_by_file(trips_df: DataFrame) -> DataFrame:
    return trips_df.groupBy(*FILE_COLUMNS, pickup_date(), "pickup_location_id").agg(
        *trip_revenue_aggs()
    )


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    daily_df = partials_df.groupBy("pickup_date", "pickup_location_id").agg(
        *trip_revenue_rollup_aggs()
    )
    return daily_df.select("*", month_partition("pickup_date"))
