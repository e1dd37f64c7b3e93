"""A summary table maintained incrementally by a stream, with exactly-once semantics.

The table itself holds the streaming state. Spark's state store would need a watermark to stay
bounded, and none fits this data: trips are published months late, incorrect clocks produce
timestamps years in the future, and a refund may arrive at any time after its charge.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.streaming import DataStreamWriter

from farehouse.operators.conform import union_all
from farehouse.operators.keyed import join_lookup
from farehouse.scratch import Materializer, temporary_tables
from farehouse.session import create_local_df
from farehouse.sources import filesystem
from farehouse.streaming.feed import Feed, for_each_batch
from farehouse.warehouse.layout import Warehouse
from farehouse.warehouse.rewrites import RewriteManager

MONTH_COLUMN = "trip_month"


class LiveTable(ABC):
    """Base class for a summary table with the given ``name`` and ``schema``, partitioned by ``trip_month``.

    Each micro-batch rewrites only the affected partitions. A batch replayed after a restart
    completes its earlier rewrite instead of being applied twice.
    """

    name: str
    schema: str
    # Key columns that identify a row but do not determine its partition. Each key stays in its original
    # month partition, at the cost of scanning these columns across the whole table on every batch.
    roaming_key: tuple[str, ...] = ()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.table = warehouse.table(self.name, {MONTH_COLUMN: "int"})

    @abstractmethod
    def select(self, feed: Feed) -> DataFrame:
        """Select the rows and columns that the summary needs, so the rest are pruned from the scan."""

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one batch of selected rows into summary rows with a ``trip_month`` column."""

    @abstractmethod
    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge the existing and new partial aggregates for the affected months."""

    def read(self) -> DataFrame:
        """Read the summary. After an interrupted batch, raises ``TableStateError`` until the stream runs again."""
        RewriteManager(self.table).require_finished()
        return self._stored().drop(MONTH_COLUMN)

    def writer(self, feeds: Sequence[Feed]) -> DataStreamWriter:
        """Return an unstarted stream writer that updates the table from ``feeds``."""
        writer = for_each_batch(self.spark, feeds, self.select, self.merge)
        return writer.option(
            "checkpointLocation", self.warehouse.stream_checkpoint(self.name)
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. Idempotent for a given ``batch_id``."""
        rewrite_manager = RewriteManager(self.table)
        rewrite_name = f"batch-{batch_id}"
        if rewrite_manager.finish(rewrite_name):
            return
        with temporary_tables(self.spark) as materialize:
            existing_df, updates_df = self._stored(), materialize(
                self.summarise(batch_df)
            )
            if self.roaming_key:
                updates_df = self._in_home_months(updates_df, existing_df, materialize)
            if affected_months := [
                row[MONTH_COLUMN]
                for row in updates_df.select(MONTH_COLUMN).distinct().collect()
            ]:
                merged_df = self.combine(
                    existing_df.filter(
                        col(MONTH_COLUMN).isin(affected_months)
                    ).unionByName(updates_df)
                )
                rewrite_manager.run(rewrite_name, merged_df.to(existing_df.schema))

    def _stored(self) -> DataFrame:
        schema = f"{self.schema}, {MONTH_COLUMN} int"
        if not filesystem.exists(self.spark, self.table.path):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.table.path)

    def _in_home_months(
        self, updates_df: DataFrame, existing_df: DataFrame, materialize: Materializer
    ) -> DataFrame:
        join_keys = self.roaming_key
        matched_df = join_lookup(
            existing_df,
            updates_df.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        key_months_df = union_all(
            [
                matched_df.selectExpr(
                    *join_keys, MONTH_COLUMN, f"{MONTH_COLUMN} AS stored_in"
                ),
                updates_df.select(*join_keys, MONTH_COLUMN),
            ]
        )
        target_month_sql = f"IF(min({MONTH_COLUMN}) < max({MONTH_COLUMN}), coalesce(min(stored_in), min({MONTH_COLUMN})), NULL) AS home"
        overrides_df = materialize(
            key_months_df.groupBy(*join_keys)
            .agg(expr(target_month_sql))
            .filter("home IS NOT NULL")
        )
        if overrides_df.isEmpty():
            return updates_df
        return (
            join_lookup(updates_df, overrides_df, join_keys, "left")
            .withColumn(MONTH_COLUMN, coalesce("home", MONTH_COLUMN))
            .drop("home")
        )
