"""Fact table loads that can be rolled back as if they had never run.

A load skips trips already in the fact table, so a bad load also blocks later corrected rows. Each
load therefore writes a journal to its directory with the keys it inserted and the rows it skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farehouse.errors import TableStateError
from farehouse.functions.keys import matches_any_key
from farehouse.functions.times import trip_partition
from farehouse.operators.conform import union_all
from farehouse.operators.keyed import (
    filter_first_arrivals,
    join_lookup,
    split_new_and_existing,
)
from farehouse.scratch import temporary_tables
from farehouse.session import to_ddl
from farehouse.warehouse.fact import KEY, PARTITIONS
from farehouse.warehouse.layout import Warehouse
from farehouse.warehouse.table import ParquetTable


class ReversibleLoads:
    """Journalled loads into a warehouse's fact table, with support for rollback."""

    def __init__(self, warehouse: Warehouse):
        self.fact = warehouse.fact

    def load(self, batch_df: DataFrame) -> int:
        """Append trips whose key is not yet in the table. Return the load ID to pass to ``withdraw``."""
        load_id = self.fact.append_new(
            batch_df, commit=False, on_known=self._write_journal
        )
        self.fact.commit(load_id)
        return load_id

    def withdraw(self, load_id: int) -> None:
        """Roll back a load, restoring each of its trips from the earliest remaining load that contained it, if any.

        This is a no-op if the load never ran or was already rolled back. The load and all later loads must
        have a journal. If interrupted, the rollback is completed by the next write to the table.
        """
        rewrites = self.fact.rewrites
        rewrites.finish_all()
        active_loads = [
            load
            for load in self.fact.loads()
            if not rewrites.finish(f"withdraw-{load}")
        ]
        if load_id not in active_loads:
            return
        journalled_loads = [
            load for load in active_loads if self._journal(load).is_complete()
        ]
        if missing := [
            load
            for load in active_loads
            if load >= load_id and load not in journalled_loads
        ]:
            raise TableStateError(
                f"load {load_id} cannot be withdrawn, because load {missing[0]} left no journal"
            )
        journal_df = self._offers(journalled_loads)
        fact_df = self.fact.read_partitioned()
        with temporary_tables(self.fact.spark) as store:
            first_loads_df = (
                journal_df.filter(f"load_id <= {load_id}")
                .groupBy(*KEY)
                .agg(F.min("load_id").alias("load_id"))
            )
            keys_df = store(first_loads_df.filter(f"load_id = {load_id}").select(*KEY))
            earlier_df = fact_df.filter(f"load_id < {load_id}")
            keys_df = (
                store(filter_first_arrivals(keys_df, KEY, earlier_df))
                if journalled_loads != active_loads
                else keys_df
            )
            partition_hash = F.hash("load_id", "taxi_type", trip_partition())
            _, later_df = split_new_and_existing(
                journal_df.filter(f"load_id > {load_id}"),
                keys_df,
                KEY,
                store,
                partition_hash,
            )
            restored_df = filter_first_arrivals(
                later_df, KEY, arrival=col("load_id"), store=store
            )
            restored_df = store(restored_df.select("*", trip_partition()))
            with_deletes, with_retained, with_inserts = _find_affected_partitions(
                fact_df, keys_df, restored_df
            )
            # Only partitions with both deleted and retained rows (e.g. after compaction) need filtering by key.
            mixed_df = fact_df.filter(
                matches_any_key(list(PARTITIONS), with_deletes & with_retained)
            )
            retained_df, _ = split_new_and_existing(
                mixed_df, keys_df, KEY, store, F.hash(*PARTITIONS)
            )
            unchanged_df = fact_df.filter(
                matches_any_key(
                    list(PARTITIONS), (with_inserts & with_retained) - with_deletes
                )
            )
            rewrites.run(
                f"withdraw-{load_id}",
                union_all([retained_df, unchanged_df, restored_df]),
                with_deletes | with_inserts,
            )

    def _write_journal(self, load_id: int, skipped_df: DataFrame) -> None:
        entries_df = union_all(
            [
                skipped_df.select(*self.fact.columns),
                self.fact.read([load_id]).select(*KEY),
            ]
        )
        self._journal(load_id).replace(entries_df.withColumn("load_id", lit(load_id)))

    def _journal(self, load_id: int) -> ParquetTable:
        return ParquetTable(
            self.fact.spark, f"{self.fact.load_folder(load_id).path}/_journal/rows"
        )

    def _offers(self, load_ids: list[int]) -> DataFrame:
        reader = self.fact.spark.read.schema(
            to_ddl(self.fact.columns | {"load_id": "int"})
        )
        return reader.parquet(*[self._journal(load_id).path for load_id in load_ids])


def _find_affected_partitions(
    fact_df: DataFrame, deleted_keys_df: DataFrame, restored_df: DataFrame
) -> list[set[tuple]]:
    """Return three sets of partitions: those with rows to delete, rows to retain and restored rows to insert."""
    flagged_df = join_lookup(
        fact_df, deleted_keys_df.withColumn("is_lost", lit(True)), KEY, "left"
    )
    existing_df = flagged_df.selectExpr(
        *PARTITIONS, "IF(is_lost, 'loses', 'keeps') AS change"
    )
    changes = (
        existing_df.union(restored_df.selectExpr(*PARTITIONS, "'gains'"))
        .distinct()
        .collect()
    )
    return [
        {tuple(partition) for *partition, change in changes if change == kind}
        for kind in ("loses", "keeps", "gains")
    ]
