"""The fact table: trips from all services in a common schema, loaded incrementally.

Each load writes its own directory, ``load_id=N/taxi_type=.../trip_month=yyyymm``, and is visible
only once its success marker exists. A partially written load is ignored and then overwritten by the
next one. Loads must be atomic because they skip existing keys: if only some of a key's rows became
visible, a retry would permanently drop the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from farehouse.functions.keys import matches_any_key
from farehouse.functions.money import to_cents, revenue
from farehouse.functions.times import trip_partition
from farehouse.operators.conform import FACT_COLUMNS, FEE_COLUMNS, IDENTITY_COLUMNS
from farehouse.operators.keyed import (
    KnownKeys,
    first_row_per_key,
    filter_first_arrivals,
    join_lookup,
    intersect_keys,
    split_new_and_existing,
)
from farehouse.scratch import temporary_tables
from farehouse.session import to_ddl, create_local_df
from farehouse.sources import filesystem
from farehouse.warehouse.rewrites import RewriteManager
from farehouse.warehouse.table import NO_SUCCESS_MARKER_OPTIONS, ParquetTable

KEY = ["code_trip"]
LOAD_PARTITIONS = {"taxi_type": "string", "trip_month": "int"}
PARTITIONS = {"load_id": "int"} | LOAD_PARTITIONS
# The name of the rewrite that adds the fee columns.
ADD_FEES_MIGRATION = "add-fees"


class Match(Enum):
    """How a load detects trips that already exist in the fact table."""

    # Match on the key across all partitions. Scans the key column of the whole table.
    KEY = "key"
    # Match on the key within the batch's services and months, so the cost does not grow with the
    # table. The key hashes the timestamps, so this differs from KEY only on a cross-month collision.
    KEY_IN_BATCH_MONTHS = "key-in-batch-months"
    # Match on the eight natural key columns, so no trip is lost to a hash collision. Scans only the
    # batch's services and months.
    IDENTITY = "identity"

    @property
    def columns(self) -> Sequence[str]:
        return IDENTITY_COLUMNS if self is Match.IDENTITY else KEY


class LoadFolder(ParquetTable):
    """The partition directory of a single load."""

    def _keep_readable(self, df: DataFrame) -> None:
        """Write no data file for an empty load: one outside the month partitions would break table reads."""


class FactTable:
    """A table at ``path`` with the fact columns, followed by any ``extra_columns``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extra_columns: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.extra_columns = dict(extra_columns or {})
        self.rewrites = RewriteManager(ParquetTable(spark, path, PARTITIONS))

    @property
    def fees(self) -> dict[str, str]:
        """The fee columns, if the migration has added them. Subsequent loads must include them."""
        return FEE_COLUMNS if self.rewrites.is_done(ADD_FEES_MIGRATION) else {}

    @property
    def columns(self) -> dict[str, str]:
        return FACT_COLUMNS | self.fees | self.extra_columns

    def load_folder(self, load_id: int) -> LoadFolder:
        return LoadFolder(self.spark, f"{self.path}/load_id={load_id}", LOAD_PARTITIONS)

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order.

        Only the latest load can be uncommitted. If an older load is missing its success marker, e.g. after
        the table was copied, raise ``TableStateError`` rather than ignore or overwrite its rows.
        """
        names = filesystem.names(self.spark, self.path)
        load_ids = sorted(
            int(name.removeprefix("load_id="))
            for name in names
            if name.startswith("load_id=")
        )
        for load_id in load_ids[:-1]:
            self.load_folder(load_id).require_complete()
        return (
            load_ids
            if load_ids and self.load_folder(load_ids[-1]).is_complete()
            else load_ids[:-1]
        )

    def read_partitioned(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read ``load_ids`` (default: all committed), with ``load_id`` and ``trip_month`` for partition pruning."""
        self.rewrites.require_finished()
        columns = self.columns | PARTITIONS
        paths = [
            self.load_folder(load_id).path
            for load_id in (self.loads() if load_ids is None else load_ids)
        ]
        if not paths:
            return create_local_df(self.spark, [], to_ddl(columns))
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        return reader.parquet(*paths).select(*columns)

    def read(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read ``load_ids`` (default: all committed). A table that does not exist yet reads as empty."""
        return self.read_partitioned(load_ids).drop("load_id", "trip_month")

    def new_rows(self, batch_df: DataFrame, match: Match = Match.KEY) -> DataFrame:
        """Return the rows of ``batch_df`` whose trip is not in the table, keeping duplicates. Writes nothing."""
        return filter_first_arrivals(
            batch_df, match.columns, self._compared_rows(batch_df, match)
        )

    def append(self, df: DataFrame, commit: bool = True, gather: bool = True) -> int:
        """Append ``df`` atomically and return the load ID.

        With ``commit=False`` the load can be read by ID but stays uncommitted until :meth:`commit`.
        With ``gather=False`` there is no shuffle, and each task writes one file per month in its data.
        """
        self.rewrites.finish_all()
        load_id = max(self.loads(), default=0) + 1
        folder = self.load_folder(load_id)
        df = df.select(*self.columns, trip_partition())
        folder.replace(
            folder.clustered(df) if gather else df,
            **({} if commit else NO_SUCCESS_MARKER_OPTIONS),
        )
        return load_id

    def commit(self, load_id: int) -> None:
        self.load_folder(load_id).mark_complete()

    def append_new(
        self,
        batch_df: DataFrame,
        match: Match = Match.KEY,
        deduplicate: bool = False,
        arrival: Column | None = None,
        commit: bool = True,
        on_known: Callable[[int, DataFrame], None] | None = None,
        held: KnownKeys | None = None,
    ) -> int:
        """Append only trips that are not in the table, so loading a batch is idempotent.

        New trips keep their duplicates and reversals unless ``deduplicate`` is set. If the batch spans
        several deliveries, ``arrival`` orders them, and each trip is taken from the earliest that contains it.
        ``on_known`` is called after the write with the load ID and the rows skipped as already loaded.
        ``held`` is used instead of scanning the table. It must contain only trips that are in the table,
        including all those that also appear in the batch.
        """
        self.rewrites.finish_all()
        with temporary_tables(self.spark) as materialize:
            existing_df, size = (
                held
                if held and self.loads()
                else (self._compared_rows(batch_df, match), None)
            )
            skipped_df = batch_df.limit(0)
            if existing_df is not None and (arrival is None or on_known):
                partition_hash = F.hash("taxi_type", trip_partition())
                batch_df, skipped_df = split_new_and_existing(
                    batch_df,
                    existing_df,
                    match.columns,
                    materialize,
                    partition_hash,
                    size,
                )
                existing_df = None
            new_df = filter_first_arrivals(
                batch_df, match.columns, existing_df, arrival, materialize
            )
            # Recluster only after deduplication, which shuffles each month across all tasks.
            load_id = self.append(
                deduplicate_trips(new_df, match.columns) if deduplicate else new_df,
                commit,
                deduplicate,
            )
            if on_known:
                on_known(load_id, skipped_df)
            return load_id

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert ``batch_df``: replace all rows of existing keys and insert new keys.

        Scans the table's key column and rewrites only the affected partitions. Updated rows stay
        in the load of the rows they replace, so the merge is idempotent, including when it is
        retried after a failure.
        """
        self.rewrites.finish_all()
        existing_df = self.read_partitioned()
        batch_df = batch_df.select(*self.columns, trip_partition())
        batch_keys_df = batch_df.selectExpr(
            "code_trip", "taxi_type AS new_type", "trip_month AS new_month"
        ).distinct()
        with temporary_tables(self.spark) as materialize:
            matched_df = materialize(
                existing_df.select(*KEY, *PARTITIONS)
                .join(batch_keys_df, KEY)
                .distinct()
            )
            affected_partitions = set()
            for row in matched_df.drop(*KEY).distinct().collect():
                affected_partitions.add((row.load_id, row.taxi_type, row.trip_month))
                affected_partitions.add((row.load_id, row.new_type, row.new_month))
            target_loads_df = matched_df.groupBy(*KEY).agg(
                F.max("load_id").alias("load_id")
            )
            if affected_partitions:
                retained_df = join_lookup(
                    existing_df.filter(
                        matches_any_key(list(PARTITIONS), affected_partitions)
                    ),
                    target_loads_df,
                    KEY,
                    "left_anti",
                )
                merged_df = retained_df.unionByName(
                    join_lookup(batch_df, target_loads_df, KEY)
                )
                self.rewrites.run(
                    f"merge-{uuid.uuid4().hex}", merged_df, affected_partitions
                )
            self.append(join_lookup(batch_df, target_loads_df, KEY, "left_anti"))

    def remove(self, df: DataFrame) -> None:
        """Delete rows that match a row of ``df`` on all fact columns. Only rows with a shared key are compared."""
        self.rewrites.finish_all()
        existing_df = self.read_partitioned()
        with temporary_tables(self.spark) as materialize:
            shared_keys_df = materialize(intersect_keys(existing_df, df, KEY))
            if shared_keys_df.isEmpty():
                return
            deletes_df = materialize(
                join_lookup(
                    df.select(*FACT_COLUMNS), shared_keys_df, KEY, "left_semi"
                ).distinct()
            )
            partitions_df = (
                join_lookup(existing_df, deletes_df, list(FACT_COLUMNS), "left_semi")
                .select(*PARTITIONS)
                .distinct()
            )
            if affected_partitions := [tuple(row) for row in partitions_df.collect()]:
                affected_df = existing_df.filter(
                    matches_any_key(list(PARTITIONS), affected_partitions)
                )
                retained_df = join_lookup(
                    affected_df, deletes_df, list(FACT_COLUMNS), "left_anti"
                )
                self.rewrites.run(
                    f"remove-{uuid.uuid4().hex}", retained_df, affected_partitions
                )

    def load_history(self) -> DataFrame:
        """Return the row count, revenue and pickup time range for each load and service."""
        grouped = self.read_partitioned().groupBy("load_id", "taxi_type")
        return grouped.agg(
            count("*").alias("row_count"),
            revenue(),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )

    def with_key_collisions(self, load_ids: Sequence[int]) -> DataFrame:
        """Read the given loads with their ``load_id``, flagging rows whose key exists in an earlier load."""
        shared_keys_df = (
            self.read_partitioned()
            .groupBy(*KEY)
            .agg(
                F.min("load_id").alias("first_load"),
                F.max("load_id").alias("last_load"),
            )
            .filter("first_load < last_load")
        )
        joined_df = join_lookup(
            self.read_partitioned(load_ids), shared_keys_df, KEY, "left"
        )
        return joined_df.selectExpr(
            *self.columns, "load_id", "(first_load < load_id) IS TRUE AS key_collision"
        )

    def _compared_rows(self, batch_df: DataFrame, match: Match) -> DataFrame | None:
        """Return the existing rows to match ``batch_df`` against, or ``None`` before the first load."""
        if not (load_ids := self.loads()):
            return None
        if match is Match.KEY:
            return self.read_partitioned(load_ids)
        batch_partitions = (
            batch_df.select("taxi_type", trip_partition()).distinct().collect()
        )
        # Compaction moves null and implausible pickups to partitions with a negative trip_month.
        return self.read_partitioned(load_ids).filter(
            matches_any_key(list(LOAD_PARTITIONS), batch_partitions)
            | (col("trip_month") < 0)
        )


def deduplicate_trips(trips_df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Keep the row with the highest total for each trip, so a charge takes precedence over its reversal.

    Ties are broken by the remaining columns in ascending order, so the result is independent of input order.
    """
    tiebreakers = [
        asc_nulls_last(column) for column in FACT_COLUMNS if column not in keys
    ]
    return first_row_per_key(
        trips_df, keys, [to_cents("total_amount").desc_nulls_last(), *tiebreakers]
    )
