"""A table stored as a plain Parquet directory, compatible with any Parquet reader.

Relies on Spark's commit protocol: output from failed or duplicate task attempts is never visible,
and the success marker is written last. A table without that marker is treated as missing.
Assumes a single writer per table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farehouse.errors import TableStateError
from farehouse.session import to_ddl, run_in_parallel
from farehouse.sources import filesystem
from farehouse.sources.parquet import (
    ROWS_PER_FILE,
    rebalance_for_write,
    microsecond_timestamps,
    concurrent_writers,
)

SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
NO_SUCCESS_MARKER_OPTIONS = {SUCCESS_MARKER_KEY: "false"}


class ParquetTable:
    """A Parquet table at ``path``. ``partitions`` maps each partition column to its type."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partitions = dict(partitions or {})

    def is_complete(self) -> bool:
        """Return whether the table exists and the write that created it completed."""
        return filesystem.exists(self.spark, f"{self.path}/_SUCCESS")

    def require_complete(self) -> None:
        if not self.is_complete():
            raise TableStateError(f"{self.path} is absent or half written")

    def read(self, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Read the table. Pass ``columns`` (name to type) to avoid inferring the schema from every footer."""
        self.require_complete()
        if columns is not None:
            return (
                self.spark.read.schema(to_ddl(columns))
                .parquet(self.path)
                .select(*columns)
            )
        df = self.spark.read.parquet(self.path, mergeSchema=True)
        return df.withColumns(
            {name: col(name).cast(dtype) for name, dtype in self.partitions.items()}
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns before a write. Unnecessary if they are already clustered."""
        return rebalance_for_write(df, self.partitions)

    def replace(self, df: DataFrame, **options: str) -> None:
        """Overwrite the table with ``df``, creating it if needed."""
        self._write(
            df,
            self.path,
            "overwrite",
            self.partitions,
            partitionOverwriteMode="static",
            **options,
        )
        self._keep_readable(df)

    def mark_complete(self) -> None:
        """Add the success marker to publish a write that ran with the marker disabled."""
        if not self.is_complete():
            filesystem.write_text(self.spark, f"{self.path}/_SUCCESS", "")

    def take_over(self, source_dir: str) -> None:
        """Replace the table with the complete table in ``source_dir``, moving its files rather than copying them."""
        if not filesystem.exists(self.spark, self.path):
            filesystem.move(self.spark, source_dir, self.path)
            return
        self._empty(self.path)
        for name in list(filesystem.names(self.spark, source_dir)):
            filesystem.move(self.spark, f"{source_dir}/{name}", f"{self.path}/{name}")
        self.mark_complete()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, creating the table if needed."""
        self._write(df, self.path, "append", self.partitions)
        self._keep_readable(df)

    def replace_partitions(
        self, source: DataFrame | str, outdated: Collection[tuple] = (), **options: str
    ) -> None:
        """Overwrite the partitions present in ``source`` and clear any ``outdated`` ones that receive no rows.

        Other partitions are unchanged, and none is modified until every task has finished. ``source`` may be
        the path of a temporary table with the same partitioning. Its files are then moved rather than copied,
        and an interrupted call can be resumed by repeating it.
        """
        outdated_subdirs = [
            "/".join(map("{}={}".format, self.partitions, values))
            for values in outdated
        ]
        if isinstance(source, str):
            self._take_partitions(source, outdated_subdirs)
            return
        old_files = {}
        for subdir in outdated_subdirs:
            folder = f"{self.path}/{subdir}"
            if name := next(filesystem.names(self.spark, folder), None):
                old_files[folder] = name
        self._write(
            source,
            self.path,
            "overwrite",
            self.partitions,
            partitionOverwriteMode="dynamic",
            **options,
        )
        stale_dirs = [
            folder
            for folder, name in old_files.items()
            if filesystem.exists(self.spark, f"{folder}/{name}")
        ]
        run_in_parallel(self.spark, self._empty, stale_dirs)

    def truncate(self) -> None:
        """Delete all rows, preserving the schema."""
        self.replace(self.read().limit(0))

    def _take_partitions(
        self, source_dir: str, outdated_subdirs: Collection[str]
    ) -> None:
        spark = self.spark
        marker = f"{source_dir}/_emptied"

        def clear_partition(subdir: str) -> None:
            if any(filesystem.names(spark, f"{self.path}/{subdir}")):
                self._empty(f"{self.path}/{subdir}")

        def move_partition_files(subdir: str) -> None:
            for name in list(filesystem.names(spark, f"{source_dir}/{subdir}")):
                # Where a move is a copy and delete, an interruption can leave a file in both locations.
                if not filesystem.exists(spark, f"{self.path}/{subdir}/{name}"):
                    filesystem.move(
                        spark,
                        f"{source_dir}/{subdir}/{name}",
                        f"{self.path}/{subdir}/{name}",
                    )

        # Target partitions are cleared only before the marker is written, and files are moved only after it.
        if not filesystem.exists(spark, marker):
            ParquetTable(spark, source_dir).require_complete()
            subdirs = list(filesystem.names(spark, source_dir))
            for _ in range(len(self.partitions) - 1):
                subdirs = [
                    f"{subdir}/{name}"
                    for subdir in subdirs
                    for name in filesystem.names(spark, f"{source_dir}/{subdir}")
                ]
            subdirs = [subdir for subdir in subdirs if "=" in subdir]
            run_in_parallel(spark, clear_partition, subdirs)
            filesystem.write_text(
                spark,
                temp_marker := f"{marker}-{uuid.uuid4().hex}",
                json.dumps(subdirs),
            )
            filesystem.move(spark, temp_marker, marker)
        subdirs = json.loads(filesystem.read_text(spark, marker))
        run_in_parallel(spark, move_partition_files, subdirs)
        run_in_parallel(spark, clear_partition, set(outdated_subdirs) - set(subdirs))

    def _write(
        self,
        df: DataFrame,
        path: str,
        mode: str,
        partition_cols: Collection[str] = (),
        **options: str,
    ) -> None:
        writer = (
            df.write.mode(mode)
            .option(SUCCESS_MARKER_KEY, "true")
            .option("maxRecordsPerFile", ROWS_PER_FILE)
        )
        with microsecond_timestamps(df.sparkSession), concurrent_writers(
            df.sparkSession
        ):
            writer.options(**options).partitionBy(*partition_cols).parquet(path)

    def _empty(self, folder: str) -> None:
        """Clear a directory by overwriting it with no rows. The write is partitioned to avoid an empty file."""
        empty_df = self.spark.sql("SELECT 0 AS value, 0 AS part WHERE false")
        self._write(
            empty_df,
            folder,
            "overwrite",
            ["part"],
            partitionOverwriteMode="static",
            **NO_SUCCESS_MARKER_OPTIONS,
        )

    def _keep_readable(self, df: DataFrame) -> None:
        # An empty partitioned write produces no files, so write an empty file to preserve the schema.
        if not any(filesystem.names(self.spark, self.path)):
            self._write(df.limit(0), self.path, "append")
