"""Streaming file source over a landing directory of a service's raw trip files."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from farehouse.errors import InvalidRequestError, NoFilesError
from farehouse.operators.conform import fact_rows, staged_rows, union_all
from farehouse.services import FILE_COLUMNS, SERVICES, Service
from farehouse.session import run_in_parallel
from farehouse.sources import monthly
from farehouse.sources.parquet import with_utc_timestamps

# Spark would otherwise ignore a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A source of raw trip Parquet files, discovered recursively under ``folder``. Files must appear atomically.

    Each file is read with its own schema unless a fixed ``schema`` is given. If ``file_year`` and
    ``file_month`` are absent, they are derived from the monthly file name.
    """

    service: Service
    folder: str
    schema: StructType | None = None
    files_per_batch: int | None = None

    @classmethod
    def of_monthly_files(cls, spark: SparkSession, root: str) -> list[Feed]:
        """Create a feed for each service with monthly files under ``root``."""
        available_services = {file.service for file in monthly.find_files(spark, root)}
        if not available_services:
            raise NoFilesError(f"there are no monthly files under {root}")
        return [
            cls(service, f"{root}/{service.name}")
            for service in SERVICES
            if service in available_services
        ]

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each new file without opening it."""
        return self._watch(spark, "binaryFile", _BINARY_FILE_SCHEMA).select("path")

    def staged(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of staged rows. Requires a fixed ``schema``."""
        if self.schema is None:
            raise InvalidRequestError(
                f"a stream of the rows under {self.folder} needs their schema"
            )
        return self._staged(
            self._watch(
                spark, "parquet", with_utc_timestamps(self.schema, self.service.columns)
            )
        )

    def trips(self, spark: SparkSession, keep: Sequence[str] = ()) -> DataFrame:
        """Return rows conformed to the fact schema, followed by the staged columns named in ``keep``."""
        return fact_rows(self.staged(spark), self.service, keep)

    def _watch(
        self, spark: SparkSession, source_format: str, schema: StructType | str
    ) -> DataFrame:
        reader = (
            spark.readStream.format(source_format)
            .schema(schema)
            .options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.folder)

    def _staged(self, raw_df: DataFrame) -> DataFrame:
        return staged_rows(
            (
                raw_df
                if set(FILE_COLUMNS) <= set(raw_df.columns)
                else monthly.with_file_month(raw_df)
            ),
            self.service,
        )


@dataclass(frozen=True)
class FileBatch(Feed):
    """A feed's files for one micro-batch, read as a static DataFrame with one scan per schema."""

    paths: Sequence[str] = ()

    def staged(self, spark: SparkSession) -> DataFrame:
        patterns = [re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in self.paths]
        patterns_by_schema = defaultdict(list)
        schemas = run_in_parallel(
            spark,
            lambda pattern: self.schema or spark.read.parquet(pattern).schema,
            patterns,
        )
        for pattern, schema in zip(patterns, schemas):
            patterns_by_schema[
                with_utc_timestamps(schema, self.service.columns)
            ].append(pattern)
        raw_dfs = [
            spark.read.schema(schema).parquet(*group)
            for schema, group in patterns_by_schema.items()
        ]
        return monthly.union_staged_frames([self._staged(raw_df) for raw_df in raw_dfs])


def for_each_batch(
    spark: SparkSession,
    feeds: Sequence[Feed],
    select_rows: Callable[[Feed], DataFrame],
    handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that reads each micro-batch with ``select_rows`` and passes the result and batch ID to ``handler``.

    The stream is only used for file discovery, so file schemas may change at any time.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        paths_by_feed = defaultdict(list)
        for path, feed_index in files_df.collect():
            paths_by_feed[feed_index].append(path)
        if paths_by_feed:
            handler(
                union_all(
                    select_rows(FileBatch(**vars(feeds[i]), paths=paths))
                    for i, paths in paths_by_feed.items()
                ),
                batch_id,
            )

    new_files_df = union_all(
        feed.arrivals(spark).withColumn("feed", lit(i)) for i, feed in enumerate(feeds)
    )
    return new_files_df.writeStream.foreachBatch(process_batch)
