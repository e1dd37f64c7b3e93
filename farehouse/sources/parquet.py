"""Helpers for efficient Parquet reads and writes."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

WRITE_SALTS = 8
OPEN_FILES = 40
# Duplicate rows compress extremely well, and input splits are sized in bytes. Capping the rows per
# file prevents a large number of duplicates from skewing a single read task.
ROWS_PER_FILE = 1_000_000

_conf_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}


def with_utc_timestamps(schema: StructType, columns: Collection[str]) -> StructType:
    """Return the schema with TIMESTAMP_NTZ fields retyped as TIMESTAMP if their lowercased name is in ``columns``.

    Parquet stores a timezone-naive timestamp as the same value as that time in UTC, so reading with this
    schema converts it at no cost. Casting afterwards would dominate the runtime of a simple report.
    """
    return StructType(
        [
            (
                StructField(field.name, TimestampType())
                if field.name.lower() in columns
                and isinstance(field.dataType, TimestampNTZType)
                else field
            )
            for field in schema
        ]
    )


def rebalance_for_write(df: DataFrame, partition_columns: Iterable[str]) -> DataFrame:
    """Rebalance rows for a partitioned write to avoid both small files and skewed tasks.

    Spark coalesces and splits partitions by compressed size, which hides skew from duplicate rows.
    Salting distributes those rows too. The salt is derived from the input partition ID, so a
    retried task sends each row to the same shuffle partition.
    """
    salted_df = df.withColumn("_salt", spark_partition_id() % WRITE_SALTS)
    return salted_df.hint("rebalance", *partition_columns, "_salt").drop("_salt")


def microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as microseconds within the context, then restore the session setting.

    Spark's default, the deprecated INT96, makes writing trips a third slower and has no statistics
    for data skipping. There is no per-write option, and contexts may overlap across threads.
    """
    return _override_conf(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task write several partitions concurrently, avoiding a sort and spill."""
    return _override_conf(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)
    )


@contextmanager
def shuffle_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily use ``tasks`` shuffle partitions. Unlike ``repartition``, this preserves partial aggregation."""
    with (
        _override_conf(spark, "spark.sql.shuffle.partitions", str(tasks)),
        _override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    key = spark, name
    with _conf_lock:
        if not _conf_ref_counts[key]:
            _original_conf_values[key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _conf_ref_counts[key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[key] -= 1
            if not _conf_ref_counts[key]:
                del _conf_ref_counts[key]
                spark.conf.set(name, _original_conf_values.pop(key))
