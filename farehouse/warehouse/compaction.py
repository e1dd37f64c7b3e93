"""Compact the small files that incremental loads leave in each month of the fact table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    input_file_name,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    struct,
)

from farehouse.functions.keys import matches_any_key
from farehouse.functions.times import month_partition
from farehouse.operators.keyed import join_lookup
from farehouse.scratch import materialize
from farehouse.session import num_partitions_for
from farehouse.warehouse.fact import PARTITIONS, FactTable
from farehouse.warehouse.table import ROWS_PER_FILE

MONTH_KEYS = ["taxi_type", "month"]
# Months outside the century get negative partition values offset from this one, and a null month gets -1.
OUT_OF_RANGE_MONTH_PARTITION = -10_000_000


def pickup_month_partition() -> Column:
    """Return ``month``, the partition value after compaction: one per pickup month, plus one for null pickups."""
    fallback = expr(
        f"coalesce({OUT_OF_RANGE_MONTH_PARTITION} + year(pickup_datetime) * 12 + month(pickup_datetime), -1)"
    )
    return coalesce(nullif(month_partition("pickup_datetime"), lit(0)), fallback).alias(
        "month"
    )


def monthly_file_stats(fact_table: FactTable) -> DataFrame:
    """Materialize the ``rows`` and ``files`` counts and the partitions (``folders``) per service and pickup month.

    ``is_mixed`` is true if any of those partitions also contains another month.
    """
    trips_df = fact_table.read_partitioned().select(
        *PARTITIONS, pickup_month_partition(), input_file_name().alias("file")
    )
    partition_window = Window.partitionBy(*PARTITIONS)
    is_mixed = F.min("month").over(partition_window) < F.max("month").over(
        partition_window
    )
    file_stats_df = (
        trips_df.groupBy(*trips_df.columns).count().withColumn("is_mixed", is_mixed)
    )
    month_stats_df = file_stats_df.groupBy(*MONTH_KEYS).agg(
        F.sum("count").alias("rows"),
        count("*").cast("int").alias("files"),
        collect_set(struct(*PARTITIONS)).alias("folders"),
        bool_or("is_mixed").alias("is_mixed"),
    )
    return materialize(month_stats_df)


def compact(
    fact_table: FactTable,
    rows_per_file: int = ROWS_PER_FILE,
    months: DataFrame | None = None,
) -> None:
    """Compact each month of n rows into at most ceil(n / ``rows_per_file``) dedicated files, without changing the data.

    Partitions are rewritten in full, so an already compact month is skipped unless it shares one with another month.
    Rewritten months are assigned to the latest load that added to them, and :meth:`FactTable.load_history`
    then counts them under that load. If interrupted, the next write to the table completes the compaction.
    To avoid a scan, pass a :func:`monthly_file_stats` result computed since the last write as ``months``.
    """
    fact_table.rewrites.finish_all()
    months = monthly_file_stats(fact_table) if months is None else months
    months = months.withColumn(
        "quota", expr(f"(rows + {rows_per_file - 1}) div {rows_per_file}")
    )
    fragmented_df = months.filter("files > quota OR is_mixed")
    partitions = [
        tuple(row)
        for row in fragmented_df.select(inline("folders")).distinct().collect()
    ]
    if not partitions:
        return
    trips_df = (
        fact_table.read_partitioned()
        .filter(matches_any_key(list(PARTITIONS), partitions))
        .select("*", pickup_month_partition())
    )
    joined_df = join_lookup(
        trips_df,
        fragmented_df.selectExpr(
            *MONTH_KEYS, "quota", "array_max(folders.load_id) AS newest"
        ),
        MONTH_KEYS,
    )
    # Salt with the input partition ID, since hashing values alone would send all duplicates of a trip to one file.
    file_bucket = pmod(F.hash("code_trip", spark_partition_id()), "quota").alias(
        "_file"
    )
    bucketed_df = joined_df.select(
        *fact_table.columns,
        col("newest").alias("load_id"),
        col("month").alias("trip_month"),
        file_bucket,
    )
    num_tasks = num_partitions_for(
        fact_table.spark, fragmented_df.agg(F.sum("rows")).first()[0]
    )
    compacted_df = bucketed_df.repartition(num_tasks, *PARTITIONS, "_file").drop(
        "_file"
    )
    fact_table.rewrites.run(
        f"compact-{uuid.uuid4().hex}",
        compacted_df,
        partitions,
        gather=False,
        maxRecordsPerFile="0",
    )
