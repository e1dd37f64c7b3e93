"""Streaming ingestion into the staging and fact tables.

Like all streaming jobs in this package, these return a writer with its checkpoint location set. The
caller chooses the trigger and starts it, for example with ``.trigger(availableNow=True).start()``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farehouse.errors import TableStateError
from farehouse.functions.times import file_month_number
from farehouse.services import FILE_COLUMNS
from farehouse.streaming.feed import Feed, for_each_batch
from farehouse.warehouse.fact import Match
from farehouse.warehouse.layout import Warehouse


def staging_writer(warehouse: Warehouse, feed: Feed) -> DataStreamWriter:
    """Return a writer that appends each row to its service's staging table exactly once, across restarts.

    Spark's file sink exposes only the files in its own metadata log, so a table populated by a
    batch job is rejected to avoid hiding its existing data.
    """
    table = warehouse.staging(feed.service)
    if table.is_complete() and not table.is_stream_fed():
        raise TableStateError(
            f"{table.path} is written by batch jobs, so a stream cannot append to it"
        )
    writer = (
        feed.staged(warehouse.spark)
        .writeStream.format("parquet")
        .partitionBy(*FILE_COLUMNS)
    )
    checkpoint_path = warehouse.stream_checkpoint(f"staging_{feed.service.name}")
    return writer.options(path=table.path, checkpointLocation=checkpoint_path)


def fact_writer(
    warehouse: Warehouse, feeds: Sequence[Feed], match_strategy: Match = Match.KEY
) -> DataStreamWriter:
    """Return a writer that appends each trip from the earliest monthly file that contains it.

    Months must arrive complete and in order. The fact table is the only deduplication state, so
    nothing expires and replaying a batch adds no duplicates.
    """
    fact_table = warehouse.fact

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_table.append_new(batch_df, match_strategy, arrival=file_month_number())

    spark = warehouse.spark
    writer = for_each_batch(
        spark,
        feeds,
        lambda feed: feed.trips(spark, keep=[*FILE_COLUMNS, *fact_table.fees]),
        append_batch,
    )
    return writer.option(
        "checkpointLocation", warehouse.stream_checkpoint("fact_trips")
    )
