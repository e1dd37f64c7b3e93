"""Replay historical data through a streaming job to backfill its table or test it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.times import file_month_number
from farehouse.scratch import temporary_folder
from farehouse.services import Service
from farehouse.session import run_in_parallel
from farehouse.sources import filesystem
from farehouse.sources.parquet import microsecond_timestamps, concurrent_writers
from farehouse.streaming.feed import Feed


def replay(
    history: Sequence[tuple[Service, DataFrame]],
    writer_factory: Callable[[Sequence[Feed]], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay each raw DataFrame through a streaming job in ``num_batches`` batches of whole months, oldest first.

    The stream is started for each batch and stops once it has caught up, so every batch
    after the first resumes from the job's checkpoint.
    """
    spark = history[0][1].sparkSession
    with temporary_folder(spark) as temp_dir, microsecond_timestamps(spark):
        feeds = [
            Feed(service, f"{temp_dir}/{i}", raw_df.schema)
            for i, (service, raw_df) in enumerate(history)
        ]
        sources = [
            (raw_df, f"{feed.folder}-waiting")
            for feed, (_, raw_df) in zip(feeds, history)
        ]
        # This setting is shared across threads, and a write fails if another thread disables it midway.
        with concurrent_writers(spark):
            run_in_parallel(spark, lambda source: _split(*source, num_batches), sources)
        for batch_index in range(num_batches):
            for feed, (raw_df, pending_dir) in zip(feeds, sources):
                batch_path, landing_path = (
                    f"{pending_dir}/delivery={batch_index}",
                    f"{feed.folder}/{batch_index}",
                )
                if filesystem.exists(spark, batch_path):
                    filesystem.move(spark, batch_path, landing_path)
                elif batch_index == 0:
                    raw_df.limit(0).write.parquet(landing_path)
            writer_factory(feeds).trigger(availableNow=True).start().awaitTermination()


def _split(raw_df: DataFrame, folder: str, num_batches: int) -> None:
    month = file_month_number()
    first_month, last_month = raw_df.select(F.min(month), F.max(month)).first()
    if first_month is not None:
        batch_index = floor(
            (month - first_month) * num_batches / (last_month - first_month + 1)
        )
        raw_df.withColumn("delivery", batch_index).write.partitionBy(
            "delivery"
        ).parquet(folder)
