"""Tests for streaming jobs under restarts, batch replays and out-of-order data."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from farehouse.errors import TableStateError
from farehouse.services import GREEN
from farehouse.streaming.demand import BusySpells, HourlyDemand
from farehouse.streaming.feed import Feed
from farehouse.streaming.ledgers import CurrentAmounts, ReversalMatches
from farehouse.streaming.loads import fact_writer, staging_writer
from farehouse.warehouse.table import ParquetTable
from tests.event_log import recorded
from tests.samples import (
    row_multiset,
    data_files,
    make_raw_schema,
    to_spark_schema,
    staged,
    make_trip,
    values,
    write_month,
)

MINUTES_PER_DAY = 24 * 60
END_OF_JANUARY = 17 * MINUTES_PER_DAY - 8.5 * 60


def make_feed(source: str, schema: pa.Schema = make_raw_schema(GREEN)) -> Feed:
    return Feed(GREEN, source, to_spark_schema(schema))


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def uncommit_last_batch(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(Path(checkpoint_dir, "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_staging_writes_rows_exactly_once_on_batch_replay(warehouse, source):
    write_month(source, 1, [make_trip(), make_trip()])
    run_available_now(staging_writer(warehouse, make_feed(source)))
    uncommit_last_batch(warehouse.stream_checkpoint("staging_green"))
    write_month(source, 2, [make_trip()])
    run_available_now(staging_writer(warehouse, make_feed(source)))
    assert values(warehouse.staging(GREEN).read(), "file_month") == [1, 1, 2]


def test_micro_batches_keep_aqe_enabled_for_skew_handling(spark, source, tmp_path):
    write_month(source, 1, [make_trip()])
    plans = []

    def capture_plan(batch_df, batch_id):
        plans.append(
            batch_df.groupBy("code_trip")
            .count()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    writer = make_feed(source).trips(spark).writeStream.foreachBatch(capture_plan)
    run_available_now(writer.option("checkpointLocation", str(tmp_path / "progress")))
    assert "AdaptiveSparkPlan" in plans[0]


def test_staging_writer_rejects_table_written_by_batch_job(spark, warehouse, source):
    warehouse.staging(GREEN).replace(staged(spark, [make_trip()]))
    with pytest.raises(TableStateError):
        staging_writer(warehouse, make_feed(source))


def test_fact_writer_loads_each_trip_from_its_earliest_file_only(warehouse, source):
    write_month(source, 1, [make_trip(total_amount=1.0), make_trip(total_amount=-1.0)])
    write_month(
        source, 2, [make_trip(total_amount=98.0), make_trip(1, total_amount=2.0)]
    )
    run_available_now(fact_writer(warehouse, [make_feed(source)]))
    uncommit_last_batch(warehouse.stream_checkpoint("fact_trips"))
    write_month(
        source,
        3,
        [make_trip(total_amount=99.0), make_trip(pickup=None, total_amount=3.0)],
    )
    run_available_now(fact_writer(warehouse, [make_feed(source)]))
    assert values(warehouse.fact.read()) == [-1.0, 1.0, 2.0, 3.0]


def test_summary_recovers_from_replay_and_interrupted_partition_rewrite(
    warehouse, source, monkeypatch
):
    demand = HourlyDemand(warehouse)
    feeds = [make_feed(source)]
    write_month(source, 1, [make_trip(), make_trip(5000 * MINUTES_PER_DAY)])
    run_available_now(demand.writer(feeds))
    future_month_files = data_files(f"{demand.table.path}/trip_month=203509")
    uncommit_last_batch(warehouse.stream_checkpoint(demand.name))

    def delete_partition_files_and_fail(table, df, outdated):
        for path in data_files(f"{table.path}/trip_month=202201"):
            path.unlink()
        raise OSError("power cut")

    write_month(source, 2, [make_trip(10), make_trip(20)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ParquetTable, "replace_partitions", delete_partition_files_and_fail
        )
        run_available_now(demand.writer(feeds))
    with pytest.raises(TableStateError):
        demand.read()
    run_available_now(demand.writer(feeds))
    assert values(demand.read(), "trips") == [1, 3]
    assert future_month_files and future_month_files <= data_files(demand.table.path)


def test_late_pickup_merges_sessions_across_month_boundary(warehouse, source):
    sessions = BusySpells(warehouse)
    write_month(
        source,
        1,
        [make_trip(END_OF_JANUARY + minute) for minute in (-60, -30, 30, 40, 70.01)],
    )
    run_available_now(sessions.writer([make_feed(source)]))
    assert values(sessions.read(), "trips") == [2, 2]
    write_month(source, 2, [make_trip(END_OF_JANUARY)])
    run_available_now(sessions.writer([make_feed(source)]))
    (session,) = sessions.read().collect()
    assert (session.trips, session.last_pickup - session.first_pickup) == (
        5,
        timedelta(minutes=100),
    )


def test_older_revision_does_not_overwrite_newer_revision(warehouse, source):
    amounts = CurrentAmounts(warehouse)
    schema = make_raw_schema(GREEN, revision=pa.int32())
    batches = [
        [make_trip(revision=3, total_amount=30.0)],
        [make_trip(revision=2), make_trip(revision=None), make_trip(1, revision=None)],
        [make_trip(revision=3, total_amount=0.5)],
    ]
    for month, trips in enumerate(batches, 1):
        write_month(source, month, trips, schema=schema)
        run_available_now(amounts.writer([make_feed(source, schema)]))
    assert row_multiset(amounts.read(), "revision", "row_count", "net_total") == {
        (3, 2, Decimal("30.5")): 1,
        (None, 1, 12): 1,
    }


def test_same_key_in_different_months_merges_into_one_row(spark, warehouse):
    amounts = CurrentAmounts(warehouse)
    for batch_id, month in enumerate([202202, 202201]):
        query = f"SELECT {month} AS trip_month, 7L AS code_trip, 2 AS revision, 1D AS total_amount"
        amounts.merge(spark.sql(query), batch_id)
    assert amounts.read().collect() == [(7, 2, 2, 2)]


def test_reversal_arriving_before_its_charge_is_matched(warehouse, source):
    matches = ReversalMatches(warehouse)
    write_month(
        source, 1, [make_trip(total_amount=-12.0), make_trip(total_amount=-5.0)]
    )
    run_available_now(matches.writer([make_feed(source)]))
    assert matches.read().isEmpty()
    write_month(source, 3, [make_trip(), make_trip()])
    run_available_now(matches.writer([make_feed(source)]))
    assert matches.read().drop("code_trip").collect() == [(12, 2, 1, 1, -2)]


def test_streams_handle_schema_drift_within_batch_and_across_restarts(
    spark, warehouse, tmp_path
):
    source = str(tmp_path / "the source")
    demand = HourlyDemand(warehouse)
    drifted_schema = make_raw_schema(
        GREEN, vendorid=pa.int32(), passenger_count=pa.int64(), levy=pa.float64()
    )
    for schemas_by_month in ({1: None}, {2: drifted_schema, 3: None}):
        for month, schema in schemas_by_month.items():
            write_month(source, month, [make_trip(), make_trip(month)], schema=schema)
        run_available_now(fact_writer(warehouse, Feed.of_monthly_files(spark, source)))
        run_available_now(demand.writer(Feed.of_monthly_files(spark, source)))
    assert warehouse.fact.read().count() == 4 and values(
        demand.read(), "passengers"
    ) == [6]


@pytest.mark.parametrize("table", [None, CurrentAmounts, ReversalMatches])
def test_small_batch_shuffle_size_does_not_grow_with_history(
    spark, warehouse, source, tmp_path, table
):
    def ingest_and_measure_shuffle(month, trips):
        write_month(source, month, trips)
        with recorded(spark, tmp_path) as metrics:
            feeds = [make_feed(source)]
            run_available_now(
                table(warehouse).writer(feeds)
                if table
                else fact_writer(warehouse, feeds)
            )
        return metrics.shuffled_rows

    ingest_and_measure_shuffle(1, [make_trip()])
    baseline_shuffled_rows = ingest_and_measure_shuffle(
        2, [make_trip(-100 * MINUTES_PER_DAY)]
    )
    ingest_and_measure_shuffle(3, [make_trip(60 * hour) for hour in range(1, 3000)])
    assert (
        ingest_and_measure_shuffle(4, [make_trip(-200 * MINUTES_PER_DAY)])
        <= baseline_shuffled_rows
        < 20
    )
