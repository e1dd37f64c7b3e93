"""Tests for fact table compaction, schema migration, load rollback, and zone history."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from farehouse.errors import InvalidRequestError, TableStateError
from farehouse.functions.times import trip_partition
from farehouse.operators.conform import FEE_COLUMNS
from farehouse.warehouse.compaction import compact, monthly_file_stats
from farehouse.warehouse.fact import Match
from farehouse.warehouse.load import load_fact
from farehouse.warehouse.migration import add_fees
from farehouse.warehouse.table import ParquetTable
from farehouse.warehouse.withdrawal import ReversibleLoads
from farehouse.warehouse.zone_history import ZoneHistory
from tests.samples import (
    ZONES,
    row_multiset,
    data_files,
    make_fact_df,
    staged,
    make_trip,
    values,
    make_zones_df,
)


@contextmanager
def stopped_halfway(monkeypatch):
    """Interrupt a rewrite after the new partitions are written but before the old ones are deleted."""
    original_replace = ParquetTable.replace_partitions

    def write_then_interrupt(table, df, outdated, **options):
        original_replace(table, df, **options)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ParquetTable, "replace_partitions", write_then_interrupt)
        yield


def test_interrupted_compaction_preserves_rows_and_already_compacted_months(
    spark, warehouse, monkeypatch
):
    fact = warehouse.fact
    march_trip = make_trip(pickup=datetime(2022, 3, 1))
    invalid_time_trips = [
        make_trip(pickup=None),
        make_trip(pickup=None, dropoff=None),
        make_trip(pickup=datetime(1969, 1, 1)),
    ]
    for batch in (
        [make_trip(), make_trip(), march_trip, *invalid_time_trips],
        [make_trip(1), make_trip(pickup=datetime(2150, 1, 1))],
    ):
        fact.append(make_fact_df(spark, batch))
    expected_rows = row_multiset(fact.read())
    march_files = data_files(f"{fact.path}/load_id=1/taxi_type=Green/trip_month=202203")
    with stopped_halfway(monkeypatch):
        compact(fact)
    compact(fact)
    files = data_files(f"{fact.path}/load_id=1") | data_files(f"{fact.path}/load_id=2")
    assert row_multiset(fact.read()) == expected_rows and row_multiset(
        monthly_file_stats(fact), "files", "is_mixed"
    ) == {(1, False): 5}
    assert len(files) == 5 and march_files and march_files <= files
    compact(fact)
    assert files <= data_files(fact.path)
    assert all(
        fact.new_rows(
            make_fact_df(spark, [make_trip(), *invalid_time_trips]), strategy
        ).isEmpty()
        for strategy in Match
    )


def test_compaction_preserves_single_file_month_in_same_load_folder(spark, warehouse):
    fact = warehouse.fact
    load_folder = fact.load_folder(
        fact.append(make_fact_df(spark, [make_trip(total_amount=1.0)]))
    )
    for _ in range(2):
        load_folder.append(
            make_fact_df(spark, [make_trip(pickup=None)]).select("*", trip_partition())
        )
    compact(fact)
    assert values(fact.read()) == [1.0, 12.0, 12.0] and values(
        monthly_file_stats(fact), "files"
    ) == [1, 1]


def test_compaction_query_reports_file_counts_per_month(worked):
    rows = worked(
        "fact_compaction",
        green=[make_trip(), make_trip(file_month=2), make_trip(1, file_month=2)],
        yellow=[make_trip()],
    )
    assert sorted((row[1], *row[-2:]) for row in rows) == [
        ("Green", 2, 1),
        ("Green", 2, 1),
        ("Yellow", 1, 1),
    ]


def test_withdrawing_load_restores_rows_skipped_as_duplicates(
    spark, warehouse, monkeypatch
):
    loads = ReversibleLoads(warehouse)
    for batch in (
        {0: [1.0]},
        {0: [2.0], 1: [2.1], 2: [2.2]},
        {1: [3.1, -3.1]},
        {0: [4.0], 1: [4.1]},
    ):
        loads.load(
            make_fact_df(
                spark,
                [
                    make_trip(minute, total_amount=total)
                    for minute in batch
                    for total in batch[minute]
                ],
            )
        )
    with stopped_halfway(monkeypatch):
        loads.withdraw(2)
    for load_id in (2, 2, 9):
        loads.withdraw(load_id)
        assert values(warehouse.fact.read()) == [-3.1, 1.0, 3.1]
    compact(warehouse.fact)
    loads.withdraw(3)
    assert values(warehouse.fact.read()) == [1.0, 4.1]
    with monkeypatch.context() as patch:
        patch.setattr(loads.fact, "commit", lambda load_id: None)
        loads.load(make_fact_df(spark, [make_trip(8)]))
    warehouse.fact.append(make_fact_df(spark, [make_trip(9)]))
    with pytest.raises(TableStateError):
        loads.withdraw(1)


def test_fee_backfill_matches_duplicates_one_to_one_and_later_loads_keep_fees(
    spark, warehouse, monkeypatch
):
    loaded_trips = [make_trip(ehail_fee=fee) for fee in (1.5, 1.5, 2.5, None)] + [
        make_trip(1, ehail_fee=3.5)
    ]
    source_df = make_fact_df(
        spark,
        [*loaded_trips, make_trip(ehail_fee=0.5, file_month=2)],
        keep=[*FEE_COLUMNS, "file_month"],
    )
    warehouse.fact.append(make_fact_df(spark, [*loaded_trips, make_trip(2)]))
    with stopped_halfway(monkeypatch):
        add_fees(warehouse.fact, source_df, col("file_month"))
    add_fees(warehouse.fact, source_df.limit(0), col("file_month"))
    warehouse.staging("green").replace(
        staged(spark, [make_trip(ehail_fee=9.0), make_trip(3, ehail_fee=4.5)])
    )
    load_fact(warehouse)
    assert values(warehouse.fact.read(), "ehail_fee") == [
        None,
        None,
        1.5,
        1.5,
        2.5,
        3.5,
        4.5,
    ]


def test_reinserted_zone_gets_new_version_and_backdated_snapshot_is_rejected(
    spark, warehouse
):
    history = ZoneHistory(warehouse)
    for effective_micros, zones in (
        (None, ZONES),
        (1, ZONES[:1]),
        (2, ZONES),
        (2, ZONES),
    ):
        history.apply(make_zones_df(spark, zones), effective_micros)
    usage_df = history.usage(make_fact_df(spark, [make_trip(), make_trip(pickup=None)]))
    counts = row_multiset(usage_df, "locationid", "version", "pickups", "dropoffs")
    assert set(counts) == {(74, 1, 1, 0), (75, 1, 0, 0), (75, 2, 0, 1)}
    with pytest.raises(InvalidRequestError):
        history.apply(make_zones_df(spark, ZONES[:1]), 1)
