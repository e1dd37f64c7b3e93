"""Tests for fact table appends and merges."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from farehouse.errors import TableStateError
from farehouse.operators.conform import FACT_COLUMNS
from farehouse.services import YELLOW
from farehouse.warehouse.fact import Match
from farehouse.warehouse.table import ParquetTable
from tests.samples import (
    START,
    row_multiset,
    data_files,
    make_fact_df,
    make_trip,
    values,
)

NEXT_MONTH_MINUTES = 31 * 24 * 60


@pytest.fixture
def fact(warehouse):
    return warehouse.fact


def test_missing_table_reads_as_empty(fact):
    assert (fact.read().count(), fact.read().dtypes) == (0, list(FACT_COLUMNS.items()))


@pytest.mark.parametrize("match", Match)
def test_append_new_inserts_all_rows_of_new_trips_and_skips_existing(
    spark, fact, match
):
    fact.append(
        make_fact_df(
            spark, [make_trip(total_amount=1.0), {"vendorid": 1, "total_amount": 2.0}]
        )
    )
    existing_trips = [make_trip(total_amount=-1.0), {"vendorid": 1}]
    new_trips = [make_trip(5, total_amount=total) for total in (3.0, 3.0, -3.0)]
    for _ in range(2):
        fact.append_new(make_fact_df(spark, existing_trips + new_trips), match)
    assert values(fact.read()) == [-3.0, 1.0, 2.0, 3.0, 3.0]
    assert spark.read.parquet(fact.path).count() == 5


@pytest.mark.parametrize(
    "match, added",
    [(Match.KEY, 0), (Match.KEY_IN_BATCH_MONTHS, 0), (Match.IDENTITY, 2)],
)
def test_only_identity_match_resolves_key_collisions_caused_by_nulls(
    spark, fact, match, added
):
    fact.append(
        make_fact_df(
            spark,
            [make_trip(NEXT_MONTH_MINUTES, dolocationid=None), make_trip(dropoff=None)],
        )
    )
    colliding_trips = [
        make_trip(NEXT_MONTH_MINUTES, pulocationid=None, dolocationid=74),
        make_trip(pickup=None, dropoff=START),
    ]
    load_id = fact.append_new(make_fact_df(spark, colliding_trips), match)
    assert (
        values(fact.with_key_collisions([load_id]), "key_collision") == [True] * added
    )


def test_existing_key_is_matched_across_month_partitions(spark, fact):
    fact.append(
        make_fact_df(spark, [make_trip()]).withColumn(
            "code_trip", lit(7).cast("bigint")
        )
    )
    batch_df = make_fact_df(spark, [make_trip(NEXT_MONTH_MINUTES)]).withColumn(
        "code_trip", lit(7).cast("bigint")
    )
    assert fact.new_rows(batch_df).isEmpty()


def test_deduplication_keeps_one_intact_row_regardless_of_input_order(spark, fact):
    rows = [
        make_trip(total_amount=None),
        make_trip(total_amount=-12.0),
        make_trip(total_amount=12.004, payment_type=2),
        make_trip(total_amount=12.001, payment_type=1, tip_amount=9.0),
        make_trip(payment_type=None),
    ]
    fact.append_new(
        make_fact_df(spark, rows).union(make_fact_df(spark, rows[::-1], YELLOW)),
        deduplicate=True,
    )
    assert row_multiset(fact.read(), "total_amount", "payment_type", "tip_amount") == {
        (12.001, 1, 9.0): 2
    }


def test_uncommitted_append_is_ignored_and_cleaned_up(spark, fact):
    fact.append(make_fact_df(spark, [make_trip(total_amount=1.0)]))
    uncommitted_load = fact.load_folder(
        fact.append(make_fact_df(spark, [make_trip(5, total_amount=2.0)]))
    )
    Path(uncommitted_load.path, "_SUCCESS").unlink()
    orphan_files = data_files(uncommitted_load.path)
    assert values(fact.read()) == [1.0]

    fact.append_new(
        make_fact_df(
            spark, [make_trip(5, total_amount=2.0), make_trip(5, total_amount=-2.0)]
        )
    )
    assert values(fact.read()) == [-2.0, 1.0, 2.0]
    assert not orphan_files & data_files(fact.path)


def test_history_with_missing_success_markers_is_not_overwritten(spark, fact):
    for minute in (0, 1):
        fact.append(make_fact_df(spark, [make_trip(minute)]))
    for marker in Path(fact.path).rglob("_SUCCESS"):
        marker.unlink()
    with pytest.raises(TableStateError):
        fact.append_new(make_fact_df(spark, [make_trip(2)]))
    assert len(data_files(fact.path)) == 2


def test_merge_upserts_by_key_and_rewrites_only_affected_partitions(spark, fact):
    fact.append(
        make_fact_df(
            spark,
            [
                make_trip(),
                make_trip(),
                make_trip(1, total_amount=1.0),
                make_trip(NEXT_MONTH_MINUTES, total_amount=2.0),
            ],
        )
    )
    february_files = data_files(
        f"{fact.path}/load_id=1/taxi_type=Green/trip_month=202202"
    )
    for _ in range(2):
        fact.merge(
            make_fact_df(
                spark,
                [
                    make_trip(total_amount=None),
                    make_trip(2, total_amount=3.0),
                    make_trip(2, total_amount=3.0),
                ],
            )
        )
        assert values(fact.read()) == [None, 1.0, 2.0, 3.0, 3.0]
    assert february_files and february_files <= data_files(fact.path)
    assert not data_files(f"{fact.path}/_rewrites")


def test_merge_can_move_key_to_another_partition(spark, fact):
    def make_vendor_keyed_df(rows):
        return make_fact_df(spark, rows).withColumn("code_trip", col("vendor_id"))

    fact.append(
        make_vendor_keyed_df(
            [
                make_trip(vendorid=1),
                make_trip(NEXT_MONTH_MINUTES, vendorid=2, total_amount=2.0),
            ]
        )
    )
    fact.merge(
        make_vendor_keyed_df(
            [make_trip(NEXT_MONTH_MINUTES, vendorid=1, total_amount=1.0)]
        )
    )
    assert values(fact.read()) == [1.0, 2.0]


def test_merge_interrupted_after_partition_delete_recovers_without_data_loss(
    spark, fact, monkeypatch
):
    fact.append(make_fact_df(spark, [make_trip(), make_trip(1, total_amount=1.0)]))
    correction_df = make_fact_df(spark, [make_trip(total_amount=5.0)])

    def delete_files_and_interrupt(table, df, stale_partitions):
        for path in data_files(f"{table.path}/load_id=1"):
            path.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ParquetTable, "replace_partitions", delete_files_and_interrupt)
        fact.merge(correction_df)
    for read in (fact.read, lambda: fact.new_rows(correction_df)):
        with pytest.raises(TableStateError):
            read()
    fact.merge(correction_df)
    assert values(fact.read()) == [1.0, 5.0]
