"""Tests for compaction read volume, shuffle volume and file moves, using synthetic data."""

import pytest
from pyspark.sql.functions import col, expr

from farehouse.errors import TableStateError
from farehouse.operators.keyed import build_prior_keys_lookup
from farehouse.plans.catalog import QUERIES
from farehouse.scratch import materialize
from farehouse.sources import filesystem
from farehouse.warehouse.compaction import compact, monthly_file_stats
from farehouse.warehouse.fact import KEY
from tests.event_log import recorded
from tests.samples import (
    row_multiset,
    generate_fact_rows,
    make_trip,
    values,
    write_dataset,
)


def test_compaction_shuffles_each_row_once(spark, warehouse, tmp_path):
    for start in (0, 5000):
        warehouse.fact.append(generate_fact_rows(spark, start, start + 5000))
    with recorded(spark, tmp_path) as metrics:
        compact(warehouse.fact)
    assert values(monthly_file_stats(warehouse.fact), "files") == [1]
    assert metrics.shuffled_rows < 11_000


def test_compaction_interrupted_between_file_moves_completes_on_rerun(
    spark, warehouse, monkeypatch
):
    fact = warehouse.fact
    original_move = filesystem.move
    fact.append(generate_fact_rows(spark, 0, 300), gather=False)

    def move_one_file_and_fail(spark, source, destination):
        original_move(spark, source, destination)
        if destination.endswith(".parquet"):
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move", move_one_file_and_fail)
        compact(fact, rows_per_file=100)
    with pytest.raises(TableStateError):
        fact.read()
    compact(fact, rows_per_file=100)
    assert values(fact.read(), "vendor_id") == list(range(300))


def test_compaction_query_avoids_history_scans_and_lists_files_twice(spark, tmp_path):
    trips = [make_trip(minute, file_month=minute % 6 + 1) for minute in range(600)]
    with recorded(spark, tmp_path) as metrics:
        compacted_df = QUERIES["fact_compaction"](
            spark, write_dataset(tmp_path, green=trips)
        )
    assert row_multiset(compacted_df, "files_before", "files_after") == {(6, 1): 600}
    assert sum("input_file_name" in plan for plan in metrics.plans) == 2
    assert metrics.read_rows < 600 * 10


def test_trip_loads_from_earliest_file_despite_nulls_duplicates_and_invalid_months(
    spark, tmp_path
):
    file_periods = [(2021, 13), (2022, 0), (2022, 1)]
    file_trip_pairs = [
        (0, make_trip()),
        (0, make_trip()),
        (2, make_trip()),
        (0, {}),
        (1, {}),
        (1, make_trip(1)),
        (2, make_trip(1)),
        (2, make_trip(2)),
    ]
    trips = [
        row
        | {
            "file_year": file_periods[i][0],
            "file_month": file_periods[i][1],
            "total_amount": float(i),
        }
        for i, row in file_trip_pairs
    ]
    assert values(
        QUERIES["fact_compaction"](spark, write_dataset(tmp_path, green=trips))
    ) == [0.0, 0.0, 0.0, 1.0, 2.0]


def test_compaction_of_empty_input_returns_no_rows(worked):
    assert worked("fact_compaction") == set()


def test_large_batch_is_matched_against_few_existing_keys_without_shuffling_batch_keys(
    spark, warehouse, tmp_path
):
    df = generate_fact_rows(spark, 0, 30_000).withColumn(
        "code_trip", expr("nullif(vendor_id % 25000, 7)")
    )
    get_prior_keys = build_prior_keys_lookup(
        df, KEY, expr("int(vendor_id >= 10)"), materialize
    )
    assert [get_prior_keys(batch_id).size for batch_id in range(3)] == [0, 10, 0]
    warehouse.fact.append_new(df.filter("vendor_id < 10"), held=get_prior_keys(0))
    with recorded(spark, tmp_path) as metrics:
        warehouse.fact.append_new(df.filter("vendor_id >= 10"), held=get_prior_keys(1))
    assert values(warehouse.fact.read(), "vendor_id") == [
        *range(25_000),
        *range(25_010, 30_000),
    ]
    assert metrics.shuffled_rows < 15_000


def test_duplicate_detection_shuffles_hot_key_once_per_task(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 4).selectExpr("0 AS key", "id % 2 AS arrival")
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with recorded(spark, tmp_path) as metrics:
        get_prior_keys = build_prior_keys_lookup(
            df, ["key"], col("arrival"), materialize
        )
    assert values(get_prior_keys(1).rows, "key") == [0] and metrics.shuffled_rows < 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
