"""Tests for reversible loads on synthetic data: read volume, and shuffle volume for key sets too large to broadcast."""

import pytest
from pyspark.sql.functions import col

from farehouse.scratch import materialize
from farehouse.warehouse.compaction import compact
from farehouse.warehouse.withdrawal import ReversibleLoads
from tests.event_log import recorded
from tests.samples import make_fact_df, generate_fact_rows, make_trip, values


def test_load_journaling_and_rollback_shuffle_only_keys(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    loads = ReversibleLoads(warehouse)
    with recorded(spark, tmp_path) as metrics:
        bad_load_id = loads.load(generate_fact_rows(spark, 0, 40_000))
        loads.load(generate_fact_rows(spark, 39_900, 70_000))
        loads.withdraw(bad_load_id)
    assert values(warehouse.fact.read(), "vendor_id") == list(range(39_900, 70_000))
    assert metrics.shuffled_bytes < 70_000 * 80


def test_key_match_results_are_read_once_when_no_rows_are_skipped(
    spark, warehouse, tmp_path
):
    loads = ReversibleLoads(warehouse)
    batch_df = materialize(generate_fact_rows(spark, 10, 30_000))
    loads.load(generate_fact_rows(spark, 0, 10))
    with recorded(spark, tmp_path) as metrics:
        loads.load(batch_df)
    assert values(warehouse.fact.read(), "vendor_id") == list(range(30_000))
    assert metrics.read_rows < 30_000 * 6.5


def test_fully_deleted_partitions_are_not_split_by_key(spark, warehouse, tmp_path):
    loads = ReversibleLoads(warehouse)
    bad_load_id = loads.load(generate_fact_rows(spark, 0, 30_000))
    loads.load(generate_fact_rows(spark, 29_990, 30_010))
    with recorded(spark, tmp_path) as metrics:
        loads.withdraw(bad_load_id)
    assert values(warehouse.fact.read(), "vendor_id") == list(range(29_990, 30_010))
    assert metrics.read_rows < 30_000 * 5


@pytest.mark.parametrize("is_compacted", [False, True])
def test_rollback_handles_null_and_duplicate_keys_with_and_without_compaction(
    spark, warehouse, configure, is_compacted
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loads = ReversibleLoads(warehouse)
    for batch_id, keys in enumerate(
        ([1], [1, None, None, 2, 2, 3], [], [None, None, 2, 4]), 1
    ):
        batch_df = make_fact_df(
            spark,
            [make_trip(vendorid=key, total_amount=float(batch_id)) for key in keys],
        )
        loads.load(batch_df.withColumn("code_trip", col("vendor_id")))
    if is_compacted:
        compact(warehouse.fact)
    for load_id in (2, 3):
        loads.withdraw(load_id)
        assert values(warehouse.fact.read(), "code_trip") == [None, None, 1, 2, 4]
        assert values(warehouse.fact.read()) == [1.0, 4.0, 4.0, 4.0, 4.0]
