"""Tests for load shuffle volume when the key set is too large to broadcast, using synthetic data."""

from pyspark.sql.functions import col

from farehouse.operators.keyed import split_new_and_existing
from farehouse.operators.sieve import build_bloom_filter
from farehouse.scratch import materialize
from farehouse.services import GREEN
from farehouse.sources import monthly
from tests.event_log import recorded
from tests.samples import row_multiset, generate_fact_rows, values


def test_batch_with_existing_and_new_months_shuffles_only_keys(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    warehouse.fact.append(generate_fact_rows(spark, 100, 45_000))
    with recorded(spark, tmp_path) as metrics:
        warehouse.fact.append_new(generate_fact_rows(spark, 0, 80_000))
    assert values(warehouse.fact.read(), "vendor_id") == list(range(80_000))
    assert metrics.shuffled_bytes < 80_000 * 50


def test_monthly_files_are_written_without_a_shuffle(spark, source, tmp_path):
    raw_df = spark.range(100).selectExpr(
        "id", "2022 AS file_year", "int(id % 2 + 1) AS file_month"
    )
    with recorded(spark, tmp_path) as metrics:
        monthly.publish(raw_df, GREEN, source)
    assert [
        spark.read.parquet(file.path).count()
        for file in monthly.find_files(spark, source)
    ] == [50, 50]
    assert metrics.shuffled_rows == 0


def test_split_handles_duplicate_null_and_cross_partition_keys(spark):
    df = spark.range(30_000).selectExpr(
        "nullif(id % 25000, 7) AS key", "nullif(id div 10000, 1) AS part"
    )
    existing_keys_df = (
        spark.range(3, 21_000)
        .selectExpr("nullif(id, 7) AS key")
        .filter("key IS NULL OR key % 50 > 0")
    )
    existing_keys = set(values(existing_keys_df, "key"))
    input_counts = row_multiset(df)
    new_df, existing_df = split_new_and_existing(
        df, existing_keys_df.union(existing_keys_df), ["key"], materialize, col("part")
    )
    assert row_multiset(new_df) == {
        row: count for row, count in input_counts.items() if row[0] not in existing_keys
    }
    assert row_multiset(existing_df) == {
        row: count for row, count in input_counts.items() if row[0] in existing_keys
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = build_bloom_filter(spark.range(5000), ["id"], 5000)
    assert spark.range(5000).filter(might_contain).count() == 5000
    assert spark.range(5000, 105_000).filter(might_contain).count() < 5000
    assert (
        spark.range(5000)
        .filter(build_bloom_filter(spark.range(0), ["id"], 0))
        .isEmpty()
    )
