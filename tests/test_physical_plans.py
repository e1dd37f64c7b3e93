"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from farehouse import scratch
from farehouse.errors import FarehouseError
from farehouse.operators.keyed import filter_first_arrivals
from farehouse.plans.catalog import QUERIES
from farehouse.sources import monthly
from farehouse.sources.dataset import Dataset
from farehouse.sources.parquet import WRITE_SALTS
from farehouse.warehouse.fact import Match, deduplicate_trips
from tests.event_log import recorded
from tests.samples import data_files, make_fact_df, make_trip, write_month

# Lower the thresholds so that a few hundred thousand rows behave like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def test_staging_uses_one_scan_per_schema_and_no_shuffle(spark, source):
    for month in (1, 2, 3):
        write_month(source, month, [make_trip()])
    plan = get_physical_plan(
        monthly.read_staged(
            spark, monthly.validate_files(spark, monthly.find_files(spark, source))
        )
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_incremental_load_prunes_fact_columns_and_partitions(spark, warehouse):
    warehouse.fact.append(make_fact_df(spark, [make_trip(), make_trip(100_000)]))
    batch_df = make_fact_df(spark, [make_trip(1)])
    assert re.findall(
        r"ReadSchema: (\S+)", get_physical_plan(warehouse.fact.new_rows(batch_df))
    ) == ["struct<code_trip:bigint>"]
    for strategy in (Match.KEY_IN_BATCH_MONTHS, Match.IDENTITY):
        plan = get_physical_plan(warehouse.fact.new_rows(batch_df, strategy))
        assert re.search(r"PartitionFilters: \[[^\]]*trip_month#\d+ = 202201", plan)


def test_skewed_join_key_is_split_across_tasks(spark, configure):
    configure(LARGE_TABLE_CONF)
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS payload"
    )
    result_df = filter_first_arrivals(
        skewed_df, ["key"], known=spark.range(150_000).toDF("key")
    ).agg(count("*"), F.max("payload"))
    assert result_df.collect()[0][0] == 200_000
    assert "skew=true" in get_physical_plan(result_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, configure):
    configure(LARGE_TABLE_CONF)
    table = warehouse.table("lopsided", {"part": "int"})
    skewed_df = spark.range(0, 100_000, 1, 32).selectExpr(
        "int(id < 10) AS part", "xxhash64(id) AS payload"
    )
    table.replace(table.clustered(skewed_df))
    assert (
        len(data_files(f"{table.path}/part=0"))
        > WRITE_SALTS
        > 1
        == len(data_files(f"{table.path}/part=1"))
    )


def test_highly_compressible_duplicates_are_spread_across_files(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = warehouse.table("copies", {"part": "int"})
    table.replace(
        table.clustered(
            spark.range(0, 1000, 1, 8).selectExpr("0 AS part", "0 AS payload")
        )
    )
    assert len(data_files(table.path)) > 2


def test_timestamps_are_written_as_micros_and_session_conf_is_preserved(
    spark, warehouse, configure
):
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    warehouse.fact.append(make_fact_df(spark, [make_trip()]))
    assert (
        pq.read_schema(data_files(warehouse.fact.path).pop())
        .field("pickup_datetime")
        .type.unit
        == "us"
    )
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_deduplication_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(deduplicate_trips(Dataset(spark, awkward_dir).trips())),
    )


def test_report_prunes_columns_and_skips_key_hashing(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["zone_demand_spikes"](spark, awkward_dir))
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan)] == [
        2,
        2,
    ]
    assert "xxhash64" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_heavy_routes",
        "daily_revenue_trend",
        "monthly_value_drift",
        "near_duplicate_trips",
        "new_trips_dry_run",
        "peak_concurrent_trips",
        "revenue_cube",
        "trip_revenue_deciles",
        "wait_to_next_pickup",
        "zone_demand_forecast",
    ],
)
def test_query_has_no_cross_join_python_udf_or_global_sort(
    spark, awkward_dir, tmp_path, name
):
    with recorded(spark, tmp_path) as metrics:
        QUERIES[name](spark, awkward_dir).write.format("noop").mode("append").save()
    plans = "\n".join(metrics.plans)
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|rangepartitioning.*ENSURE_REQ",
        plans,
    )
    # Running totals intentionally use range partitioning.
    assert ("rangepartitioning" in plans) == (
        name in ("monthly_value_drift", "trip_revenue_deciles")
    )


def test_duplicates_from_one_large_partition_are_read_by_multiple_tasks(
    spark, warehouse
):
    table = warehouse.table("copies", {"part": "int"})
    table.replace(
        table.clustered(
            spark.range(0, 2_500_000, 1, 1).selectExpr("0 AS part", "0 AS payload")
        )
    )
    assert (
        table.read()
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 1_000_000
    )


def test_batch_of_mostly_existing_rows_shuffles_only_keys(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    batch_df = spark.range(50_000).selectExpr(
        "xxhash64(id) AS key", "sha2(string(id), 512) AS payload"
    )
    batch_df, existing_keys_df = scratch.materialize(batch_df), scratch.materialize(
        batch_df.select("key").limit(49_990)
    )
    with recorded(spark, tmp_path) as metrics:
        assert (
            len(
                filter_first_arrivals(
                    batch_df, ["key"], existing_keys_df, store=scratch.materialize
                ).collect()
            )
            == 10
        )
    assert metrics.shuffled_bytes < 50_000 * 100


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FarehouseError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
