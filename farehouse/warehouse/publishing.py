"""Publish the star schema as named tables for SQL and dashboards."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from farehouse.functions.money import sum_amounts, trip_revenue_aggs
from farehouse.operators.conform import union_all
from farehouse.session import run_in_parallel, create_local_df
from farehouse.warehouse.dimensions import (
    CODE_DIMENSIONS,
    LOCATION_TABLE,
    read_codes,
    read_locations,
)
from farehouse.warehouse.export import ExportTarget
from farehouse.warehouse.layout import Warehouse

FACT_TABLE_NAME = "production_table"
# Each dimension's primary key and the corresponding foreign key in the fact table.
DIMENSION_JOIN_KEYS = {
    dim.table: (dim.code_column, dim.fact_column) for dim in CODE_DIMENSIONS
}
DIMENSION_JOIN_KEYS[LOCATION_TABLE] = "locationid", "pickup_location_id"


def resolve_table_target(namespace: ExportTarget, table_name: str) -> ExportTarget:
    """Return a table's export target. ``namespace.name`` is a prefix such as ``analytics.`` or ``/exports/``."""
    return replace(namespace, name=f"{namespace.name or ''}{table_name}")


def publish(warehouse: Warehouse, namespace: ExportTarget) -> None:
    """Create or replace the five dimensions, then the fact table with committed loads only.

    An unreadable source table raises ``TableStateError`` before any target is modified.
    """
    dimension_dfs = {
        dim.table: read_codes(warehouse, dim) for dim in CODE_DIMENSIONS
    } | {LOCATION_TABLE: read_locations(warehouse)}
    trips_df = warehouse.fact.read()
    run_in_parallel(
        warehouse.spark,
        lambda name: resolve_table_target(namespace, name).replace(dimension_dfs[name]),
        dimension_dfs,
    )
    resolve_table_target(namespace, FACT_TABLE_NAME).replace(trips_df)


def code_usage(spark: SparkSession, namespace: ExportTarget) -> DataFrame:
    """Return trip count and revenue per dimension code from the published tables, including unused codes.

    Unmatched trips are grouped under a null code, so each dimension's totals reconcile with the fact table.
    """
    codes_df = union_all(
        resolve_table_target(namespace, name)
        .read(spark)
        .selectExpr(f"'{name}' AS dimension", f"string({key}) AS code")
        for name, (key, _) in DIMENSION_JOIN_KEYS.items()
    )
    stack_args = ", ".join(
        f"'{name}', string({column})"
        for name, (_, column) in DIMENSION_JOIN_KEYS.items()
    )
    trips_df = resolve_table_target(namespace, FACT_TABLE_NAME).read(spark)
    unpivoted_df = trips_df.selectExpr(
        f"stack({len(DIMENSION_JOIN_KEYS)}, {stack_args}) AS (dimension, value)",
        "total_amount",
    )
    totals_df = unpivoted_df.groupBy("dimension", "value").agg(*trip_revenue_aggs())
    usage_df = totals_df.join(
        codes_df.withColumn("value", col("code")), ["dimension", "value"], "left"
    )
    null_codes_df = create_local_df(
        spark, [(name,) for name in DIMENSION_JOIN_KEYS], "dimension string"
    )
    grouped = union_all([usage_df, codes_df, null_codes_df]).groupBy(
        "dimension", "code"
    )
    return grouped.agg(
        expr("coalesce(sum(trips), 0) AS trips"),
        sum_amounts("revenue").alias("revenue"),
    )
