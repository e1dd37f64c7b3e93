"""Reconcile two versions of the same trips as multisets of full rows, using null-safe equality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from farehouse.functions.conversions import quote_identifier
from farehouse.functions.money import cents_to_amount, to_cents, sum_amounts
from farehouse.functions.times import pickup_month
from farehouse.operators.conform import FACT_COLUMNS, union_all
from farehouse.services import FILE_COLUMNS


def diff_resends(original_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    """Return trip keys that re-sent files add, remove or change. Inputs must be staged rows for the same months."""
    by_key = _count_rows_before_after(original_df, resent_df).groupBy(
        *FILE_COLUMNS, "code_trip"
    )
    diff_df = by_key.agg(
        expr("sum(before) AS rows_before"),
        expr("sum(after) AS rows_after"),
        expr("bool_or(before != after) AS differs"),
        _revenue_change().alias("revenue_change"),
    )
    change_type_sql = "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END"
    return diff_df.filter("differs").selectExpr(
        *FILE_COLUMNS,
        "code_trip",
        f"{change_type_sql} AS change_type",
        "rows_before",
        "rows_after",
        "revenue_change",
    )


def reconcile(fact_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count missing and surplus fact table rows relative to the source, per pickup month."""
    row_counts_df = _count_rows_before_after(
        fact_df.select(*FACT_COLUMNS), source_df.select(*FACT_COLUMNS)
    )
    return row_counts_df.groupBy(pickup_month()).agg(
        expr("sum(after) AS source_rows"),
        expr("sum(before) AS fact_rows"),
        expr("sum(greatest(after - before, 0)) AS missing_rows"),
        expr("sum(greatest(before - after, 0)) AS surplus_rows"),
        _revenue_change().alias("revenue_gap"),
    )


def _count_rows_before_after(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences ``before`` and ``after``, using a union to avoid a join."""
    combined_df = union_all(
        [
            before_df.withColumn("_is_after", lit(False)),
            after_df.withColumn("_is_after", lit(True)),
        ]
    )
    by_row = combined_df.groupBy(
        *[quote_identifier(name) for name in combined_df.columns if name != "_is_after"]
    )
    return by_row.agg(
        expr("count_if(NOT _is_after) AS before"), expr("count_if(_is_after) AS after")
    )


def _revenue_change() -> Column:
    count_delta = expr("after - before")
    return sum_amounts(
        when(count_delta != 0, cents_to_amount(to_cents("total_amount")) * count_delta)
    )
