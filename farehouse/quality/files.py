"""Pre-load checks for monthly files: inventory, previews, schema drift and value drift."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, stack
from pyspark.sql.types import FractionalType

from farehouse.errors import NoFilesError
from farehouse.functions.conversions import (
    conversion_sql,
    finite_or_null,
    quote_identifier,
)
from farehouse.functions.times import file_month_number, month_number
from farehouse.operators.conform import union_all
from farehouse.operators.ordered import running_totals
from farehouse.services import FILE_COLUMNS, Service
from farehouse.session import run_in_parallel
from farehouse.sources import monthly
from farehouse.sources.monthly import MonthlyFile
from farehouse.sources.resends import file_months

log = logging.getLogger(__name__)

DRIFT_MEASURES = ("fare_amount", "tip_amount", "trip_distance")


def file_inventory(staged_df: DataFrame) -> DataFrame:
    """Count each file's rows, split by whether the pickup is before, within or after the file's month."""
    with_offset_df = staged_df.withColumn(
        "offset", month_number("pickup_datetime") - file_month_number()
    )
    return with_offset_df.groupBy(col("taxi_type").alias("service"), *FILE_COLUMNS).agg(
        count("*").alias("row_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
        expr("count_if(offset < 0) AS rows_before"),
        expr("count_if(offset = 0) AS rows_within"),
        expr("count_if(offset > 0) AS rows_after"),
        expr("count_if(offset IS NULL) AS rows_undated"),
    )


def preview_files(
    spark: SparkSession, files: Sequence[MonthlyFile], rows_per_file: int = 5
) -> DataFrame:
    """Log each readable file's schema and return its first rows, numbered by ``preview_no``.

    Only the start of each file is read, regardless of file size.
    """

    def read_preview(file: MonthlyFile) -> DataFrame:
        log.info("%s has %s", file.relative_path, file.schema.simpleString())
        preview_df = monthly.with_file_month(monthly.read_raw(spark, file)).limit(
            rows_per_file
        )
        return spark.createDataFrame(preview_df.toArrow(), preview_df.schema)

    readable_files = monthly.usable(
        run_in_parallel(
            spark, lambda file: monthly.infer_file_schema(spark, file), files
        )
    )
    if not readable_files:
        raise NoFilesError("there is no readable monthly file to preview")
    return _limit_rows_per_file(
        union_all(run_in_parallel(spark, read_preview, readable_files)), rows_per_file
    )


def preview_table(raw_df: DataFrame, rows_per_file: int = 5) -> DataFrame:
    """Like :func:`preview_files`, for monthly files that have been consolidated into one table."""
    for year, month in file_months(raw_df):
        log.info(
            "the file of %d-%02d has %s", year, month, raw_df.schema.simpleString()
        )
    return _limit_rows_per_file(raw_df, rows_per_file)


def _limit_rows_per_file(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return up to ``rows_per_file`` arbitrary rows per file. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*FILE_COLUMNS).orderBy(*FILE_COLUMNS)
    )
    value_cols = [
        quote_identifier(name) for name in df.columns if name not in FILE_COLUMNS
    ]
    return df.select(*FILE_COLUMNS, row_number.alias("preview_no"), *value_cols).filter(
        f"preview_no <= {rows_per_file}"
    )


def schema_drift(raw_df: DataFrame, service: Service, source_table: str) -> DataFrame:
    """Compare the source schema with the declared schema and count values affected by lossy staging casts.

    The verdict is ``same``, ``converted`` or ``undeclared``. ``nulled_values`` counts values that would
    become null and ``cut_values`` counts those that would be truncated. Only converted columns are read.
    """
    stack_args = []
    for field in raw_df.schema:
        if field.name.lower() in FILE_COLUMNS:
            continue
        actual_type = field.dataType.simpleString().removesuffix("_ntz")
        declared_type = service.columns.get(field.name.lower())
        verdict = (
            "undeclared"
            if declared_type is None
            else "same" if actual_type == declared_type else "converted"
        )
        nulled_sql = truncated_sql = "false"
        if verdict == "converted":
            source_sql = quote_identifier(field.name)
            cast_sql = conversion_sql(field, declared_type)
            nulled_sql = f"{source_sql} IS NOT NULL AND {cast_sql} IS NULL"
            if isinstance(field.dataType, FractionalType) and declared_type in (
                "int",
                "bigint",
            ):
                truncated_sql = f"{source_sql} != {cast_sql}"
        label_cols = map(
            lit, (source_table, field.name, actual_type, declared_type, verdict)
        )
        stack_args += [
            *label_cols,
            expr(f"count_if({nulled_sql})"),
            expr(f"count_if({truncated_sql})"),
        ]
    output_cols = "source_table column_name found_type declared_type verdict nulled_values cut_values".split()
    return raw_df.select(
        stack(lit(len(stack_args) // len(output_cols)), *stack_args).alias(*output_cols)
    )


def value_drift(
    staged_df: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive monthly files, per measure.

    A file is compared only if the service has a file with values for the immediately preceding month.
    """
    measures_df = staged_df.select(
        col("taxi_type").alias("service"), file_month_number().alias("month"), *measures
    )
    unpivoted_df = measures_df.unpivot(
        ["service", "month"], list(measures), "measure", "value"
    )
    value_counts_df = (
        unpivoted_df.filter(finite_or_null("value").isNotNull())
        .groupBy("service", "month", "measure", "value")
        .count()
    )
    stacked_df = value_counts_df.selectExpr(
        "service",
        "measure",
        "value",
        "stack(2, month, count, 0L, month + 1, 0L, count) AS (month, now, before)",
    )
    group_cols = ["service", "month", "measure"]
    frequencies_df = stacked_df.groupBy(*group_cols, "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    cumulative_df = running_totals(
        frequencies_df, group_cols, ["value"], ["now", "before"]
    )
    distances_df = (
        cumulative_df.filter("now_total > 0 AND before_total > 0")
        .groupBy(*group_cols, "now_total", "before_total")
        .agg(
            expr(
                "max(abs(now_so_far / now_total - before_so_far / before_total)) AS ks_distance"
            )
        )
    )
    return distances_df.selectExpr(
        "service",
        "CAST(month div 12 AS int) AS file_year",
        "month % 12 + 1 AS file_month",
        "measure",
        "now_total AS value_count",
        "before_total AS previous_count",
        "ks_distance",
    )
