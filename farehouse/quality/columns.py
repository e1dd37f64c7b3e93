"""Column profiling and referential integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, when

from farehouse.functions.conversions import finite_or_null
from farehouse.functions.trips import ROUTE
from farehouse.operators.conform import FACT_COLUMNS, union_all
from farehouse.operators.keyed import join_lookup
from farehouse.session import create_local_df
from farehouse.warehouse.dimensions import CODE_DIMENSIONS

# Low-cardinality column groups, which are cheaper to pre-aggregate before unpivoting.
CODE_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
    "trip_type",
)
FEES = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
COLUMN_GROUPS = (CODE_COLUMNS + FEES, ROUTE)
PROFILED_COLUMNS = [
    name for name in FACT_COLUMNS if name not in ("code_trip", "taxi_type")
]

# Map each value to a typed column (whole, real or text) to avoid string formatting and precision loss.
_TYPED_VALUE_TEMPLATES = {
    "int": "bigint({}), NULL, NULL",
    "bigint": "{}, NULL, NULL",
    "timestamp": "unix_micros({}), NULL, NULL",
    "double": "NULL, {}, NULL",
    "string": "NULL, NULL, {}",
}


def column_profile(trips: DataFrame) -> DataFrame:
    """Compute min, max and null, exact distinct and negative counts per fact column and service.

    NaN and infinite values count as null. Each column is scanned once to compute its value
    counts, and all statistics are derived from those counts.
    """
    ungrouped_cols = [
        name
        for name in PROFILED_COLUMNS
        if not any(name in group for group in COLUMN_GROUPS)
    ]
    unpivoted_dfs = [
        _unpivot_columns(trips.groupBy("taxi_type", *group).count(), group)
        for group in COLUMN_GROUPS
    ]
    values_df = union_all(
        [
            *unpivoted_dfs,
            _unpivot_columns(trips.selectExpr("*", "1L AS count"), ungrouped_cols),
        ]
    )
    by_value = values_df.groupBy(
        "taxi_type", "place", "whole", finite_or_null("real").alias("real"), "text"
    )
    value_counts_df = by_value.agg(expr("sum(count) AS copies")).selectExpr(
        "*",
        "coalesce(double(whole), real) AS number",
        "number IS NULL AND text IS NULL AS is_null",
    )
    profile_df = value_counts_df.groupBy("taxi_type", "place").agg(
        expr("sum(copies) AS row_count"),
        expr("sum(IF(is_null, copies, 0)) AS null_count"),
        expr("count_if(NOT is_null) AS distinct_count"),
        expr("min(number) AS min_value"),
        expr("max(number) AS max_value"),
        expr("sum(IF(number < 0, copies, 0)) AS negative_count"),
    )
    is_numeric = get(
        lit(
            [
                FACT_COLUMNS[name] not in ("timestamp", "string")
                for name in PROFILED_COLUMNS
            ]
        ),
        "place",
    )
    numeric_stats = {
        name: when(is_numeric, col(name))
        for name in ("min_value", "max_value", "negative_count")
    }
    labeled_df = profile_df.withColumns(
        numeric_stats | {"place": get(lit(PROFILED_COLUMNS), "place")}
    )
    return labeled_df.withColumnRenamed("place", "column_name")


def _unpivot_columns(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns``, keeping row counts. ``place`` is the column's index in ``PROFILED_COLUMNS``."""
    stack_args = ", ".join(
        f"{PROFILED_COLUMNS.index(name)}, {_TYPED_VALUE_TEMPLATES[FACT_COLUMNS[name]].format(name)}"
        for name in columns
    )
    return counts_df.selectExpr(
        "taxi_type",
        "count",
        f"stack({len(columns)}, {stack_args}) AS (place, whole, real, text)",
    )


def orphan_codes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return codes (including null) with no matching dimension row, and their share of each service's trips."""
    unpivoted_dfs = []
    for code_cols in (
        [dimension.fact_column for dimension in CODE_DIMENSIONS],
        list(ROUTE),
    ):
        counts_df = trips.groupBy("taxi_type", *code_cols).count()
        string_codes_df = counts_df.selectExpr(
            "taxi_type", "count", *[f"string({name}) AS {name}" for name in code_cols]
        )
        unpivoted_dfs.append(
            string_codes_df.unpivot(
                ["taxi_type", "count"], code_cols, "column_name", "code"
            )
        )
    used_codes_df = (
        union_all(unpivoted_dfs)
        .groupBy("taxi_type", "column_name", "code")
        .agg(F.sum("count").alias("trips"))
    )

    static_codes = [
        (dimension.fact_column, str(code))
        for dimension in CODE_DIMENSIONS
        for code in dimension.labels
    ]
    valid_codes_df = create_local_df(
        trips.sparkSession, static_codes, "column_name string, code string"
    ).union(zones.select(explode(lit(list(ROUTE))), col("locationid").cast("string")))
    orphans_df = used_codes_df.join(
        valid_codes_df, ["column_name", "code"], "left_anti"
    )
    with_totals_df = join_lookup(
        orphans_df, trips.groupBy("taxi_type").count(), ["taxi_type"]
    )
    return with_totals_df.selectExpr(
        "taxi_type", "column_name", "code", "trips", "trips / count AS trip_share"
    )
