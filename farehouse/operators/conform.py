"""Conform raw rows to the staged and fact schemas. Both steps are projections that never shuffle or drop rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from farehouse.errors import InvalidInputError
from farehouse.functions.conversions import conversion_sql, quote_identifier
from farehouse.functions.keys import KEY_INPUTS, trip_key
from farehouse.services import FILE_COLUMNS, TAG_COLUMNS, Service
from farehouse.session import use_utc

# The fact table's columns and types, in order.
FACT_COLUMNS = {
    "code_trip": "bigint",
    "taxi_type": "string",
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "total_amount": "double",
    "trip_type": "int",
}
# Fee columns present only in a widened fact table.
FEE_COLUMNS = {"ehail_fee": "double", "district_fee": "double"}
# Maps staged column names to fact column names where they differ.
FACT_COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
IDENTITY_COLUMNS = tuple(
    FACT_COLUMN_RENAMES.get(column, column) for column in KEY_INPUTS
)


def staged_rows(raw: DataFrame, service: Service) -> DataFrame:
    """Cast and rename raw columns to the declared schema, then add ``taxi_type`` and the trip key.

    Declared columns are matched case-insensitively. Undeclared ones pass through unchanged.
    """
    use_utc(raw.sparkSession)
    if missing := service.missing_columns(raw.columns):
        raise InvalidInputError(f"{service.name} trips lack {', '.join(missing)}")
    fields = {field.name.lower(): field for field in raw.schema}
    known_cols = service.columns | FILE_COLUMNS | TAG_COLUMNS
    typed = raw.selectExpr(
        *[
            f"{conversion_sql(fields[column], data_type)} AS {service.staged_name(column)}"
            for column, data_type in service.columns.items()
        ],
        *[
            quote_identifier(field.name)
            for column, field in fields.items()
            if column not in known_cols
        ],
        *[column for column in FILE_COLUMNS if column in fields],
        f"'{service.name}' AS taxi_type",
    )
    return typed.select("*", trip_key())


def fact_rows(
    staged: DataFrame, service: Service, keep: Sequence[str] = ()
) -> DataFrame:
    """Project staged rows onto the fact schema shared by all services, followed by the ``keep`` columns.

    Columns the service does not declare and missing fee columns are null. The staged trip key is preserved.
    """
    source_exprs = {
        FACT_COLUMN_RENAMES.get(column, column): column
        for column in service.staged_columns
    }
    source_exprs["taxi_type"] = f"'{service.label}'"
    fact_exprs = [
        f"CAST({source_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in FACT_COLUMNS.items()
    ]
    available_cols = {name.lower() for name in staged.columns} if keep else ()
    fee_exprs = {
        fee: f"try_cast({fee if fee in available_cols else 'NULL'} AS double) AS {fee}"
        for fee in FEE_COLUMNS
    }
    return staged.selectExpr(*fact_exprs, *[fee_exprs.get(name, name) for name in keep])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
