"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.plans.definitions import with_trip_rows

TRIP_TABLES = ("green_trips", "yellow_trips", "yellow_trips_v2", "yellow_resends")
TABLES = (*TRIP_TABLES, "zone_lookup", "zone_editions", "load_requests")


def run_sql(data_dir: str, query: str, **results: DataFrame) -> pa.Table:
    """Run a DuckDB query with the dataset's tables and any Spark ``results`` registered as views by name."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, df in results.items():
            connection.register(name, to_arrow_table(df))
        return pa.table(connection.sql(query).arrow())


def query_trips(data_dir: str, query: str, **results: DataFrame) -> list[tuple]:
    """Run a DuckDB query that can reference the shared staged and fact rows, and return the result as tuples."""
    return to_tuples(run_sql(data_dir, with_trip_rows(query), **results))


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps and all columns nullable."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in to_arrow_table(data).columns]))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for found, wanted in zip(
        to_tuples(actual.sort_by(sort_keys)), to_tuples(expected.sort_by(sort_keys))
    ):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found}\n!=\n{wanted}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
