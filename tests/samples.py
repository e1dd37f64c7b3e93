"""Helpers for building small test inputs. All trips and zones are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from farehouse.operators.conform import fact_rows, staged_rows
from farehouse.services import GREEN, YELLOW, Service
from farehouse.session import to_ddl, create_local_df
from farehouse.sources.monthly import MonthlyFile
from farehouse.sources.zones import ZONE_COLUMNS

START = datetime(2022, 1, 15, 8, 30)
ZONES = [
    (74, "Northside", "Old Harbour", "Core"),
    (75, "Northside", "Mill Lane", "Outer"),
]

_FILE_TYPES = {
    "bigint": pa.int64(),
    "int": pa.float64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}


def make_raw_schema(service: Service, **overrides: pa.DataType | None) -> pa.Schema:
    """Build the schema of a raw file. ``overrides`` retype or add columns, or drop those set to ``None``."""
    columns = {name: _FILE_TYPES[dtype] for name, dtype in service.columns.items()}
    columns |= {"pulocationid": pa.int64(), "dolocationid": pa.int64()} | overrides
    return pa.schema(
        {name: dtype for name, dtype in columns.items() if dtype is not None}
    )


def to_spark_schema(schema: pa.Schema) -> StructType:
    """Return the schema Spark infers for a file with this Arrow schema, using timezone-naive timestamps."""
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def make_trip(minute: float = 0, **overrides) -> dict:
    """Build a raw record for a 15-minute trip that starts ``minute`` minutes after ``START``."""
    pickup = START + timedelta(minutes=minute)
    defaults = {
        "vendorid": 2,
        "pickup": pickup,
        "dropoff": pickup + timedelta(minutes=15),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 74,
        "dolocationid": 75,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
    }
    return defaults | overrides


def make_raw_table(
    service: Service, trips: Sequence[dict], schema: pa.Schema | None = None
) -> pa.Table:
    column_mapping = {
        "pickup": service.pickup_column,
        "dropoff": service.dropoff_column,
    }
    rows = [
        {column_mapping.get(key, key): value for key, value in row.items()}
        for row in trips
    ]
    return pa.Table.from_pylist(rows, schema or make_raw_schema(service))


def write_month(
    root: str,
    month: int,
    trips: Sequence[dict],
    service: Service = GREEN,
    year: int = 2022,
    schema: pa.Schema | None = None,
) -> Path:
    path = Path(MonthlyFile(root, service, year, month).path)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_raw_table(service, trips, schema), path)
    return path


def write_dataset(
    folder: Path,
    green: Sequence[dict] = (),
    yellow: Sequence[dict] = (),
    newer: Sequence[dict] = (),
    resends: Sequence[dict] = (),
    zones: Sequence[tuple] = ZONES,
) -> str:
    """Write the trip and zone tables to ``folder``. Each trip's source file defaults to January 2022."""
    tables = {
        "green_trips": (GREEN, green, {}),
        "yellow_trips": (YELLOW, yellow, {}),
        "yellow_trips_v2": (YELLOW, newer, {"district_fee": pa.float64()}),
        "yellow_resends": (YELLOW, resends, {"revision": pa.int32()}),
    }
    for name, (service, trips, extra_columns) in tables.items():
        rows = [{"file_year": 2022, "file_month": 1} | row for row in trips]
        schema = make_raw_schema(
            service, file_year=pa.int32(), file_month=pa.int32(), **extra_columns
        )
        pq.write_table(
            make_raw_table(service, rows, schema), folder / f"{name}.parquet"
        )
    pq.write_table(
        pa.table(list(zip(*zones)), list(ZONE_COLUMNS)), folder / "zone_lookup.parquet"
    )
    return str(folder)


def corrupt_data_page(path: Path) -> None:
    """Overwrite the first Parquet data page with invalid bytes, leaving the footer readable."""
    content = bytearray(path.read_bytes())
    content[4:60] = b"\xff" * 56
    path.write_bytes(content)


def staged(
    spark: SparkSession, trips: Sequence[dict], service: Service = GREEN
) -> DataFrame:
    """Build a DataFrame of staged trips. Each trip's source file defaults to January 2022."""
    schema = make_raw_schema(service, file_year=pa.int32(), file_month=pa.int32())
    rows = [{"file_year": 2022, "file_month": 1} | row for row in trips]
    return staged_rows(
        spark.createDataFrame(
            make_raw_table(service, rows, schema), to_spark_schema(schema)
        ),
        service,
    )


def make_fact_df(
    spark: SparkSession,
    trips: Sequence[dict],
    service: Service = GREEN,
    keep: Sequence[str] = (),
) -> DataFrame:
    return fact_rows(staged(spark, trips, service), service, keep)


def make_zones_df(spark: SparkSession, zones: Sequence[tuple] = ZONES) -> DataFrame:
    return create_local_df(spark, zones, to_ddl(ZONE_COLUMNS))


def values(df: DataFrame, column: str = "total_amount") -> list:
    """Collect the values of one column in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))


def generate_fact_rows(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Generate fact rows with IDs in ``[start, end)``, one minute apart, each with a 128-character pseudorandom flag."""
    generated_columns = {
        "code_trip": xxhash64("id"),
        "vendor_id": col("id"),
        "pickup_datetime": expr("timestamp_seconds(1640995200 + id * 60)"),
        "store_and_fwd_flag": expr("sha2(string(id), 512)"),
    }
    return (
        spark.range(start, end, 1, 4)
        .crossJoin(make_fact_df(spark, [make_trip()]))
        .withColumns(generated_columns)
        .drop("id")
    )
