"""Tests for landing monthly files in the raw zone."""

from pathlib import Path

import pyarrow as pa
import pytest

from farehouse.services import GREEN
from farehouse.warehouse.landing import land_year
from tests.comparison import assert_same_rows
from tests.samples import (
    corrupt_data_page,
    data_files,
    make_raw_schema,
    make_trip,
    values,
    write_month,
)


@pytest.fixture
def land(spark, source, warehouse):
    return lambda **options: land_year(
        spark, "green", 2022, source, warehouse.raw_zone, **options
    )


def test_landing_stops_at_first_missing_month(spark, source, warehouse, land):
    for month, trips in {
        1: [make_trip(), make_trip()],
        2: [],
        4: [make_trip()],
    }.items():
        write_month(source, month, trips)
    report = (
        land()
        .report(spark)
        .orderBy("file_month")
        .select("status", "row_count")
        .collect()
    )
    assert (
        report == [("landed", 2), ("landed", 0), ("failed", 0)] + [("not_tried", 0)] * 9
    )
    assert [path.name for path in Path(warehouse.raw_zone).iterdir()] == ["green"]
    assert len(list(Path(warehouse.raw_zone, "green", "2022").iterdir())) == 2


def test_landing_preserves_schema_and_rows_of_each_month(spark, source, land):
    evolved_schema = make_raw_schema(
        GREEN, passenger_count=pa.int64(), Levy=pa.float64()
    )
    source_paths = [
        write_month(source, 1, [make_trip(), make_trip(), {}]),
        write_month(source, 2, [make_trip(Levy=1.0)], schema=evolved_schema),
    ]
    for source_path, landed_file in zip(source_paths, land().files, strict=True):
        source_df = spark.read.parquet(str(source_path))
        landed_df = spark.read.parquet(landed_file.path)
        assert landed_df.dtypes == source_df.dtypes
        assert_same_rows(landed_df, source_df)


def test_rerun_overwrites_month_unless_source_is_corrupt(spark, source, land):
    write_month(source, 1, [make_trip(total_amount=1.0)])
    february_path = write_month(source, 2, [make_trip(total_amount=2.0)])
    first_result = land()

    write_month(source, 1, [make_trip(total_amount=10.0)])
    corrupt_data_page(february_path)
    write_month(source, 3, [make_trip()])
    assert [file.month for file in land().files] == [1]
    assert values(
        spark.read.parquet(*map(str, Path(first_result.files[0].path).parent.iterdir()))
    ) == [2.0, 10.0]


def test_skip_unchanged_recopies_only_months_with_modified_source_or_target(
    spark, source, land
):
    for month in (1, 2, 3):
        write_month(source, month, [make_trip()])
    files = land(skip_unchanged=True).files
    january_files = data_files(files[0].path)

    write_month(source, 2, [make_trip(), make_trip(1)])
    data_files(files[2].path).pop().write_bytes(b"")
    report_df = land(skip_unchanged=True).report(spark)
    assert data_files(files[0].path) == january_files
    assert [row.row_count for row in report_df.orderBy("file_month").take(3)] == [
        1,
        2,
        1,
    ]


def test_landing_supports_flat_source_directory(source, land):
    nested_path = write_month(source, 1, [make_trip()], year=2021)
    nested_path.replace(Path(source, "green_tripdata_2022-01.parquet"))
    (landed_file,) = land().files
    assert landed_file.path.endswith(
        "/raw/green/2022/green_tripdata_2022-01.parquet"
    ) and data_files(landed_file.path)


def test_landing_writes_nothing_when_january_is_missing(source, warehouse, land):
    write_month(source, 2, [make_trip()])
    assert land().files == []
    assert not Path(warehouse.root).exists()


def test_landing_skips_copy_when_source_is_raw_zone(spark, source):
    source_path = write_month(source, 1, [make_trip()])
    assert len(land_year(spark, "green", 2022, source, f"file://{source}").files) == 1
    assert source_path.is_file()
