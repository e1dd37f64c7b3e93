"""Tests for loading, overwriting and truncating the staging tables."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from farehouse.errors import InvalidRequestError, NoFilesError, TableStateError
from farehouse.plans.loading.queries import stage_with_file_cap
from farehouse.services import GREEN, YELLOW
from farehouse.sources import monthly
from farehouse.warehouse.staging import stage_year
from tests.comparison import query_trips
from tests.event_log import recorded
from tests.samples import (
    row_multiset,
    corrupt_data_page,
    data_files,
    make_raw_schema,
    staged,
    make_trip,
    values,
    write_month,
)


@pytest.fixture
def table(warehouse):
    return warehouse.staging("green")


def test_invalid_months_are_skipped_and_reported(spark, table, source):
    paths = {
        month: write_month(source, month, [make_trip(month), make_trip(month)])
        for month in (1, 3, 4, 5, 8)
    }
    # Simulate corruption: an empty file, a truncated file, and a file with a valid footer but a corrupt data page.
    paths[3].write_bytes(b"")
    paths[4].write_bytes(paths[4].read_bytes()[:2000])
    corrupt_data_page(paths[5])
    write_month(
        source, 6, [make_trip()], schema=make_raw_schema(GREEN, total_amount=None)
    )
    write_month(
        source,
        7,
        [make_trip(extra=[1.0])],
        schema=make_raw_schema(GREEN, extra=pa.list_(pa.float64())),
    )

    report = (
        stage_year(table, " Green ", 2022, source)
        .report(spark)
        .orderBy("file_month")
        .collect()
    )
    error_statuses = [
        "missing",
        "unreadable",
        "unreadable",
        "unreadable",
        "missing_column",
        "unreadable",
    ]
    assert [row.status for row in report] == ["loaded", *error_statuses, "loaded"] + [
        "missing"
    ] * 4
    assert all(
        row.files_loaded == 2 and (row.detail is None) == (row.staged_rows == 2)
        for row in report
    )
    assert "total_amount" in report[5].detail
    assert values(table.read(), "file_month") == [1, 1, 8, 8]


def test_month_directory_loads_only_if_all_part_files_are_valid(
    table, source, tmp_path
):
    part_file = write_month(str(tmp_path / "elsewhere"), 12, [make_trip()])
    for month, second_part_bytes in ((1, part_file.read_bytes()), (2, b"")):
        month_dir = Path(monthly.MonthlyFile(source, GREEN, 2022, month).path)
        month_dir.mkdir(parents=True)
        (month_dir / part_file.name).write_bytes(part_file.read_bytes())
        (month_dir / "rest.parquet").write_bytes(second_part_bytes)
    stage_year(table, "green", 2022, source)
    assert values(table.read(), "file_month") == [1, 1]


def test_staging_is_unchanged_if_no_month_loads(spark, table, source):
    table.replace(staged(spark, [make_trip()]))
    corrupt_data_page(write_month(source, 1, [make_trip(total_amount=99.0)]))
    for year in (2019, 2022):
        with pytest.raises(NoFilesError):
            stage_year(table, "green", year, source)
    assert values(table.read()) == [12.0]


def test_staging_is_unchanged_if_write_fails(spark, table, source, monkeypatch):
    table.replace(staged(spark, [make_trip()]))
    write_month(source, 1, [make_trip(total_amount=99.0)])
    read_staged = monthly.read_staged
    failing_filter = "IF(total_amount > 0, raise_error('disk full'), true)"
    monkeypatch.setattr(
        monthly, "read_staged", lambda *args: read_staged(*args).filter(failing_filter)
    )
    with pytest.raises(PySparkException, match="disk full"):
        stage_year(table, "green", 2022, source)
    assert values(table.read()) == [12.0]
    assert not list(Path(table.path).parent.glob("_work-*"))


def test_restaging_scans_each_month_once(spark, table, source, tmp_path):
    table.replace(staged(spark, [make_trip()]))
    write_month(source, 1, [make_trip(total_amount=99.0)])
    with recorded(spark, tmp_path) as metrics:
        stage_year(table, "green", 2022, source)
    assert sum("green_tripdata_2022-01" in plan for plan in metrics.plans) == 1
    assert values(table.read()) == [99.0]


def test_restaging_only_empty_months_leaves_table_readable(spark, table, source):
    table.replace(staged(spark, [make_trip()]))
    write_month(source, 1, [])
    assert stage_year(table, "green", 2022, source).row_count == 0
    assert table.read().dtypes == list(GREEN.staged_columns.items())


def test_non_file_error_propagates_instead_of_skipping_month(spark, source):
    write_month(source, 1, [make_trip()])
    files = monthly.validate_files(spark, monthly.find_files(spark, source))
    with pytest.raises(PySparkException, match="disk full"):
        monthly.load_valid_files(
            spark,
            files,
            lambda valid_files: spark.sql("SELECT raise_error('disk full')").collect(),
        )


def test_mismatched_service_is_rejected(table, source):
    write_month(source, 1, [make_trip()], YELLOW)
    with pytest.raises(InvalidRequestError):
        stage_year(table, "yellow", 2022, source)


def test_stage_year_overwrites_all_partitions_even_in_dynamic_overwrite_mode(
    spark, table, source, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.replace(staged(spark, [make_trip(file_year=2021)]))
    write_month(source, 1, [make_trip()])
    stage_year(table, "green", 2022, source)
    assert values(table.read(), "file_year") == [2022]
    assert table.read().dtypes == list(GREEN.staged_columns.items())


def test_stage_year_handles_schema_drift_between_months(table, source):
    drifted_schema = make_raw_schema(
        GREEN,
        vendorid=pa.int32(),
        passenger_count=pa.int64(),
        extra=None,
        Extra=pa.float32(),
    )
    write_month(source, 1, [make_trip(extra=0.5)])
    write_month(
        source,
        2,
        [make_trip(Extra=0.5, levy=1.5)],
        schema=drifted_schema.append(pa.field("levy", pa.float64())),
    )
    write_month(
        source,
        3,
        [make_trip(extra=0.5, LEVY="waived")],
        schema=make_raw_schema(GREEN, LEVY=pa.string()),
    )
    stage_year(table, "green", 2022, source)
    assert list(row_multiset(table.read(), "code_trip", "extra").values()) == [3]
    assert values(table.read(), "levy") == [None, "1.5", "waived"]


def test_replace_months_does_not_rewrite_other_partitions(spark, table):
    table.replace(
        staged(
            spark,
            [
                make_trip(total_amount=1.0),
                make_trip(file_month=2),
                make_trip(1, file_month=2),
            ],
        )
    )
    january_files = data_files(f"{table.path}/file_year=2022/file_month=1")
    for _ in range(2):
        table.replace_months(
            staged(
                spark,
                [
                    make_trip(file_month=month, total_amount=float(month))
                    for month in (2, 3)
                ],
            )
        )
    assert values(table.read()) == [1.0, 2.0, 3.0]
    assert january_files and january_files <= data_files(table.path)


def test_interrupted_restaging_blocks_reads_until_next_run_completes_it(
    spark, table, monkeypatch
):
    def raise_interrupt(df, outdated):
        raise KeyboardInterrupt

    table.replace(staged(spark, [make_trip()]))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "replace_partitions", raise_interrupt)
        table.replace_months(staged(spark, [make_trip(total_amount=1.0)]))
    with pytest.raises(TableStateError):
        table.read()
    table.replace_months(staged(spark, [make_trip(file_month=2, total_amount=2.0)]))
    assert values(table.read()) == [1.0, 2.0]


def test_truncate_preserves_schema_and_leaves_table_usable(spark, warehouse, table):
    df = staged(spark, [make_trip(), make_trip(file_month=2)]).selectExpr(
        "*", "0.5D AS levy"
    )
    table.replace(df)
    expected_dtypes = table.read().dtypes
    for _ in range(2):
        warehouse.truncate_staging("staging_green")
        assert (table.read().count(), table.read().dtypes) == (0, expected_dtypes)
    table.replace_months(df)
    assert table.read().count() == 2


def test_only_staging_tables_can_be_truncated(warehouse):
    warehouse.truncate_staging("staging_yellow")
    assert warehouse.staging("yellow").read().dtypes == list(
        YELLOW.staged_columns.items()
    )
    with pytest.raises(InvalidRequestError):
        warehouse.truncate_staging("fact_trips")


def test_replace_capped_enforces_file_cap_and_splits_skewed_key(
    spark, table, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "5",
        }
    )
    df = staged(
        spark,
        [make_trip()] * 300 + [make_trip(minute, file_month=2) for minute in range(9)],
    ).repartition(12)
    table.replace_capped(df, max_files=3, rows_per_file=10)
    large_month, small_month = table.month_inventory().orderBy("file_month").collect()
    assert (
        large_month.row_count,
        large_month.distinct_keys,
        small_month.row_count,
        small_month.file_count,
    ) == (300, 1, 9, 1)
    assert 1 < large_month.file_count <= 3
    assert large_month.file_count + small_month.file_count == len(
        data_files(table.path)
    )


def test_stage_with_file_cap_preserves_all_rows(spark, data_dir):
    inventory = stage_with_file_cap(spark, data_dir).collect()
    count_query = "SELECT file_year, file_month, count(*), count(DISTINCT code_trip) FROM trips WHERE taxi_type = 'Yellow'"
    assert sorted(row[:4] for row in inventory) == sorted(
        query_trips(data_dir, f"{count_query} GROUP BY ALL")
    )
    assert all(1 <= row.file_count <= 10 for row in inventory)
