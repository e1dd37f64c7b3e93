"""Tests for the archive, export, quarantine and daily summary tables."""

from datetime import date
from pathlib import Path

import pytest

from farehouse.errors import TableStateError
from farehouse.services import FILE_COLUMNS
from farehouse.warehouse.archive import VendorArchive
from farehouse.warehouse.daily_summary import DailySummary
from farehouse.warehouse.dimensions import (
    LOCATION_TABLE,
    read_locations,
    rebuild_dimensions,
)
from farehouse.warehouse.export import ExportTarget, export_staging
from farehouse.warehouse.publishing import publish
from farehouse.warehouse.quarantine import load_validated
from tests.comparison import assert_same_rows
from tests.samples import (
    ZONES,
    row_multiset,
    data_files,
    make_fact_df,
    staged,
    make_trip,
    values,
    make_zones_df,
)

MINUTES_PER_DAY = 24 * 60


def test_archive_round_trips_appended_rows(spark, tmp_path):
    archive = VendorArchive(spark, str(tmp_path))
    first_df = staged(spark, [make_trip(vendorid=None)])
    second_df = staged(spark, [make_trip(), make_trip(), make_trip(vendorid=None)])
    archive.append(first_df)
    assert_same_rows(archive.read(), first_df)
    files_before = data_files(str(tmp_path))
    archive.append(second_df)
    assert_same_rows(archive.read(), first_df.union(second_df))
    assert (
        files_before < data_files(str(tmp_path)) and (tmp_path / "vendorid=2").is_dir()
    )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_export_creates_then_overwrites_target(spark, warehouse, tmp_path, in_catalog):
    name = "exported_trips" if in_catalog else str(tmp_path / "outside")
    target = ExportTarget(name, "orc", {"compression": "zlib"}, in_catalog)
    table = warehouse.staging("green")
    for trips in (
        [make_trip(file_month=3)],
        [make_trip(), make_trip(), make_trip(file_month=2)],
    ):
        table.replace(staged(spark, trips))
        reconciliation_df = export_staging(table, target)
    assert row_multiset(
        reconciliation_df, "file_month", "exported_rows", "verified"
    ) == {(1, 2, True): 1, (2, 1, True): 1}
    assert_same_rows(target.read(spark), table.read())


def test_export_reconciliation_detects_missing_rows(spark, warehouse, tmp_path):
    class LossyTarget(ExportTarget):
        def replace(self, df):
            super().replace(df.filter("file_month = 1"))

    warehouse.staging("green").replace(
        staged(spark, [make_trip(), make_trip(file_month=2)])
    )
    reconciliation_df = export_staging(
        warehouse.staging("green"), LossyTarget(str(tmp_path / "outside"))
    )
    assert row_multiset(reconciliation_df, "file_month", "verified") == {
        (1, True): 1,
        (2, False): 1,
    }


def test_export_rejects_directory_with_unrelated_data(spark, warehouse):
    table = warehouse.staging("green")
    table.replace(staged(spark, [make_trip()]))
    rebuild_dimensions(warehouse, make_zones_df(spark))
    for path in (warehouse.root, warehouse.table(LOCATION_TABLE).path):
        with pytest.raises(TableStateError):
            export_staging(table, ExportTarget(path))
    assert (table.read().count(), read_locations(warehouse).count()) == (1, 2)


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_text_exports_round_trip(spark, warehouse, tmp_path, kind):
    target = ExportTarget(str(tmp_path / "outside"), kind)
    table = warehouse.staging("green")
    table.replace(
        staged(
            spark,
            [
                make_trip(0.123456, store_and_fwd_flag=' "N",\n '),
                make_trip(pickup=None),
            ],
        )
    )
    assert row_multiset(export_staging(table, target), "exported_rows", "verified") == {
        (2, True): 1
    }
    assert_same_rows(target.read(spark, table.read().schema), table.read())


def test_published_tables_are_queryable_by_name_and_exclude_uncommitted_loads(
    spark, warehouse
):
    rebuild_dimensions(warehouse, make_zones_df(spark))
    for total, commit in ((1.0, True), (2.0, True), (99.0, False)):
        warehouse.fact.append(
            make_fact_df(spark, [make_trip(total_amount=total)]), commit
        )
        publish(warehouse, ExportTarget("default.", in_catalog=True))
    query = "SELECT vendor_name, sum(total_amount) FROM production_table JOIN dim_vendor ON vendorid = vendor_id"
    assert spark.sql(f"{query} GROUP BY ALL").collect() == [("Curb Mobility, LLC", 3.0)]
    assert_same_rows(spark.table("production_table"), warehouse.fact.read())


def test_row_in_fact_table_is_not_also_quarantined(spark, warehouse):
    trips_df = make_fact_df(
        spark,
        [
            make_trip(pulocationid=9),
            make_trip(pulocationid=9, fare_amount=None),
            make_trip(pulocationid=8),
        ],
    )
    for zones, accepted_count in (
        (ZONES, 0),
        ([*ZONES, (9, "New", "New", "Core")], 1),
        (ZONES, 1),
    ):
        load_validated(warehouse, trips_df, make_zones_df(spark, zones))
        assert warehouse.fact.read().count() == accepted_count
        assert_same_rows(
            warehouse.fact.read().union(warehouse.quarantine.read().drop("reason")),
            trips_df,
        )


def test_export_fails_when_staging_table_is_missing(warehouse, tmp_path):
    with pytest.raises(TableStateError):
        export_staging(
            warehouse.staging("green"), ExportTarget(str(tmp_path / "outside"))
        )
    assert not Path(tmp_path, "outside").exists()


def test_each_row_is_accepted_or_quarantined_intact_exactly_once(spark, warehouse):
    valid_trips = [
        make_trip(),
        make_trip(total_amount=-12.0),
        make_trip(trip_distance=500.0),
    ]
    invalid_trips = [
        make_trip(dropoff=None, pulocationid=999),
        make_trip(pulocationid=999, trip_distance=-1.0),
        make_trip(fare_amount=None),
    ]
    for _ in range(2):
        load_validated(
            warehouse,
            make_fact_df(spark, valid_trips + invalid_trips),
            make_zones_df(spark),
        )
    assert_same_rows(warehouse.fact.read(), make_fact_df(spark, valid_trips))
    assert_same_rows(
        warehouse.quarantine.read().drop("reason"), make_fact_df(spark, invalid_trips)
    )
    assert values(warehouse.quarantine.read(), "reason") == [
        "missing_amount",
        "missing_time",
        "unknown_zone",
    ]


def test_refresh_applies_late_arriving_rows_and_removes_empty_groups(spark, warehouse):
    def make_batch_df(trips):
        return make_fact_df(spark, trips, keep=list(FILE_COLUMNS))

    summary = DailySummary(warehouse)
    february_file_trips = [
        make_trip(file_month=2),
        make_trip(-60 * MINUTES_PER_DAY, file_month=2),
        make_trip(pickup=None, file_month=2),
    ]
    summary.build(
        make_batch_df(
            [
                make_trip(),
                *february_file_trips,
                make_trip(60 * MINUTES_PER_DAY, file_month=3),
            ]
        )
    )
    march_files = data_files(f"{summary.summary.path}/trip_month=202203")
    for _ in range(2):
        summary.refresh(
            make_batch_df(
                [
                    make_trip(file_month=2),
                    make_trip(file_month=2),
                    make_trip(31 * MINUTES_PER_DAY, file_month=2),
                ]
            )
        )
        trips_by_date = {row.pickup_date: row.trips for row in summary.read().collect()}
        assert trips_by_date == {
            date(2022, 1, 15): 3,
            date(2022, 2, 15): 1,
            date(2022, 3, 16): 1,
        }
    assert march_files and march_files <= data_files(summary.summary.path)
