"""Audit tests on synthetic trips with hand-computed results: nulls, duplicates, boundary values and missing months."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

from tests.samples import make_trip

JANUARY = date(2022, 1, 1)


def test_column_profile_treats_nan_as_null_and_compares_strings_exactly(worked):
    pairs = [(nan, "N"), (inf, "n"), (-0.0, ""), (0.0, None), (-3.0, "N")]
    trips = [make_trip(extra=extra, store_and_fwd_flag=flag) for extra, flag in pairs]
    stats_by_column = {row[1]: row[2:] for row in worked("column_profile", green=trips)}
    assert len(stats_by_column) == 20 and stats_by_column["extra"] == (
        5,
        2,
        2,
        -3,
        0,
        1,
    )
    assert stats_by_column["store_and_fwd_flag"] == (
        5,
        1,
        3,
        None,
        None,
        None,
    ) and stats_by_column["airport_fee"] == (5, 5, 0, None, None, 0)


def test_null_and_invalid_codes_are_reported_as_orphans(worked):
    trips = [
        make_trip(ratecodeid=99, payment_type=0),
        make_trip(vendorid=None, store_and_fwd_flag=" N", dolocationid=999),
    ]
    assert worked("orphan_code_report", green=trips, yellow=[make_trip()]) == {
        ("Green", "vendor_id", None, 1, 0.5),
        ("Green", "store_and_fwd_flag", " N", 1, 0.5),
        ("Green", "dropoff_location_id", "999", 1, 0.5),
    }


def test_repeated_key_audit_distinguishes_duplicates_restatements_and_collisions(
    worked,
):
    trips = [
        make_trip(0),
        make_trip(1, extra=nan),
        make_trip(1, extra=nan),
        make_trip(2),
        make_trip(2),
        make_trip(2, total_amount=-12.0),
    ]
    trips += [
        make_trip(3, dolocationid=None),
        make_trip(3, pulocationid=None, dolocationid=74, total_amount=None),
    ]
    assert {row[1:] for row in worked("repeated_key_audit", green=trips)} == {
        (2, 1, 1, "exact_copies", 24),
        (3, 2, 1, "restated", 12),
        (2, 2, 2, "collision", 12),
    }


def test_reversal_cancels_one_charge_with_same_trip_and_amount(worked):
    trips = [
        make_trip(total_amount=total) for total in (12.0, 12.0, -12.004, -5.0, 0.0)
    ]
    trips += [
        make_trip(1, total_amount=-12.0),
        make_trip(pickup=None, total_amount=None),
    ]
    assert worked("reversal_netting", green=trips) == {
        ("Green", JANUARY, 1, 12, 1, 2, -5),
        ("Green", None, 0, 0, 0, 0, 0),
    }


def test_fare_total_mismatch_has_one_cent_tolerance(worked):
    green = [
        make_trip(total_amount=total) for total in (12.01, 11.99, 12.02, 11.0, None)
    ]
    green += [make_trip(total_amount=14.0, ehail_fee=2.0)]
    yellow = [make_trip(vendorid=None, airport_fee=1.0, total_amount=13.0)]
    assert worked("fare_total_mismatch", green=green, yellow=yellow) == {
        ("green", 2, 2022, 1, 5, 2, Decimal("-0.98"), 1),
        ("yellow", None, 2022, 1, 1, 0, 0, 0),
    }


def test_late_arrival_report_handles_negative_and_cross_year_lags(worked):
    trips = [
        make_trip(file_year=2021, file_month=12),
        make_trip(),
        make_trip(),
        make_trip(file_year=2023, file_month=2),
        make_trip(pickup=None),
    ]
    assert {row[2:] for row in worked("late_arrival_report", green=trips)} == {
        (-1, 1, 12, 0.25),
        (0, 2, 24, 0.75),
        (13, 1, 12, 1),
    }


def test_late_trip_outlook_accounts_for_rows_over_a_year_late(worked):
    late_partition = {"file_year": 2023, "file_month": 2}
    trips = [make_trip(), make_trip(**late_partition)] * 4 + [
        make_trip(pickup=datetime(2023, 2, 1), **late_partition)
    ] * 3
    assert worked("late_trip_outlook", green=trips) == {
        ("Green", JANUARY, 8, 1, 8),
        ("Green", date(2023, 2, 1), 3, 0.5, 6),
    }


def test_resend_report_compares_only_latest_revision_and_counts_duplicates(worked):
    original = [
        make_trip(0),
        make_trip(1),
        make_trip(1),
        make_trip(2),
        make_trip(3, total_amount=5.0),
        make_trip(9, file_month=2),
    ]
    resent = [
        row | {"revision": 3}
        for row in (
            make_trip(0),
            make_trip(1),
            make_trip(2, payment_type=2),
            make_trip(4, total_amount=7.0),
        )
    ]
    changes = worked(
        "resend_change_report",
        yellow=original,
        resends=[*resent, make_trip(8, revision=2)],
    )
    assert {row[3:] for row in changes} == {
        ("changed", 2, 1, -12),
        ("changed", 1, 1, 0),
        ("removed", 1, 0, -5),
        ("added", 0, 1, 7),
    }


def test_reconciliation_reports_missed_corrections_and_rows_deleted_at_source(worked):
    original = [
        make_trip(0),
        make_trip(0),
        make_trip(1),
        make_trip(pickup=None, file_month=2),
    ]
    resent = [
        make_trip(2, revision=2),
        make_trip(0, revision=3),
        make_trip(1, revision=3, total_amount=20.0),
    ]
    assert worked("fact_source_reconciliation", yellow=original, resends=resent) == {
        (JANUARY, 2, 4, 1, 3, -16),
        (None, 1, 1, 0, 0, 0),
    }


def test_file_inventory_splits_counts_at_month_boundaries_and_prefers_newer_schema(
    worked,
):
    pickup_times = [
        datetime(2021, 12, 31, 23, 59, 59),
        datetime(2022, 1, 1),
        datetime(2022, 1, 31, 23),
        datetime(2022, 2, 1),
    ]
    green = [make_trip(pickup=pickup_time) for pickup_time in [*pickup_times, None]]
    assert worked(
        "raw_file_inventory",
        green=green,
        yellow=[make_trip()] * 2,
        newer=[make_trip(pickup=None)],
    ) == {
        ("green", 2022, 1, 5, pickup_times[0], pickup_times[3], 1, 2, 1, 1),
        ("yellow", 2022, 1, 1, None, None, 0, 0, 0, 1),
    }


def test_schema_drift_report_counts_values_nulled_or_truncated_by_cast(worked):
    green = [
        make_trip(passenger_count=count)
        for count in (None, nan, inf, 2.0**31, 2.0**31 - 1, -0.5, 1.5, 2.0)
    ]
    drift_by_column = {
        row[:2]: row[2:] for row in worked("schema_drift_report", green=green)
    }
    assert drift_by_column["green_trips", "passenger_count"] == (
        "double",
        "int",
        "converted",
        3,
        2,
    )
    assert drift_by_column["green_trips", "lpep_pickup_datetime"] == (
        "timestamp",
        "timestamp",
        "same",
        0,
        0,
    )
    assert drift_by_column["yellow_trips_v2", "district_fee"] == (
        "double",
        None,
        "undeclared",
        0,
        0,
    )


def test_value_drift_compares_across_year_boundary_but_not_across_missing_month(worked):
    fares_by_month = {
        (2021, 12): [1.0, 2.0, 2.0, 4.0],
        (2022, 1): [2.0, 5.0, nan],
        (2022, 3): [9.0],
    }
    green = [
        make_trip(file_year=year, file_month=month, fare_amount=fare, tip_amount=None)
        for (year, month), fares in fares_by_month.items()
        for fare in fares
    ]
    assert worked("monthly_value_drift", green=green) == {
        ("green", 2022, 1, "fare_amount", 2, 4, 0.5),
        ("green", 2022, 1, "trip_distance", 3, 4, 0),
    }
