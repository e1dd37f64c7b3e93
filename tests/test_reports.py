"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from farehouse.quality.duplicates import near_duplicates
from farehouse.quality.feeds import expected_late_trips, feed_gaps
from farehouse.reports.cube import revenue_cube
from farehouse.reports.demand import waits_for_pickup
from farehouse.reports.growth import revenue_bridge
from farehouse.reports.revenue import revenue_deciles
from farehouse.services import FILE_COLUMNS
from tests.samples import START, row_multiset, make_fact_df, make_trip, values

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_YEAR = 365 * MINUTES_PER_DAY


def test_revenue_bridge_separates_volume_price_and_mix_effects(spark):
    prior_year_trips = [
        make_trip(total_amount=10.0),
        make_trip(pulocationid=75, total_amount=30.0),
    ]
    current_year_trips = [make_trip(MINUTES_PER_YEAR, total_amount=11.0)] + [
        make_trip(MINUTES_PER_YEAR, pulocationid=75, total_amount=30.0)
    ] * 3
    assert revenue_bridge(
        make_fact_df(spark, prior_year_trips + current_year_trips)
    ).collect() == [("Green", date(2023, 1, 1), 61, 40, 1, 20)]


def test_late_arrivals_for_latest_month_are_estimated_from_previous_month(spark):
    trips = (
        [make_trip()] * 4
        + [make_trip(file_month=2)]
        + [make_trip(31 * MINUTES_PER_DAY, file_month=2)] * 8
    )
    estimates_df = expected_late_trips(
        make_fact_df(spark, trips, keep=list(FILE_COLUMNS))
    )
    assert row_multiset(
        estimates_df, "trips_so_far", "completeness", "expected_trips"
    ) == {(5, 1, 5): 1, (8, 0.8, 10): 1}


def test_payment_rollup_counts_restated_trip_as_one_distinct_trip(spark):
    cube_df = revenue_cube(
        make_fact_df(spark, [make_trip(), make_trip(payment_type=4), make_trip(1)])
    ).filter("rolled_up >= 30")
    assert row_multiset(cube_df, "payment_type", "trips", "distinct_trips") == {
        (1, 2, 2): 1,
        (4, 1, 1): 1,
        (None, 3, 2): 1,
    }


@pytest.mark.parametrize("count, deciles", [(3, [1, 4, 7]), (20, list(range(1, 11)))])
def test_tied_amounts_are_split_across_deciles(spark, count, deciles):
    deciles_df = revenue_deciles(make_fact_df(spark, [make_trip()] * count))
    assert row_multiset(deciles_df, "decile", "trips") == {
        (decile, count // len(deciles)): 1 for decile in deciles
    }


def test_feed_gap_must_exceed_six_hours(spark):
    assert values(
        feed_gaps(make_fact_df(spark, [make_trip(0), make_trip(360), make_trip(750)])),
        "gap_hours",
    ) == [6.5]


def test_near_duplicates_match_transitively_and_skip_groups_of_only_exact_duplicates(
    spark,
):
    groups_df = near_duplicates(
        make_fact_df(
            spark, [make_trip(minute) for minute in (0, 0, 0.9, 1.9, 2.9, 4, 4)]
        )
    )
    assert [
        (row.last_pickup - row.first_pickup, row.row_count)
        for row in groups_df.collect()
    ] == [(timedelta(minutes=2.9), 5)]


def test_wait_of_exactly_one_hour_is_counted_across_time_buckets(spark):
    dropoff = START.replace(hour=11, minute=59)
    arrivals = [make_trip(dropoff=dropoff), make_trip(dropoff=dropoff)]
    pickups = [
        make_trip(
            pickup=dropoff + timedelta(minutes=wait), dropoff=None, pulocationid=75
        )
        for wait in (0, 60, 60)
    ]
    assert waits_for_pickup(make_fact_df(spark, arrivals + pickups)).collect() == [
        ("Green", 75, 11, 2, 2, 3600.0)
    ]
