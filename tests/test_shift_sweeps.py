"""Tests for chaining rides into shifts one time window (sweep) at a time, using synthetic data."""

import random
from datetime import timedelta

import pytest

from farehouse.functions.times import HOUR
from farehouse.models import shifts
from farehouse.scratch import materialize
from tests.event_log import recorded
from tests.samples import (
    START,
    ZONES,
    row_multiset,
    make_fact_df,
    make_trip,
    make_zones_df,
)

NUM_RIDES = 6000


@pytest.fixture(scope="module")
def city(spark):
    """Return trips and zones for four high-volume days, with duplicate, zero-duration, and very long rides."""
    rng = random.Random(1)
    rides = []
    zone_ids = [74, 75, 76, 77, 999, None]
    for _ in range(NUM_RIDES):
        minute = rng.randrange(4 * 24 * 60)
        duration = (
            rng.choice([0, 700, 1440]) if rng.random() < 0.02 else rng.randrange(1, 40)
        )
        route = {
            "pulocationid": rng.choice(zone_ids),
            "dolocationid": rng.choice(zone_ids),
        }
        rides.append(
            make_trip(
                minute, dropoff=START + timedelta(minutes=minute + duration), **route
            )
        )
    zones_df = make_zones_df(
        spark,
        [*ZONES, (76, "Northside", "Quay", "Core"), (77, "Southside", "Dock", "Core")],
    )
    return materialize(make_fact_df(spark, rides + rides[:50])), zones_df


def test_long_chains_avoid_repeated_shuffles(spark, city, tmp_path):
    with recorded(spark, tmp_path) as metrics:
        shifts.cab_shifts(*city).collect()
    assert metrics.shuffled_rows < 3 * NUM_RIDES


def test_shifts_are_independent_of_sweep_duration_and_row_limit(city, monkeypatch):
    expected = row_multiset(shifts.cab_shifts(*city))
    monkeypatch.setattr(shifts, "SWEEP", HOUR)
    assert row_multiset(shifts.cab_shifts(*city)) == expected
    monkeypatch.setattr(shifts, "MOST_PER_SWEEP", 10)
    assert row_multiset(shifts.cab_shifts(*city)) == expected


def test_daily_fleet_avoids_repeated_shuffles(spark, city, tmp_path):
    with recorded(spark, tmp_path) as metrics:
        shifts.daily_fleet(*city).collect()
    assert metrics.shuffled_rows < 5 * NUM_RIDES


def test_skewed_day_does_not_increase_shuffle_for_other_days(
    spark, city, tmp_path, monkeypatch
):
    trips_df, zones_df = city
    trips_df = materialize(
        trips_df.unionByName(
            make_fact_df(spark, [make_trip(10 * 24 * 60)] * (NUM_RIDES + 1))
        )
    )
    columns = ["shift_date", "cabs_needed", "shifts", "trips", "unchained_trips"]
    expected = row_multiset(shifts.daily_fleet(trips_df, zones_df), *columns)
    monkeypatch.setattr(shifts, "MOST_PER_SWEEP", NUM_RIDES)
    with recorded(spark, tmp_path) as metrics:
        assert (
            row_multiset(shifts.daily_fleet(trips_df, zones_df), *columns) == expected
        )
    assert metrics.shuffled_rows < 5 * NUM_RIDES


def test_shifts_continue_across_skewed_and_normal_days(spark, city, monkeypatch):
    trips_df, zones_df = city
    midnight = (24 - START.hour) * 60 - START.minute
    duplicates = [
        make_trip(midnight + 12 * 60),
        make_trip(midnight + 36 * 60),
    ] * NUM_RIDES
    # The trip key hash skips nulls, so each pair collides. Both trips end at the same time, just before midnight.
    colliding_trips = [
        make_trip(
            midnight + day * 24 * 60 - 16,
            trip_distance=None,
            dolocationid=500,
            **overrides
        )
        for day in range(3)
        for overrides in (
            {"passenger_count": 74, "pulocationid": None},
            {"passenger_count": None, "pulocationid": 74},
        )
    ]
    next_day_trips = [
        make_trip(midnight + day * 24 * 60 + 5, pulocationid=500) for day in range(3)
    ]
    trips_df = materialize(
        trips_df.unionByName(
            make_fact_df(spark, duplicates + colliding_trips + next_day_trips)
        )
    )
    expected = row_multiset(shifts.cab_shifts(trips_df, zones_df))
    monkeypatch.setattr(shifts, "MOST_PER_SWEEP", NUM_RIDES)
    assert len(row_multiset(make_fact_df(spark, colliding_trips), "code_trip")) == 3
    assert row_multiset(shifts.cab_shifts(trips_df, zones_df)) == expected
