"""Report tests on synthetic trips with hand-computed results: ties, null groups, boundary values and gaps."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

from tests.samples import START, ZONES, make_trip

JANUARY, DAY = date(2022, 1, 1), 24 * 60
MORE_ZONES = [
    *ZONES,
    (1, "N/A", "Field", "Airfield"),
    (2, "Southside", "Strip", "airfield"),
]


def make_route_trip(origin, destination, minute=0, **overrides):
    return make_trip(minute, pulocationid=origin, dolocationid=destination, **overrides)


def test_daily_revenue_lookbacks_include_days_omitted_from_output(worked):
    revenue_by_day = {
        (2021, 1, 2): 5.0,
        (2021, 12, 26): 7.0,
        (2022, 1, 1): 14.0,
        (2022, 2, 10): 100.0,
    }
    trips = [
        make_trip(pickup=datetime(*day), total_amount=total)
        for day, total in revenue_by_day.items()
    ]
    rows = {
        row[1]: row[2:]
        for row in worked(
            "daily_revenue_trend", green=[*trips, make_trip(pickup=None, file_month=3)]
        )
    }
    assert len(rows) == 62 and date(2022, 2, 10) not in rows
    assert rows[JANUARY] == (1, 14, 3.0, 14, 5)
    assert rows[date(2022, 1, 2)] == rows[date(2022, 1, 7)] == (0, 0, 2.0, 14, 0)
    assert rows[date(2022, 1, 8)] == (0, 0, 0.0, 14, 0) and rows[date(2022, 3, 1)] == (
        0,
        0,
        0.0,
        114,
        0,
    )


def test_vendors_with_equal_revenue_share_a_rank(worked):
    trips = [
        make_trip(vendorid=7, store_and_fwd_flag="Y", payment_type=4),
        make_trip(
            vendorid=7, store_and_fwd_flag="y", payment_type=None, total_amount=None
        ),
        make_trip(vendorid=None),
        make_trip(vendorid=3, total_amount=1.0),
        make_trip(vendorid=3, pickup=None),
    ]
    assert worked("vendor_scorecard", green=trips) == {
        (JANUARY, 7, "Helix", 2, 12, 0.5, 0.5, 0.5, 1),
        (JANUARY, None, None, 1, 12, 0.25, 0, 0, 1),
        (JANUARY, 3, None, 1, 1, 0.25, 0, 0, 3),
        (None, 3, None, 1, 12, 1, 0, 0, 1),
    }


def test_tips_round_half_up_to_cents_and_tip_rate_requires_positive_fares(worked):
    trips = [make_trip(tip_amount=tip) for tip in (0.004, 0.005, 14.99)] + [
        make_trip(payment_type=None, fare_amount=-10.0)
    ]
    assert worked("payment_mix_and_tips", yellow=trips) == {
        ("Yellow", JANUARY, 1, "Credit card", 3, 0.75, 30, 15, 0.5, 2),
        ("Yellow", JANUARY, None, None, 1, 0.25, -10, 2, None, 1),
    }


def test_charge_breakdown_lists_every_charge_type_and_reports_refunds_as_positive(
    worked,
):
    trips = [
        make_trip(pickup=None),
        make_trip(pickup=None, fare_amount=-4.0, tip_amount=nan, extra=0.004),
    ]
    rows = worked("charge_breakdown", green=trips)
    assert len(rows) == 8
    nonzero_charges = {row[1:] for row in rows if any(row[3:])}
    assert nonzero_charges == {
        (None, "fare_amount", 1, 10, 4, 6),
        (None, "tip_amount", 1, 2, 0, 2),
    }


def test_distance_band_upper_bound_is_inclusive(worked):
    trips = [
        make_trip(trip_distance=miles)
        for miles in (None, nan, inf, -1.0, 0.0, 1.0, 100.0, 120.0)
    ]
    assert {row[1:] for row in worked("distance_band_economics", green=trips)} == {
        ("unknown", 4, 0.5, 48, None, None),
        ("zero", 1, 0.125, 12, 0, None),
        ("0-1", 1, 0.125, 12, 1, 12),
        ("20-100", 1, 0.125, 12, 100, 0.12),
        ("100+", 1, 0.125, 12, 120, 0.1),
    }


def test_trips_with_unknown_codes_are_retained_with_null_labels(worked):
    unmatched_trip = make_route_trip(
        None, 999, vendorid=3, ratecodeid=None, payment_type=7, store_and_fwd_flag="n"
    )
    code_labels = (
        "Curb Mobility, LLC",
        "Standard rate",
        "Credit card",
        "Not a store and forward trip",
    )
    labels = {
        row[22:]
        for row in worked("trips_with_labels", green=[make_trip(), unmatched_trip])
    }
    assert labels == {(*code_labels, *ZONES[0][1:], *ZONES[1][1:]), (None,) * 10}


def test_weekly_window_end_is_exclusive(worked):
    green = [
        make_trip(pickup=datetime(2022, 1, 10)),
        make_trip(pickup=None),
        make_route_trip(999, 74, pickup=datetime(2022, 1, 10)),
    ]
    rows = worked(
        "stream_borough_weekly_revenue",
        green=green,
        yellow=[make_trip(pickup=datetime(2022, 1, 16, 23, 59))],
    )
    expected_northside = {
        ("Northside", day, 1, 12) for day in range(4, 17) if day != 10
    } | {("Northside", 10, 2, 24)}
    assert {(row[0], row[1].day, *row[2:]) for row in rows} == expected_northside | {
        (None, day, 1, 12) for day in range(4, 11)
    }


def test_rollup_distinguishes_null_groups_from_totals(worked):
    trips = [
        make_route_trip(74, 1),
        make_route_trip(75, 1),
        make_route_trip(None, 1),
        make_route_trip(999, 1, total_amount=-12.0),
    ]
    assert worked("zone_revenue_rollup", green=trips) == {
        ("zone", "Northside", 74, 1, 12, 0.5, 1),
        ("zone", "Northside", 75, 1, 12, 0.5, 1),
        ("zone", None, None, 1, 12, None, 1),
        ("zone", None, 999, 1, -12, None, 2),
        ("borough", "Northside", None, 2, 24, 1, 1),
        ("borough", None, None, 2, 0, 0, 2),
        ("total", None, None, 4, 24, None, 1),
    }


def test_null_borough_matches_return_trips_and_is_distinct_from_na_string(worked):
    trips = [
        make_route_trip(74, None),
        make_route_trip(74, 999),
        make_route_trip(None, 75),
        make_route_trip(74, 75),
        make_route_trip(74, 1),
    ]
    assert worked("borough_flow_matrix", green=trips, zones=MORE_ZONES) == {
        ("Northside", None, 2, 24, 0.5, 1),
        (None, "Northside", 1, 12, 1, 2),
        ("Northside", "Northside", 1, 12, 0.25, 1),
        ("Northside", "N/A", 1, 12, 0.25, 0),
    }


def test_top_routes_breaks_ties_by_lowest_location_ids(worked):
    trips = (
        [make_route_trip(75, 75)] * 2
        + [make_route_trip(74, destination) for destination in range(12)]
        + [make_route_trip(3, 74)]
        + [make_route_trip(None, 74)] * 5
    )
    rows = sorted(
        row[2:]
        for row in worked(
            "top_routes_per_month", green=trips + [make_trip(pickup=None)] * 5
        )
    )
    assert rows[:2] == [
        (1, 75, 75, "Mill Lane", "Mill Lane", 2, 24),
        (2, 3, 74, None, "Old Harbour", 1, 12),
    ]
    assert [row[:3] for row in rows[2:]] == [
        (destination + 3, 74, destination) for destination in range(8)
    ]


def test_trip_within_airport_counts_in_both_directions(worked):
    trips = [
        make_route_trip(1, 1, ratecodeid=2, airport_fee=1.25),
        make_route_trip(2, 1, pickup=None),
        make_route_trip(74, 2),
    ]
    assert worked("airport_trip_report", yellow=trips, zones=MORE_ZONES) == {
        (1, "Field", "from", JANUARY, 1, 1, 12, Decimal("1.25")),
        (1, "Field", "to", JANUARY, 1, 1, 12, Decimal("1.25")),
        (1, "Field", "to", None, 1, 0, 12, 0),
    }


def test_speed_uses_only_trips_within_inclusive_bounds(worked):
    distance_duration_pairs = [
        (81.0, 1),
        (100.0, 180),
        (100.5, 60),
        (0.0, 60),
        (5.0, 181),
        (5.0, 0.5),
    ]
    trips = [
        make_trip(trip_distance=miles, dropoff=make_trip(minutes)["pickup"])
        for miles, minutes in distance_duration_pairs
    ]
    rows = worked("demand_by_weekday_hour", green=[*trips, make_trip(pickup=None)])
    assert len(rows) == 336 and {row for row in rows if row[3:] != (0, 0, None)} == {
        ("Green", 6, 8, 6, 72, 60)
    }


def test_cumulative_zone_net_flow_resets_at_midnight(worked):
    last_hour = datetime(2022, 1, 15, 23)
    midnight = datetime(2022, 1, 16)
    trips = [
        make_route_trip(74, None),
        make_route_trip(74, 74, pickup=last_hour, dropoff=midnight),
    ]
    trips += [make_route_trip(75, 74, pickup=None, dropoff=midnight)]
    assert worked("zone_hourly_net_flow", green=trips) == {
        (74, START.replace(minute=0), 1, 0, -1, -1),
        (74, last_hour, 1, 0, -1, -2),
        (74, midnight, 0, 2, 2, 2),
    }


def test_demand_spike_must_exceed_three_times_trailing_28_day_mean(worked):
    history = {1: (28, 1), 2: (29, 1), 3: (1, 28), 4: (1, 21)}
    trips = [
        make_route_trip(zone, 1, -days_ago * DAY)
        for zone, (days_ago, count) in history.items()
        for _ in range(count)
    ]
    trips += [make_route_trip(zone, 1) for zone in history] * 3 + [
        make_route_trip(5, 1, -DAY),
        make_route_trip(5, 1),
        make_route_trip(5, 1),
    ]
    assert worked("zone_demand_spikes", green=trips) == {
        (1, START.date(), 3, 1, 84),
        (4, START.date(), 3, 21, 4),
    }


def test_matrix_balancing_matches_both_marginals_including_zero_targets(worked):
    seed_trips = [
        make_route_trip(origin, destination, -365 * DAY)
        for origin in (74, 75)
        for destination in (74, 75)
    ] + [make_route_trip(1, 1, -365 * DAY)]
    target_trips = [
        make_route_trip(74, 74),
        make_route_trip(74, 74),
        make_route_trip(74, 75),
        make_route_trip(75, 75),
        make_route_trip(74, 999),
    ]
    assert worked(
        "route_matrix_balancing", green=seed_trips + target_trips, zones=MORE_ZONES
    ) == {
        (74, 74, 1, 2, 1.5),
        (74, 75, 1, 1, 1.5),
        (75, 74, 1, 0, 0.5),
        (75, 75, 1, 1, 0.5),
        (1, 1, 1, 0, 0),
    }


def test_route_with_two_trips_per_thousand_is_a_heavy_hitter(worked):
    trips = (
        [make_route_trip(74, 75)] * 997
        + [make_route_trip(1, 1)] * 2
        + [make_route_trip(75, 74)]
        + [make_route_trip(None, 74)] * 50
    )
    assert worked("approx_heavy_routes", green=trips) == {
        (74, 75, 997, 1000),
        (1, 1, 2, 1000),
    }


def test_wait_times_and_max_wait_cutoff_use_microsecond_precision(worked):
    def make_timestamp(offset_seconds):
        return START + timedelta(seconds=offset_seconds)

    pickups = [
        make_route_trip(74, None, pickup=make_timestamp(seconds))
        for seconds in (0.25, 0.5, 3600.75)
    ]
    dropoffs = [
        make_route_trip(None, 74, dropoff=make_timestamp(seconds))
        for seconds in (0, 0.25, 0.25, 0.749999, 0.75)
    ]
    assert worked("wait_to_next_pickup", green=pickups + dropoffs) == {
        ("Green", 74, 8, 5, 4, (3 * 0.25 + 3600) / 4)
    }
