"""Tests for models against exact solutions, synthetic ground truth, and held-out trips."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from farehouse.models.anomalies import score_trips
from farehouse.models.duration import backtest_durations
from farehouse.models.forecast import forecast_demand
from farehouse.models.shifts import cab_shifts, daily_fleet
from farehouse.models.tariff import fit_tariffs
from farehouse.models.tips import backtest_tips
from farehouse.models.zone_profiles import cluster_zones
from farehouse.plans.models import queries
from farehouse.reports.demand import peak_concurrency
from farehouse.services import YELLOW
from farehouse.session import create_local_df
from farehouse.sources.dataset import Dataset
from tests.comparison import to_tuples, query_trips
from tests.samples import (
    START,
    row_multiset,
    make_fact_df,
    staged,
    make_trip,
    values,
    make_zones_df,
)

AFTER_CUTOFF_MINUTES = 300 * 24 * 60


def make_trip_with_duration(minute: float, minutes: float, **overrides) -> dict:
    return make_trip(
        minute, dropoff=START + timedelta(minutes=minute + minutes), **overrides
    )


def test_tariffs_match_least_squares_solution(spark, data_dir):
    samples_by_file = query_trips(
        data_dir,
        """SELECT taxi_type, file_year, file_month, list([1, trip_distance, minutes, fare_amount])
           FROM (SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60e6 AS minutes FROM monthly_rows)
           WHERE ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0
             AND trip_distance <= 100 AND minutes BETWEEN 1 AND 180
           GROUP BY ALL""",
    )
    actual = sorted(queries.fare_tariff_regression(spark, data_dir).collect())
    for row, (*file_key, samples) in zip(actual, sorted(samples_by_file), strict=True):
        samples = np.array(samples)
        coefficients, rss, rank, _ = np.linalg.lstsq(samples[:, :3], samples[:, 3])
        expected = (
            [*coefficients, np.sqrt(rss[0] / len(samples))]
            if rank == 3 and len(samples) >= 10
            else [None] * 4
        )
        assert list(row) == pytest.approx(
            [*file_key, len(samples), *expected], abs=1e-7
        )


def test_tariff_is_null_for_too_few_trips_or_collinear_features(spark):
    too_few_trips = [
        make_trip_with_duration(0, n * n, trip_distance=float(n)) for n in range(1, 10)
    ]
    same_speed_trips = [
        make_trip_with_duration(0, 3 * n, trip_distance=0.1 * n, file_month=2)
        for n in range(1, 30)
    ]
    same_distance_trips = [
        make_trip_with_duration(0, n, trip_distance=m / 7, file_month=m)
        for n in range(1, 90)
        for m in range(3, 13)
    ]
    tariffs_df = fit_tariffs(
        staged(
            spark, too_few_trips + same_speed_trips + same_distance_trips
        ).repartition(7)
    )
    assert row_multiset(tariffs_df, "base_fare", "per_mile", "per_minute", "rmse") == {
        (None,) * 4: 12
    }


def test_duration_model_halves_mae_of_median_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ((train_median, holdout_count),) = query_trips(
        data_dir,
        """SELECT median(seconds / 60) FILTER (pickup_datetime < '2022-10-01'),
                  count(*) FILTER (pickup_datetime >= '2022-10-01')
           FROM trips WHERE trip_distance > 0 AND trip_distance <= 100 AND seconds BETWEEN 60 AND 10800""",
    )
    _, actual, predicted = np.array(
        queries.trip_duration_model(spark, data_dir).collect()
    ).T
    assert len(actual) == holdout_count and (predicted > 0).all()
    assert (
        np.abs(actual - predicted).mean() <= 0.5 * np.abs(actual - train_median).mean()
    )


@pytest.mark.parametrize("history", [[], [make_trip(), make_trip(vendorid=None)]])
def test_predictions_avoid_target_leakage_and_handle_unseen_inputs(spark, history):
    unseen_features = {
        "vendorid": None,
        "pulocationid": None,
        "dolocationid": 999,
        "trip_distance": 100.0,
    }
    holdout_trips = [
        make_trip_with_duration(
            AFTER_CUTOFF_MINUTES, 5, tip_amount=0.0, **unseen_features
        ),
        make_trip_with_duration(
            AFTER_CUTOFF_MINUTES, 170, tip_amount=9.0, **unseen_features
        ),
    ]
    trips_df = make_fact_df(spark, history + holdout_trips)
    first, second = values(backtest_durations(trips_df), "predicted_minutes")
    assert 1 <= first == second <= 180
    first, second = values(backtest_tips(trips_df, make_zones_df(spark)), "probability")
    assert 0 < first == second < 1


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(spark, data_root):
    _, labels, probabilities = np.array(
        queries.tip_propensity_model(spark, f"{data_root}/sf0.01").collect()
    ).T
    auc = (
        np.sign(
            np.subtract.outer(probabilities[labels == 1], probabilities[labels == 0])
        ).mean()
        + 1
    ) / 2
    assert auc >= 0.65
    assert abs(probabilities.mean() - labels.mean()) <= 0.05


@pytest.mark.parametrize("start", [date(2022, 12, 1), date(2022, 6, 15)])
def test_forecast_outperforms_trailing_mean_baseline(spark, data_root, start):
    dataset = Dataset(spark, f"{data_root}/sf0.1")
    day_offsets_sql = f"SELECT pickup_location_id, pickup_datetime::DATE - DATE '{start}' AS day FROM trips"
    counts = Counter(
        query_trips(dataset.folder, f"{day_offsets_sql} WHERE day BETWEEN -28 AND 27")
    )
    rows = forecast_demand(dataset.trips(), dataset.zones(), start).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 28 * dataset.zones().count()
    assert all(
        actual == counts[zone, (day - start).days] and predicted >= 0
        for zone, day, actual, predicted in rows
    )
    baseline_error = sum(
        abs(
            row.actual_trips
            - sum(counts[row.locationid, day] for day in range(-28, 0)) / 28
        )
        for row in rows
    )
    assert (
        sum(abs(row.actual_trips - row.forecast_trips) for row in rows)
        <= 0.95 * baseline_error
    )


def test_forecast_is_robust_to_single_outlier_day(spark):
    days = [
        datetime(2022, 12, 1) - timedelta(days=days_ago) for days_ago in range(1, 141)
    ]
    history = [
        make_trip(pickup=day, pulocationid=zone) for day in days for zone in (74, 75)
    ] * 3
    forecast_df = forecast_demand(
        make_fact_df(spark, history + [make_trip(pickup=days[50])] * 2000),
        make_zones_df(spark),
    )
    assert set(values(forecast_df, "forecast_trips")) == {3.0}


def test_seasonality_is_damped_smoothly_as_prior_year_change_grows(spark):
    def get_max_forecast(prior_year_daily_trips):
        volumes = dict.fromkeys([*range(-392, -364), *range(-28, 0)], 100)
        volumes |= dict.fromkeys(range(-364, -336), prior_year_daily_trips)
        days = [
            datetime(2022, 12, 1) + timedelta(days=offset)
            for offset, count in volumes.items()
            for _ in range(count)
        ]
        trips_df = create_local_df(
            spark,
            [(74, day) for day in days],
            "pickup_location_id int, pickup_datetime timestamp",
        )
        return max(
            values(forecast_demand(trips_df, make_zones_df(spark)), "forecast_trips")
        )

    below_threshold = get_max_forecast(154)
    above_threshold = get_max_forecast(157)
    assert below_threshold > 110 and abs(above_threshold - below_threshold) <= 1


def test_forecast_ignores_pickups_after_cutoff(spark):
    history = [make_trip(pickup=datetime(2022, 11, day)) for day in range(1, 31)] * 3
    future_trips = [
        make_trip(pickup=datetime(2022, 12, 1), pulocationid=zone) for zone in (74, 75)
    ] * 50
    forecast_df = forecast_demand(
        make_fact_df(spark, history + future_trips), make_zones_df(spark)
    )
    assert row_multiset(forecast_df, "locationid", "forecast_trips") == {
        (74, 3.0): 28,
        (75, 0.0): 28,
    }


def test_each_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    query = """SELECT pickup_location_id, list(hour(pickup_datetime)) FROM trips
               WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
               GROUP BY ALL HAVING count(*) >= 24"""
    zone_hours = sorted(query_trips(data_dir, query))
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zone_hours]
    )
    actual = sorted(queries.zone_profile_clusters(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (zone, len(hours)) for zone, hours in zone_hours
    ]
    zone_ids, _, assignments, actual_distances = np.array(actual).T
    cluster_ids = sorted(set(assignments))
    assert len(cluster_ids) == 4 and all(
        zone_ids[assignments == cluster_id].min() == cluster_id
        for cluster_id in cluster_ids
    )
    distances = np.array(
        [
            np.linalg.norm(
                profiles - profiles[assignments == cluster_id].mean(axis=0), axis=1
            )
            for cluster_id in cluster_ids
        ]
    )
    assert actual_distances == pytest.approx(
        [
            distances[cluster_ids.index(cluster_id), i]
            for i, cluster_id in enumerate(assignments)
        ],
        abs=1e-9,
    )
    assert actual_distances == pytest.approx(distances.min(axis=0), abs=1e-9)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    pickup_minutes_by_zone = {1: (0, 60, 120), 2: (0, 60, 120), 3: (600,)}
    trips = [
        make_trip(minute, pulocationid=zone)
        for zone, minutes in pickup_minutes_by_zone.items()
        for minute in minutes
    ] * 24
    assert values(cluster_zones(make_fact_df(spark, trips)), "cluster_id") == [1, 1, 3]


def test_only_injected_anomalies_are_flagged_with_expected_reasons(spark):
    def make_metered_trip(minute, miles, minutes, fare_multiplier=1.0, **overrides):
        fare = round(fare_multiplier * (3 + 2 * miles + 0.3 * minutes), 2)
        amounts = {"fare_amount": fare, "tip_amount": 0.0, "total_amount": fare}
        return make_trip_with_duration(
            minute, minutes, trip_distance=miles, **amounts | overrides
        )

    rng = random.Random(4)
    normal_trips = [
        make_metered_trip(
            n, rng.uniform(2.2, 3.4), rng.uniform(11, 19), rng.choice([1, 1, -1])
        )
        for n in range(400)
    ]
    normal_trips.append(make_metered_trip(0, 2.5, 15, congestion_surcharge=2.4))
    normal_trips.append(
        make_metered_trip(
            0, 2.5, 15, congestion_surcharge=0.0, ehail_fee=1.95, total_amount=14.45
        )
    )
    normal_trips.append(make_metered_trip(0, 2.5, 15, ratecodeid=4))
    anomalies_by_reason = {
        "overcharge": make_metered_trip(0, 2.5, 15, fare_multiplier=3, ratecodeid=6),
        "undercharge": make_metered_trip(0, 2.5, 15, fare_multiplier=0.2),
        "detour": make_metered_trip(0, 20.0, 100),
        "too_fast": make_metered_trip(0, 3.0, 1, fare_multiplier=1.4),
        "clock_fault": make_metered_trip(0, 2.5, 15, pickup=None),
        "odometer_fault": make_metered_trip(0, 0.0, 15),
        "padded_total": make_metered_trip(
            0, 2.5, 15, total_amount=50.0, congestion_surcharge=0.0
        ),
    }
    tagged_anomalies = [
        row | {"vendorid": 100 + i}
        for i, row in enumerate(anomalies_by_reason.values())
    ]
    trips_df = make_fact_df(spark, normal_trips + tagged_anomalies, keep=["ehail_fee"])
    scores = score_trips(trips_df, make_zones_df(spark)).orderBy("vendor_id").collect()
    assert [row.reason for row in scores] == [None] * len(normal_trips) + list(
        anomalies_by_reason
    )


def test_green_trip_is_not_flagged_as_padded_without_ehail_fee_column(spark):
    padded_trips = [make_trip(total_amount=50.0, congestion_surcharge=0.0)]
    scores_df = score_trips(
        make_fact_df(spark, padded_trips).union(
            make_fact_df(spark, padded_trips, YELLOW)
        ),
        make_zones_df(spark),
    )
    assert row_multiset(scores_df, "taxi_type", "reason") == {
        ("Green", None): 1,
        ("Yellow", "padded_total"): 1,
    }


def test_every_trip_gets_one_finite_anomaly_score(spark, data_dir):
    scores = (
        queries.trip_anomaly_scores(spark, data_dir)
        .select("code_trip", "anomaly_score")
        .collect()
    )
    assert Counter(row[:1] for row in scores) == Counter(
        query_trips(data_dir, "SELECT code_trip FROM trips")
    )
    assert all(0 <= row.anomaly_score < np.inf for row in scores)


def simulate_dispatch(rides: list[tuple]) -> dict[int, int]:
    """Map each ride's index to the index of the same cab's previous ride, if it has one."""
    predecessors = {}
    for location_level, min_gap in (
        (0, timedelta(minutes=1)),
        (1, timedelta(minutes=10)),
    ):
        events, matched_dropoffs = [], set(predecessors.values())
        for ride_idx, (
            service,
            trip_key,
            pickup,
            dropoff,
            origins,
            destinations,
        ) in enumerate(rides):
            if ride_idx not in matched_dropoffs:
                events.append(
                    (
                        dropoff + min_gap,
                        False,
                        trip_key,
                        ride_idx,
                        (service, destinations[location_level]),
                    )
                )
            if ride_idx not in predecessors:
                events.append(
                    (
                        pickup,
                        True,
                        trip_key,
                        ride_idx,
                        (service, origins[location_level]),
                    )
                )
        idle_cabs = defaultdict(list)
        for event_time, is_pickup, _, ride_idx, match_key in sorted(
            event for event in events if event[4][1] is not None
        ):
            if not is_pickup:
                idle_cabs[match_key].append(ride_idx)
            elif idle_cabs[match_key] and event_time - rides[idle_cabs[match_key][-1]][
                3
            ] <= timedelta(hours=1):
                predecessors[ride_idx] = idle_cabs[match_key].pop()
    return predecessors


def test_shifts_match_sequential_dispatch_simulation(spark, data_dir):
    rides = query_trips(
        data_dir,
        """SELECT DISTINCT taxi_type, code_trip, pickup_datetime, dropoff_datetime,
                  [pickup_location_id::VARCHAR, p.borough], [dropoff_location_id::VARCHAR, d.borough]
           FROM trips
           LEFT JOIN zone_lookup p ON p.locationid = pickup_location_id
           LEFT JOIN zone_lookup d ON d.locationid = dropoff_location_id
           WHERE seconds > 0 AND seconds <= 86400""",
    )
    predecessors = simulate_dispatch(rides)
    successors = {prev_idx: next_idx for next_idx, prev_idx in predecessors.items()}
    expected = Counter()
    for head_idx in set(range(len(rides))) - set(predecessors):
        chain, rides_by_shift = [head_idx], defaultdict(list)
        while chain[-1] in successors:
            chain.append(successors[chain[-1]])
        for ride_idx in chain:
            rides_by_shift[
                (rides[ride_idx][2] - rides[head_idx][2]) // timedelta(hours=12)
            ].append(rides[ride_idx])
        expected.update(
            (*shift_rides[0][:3], shift_rides[-1][3], len(shift_rides))
            for shift_rides in rides_by_shift.values()
        )
    shifts = to_tuples(queries.fleet_shift_chains(spark, data_dir).filter("chained"))
    assert predecessors and Counter(shift[:5] for shift in shifts) == expected


def test_fleet_size_equals_peak_concurrent_shifts(spark):
    return_route = {"pulocationid": 75, "dolocationid": 74}
    trips = [
        make_trip(0),
        make_trip(0),
        make_trip(45, **return_route),
        make_trip(20),
        make_trip(300),
    ]
    fleet_df = daily_fleet(make_fact_df(spark, trips), make_zones_df(spark))
    daily_stats = fleet_df.select(
        "cabs_needed", "shifts", "trips", "occupied_hours", col("empty_hours") * 60
    ).first()
    assert daily_stats == pytest.approx((1, 3, 4, 1.0, 10.0))


def test_shift_ends_twelve_hours_after_start_regardless_of_time_of_day(spark):
    consecutive_trips = [make_trip(5 + 25 * i, dolocationid=74) for i in range(60)]
    shifts_df = cab_shifts(make_fact_df(spark, consecutive_trips), make_zones_df(spark))
    assert [row.trips for row in shifts_df.orderBy("shift_start").collect()] == [
        29,
        29,
        2,
    ]


def test_shift_revenue_counts_each_ride_once_including_unchained_rides(spark):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(300),
        make_trip(300, total_amount=-12.0),
        make_trip(pickup=None, total_amount=5.0),
    ]
    shifts_df = cab_shifts(make_fact_df(spark, trips), make_zones_df(spark))
    assert row_multiset(shifts_df, "chained", "trips", "revenue") == {
        (True, 1, 12): 1,
        (True, 1, 0): 1,
        (False, 1, 5): 1,
    }


def test_fleet_size_is_at_least_peak_concurrent_trips(spark, data_root):
    dataset = Dataset(spark, f"{data_root}/sf0.01")
    fleet_rows = daily_fleet(dataset.trips(), dataset.zones()).collect()
    peak_rows = peak_concurrency(dataset.trips()).collect()
    fleet_sizes = {
        (row.taxi_type, row.shift_date): row.cabs_needed for row in fleet_rows
    }
    assert all(
        fleet_sizes[row.taxi_type, row.trip_date] >= row.peak_trips for row in peak_rows
    )
