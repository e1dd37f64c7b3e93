"""Models fitted to a dataset's trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import (
    anomalies,
    duration,
    forecast,
    shifts,
    tariff,
    tips,
    zone_profiles,
)
from farehouse.sources.dataset import Dataset


def fare_tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates for each monthly file."""
    return tariff.fit_tariffs(Dataset(spark, data_dir).staged_files())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted trip durations from October 2022 onward, training on earlier trips."""
    return duration.backtest_durations(Dataset(spark, data_dir).trips())


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a generous tip for card trips from October 2022 onward, training on earlier ones."""
    data = Dataset(spark, data_dir)
    return tips.backtest_tips(data.trips(), data.zones())


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for 1 to 28 December 2022."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_demand(data.trips(), data.zones())


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their time-of-day pickup profile."""
    return zone_profiles.cluster_zones(Dataset(spark, data_dir).trips())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for signs of meter faults or overcharging."""
    data = Dataset(spark, data_dir)
    return anomalies.score_trips(data.trips(keep=["ehail_fee"]), data.zones())


def fleet_shift_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer plausible cab shifts and report the trips, revenue, and occupied and vacant time of each."""
    data = Dataset(spark, data_dir)
    return shifts.cab_shifts(data.trips(), data.zones())


def fleet_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the required fleet size and vacant time per service and day from the inferred shifts."""
    data = Dataset(spark, data_dir)
    return shifts.daily_fleet(data.trips(), data.zones())
