"""Estimate the meter tariff from metered fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop

from farehouse.functions.times import MINUTE, duration_micros
from farehouse.functions.trips import is_ordinary_ride
from farehouse.services import FILE_COLUMNS

METERED_RATE_CODE = 1
MAX_FARE = 500
MIN_TRIPS = 10
# Rounding error tolerances for 1 - correlation^2 and variance / mean^2, respectively.
COLLINEARITY_TOLERANCE = 1e-12
ZERO_VARIANCE_TOLERANCE = 1e-24


def fit_tariffs(staged: DataFrame) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes by least squares for each monthly file.

    All files are fitted in one aggregation, from their means and covariances. A file with too few
    trips, or whose miles and minutes are constant or collinear, gets nulls.
    """
    rides = staged.filter(is_ordinary_ride())
    metered = rides.filter(
        f"ratecodeid = {METERED_RATE_CODE} AND fare_amount > 0 AND fare_amount <= {MAX_FARE}"
    )
    group_cols = ["taxi_type", *FILE_COLUMNS]
    # d = distance, t = duration, f = fare. Two-letter columns hold their covariances.
    observations = metered.withColumns(
        {
            "d": col("trip_distance"),
            "t": duration_micros() / MINUTE,
            "f": col("fare_amount"),
        }
    )
    moments = observations.groupBy(*group_cols).agg(
        count("*").alias("trips"),
        *[avg(name).alias(name) for name in "dtf"],
        *[
            covar_pop(*pair).alias(pair)
            for pair in ("dd", "tt", "ff", "dt", "df", "tf")
        ],
    )
    has_variance = f"dd > {ZERO_VARIANCE_TOLERANCE} * d * d AND tt > {ZERO_VARIANCE_TOLERANCE} * t * t"
    is_solvable = f"trips >= {MIN_TRIPS} AND {has_variance} AND dd * tt - dt * dt > {COLLINEARITY_TOLERANCE} * dd * tt"
    rates = moments.selectExpr(
        "*",
        f"IF({is_solvable}, dd * tt - dt * dt, NULL) AS determinant",
        "(df * tt - tf * dt) / determinant AS per_mile",
        "(tf * dd - df * dt) / determinant AS per_minute",
    )
    return rates.selectExpr(
        *group_cols,
        "trips",
        "f - per_mile * d - per_minute * t AS base_fare",
        "per_mile",
        "per_minute",
        "IF(determinant IS NULL, NULL, sqrt(greatest(ff - per_mile * df - per_minute * tf, 0))) AS rmse",
    )
