"""Forecast daily pickups per zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, expr, lit

from farehouse.operators.zones import filter_known_zones
from farehouse.scratch import materialize

# The citywide level is the mean over this many days before the forecast starts.
LEVEL_DAYS = 28
# Exactly 52 weeks, so year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364
# Half-life of the exponential decay applied to history when estimating zone and weekday shares.
HALF_LIFE_WEEKS = 26
# Pseudo-counts that shrink a zone's weekday profile towards the citywide profile, and last year's
# seasonal ratio towards 1.
WEEKLY_PROFILE_PRIOR_TRIPS = 30
SEASON_PRIOR_TRIPS = 300
# A daily count this many spreads from its zone's median gets a weight of 0.5.
ANOMALY_SPREAD_THRESHOLD = 8
# A seasonal ratio of this size gets a weight of 0.5. Smaller changes get more weight and larger ones
# less, because those more likely reflect an outage or the start of the data than seasonality.
ANOMALY_CHANGE_THRESHOLD = 1.5


def forecast_demand(
    trips: DataFrame, zones: DataFrame, start: date = date(2022, 12, 1), days: int = 28
) -> DataFrame:
    """Return forecast and actual pickups per zone for ``days`` days from ``start``.

    The expected count is the product of recent citywide weekly volume, its change over the same weeks
    last year, and the zone and weekday share. It uses only pickups before ``start``.
    The forecast is the median of a Poisson distribution with that mean, which minimises absolute error.
    """
    valid_trips = filter_known_zones(
        trips.filter("pickup_datetime IS NOT NULL"), zones, "pickup_location_id"
    )
    day_offset = datediff("pickup_datetime", lit(start)).alias("day")
    daily_counts = materialize(
        valid_trips.groupBy(
            expr("bigint(pickup_location_id) AS locationid"), day_offset
        ).agg(count("*").alias("trips"))
    )
    history = _apply_cauchy_weights(daily_counts.filter("day < 0"))
    horizon = zones.selectExpr("locationid", f"explode(sequence(0, {days - 1})) AS day")
    expected = (
        _with_share_of_week(horizon.withColumn("weekday", expr("day % 7")), history)
        .withColumn(
            "mean",
            coalesce(col("share") * _weekly_volume(history, days).scalar(), lit(0.0)),
        )
        .join(daily_counts.filter("day >= 0"), ["locationid", "day"], "left")
    )
    return expected.selectExpr(
        "locationid",
        f"date_add(DATE '{start}', day) AS forecast_date",
        "coalesce(trips, 0) AS actual_trips",
        "double(IF(mean <= ln(2), 0, floor(mean + 1 / 3 - 0.02 / mean))) AS forecast_trips",
    )


def _apply_cauchy_weights(history: DataFrame) -> DataFrame:
    """Shrink each daily count towards the median of its zone's non-zero days, using Cauchy weights.

    Weights fall smoothly from 1, so averages are robust to outliers such as mass duplicates while normal days barely change.
    """
    zone_percentiles = history.groupBy("locationid").agg(
        expr("percentile(trips, array(0.5, 0.9)) AS marks")
    )
    zone_stats = zone_percentiles.selectExpr(
        "locationid",
        "marks[0] AS typical",
        "marks[1] - marks[0] + sqrt(marks[0]) AS spread",
    )
    weight = (
        f"1 / (1 + pow((trips - typical) / ({ANOMALY_SPREAD_THRESHOLD} * spread), 2))"
    )
    adjusted_trips = f"typical + (trips - typical) * {weight} AS trips"
    return history.join(zone_stats, "locationid").selectExpr(
        "locationid", "day", adjusted_trips
    )


def _weekly_volume(history: DataFrame, days: int) -> DataFrame:
    """Return the expected citywide pickups per week as a single-value DataFrame."""
    window_days = min(days, YEAR_DAYS)
    year_ago = -YEAR_DAYS
    volumes = history.agg(
        expr(
            f"sum(IF(day >= -{LEVEL_DAYS}, trips, 0)) / least({LEVEL_DAYS}, -min(day)) AS recent"
        ),
        expr(
            f"sum(IF(day BETWEEN {year_ago - LEVEL_DAYS} AND {year_ago - 1}, trips, 0)) AS before"
        ),
        expr(
            f"sum(IF(day BETWEEN {year_ago} AND {year_ago + window_days - 1}, trips, 0)) * {LEVEL_DAYS} / {window_days} AS after"
        ),
    )
    log_ratio = f"ln((after + {SEASON_PRIOR_TRIPS}) / (before + {SEASON_PRIOR_TRIPS}))"
    return volumes.selectExpr(
        f"7 * recent * exp({log_ratio} / (1 + pow({log_ratio} / ln({ANOMALY_CHANGE_THRESHOLD}), 2)))"
    )


def _with_share_of_week(horizon: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ``share`` of citywide weekly pickups for each row's zone and weekday."""
    decayed_trips = expr(
        f"sum(trips * pow(0.5, ((-day - 1) div 7) / {HALF_LIFE_WEEKS})) AS seen"
    )
    weighted_counts = history.groupBy(
        "locationid", expr("pmod(day, 7) AS weekday")
    ).agg(decayed_trips)
    with_totals = (
        horizon.join(weighted_counts, ["locationid", "weekday"], "left")
        .join(
            weighted_counts.groupBy("locationid").agg(F.sum("seen").alias("in_zone")),
            "locationid",
            "left",
        )
        .join(
            weighted_counts.groupBy("weekday").agg(F.sum("seen").alias("on_weekday")),
            "weekday",
            "left",
        )
        .withColumn(
            "total", weighted_counts.selectExpr("nullif(sum(seen), 0)").scalar()
        )
        .withColumn("usual", expr("in_zone * on_weekday / total"))
    )
    weekday_factor = f"(coalesce(seen, 0) + {WEEKLY_PROFILE_PRIOR_TRIPS}) / (usual + {WEEKLY_PROFILE_PRIOR_TRIPS})"
    return with_totals.selectExpr(
        *horizon.columns, f"usual / total * {weekday_factor} AS share"
    )
