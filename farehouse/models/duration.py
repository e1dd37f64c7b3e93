"""Predict trip duration from features available at pickup time."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ln

from farehouse.functions.times import MINUTE, duration_micros
from farehouse.functions.trips import is_ordinary_ride
from farehouse.operators.keyed import join_lookup
from farehouse.scratch import materialize

ASSUMED_MINUTES_PER_MILE = 5.0
# Model factors in fitting order. Factors on the same line are fitted in a single pass over the trips.
PASSES = (
    (("distance_band",), ("taxi_type", "traffic_hour")),
    (("pickup_location_id",), ("dropoff_location_id",)),
)
# Pseudo-count that shrinks each effect towards zero.
PRIOR_TRIPS = 3


@dataclass(frozen=True)
class DurationModel:
    """Additive model of log minutes per mile, with distance, hour and zone effects.

    Each effect is the mean residual after applying the earlier effects. The model is a few small
    lookup tables, fitted with aggregations and applied with joins.
    """

    effects: dict[tuple[str, ...], DataFrame]

    @classmethod
    def fit(cls, rides: DataFrame) -> DurationModel:
        """Fit the model on fact rows, which must have a positive distance and duration."""
        residual = (
            ln(duration_micros() / MINUTE) - ln("trip_distance") - col("log_pace")
        )
        smoothed_effect = expr(f"sum(error) / (sum(rides) + {PRIOR_TRIPS}) AS effect")
        effects = {}
        for factors in PASSES:
            grouped = cls(effects).with_log_pace(rides).groupBy(*chain(*factors))
            residual_sums = materialize(
                grouped.agg(F.sum(residual).alias("error"), count("*").alias("rides"))
            )
            for factor in factors:
                effects[factor] = materialize(
                    residual_sums.groupBy(*factor).agg(smoothed_effect)
                )
                with_effect = join_lookup(residual_sums, effects[factor], factor)
                residual_sums = with_effect.withColumn(
                    "error", expr("error - effect * rides")
                ).drop("effect")
        return cls(effects)

    def with_log_pace(self, trips: DataFrame) -> DataFrame:
        """Add the factor columns and the predicted ``log_pace``. Unseen factor values contribute zero."""
        scored = trips.selectExpr(
            "*",
            "floor(8 * ln(least(greatest(trip_distance, 0.05), 40))) AS distance_band",
            "hour(pickup_datetime) + IF(weekday(pickup_datetime) >= 5, 24, 0) AS traffic_hour",
            f"{math.log(ASSUMED_MINUTES_PER_MILE)}D AS log_pace",
        )
        for factor, effects in self.effects.items():
            with_effect = join_lookup(scored, effects, factor, "left")
            scored = with_effect.withColumn(
                "log_pace", expr("log_pace + coalesce(effect, 0)")
            ).drop("effect")
        return scored

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, clamped to [1, 180] for any input."""
        minutes_expr = "least(greatest(exp(log_pace) * trip_distance, 1), 180) AS predicted_minutes"
        return self.with_log_pace(trips).selectExpr(*trips.columns, minutes_expr)


def backtest_durations(trips: DataFrame, cutoff: date = date(2022, 10, 1)) -> DataFrame:
    """Train on ordinary rides picked up before ``cutoff`` and score the remaining ones."""
    rides = trips.filter(is_ordinary_ride())
    is_train = col("pickup_datetime") < cutoff
    scored = DurationModel.fit(rides.filter(is_train)).predict(rides.filter(~is_train))
    return scored.select(
        "code_trip",
        (duration_micros() / MINUTE).alias("actual_minutes"),
        "predicted_minutes",
    )
