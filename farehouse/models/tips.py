"""Predict which trips get a tip of twenty percent or more. Only card tips are recorded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farehouse.functions.money import to_cents
from farehouse.operators.conform import union_all
from farehouse.operators.zones import with_zone_attributes
from farehouse.scratch import checkpoint
from farehouse.session import create_local_df

CARD_PAYMENT_TYPE = 1
FEATURES = (
    "taxi_type",
    "vendor_id",
    "day_part",
    "fare_band",
    "borough",
    "service_zone",
)


@dataclass(frozen=True)
class TipModel:
    """A logistic regression on service, vendor, time of day, fare band and pickup area."""

    classifier: PipelineModel
    zones: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, zones: DataFrame) -> TipModel:
        """Fit the model on fact rows with a boolean ``generous`` label.

        Trips with the same features and label are aggregated into one weighted row, so the trips are
        scanned once and the solver iterates over a small table. Features are hashed, so null or
        unseen values have no effect.
        """
        grouped = _with_features(trips, zones).groupBy(
            *FEATURES, expr("double(generous) AS label")
        )
        # One pseudo-observation per class keeps the model well defined when training data is scarce.
        prior_rows = create_local_df(
            trips.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
        )
        training_data = checkpoint(union_all([grouped.count(), prior_rows]))
        hasher = FeatureHasher(
            inputCols=FEATURES,
            categoricalCols=FEATURES,
            numFeatures=2**13,
            outputCol="features",
        )
        regression = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=30, tol=1e-3
        )
        return cls(
            PipelineModel([hasher, regression.fit(hasher.transform(training_data))]),
            zones,
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the ``probability`` of a generous tip."""
        scored = self.classifier.transform(_with_features(trips, self.zones))
        return scored.select(
            *trips.columns, vector_to_array(col("probability"))[1].alias("probability")
        )


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    enriched = with_zone_attributes(
        trips,
        zones,
        "pickup_location_id",
        borough="borough",
        service_zone="service_zone",
    )
    return enriched.selectExpr(
        "*",
        "hour(pickup_datetime) div 2 AS day_part",
        "floor(4 * ln(least(greatest(fare_amount, 3), 150))) AS fare_band",
    )


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a pickup time, positive fare and non-negative tip, and add the ``generous`` label."""
    fare = to_cents("fare_amount")
    tip = to_cents("tip_amount")
    card_trips = trips.filter(
        f"payment_type = {CARD_PAYMENT_TYPE} AND pickup_datetime IS NOT NULL"
    ).filter((fare > 0) & (tip >= 0))
    return card_trips.withColumn("generous", 5 * tip >= fare)


def backtest_tips(
    trips: DataFrame, zones: DataFrame, cutoff: date = date(2022, 10, 1)
) -> DataFrame:
    """Train on card trips picked up before ``cutoff`` and score the remaining ones."""
    card_trips = label_card_trips(trips)
    is_train = col("pickup_datetime") < cutoff
    scored = TipModel.fit(card_trips.filter(is_train), zones).predict(
        card_trips.filter(~is_train)
    )
    return scored.select("code_trip", "generous", "probability")
