"""Detect anomalous trips by comparing their fare, distance and duration with peer group baselines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from farehouse.functions.conversions import finite_or_null
from farehouse.functions.money import CHARGES
from farehouse.functions.times import MINUTE, duration_micros
from farehouse.functions.trips import ROUTE
from farehouse.operators.keyed import join_lookup
from farehouse.operators.zones import with_zone_attributes
from farehouse.scratch import materialize
from farehouse.services import GREEN
from farehouse.session import run_in_parallel

# Scores are robust z-scores. Trips at or above this threshold are flagged.
THRESHOLD = 5.0
# Fixed scores for an impossible meter reading and for a total that exceeds its itemised charges.
IMPOSSIBLE_SCORE = 10.0
PADDED_SCORE = 5.0

# Shrinkage strength: with this many peers, a group's baseline has the same weight as the next broader group's.
PRIOR_PEERS = 5
# The broadest peer group, containing all trips.
GLOBAL_PEER_GROUP = ("everyone",)
# Log values are binned in steps of 1% and clipped to bound the number of bins.
STEPS = 100
LOG_LIMIT = 20
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Measure:
    """A log-scale metric compared within peer groups. ``peers`` is ordered from narrowest to broadest."""

    name: str
    value: str
    peers: tuple[tuple[str, ...], ...]
    least_spread: float
    too_high: str
    too_low: str

    @property
    def deviation(self) -> str:
        return f"{self.name}_deviation"


MEASURES = (
    Measure(
        "fare",
        # Fare per mile, counting the base fare as two miles so that trips of any length are comparable.
        "ln(fare) - ln(2 + IF(miles BETWEEN 0 AND 500, miles, 0))",
        (
            ("ratecodeid", "year", "distance_band", "duration_band"),
            ("ratecodeid", "distance_band"),
            ("distance_band",),
            GLOBAL_PEER_GROUP,
        ),
        0.08,
        "overcharge",
        "undercharge",
    ),
    Measure(
        "distance",
        "ln(miles)",
        (ROUTE, ("from_borough", "to_borough"), GLOBAL_PEER_GROUP),
        0.2,
        "detour",
        "distance_too_short",
    ),
    Measure(
        "pace",
        "ln(minutes) - ln(miles)",
        (("distance_band",), GLOBAL_PEER_GROUP),
        0.2,
        "too_slow",
        "too_fast",
    ),
)


@dataclass(frozen=True)
class AnomalyModel:
    """The median and spread of each measure per peer group, estimated from quartiles for robustness to outliers."""

    norms: dict[tuple[Measure, tuple[str, ...]], DataFrame]
    zones: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, zones: DataFrame) -> AnomalyModel:
        features_df = _with_features(trips, zones)
        spark = trips.sparkSession
        histogram_dfs = run_in_parallel(
            spark,
            lambda measure: materialize(_build_histograms(features_df, measure)),
            MEASURES,
        )
        histograms = dict(zip(MEASURES, histogram_dfs))
        groups = [
            (measure, peer_cols) for measure in MEASURES for peer_cols in measure.peers
        ]
        baselines = run_in_parallel(
            spark,
            lambda group: materialize(
                _compute_peer_baselines(histograms[group[0]], *group)
            ),
            groups,
        )
        return cls(dict(zip(groups, baselines)), zones)

    def score(self, trips: DataFrame) -> DataFrame:
        """Add each measure's signed deviation, the strongest anomaly signal as ``anomaly_score``, and its ``reason``.

        Each group's baseline is shrunk toward the next broader group's, so trips without close peers are
        still scored. A reversal is scored like the charge it reverses. ``reason`` is null unless
        ``is_anomaly``. Green taxi trips are checked for inflated totals only if ``ehail_fee`` is an input column.
        """
        df = _with_features(trips, self.zones)
        for measure in MEASURES:
            df = df.withColumns({"centre": lit(None), "spread": lit(None)})
            for peer_cols in reversed(measure.peers):
                df = join_lookup(df, self.norms[measure, peer_cols], peer_cols, "left")
                shrinkage_sql = "coalesce(norm.trust * norm.{0} + (1 - norm.trust) * {0}, norm.{0}, {0})"
                df = df.withColumns(
                    {
                        name: expr(shrinkage_sql.format(name))
                        for name in ("centre", "spread")
                    }
                )
                df = df.drop("norm")
            df = df.withColumn(
                measure.deviation, expr(f"(log_{measure.name} - centre) / spread")
            )
        deviation_cols = [measure.deviation for measure in MEASURES]
        reason_clauses = [
            f"WHEN {measure.deviation} THEN '{measure.too_high}' WHEN -{measure.deviation} THEN '{measure.too_low}'"
            for measure in MEASURES
        ]
        return df.selectExpr(
            *trips.columns,
            *deviation_cols,
            f"greatest(fault_score, {', '.join(f'abs({name})' for name in deviation_cols)}) AS anomaly_score",
            f"anomaly_score >= {THRESHOLD} AS is_anomaly",
            f"IF(is_anomaly, CASE anomaly_score {' '.join(reason_clauses)} ELSE fault END, NULL) AS reason",
        )


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the measures, the peer group columns and the rule-based ``fault``, which needs no peer comparison."""
    metrics_df = trips.withColumns(
        {
            "fare": F.abs(finite_or_null("fare_amount")),
            "miles": finite_or_null("trip_distance"),
            "minutes": duration_micros() / MINUTE,
        }
    )
    # Meters often omit the congestion surcharge from either the total or the line items, so only a
    # total that exceeds fully itemised charges is a fault.
    charges_sql = " + ".join(
        name if name == "congestion_surcharge" else f"coalesce({name}, 0)"
        for name in CHARGES
    )
    ehail_fee_sql = (
        "coalesce(ehail_fee, 0)"
        if "ehail_fee" in trips.columns
        else f"IF(taxi_type = '{GREEN.label}', NULL, 0)"
    )
    features_df = metrics_df.selectExpr(
        "*",
        "taxi_type IS NOT NULL AS everyone",
        *[f"{measure.value} AS log_{measure.name}" for measure in MEASURES],
        "year(pickup_datetime) AS year",
        "floor(4 * ln(miles)) AS distance_band",
        "floor(3 * ln(minutes)) AS duration_band",
        f"""CASE WHEN (minutes > 0 AND minutes <= 24 * 60) IS NOT TRUE THEN 'clock_fault'
                 WHEN (miles > 0 AND miles <= 500) IS NOT TRUE THEN 'odometer_fault'
                 WHEN (fare > 0) IS NOT TRUE THEN 'no_fare'
                 WHEN abs(total_amount) > abs({charges_sql} + {ehail_fee_sql}) + 0.015 THEN 'padded_total' END AS fault""",
        f"IF(fault IS NULL, 0D, IF(fault = 'padded_total', {PADDED_SCORE}D, {IMPOSSIBLE_SCORE}D)) AS fault_score",
    )
    enriched_df = with_zone_attributes(
        features_df, zones, "pickup_location_id", from_borough="borough"
    )
    return with_zone_attributes(
        enriched_df, zones, "dropoff_location_id", to_borough="borough"
    )


def _build_histograms(features_df: DataFrame, measure: Measure) -> DataFrame:
    """Count trips per bin (``step``) of the measure, grouped by all of its peer group columns."""
    bin_col = expr(
        f"rint(least(greatest(log_{measure.name}, -{LOG_LIMIT}), {LOG_LIMIT}) * {STEPS}) / {STEPS} AS step"
    )
    group_cols = dict.fromkeys(
        name for peer_cols in measure.peers for name in peer_cols
    )
    return (
        features_df.filter(f"log_{measure.name} IS NOT NULL")
        .groupBy(*group_cols, bin_col)
        .count()
    )


def _compute_peer_baselines(
    histograms: DataFrame, measure: Measure, peer_cols: tuple[str, ...]
) -> DataFrame:
    """Compute each peer group's baseline (``norm``): its median, spread and size-based shrinkage weight (``trust``)."""
    stats_df = histograms.groupBy(*peer_cols).agg(
        expr("sum(count) - 1 AS others"),
        expr("percentile(step, array(0.25, 0.5, 0.75), count) AS quartiles"),
    )
    spread_sql = f"greatest((quartiles[2] - quartiles[0]) / {NORMAL_IQR}, {measure.least_spread}) AS spread"
    weight_sql = f"others / (others + {PRIOR_PEERS}) AS trust"
    return stats_df.selectExpr(
        *peer_cols,
        f"struct(quartiles[1] AS centre, {spread_sql}, {weight_sql}) AS norm",
    )


def score_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fit the anomaly model on all trips, then score each trip."""
    scored_df = AnomalyModel.fit(trips, zones).score(trips)
    trip_cols = [
        "code_trip",
        "taxi_type",
        "vendor_id",
        "pickup_datetime",
        "trip_distance",
        "fare_amount",
    ]
    return scored_df.select(*trip_cols, *scored_df.columns[len(trips.columns) :])
