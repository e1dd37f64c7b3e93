"""Price-volume-mix analysis of revenue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.functions.money import trip_revenue_aggs
from farehouse.functions.times import pickup_month


def revenue_bridge(trips: DataFrame, segment: str = "pickup_location_id") -> DataFrame:
    """Decompose each service's year-over-year change in monthly revenue into volume, price and mix effects.

    ``volume_effect`` is the change in trip count valued at the prior year's average revenue per trip.
    ``price_effect`` is current revenue minus the same trips valued at the prior-year average for their
    ``segment``. ``mix_effect`` is the remainder: demand shifting to higher- or lower-priced segments.
    Only months with trips in both years are returned.
    """
    valid_trips = trips.filter("pickup_datetime IS NOT NULL")
    segment_totals = valid_trips.groupBy("taxi_type", pickup_month(), segment).agg(
        *trip_revenue_aggs()
    )
    stacked_periods = segment_totals.selectExpr(
        "taxi_type",
        segment,
        """stack(2, pickup_month, trips, revenue, NULL, NULL, add_months(pickup_month, 12), NULL, NULL, trips, revenue)
           AS (pickup_month, trips, revenue, trips_before, revenue_before)""",
    )
    group_keys = ["taxi_type", "pickup_month"]
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("trips", "revenue", "trips_before", "revenue_before")
    ]
    segment_yoy = stacked_periods.groupBy(*group_keys, segment).agg(*sum_aggs)
    revenue_at_prior_prices = expr(
        "coalesce(trips * double(revenue_before) / trips_before, double(revenue))"
    )
    monthly_totals = segment_yoy.groupBy(*group_keys).agg(
        *sum_aggs,
        F.sum(revenue_at_prior_prices).alias("at_old_prices"),
        F.sum(col("revenue").cast("double") - revenue_at_prior_prices).alias(
            "price_effect"
        ),
    )
    return monthly_totals.filter("trips > 0 AND trips_before > 0").selectExpr(
        *group_keys,
        "CAST(revenue - revenue_before AS decimal(28, 2)) AS revenue_change",
        "(trips - trips_before) * double(revenue_before) / trips_before AS volume_effect",
        "price_effect",
        "at_old_prices - trips * double(revenue_before) / trips_before AS mix_effect",
    )
