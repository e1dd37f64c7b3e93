"""Trip reports by zone, route and borough. Zone lookups run after aggregation and always join on id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    rank,
    row_number,
    sort_array,
    when,
)

from farehouse.functions.conversions import safe_divide
from farehouse.functions.money import (
    to_cents,
    revenue,
    sum_cents,
    trip_revenue_rollup_aggs,
    trip_revenue_aggs,
)
from farehouse.functions.times import SECOND, duration_micros, pickup_month
from farehouse.functions.trips import (
    ROUTE,
    has_possible_duration,
    has_route,
    explode_trip_endpoints,
)
from farehouse.operators.ordered import percentiles
from farehouse.operators.zones import with_zone_attributes
from farehouse.services import GREEN, YELLOW
from farehouse.session import create_local_df

AIRPORT_LABELS = ("Airfield",)
AIRPORT_FLAT_RATE_CODE = 2
DISPATCH_TRIP_TYPE = 2


def zone_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue by pickup zone, borough and grand total, with each row's share and rank within its parent."""
    zone_totals = trips.groupBy("pickup_location_id").agg(*trip_revenue_aggs())
    with_borough = with_zone_attributes(
        zone_totals, zones, "pickup_location_id", borough="borough"
    )
    # A zero-trip placeholder row guarantees a grand total even when the input is empty.
    placeholder_df = create_local_df(trips.sparkSession, [(0,)], "trips bigint")
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS grain"
    )
    rollup_df = (
        with_borough.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("borough", "pickup_location_id")
        .agg(grain, *trip_revenue_rollup_aggs())
        .filter("trips > 0 OR grain = 'total'")
        .withColumn("parent", expr("IF(grain = 'zone', borough, NULL)"))
    )
    parent_window = Window.partitionBy("grain", "parent")
    share = when(
        col("grain") != "total",
        safe_divide("revenue", F.sum("revenue").over(parent_window)),
    )
    return rollup_df.select(
        "grain",
        "borough",
        "pickup_location_id",
        "trips",
        "revenue",
        share.alias("share_of_parent"),
        rank().over(parent_window.orderBy(desc("revenue"))).alias("revenue_rank"),
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup and dropoff borough, with the trip count in the reverse direction."""
    routes = trips.groupBy(*ROUTE).agg(*trip_revenue_aggs())
    routes = with_zone_attributes(
        routes, zones, "pickup_location_id", pickup_borough="borough"
    )
    routes = with_zone_attributes(
        routes, zones, "dropoff_location_id", dropoff_borough="borough"
    )
    flows = routes.groupBy("pickup_borough", "dropoff_borough").agg(
        *trip_revenue_rollup_aggs()
    )
    pair_total = F.sum("trips").over(
        Window.partitionBy(sort_array(array("pickup_borough", "dropoff_borough")))
    )
    return flows.withColumns(
        {
            "share_of_origin": safe_divide(
                "trips", F.sum("trips").over(Window.partitionBy("pickup_borough"))
            ),
            "return_trips": pair_total
            - expr("IF(pickup_borough <=> dropoff_borough, 0, trips)"),
        }
    )


def top_routes(trips: DataFrame, zones: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` routes by trip count per service and month, breaking ties by ascending zone ids."""
    valid_trips = trips.filter(has_route()).filter("pickup_datetime IS NOT NULL")
    routes = valid_trips.groupBy("taxi_type", pickup_month(), *ROUTE).agg(
        *trip_revenue_aggs()
    )
    rank_window = Window.partitionBy("taxi_type", "pickup_month").orderBy(
        desc("trips"), *ROUTE
    )
    top_df = routes.withColumn("route_rank", row_number().over(rank_window)).filter(
        col("route_rank") <= count
    )
    top_df = with_zone_attributes(
        top_df, zones, "pickup_location_id", pickup_zone="zone_name"
    )
    top_df = with_zone_attributes(
        top_df, zones, "dropoff_location_id", dropoff_zone="zone_name"
    )
    return top_df.select(
        "taxi_type",
        "pickup_month",
        "route_rank",
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        "revenue",
    )


def airport_trips(
    trips: DataFrame, zones: DataFrame, airport_labels: Sequence[str] = AIRPORT_LABELS
) -> DataFrame:
    """Aggregate monthly trips, revenue and fees from and to each zone whose service zone is in ``airport_labels``."""
    airports = zones.filter(col("service_zone").isin(list(airport_labels))).selectExpr(
        "locationid AS airport_id", "zone_name AS airport_name"
    )
    airport_endpoints = trips.select("*", explode_trip_endpoints()).join(
        airports, expr("location_id = airport_id")
    )
    direction = expr("IF(is_pickup, 'from', 'to') AS direction")
    return airport_endpoints.groupBy(
        "airport_id", "airport_name", direction, pickup_month()
    ).agg(
        F.count("*").alias("trips"),
        expr(f"count_if(ratecodeid = {AIRPORT_FLAT_RATE_CODE}) AS flat_rate_trips"),
        revenue(),
        sum_cents(to_cents("airport_fee")).alias("airport_fees"),
    )


def service_split(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count green and yellow pickups for every zone in the lookup and identify the leading service."""
    is_green = f"taxi_type = '{GREEN.label}'"
    is_yellow = f"taxi_type = '{YELLOW.label}'"
    count_conditions = {
        "green_pickups": is_green,
        "yellow_pickups": is_yellow,
        "dispatched_pickups": f"{is_green} AND trip_type = {DISPATCH_TRIP_TYPE}",
    }
    pickup_counts = trips.groupBy(expr("bigint(pickup_location_id) AS locationid")).agg(
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ]
    )
    zone_pickups = zones.select("locationid", "borough", "zone_name").join(
        pickup_counts, "locationid", "left"
    )
    return zone_pickups.fillna(0, list(count_conditions)).selectExpr(
        "*",
        "try_divide(green_pickups, green_pickups + yellow_pickups) AS green_share",
        f"""CASE WHEN green_pickups > yellow_pickups THEN '{GREEN.label}'
                 WHEN green_pickups < yellow_pickups THEN '{YELLOW.label}'
                 WHEN green_pickups > 0 THEN 'tie'
                 ELSE 'none' END AS leader""",
    )


def route_durations(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile trip duration per route, in seconds."""
    durations = trips.filter(has_route() & has_possible_duration()).select(
        *ROUTE, duration_micros().alias("duration")
    )
    percents = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    routes = percentiles(durations, ROUTE, "duration", percents)
    return routes.selectExpr(
        *ROUTE,
        "row_count AS trips",
        *[f"{name} / {SECOND} AS {name}" for name in percents],
    )
