"""Graph reports with zones as nodes. Trips are aggregated into route edges once; later steps use only the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit, year

from farehouse.functions.times import SECOND, duration_micros
from farehouse.functions.trips import has_usual_duration
from farehouse.operators.communities import find_communities
from farehouse.operators.graphs import fit_to_totals, pagerank, shortest_paths
from farehouse.operators.keyed import join_lookup
from farehouse.operators.ordered import percentiles
from farehouse.operators.zones import filter_known_zones
from farehouse.scratch import materialize

ROUTE_TO_EDGE_COLUMNS = {
    "pickup_location_id": "source",
    "dropoff_location_id": "target",
}
EDGE_COLUMNS = ("source", "target")
MIN_TRIPS_PER_LEG = 3


def _build_weighted_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one edge per route between known zones, weighted by trip count."""
    routes = (
        trips.withColumnsRenamed(ROUTE_TO_EDGE_COLUMNS)
        .groupBy(*EDGE_COLUMNS)
        .agg(count("*").alias("weight"))
    )
    return filter_known_zones(routes, zones, *EDGE_COLUMNS).selectExpr(
        "bigint(source)", "bigint(target)", "weight"
    )


def flow_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's PageRank: its share of visits in a random walk weighted by trip count."""
    edges = materialize(_build_weighted_edges(trips, zones))
    scores = pagerank(zones.selectExpr("locationid AS node"), edges)
    for key, name in (("source", "trips_out"), ("target", "trips_in")):
        scores = scores.join(
            edges.groupBy(col(key).alias("node")).agg(F.sum("weight").alias(name)),
            "node",
            "left",
        )
    return scores.fillna(0).selectExpr(
        "node AS locationid", "trips_out", "trips_in", "score AS flow_score"
    )


def fastest_paths(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest-path travel times between all connected zones, weighting routes by median duration."""
    valid_trips = (
        trips.filter(has_usual_duration())
        .withColumnsRenamed(ROUTE_TO_EDGE_COLUMNS)
        .filter("source != target")
    )
    durations = filter_known_zones(valid_trips, zones, *EDGE_COLUMNS).select(
        *EDGE_COLUMNS, floor(duration_micros() / SECOND).alias("seconds")
    )
    medians = percentiles(durations, EDGE_COLUMNS, "seconds", {"weight": 50})
    edges = materialize(medians.filter(col("row_count") >= MIN_TRIPS_PER_LEG))
    paths = shortest_paths(edges).join(edges, list(EDGE_COLUMNS), "left")
    return paths.selectExpr(
        "source AS from_location_id",
        "target AS to_location_id",
        "cost AS travel_seconds",
        "hops AS legs",
        "weight AS direct_seconds",
    )


def market_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones with mostly internal trips, using boroughs as the initial assignment."""
    boroughs = zones.groupBy("borough").agg(F.min("locationid").alias("community"))
    initial_members = join_lookup(zones, boroughs, ["borough"]).selectExpr(
        "locationid AS node", "community"
    )
    members, modularity = find_communities(
        _build_weighted_edges(trips, zones).filter("source != target"), initial_members
    )
    areas = members.selectExpr("node AS locationid", "degree AS trips", "community")
    return areas.withColumn("modularity", lit(modularity))


def project_routes(
    trips: DataFrame,
    zones: DataFrame,
    base_year: int = 2021,
    target_year: int = 2022,
    iterations: int = 20,
) -> DataFrame:
    """Scale base-year route counts to the target year's zone totals by iterative proportional fitting.

    The difference between a route's actual and projected trips is the change not explained by the
    overall growth of its pickup and dropoff zones.
    """
    with_year = trips.withColumnsRenamed(ROUTE_TO_EDGE_COLUMNS).withColumn(
        "year", year("pickup_datetime")
    )
    selected_trips = with_year.filter(col("year").isin(base_year, target_year))
    routes = selected_trips.groupBy(*EDGE_COLUMNS).agg(
        count_if(col("year") == base_year).alias("base_trips"),
        count_if(col("year") == target_year).alias("actual_trips"),
    )
    zone_totals = {
        f"{key}_total": F.sum("actual_trips").over(Window.partitionBy(key))
        for key in EDGE_COLUMNS
    }
    seed_edges = (
        filter_known_zones(routes, zones, *EDGE_COLUMNS)
        .withColumns(zone_totals)
        .filter("base_trips > 0")
    )
    return fit_to_totals(
        seed_edges.withColumn("weight", expr("double(base_trips)")), iterations
    ).selectExpr(
        "source AS pickup_location_id",
        "target AS dropoff_location_id",
        "base_trips",
        "actual_trips",
        "weight AS projected_trips",
    )
