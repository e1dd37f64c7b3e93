"""Cluster zones by hourly pickup profile to distinguish office, residential and nightlife areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.operators.kmeans import kmeans
from farehouse.scratch import materialize

MIN_TRIPS = 24


def cluster_zones(trips: DataFrame, clusters: int = 4) -> DataFrame:
    """Cluster zones by their 24 hourly pickup shares. Each cluster's id is its smallest zone id."""
    valid_trips = trips.dropna(subset=["pickup_datetime", "pickup_location_id"])
    hourly_counts = valid_trips.groupBy(
        expr("pickup_location_id AS id"), expr("hour(pickup_datetime) AS hour")
    ).count()
    hourly_shares = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    profiles = hourly_counts.groupBy("id").agg(
        expr("sum(count) AS weight"), expr(f"array({hourly_shares}) AS features")
    )
    assignments = kmeans(
        materialize(profiles.filter(col("weight") >= MIN_TRIPS)), clusters
    )
    cluster_ids = assignments.groupBy("cluster").agg(F.min("id").alias("cluster_id"))
    return assignments.join(cluster_ids, "cluster").selectExpr(
        "id AS pickup_location_id",
        "weight AS trips",
        "cluster_id",
        "distance AS centre_distance",
    )
