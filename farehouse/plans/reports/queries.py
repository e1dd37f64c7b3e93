"""Dashboard report queries over a dataset's green and yellow taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.workspace import create_scratch_warehouse
from farehouse.reports import (
    cube,
    demand,
    estimates,
    geography,
    growth,
    network,
    revenue,
)
from farehouse.services import FILE_COLUMNS
from farehouse.sources.dataset import Dataset
from farehouse.warehouse import dimensions
from farehouse.warehouse.wide_table import rebuild_wide_table


def trips_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the wide table of trips joined with labels from the five dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    dimensions.rebuild_dimensions(warehouse, dataset.zones())
    return rebuild_wide_table(warehouse, dataset.trips()).read()


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, passengers, revenue and growth per service and month."""
    return revenue.monthly_kpis(Dataset(spark, data_dir).trips())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per service with weekly average, year-to-date and prior-year values."""
    return revenue.daily_trend(Dataset(spark, data_dir).trips(keep=list(FILE_COLUMNS)))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, price and zone mix effects."""
    return growth.revenue_bridge(Dataset(spark, data_dir).trips())


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendor metrics by month."""
    return revenue.vendor_scorecard(Dataset(spark, data_dir).trips())


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment mix and tip metrics per service and month."""
    return revenue.payment_mix(Dataset(spark, data_dir).trips())


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly collected and refunded amounts by charge type."""
    return revenue.charge_breakdown(Dataset(spark, data_dir).trips())


def distance_band_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip volume, revenue and earnings per mile by distance band."""
    return revenue.distance_bands(Dataset(spark, data_dir).trips())


def trip_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each service's paid trips into deciles by amount."""
    return revenue.revenue_deciles(Dataset(spark, data_dir).trips())


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of service, year, vendor, rate code and payment type."""
    return cube.revenue_cube(Dataset(spark, data_dir).trips())


def zone_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by pickup zone, with borough subtotals and a grand total."""
    dataset = Dataset(spark, data_dir)
    return geography.zone_rollup(dataset.trips(), dataset.zones())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue between boroughs, in both directions."""
    dataset = Dataset(spark, data_dir)
    return geography.borough_flows(dataset.trips(), dataset.zones())


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per service and month."""
    dataset = Dataset(spark, data_dir)
    return geography.top_routes(dataset.trips(), dataset.zones())


def airport_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts, revenue and fees for trips to and from each airport."""
    dataset = Dataset(spark, data_dir)
    return geography.airport_trips(dataset.trips(), dataset.zones())


def zone_service_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split of each zone's pickups between green and yellow taxis."""
    dataset = Dataset(spark, data_dir)
    return geography.service_split(dataset.trips(), dataset.zones())


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact trip duration percentiles per route."""
    return geography.route_durations(Dataset(spark, data_dir).trips())


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts, revenue and average speed by weekday and hour."""
    return demand.weekly_pattern(Dataset(spark, data_dir).trips())


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net inflow (drop-offs minus pickups) per zone and hour."""
    return demand.hourly_net_flow(Dataset(spark, data_dir).trips())


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's pickups far exceeded its trailing four-week average."""
    return demand.demand_spikes(Dataset(spark, data_dir).trips())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per service and day."""
    return demand.peak_concurrency(Dataset(spark, data_dir).trips())


def wait_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average wait from a drop-off to the next pickup, by zone and hour of day."""
    return demand.waits_for_pickup(Dataset(spark, data_dir).trips())


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per month, year and service from stored monthly sketches."""
    sketch_table = create_scratch_warehouse(spark).table("monthly_sketches")
    sketch_table.replace(
        estimates.build_monthly_sketches(Dataset(spark, data_dir).trips())
    )
    return estimates.estimate_distinct_counts(sketch_table.read())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 fares per service and pickup zone."""
    return estimates.fare_quantiles(Dataset(spark, data_dir).trips())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of all trips."""
    return estimates.heavy_routes(Dataset(spark, data_dir).trips())


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted 1% sample of trips, stratified by service and borough."""
    dataset = Dataset(spark, data_dir)
    return estimates.trip_sample(dataset.trips(), dataset.zones())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip graph."""
    dataset = Dataset(spark, data_dir)
    return network.flow_rank(dataset.trips(), dataset.zones())


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between all connected zones, including pairs with no direct trips."""
    dataset = Dataset(spark, data_dir)
    return network.fastest_paths(dataset.trips(), dataset.zones())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into communities (market areas) whose trips are mostly internal."""
    dataset = Dataset(spark, data_dir)
    return network.market_areas(dataset.trips(), dataset.zones())


def route_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the 2021 route matrix to the 2022 zone totals and compare it with actual trip counts."""
    dataset = Dataset(spark, data_dir)
    return network.project_routes(dataset.trips(), dataset.zones())
