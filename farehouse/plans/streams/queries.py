"""Streaming jobs that replay historical data in multiple batches, with restarts in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.workspace import create_scratch_warehouse
from farehouse.services import SERVICES, YELLOW
from farehouse.sources.dataset import Dataset
from farehouse.streaming.demand import BusySpells, HourlyDemand, WeeklyRevenue
from farehouse.streaming.ledgers import CurrentAmounts, ReversalMatches
from farehouse.streaming.loads import fact_writer, staging_writer
from farehouse.streaming.replay import replay
from farehouse.warehouse import dimensions


def stream_stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming yellow taxi files into the staging table."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        [(YELLOW, Dataset(spark, data_dir).raw(YELLOW))],
        lambda feeds: staging_writer(warehouse, *feeds),
    )
    return warehouse.staging(YELLOW).read()


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into the fact table, skipping those already loaded from an earlier month."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    replay(
        [(service, dataset.raw(service)) for service in SERVICES],
        lambda feeds: fact_writer(warehouse, feeds),
    )
    return warehouse.fact.read()


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yellow taxi pickups, passengers and revenue per zone and hour, including late data."""
    hourly_demand = HourlyDemand(create_scratch_warehouse(spark))
    replay([(YELLOW, Dataset(spark, data_dir).raw(YELLOW))], hourly_demand.writer)
    return hourly_demand.read()


def stream_borough_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue from both services per borough over seven-day sliding windows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    dimensions.rebuild_dimensions(warehouse, dataset.zones())
    weekly_revenue = WeeklyRevenue(warehouse)
    replay(
        [(service, dataset.raw(service)) for service in SERVICES], weekly_revenue.writer
    )
    return weekly_revenue.read()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize yellow taxi pickups by zone."""
    sessions = BusySpells(create_scratch_warehouse(spark))
    replay([(YELLOW, Dataset(spark, data_dir).raw(YELLOW))], sessions.writer)
    return sessions.read()


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each yellow taxi trip's latest amount across concurrent streams of original and re-sent files."""
    dataset = Dataset(spark, data_dir)
    amounts = CurrentAmounts(create_scratch_warehouse(spark))
    replay(
        [(YELLOW, dataset.raw(YELLOW)), (YELLOW, dataset.table("yellow_resends"))],
        amounts.writer,
    )
    return amounts.read()


def stream_reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match yellow taxi reversals to their charges, within and across files."""
    matches = ReversalMatches(create_scratch_warehouse(spark))
    replay([(YELLOW, Dataset(spark, data_dir).raw(YELLOW))], matches.writer)
    return matches.read()
