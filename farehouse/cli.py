"""Load a warehouse of taxi trips and report on it. Paths may be on any file system Spark can reach."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import FarehouseError, TableStateError
from farehouse.models import anomalies, shifts, zone_profiles
from farehouse.plans.catalog import QUERIES
from farehouse.quality import billing, columns, duplicates, feeds, files
from farehouse.reports import (
    cube,
    demand,
    estimates,
    geography,
    growth,
    network,
    revenue,
)
from farehouse.services import parse_service, parse_year
from farehouse.session import build_session
from farehouse.sources import monthly
from farehouse.sources.zones import read_zone_csv
from farehouse.streaming.demand import BusySpells, HourlyDemand, WeeklyRevenue
from farehouse.streaming.feed import Feed
from farehouse.streaming.ledgers import CurrentAmounts, ReversalMatches
from farehouse.streaming.loads import fact_writer
from farehouse.warehouse import dimensions, load, publishing, quarantine
from farehouse.warehouse.archive import VendorArchive
from farehouse.warehouse.compaction import compact
from farehouse.warehouse.export import ExportTarget, export_staging
from farehouse.warehouse.fact import Match
from farehouse.warehouse.landing import land_year
from farehouse.warehouse.layout import STAGING_TABLES, Warehouse
from farehouse.warehouse.requests import run_requests
from farehouse.warehouse.staging import stage_year
from farehouse.warehouse.withdrawal import ReversibleLoads

log = logging.getLogger(__name__)

# Reports computed from the fact table, plus the zone lookup for those that take a zones parameter.
REPORTS = {
    report.__name__: report
    for report in (
        revenue.monthly_kpis,
        revenue.vendor_scorecard,
        revenue.payment_mix,
        revenue.charge_breakdown,
        revenue.distance_bands,
        revenue.revenue_deciles,
        growth.revenue_bridge,
        cube.revenue_cube,
        geography.zone_rollup,
        geography.borough_flows,
        geography.top_routes,
        geography.airport_trips,
        geography.service_split,
        geography.route_durations,
        demand.weekly_pattern,
        demand.hourly_net_flow,
        demand.demand_spikes,
        demand.peak_concurrency,
        demand.waits_for_pickup,
        estimates.fare_quantiles,
        estimates.heavy_routes,
        estimates.trip_sample,
        network.flow_rank,
        network.fastest_paths,
        network.market_areas,
        columns.column_profile,
        columns.orphan_codes,
        duplicates.repeated_keys,
        duplicates.net_reversals,
        duplicates.near_duplicates,
        billing.fare_outliers,
        feeds.feed_gaps,
        anomalies.score_trips,
        shifts.cab_shifts,
        shifts.daily_fleet,
        zone_profiles.cluster_zones,
    )
}
LIVE_TABLES = {
    table_cls.name: table_cls
    for table_cls in (
        HourlyDemand,
        WeeklyRevenue,
        BusySpells,
        CurrentAmounts,
        ReversalMatches,
    )
}


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_OPTIONS = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
ARGUMENTS = {
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--source": {
        "required": True,
        "help": "root folder of the publisher's monthly files",
    },
    "--zones": {"required": True, "help": "CSV file of the zone list"},
    "--service": {
        "default": load.DEFAULT_SERVICE,
        "help": "green or yellow (default: %(default)s)",
    },
    "--year": {"default": load.DEFAULT_YEAR, "help": "default: %(default)s"},
    "--match": {
        "choices": [match.value for match in Match],
        "default": Match.KEY.value,
        "help": "how to tell that a trip is already loaded (default: %(default)s)",
    },
    "--deduplicate": {"action": "store_true", "help": "keep one row per trip"},
    "--requests": {
        "required": True,
        "help": "Parquet table of request_id, service_arg and year_arg",
    },
    "--archive": {"required": True, "help": "folder of the service's archive"},
    "--target": {"help": "path or table name, as the connector expects it"},
    "--prefix": {
        "required": True,
        "help": "what comes before each table's name, such as analytics. or /exports/",
    },
    "--airport-labels": {
        "nargs": "+",
        "default": geography.AIRPORT_LABELS,
        "metavar": "LABEL",
        "help": "the service zones that mark an airport, such as Airports EWR (default: Airfield)",
    },
    "--format": {
        "default": "parquet",
        "help": "name of the Spark connector (default: %(default)s)",
    },
    "--option": {**_KEY_VALUE_OPTIONS, "help": "an option of the connector"},
    "--in-catalog": {
        "action": "store_true",
        "help": "the target is a table of a Spark catalog",
    },
    "--data": {
        "required": True,
        "help": "dataset folder of consolidated Parquet tables",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--conf": {**_KEY_VALUE_OPTIONS, "help": "a Spark setting"},
    "load_id": {"type": int, "help": "the number of the load, as the history shows it"},
    "table": {"choices": list(STAGING_TABLES)},
    "live_table": {"choices": ["fact_trips", *LIVE_TABLES]},
    "report": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": "one of %(choices)s",
    },
    "name": {"choices": list(QUERIES), "metavar": "NAME", "help": "one of %(choices)s"},
}

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments
        return handler

    return register


def _require_loaded_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse and raise if it has no loads, so a mistyped path does not silently produce empty reports."""
    warehouse = Warehouse(spark, root)
    if not warehouse.fact.loads():
        raise TableStateError(f"nothing has been loaded into {root}")
    return warehouse


@command("load", "--warehouse", "--source", "--zones", "--service", "--year", "--match")
def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land and stage one year of a service, rebuild the dimensions and append to the fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    zones = read_zone_csv(spark, args.zones)
    load.load_year(
        warehouse, args.source, zones, args.service, args.year, Match(args.match)
    )


@command("requests", "--warehouse", "--source", "--zones", "--requests", "--output")
def _requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the end-to-end load for each row of a requests table."""
    warehouse = Warehouse(spark, args.warehouse)
    zones = read_zone_csv(spark, args.zones)
    return run_requests(
        warehouse, args.source, zones, spark.read.parquet(args.requests)
    )


@command("preview", "--source", "--service", "--year", "--output")
def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the schema and five rows of each monthly file for a year."""
    year_files = monthly.expected_year_files(
        args.source, parse_service(args.service), parse_year(args.year)
    )
    return files.preview_files(spark, year_files)


@command("land", "--warehouse", "--source", "--service", "--year", "--output")
def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a year of monthly files into the raw zone."""
    raw_zone = Warehouse(spark, args.warehouse).raw_zone
    return land_year(spark, args.service, args.year, args.source, raw_zone).report(
        spark
    )


@command("stage", "--warehouse", "--service", "--year", "--output")
def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite a service's staging table with a year of data from the raw zone."""
    warehouse = Warehouse(spark, args.warehouse)
    return stage_year(
        warehouse.staging(args.service), args.service, args.year, warehouse.raw_zone
    ).report(spark)


@command("dimensions", "--warehouse", "--zones")
def _dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the five dimension tables."""
    dimensions.rebuild_dimensions(
        Warehouse(spark, args.warehouse), read_zone_csv(spark, args.zones)
    )


@command("pending", "--warehouse", "--match", "--output")
def _pending(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show staged trips that are not yet in the fact table, without loading them."""
    warehouse = Warehouse(spark, args.warehouse)
    return warehouse.fact.new_rows(load.read_staged_trips(warehouse), Match(args.match))


@command("append", "--warehouse", "--match", "--deduplicate")
def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new staged trips to the fact table."""
    load.load_fact(
        Warehouse(spark, args.warehouse), Match(args.match), args.deduplicate
    )


@command("append-valid", "--warehouse", "--output")
def _append_valid(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append new, valid staged trips to the fact table and quarantine invalid ones."""
    warehouse = Warehouse(spark, args.warehouse)
    quarantine.load_validated(
        warehouse,
        load.read_staged_trips(warehouse),
        dimensions.read_locations(warehouse),
    )
    return quarantine.validation_outcomes(warehouse)


@command("merge", "--warehouse")
def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert staged trips into the fact table, so corrections replace existing rows."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.fact.merge(load.read_staged_trips(warehouse))


@command("append-reversible", "--warehouse")
def _append_reversible(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new staged trips to the fact table as a load that can be rolled back."""
    warehouse = Warehouse(spark, args.warehouse)
    log.info(
        "this is load %d",
        ReversibleLoads(warehouse).load(load.read_staged_trips(warehouse)),
    )


@command("withdraw", "load_id", "--warehouse")
def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a reversible load, leaving the fact table as if the load had never run."""
    ReversibleLoads(_require_loaded_warehouse(spark, args.warehouse)).withdraw(
        args.load_id
    )


@command("compact", "--warehouse")
def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in each monthly partition of the fact table."""
    compact(_require_loaded_warehouse(spark, args.warehouse).fact)


@command("backfill", "--warehouse")
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every monthly file in the raw zone into the fact table."""
    load.backfill(Warehouse(spark, args.warehouse))


@command("stream", "live_table", "--warehouse", "--source")
def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from the monthly files that have arrived since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = Feed.of_monthly_files(spark, args.source)
    if args.live_table in LIVE_TABLES:
        writer = LIVE_TABLES[args.live_table](warehouse).writer(feed)
    else:
        writer = fact_writer(warehouse, feed)
    writer.trigger(availableNow=True).start().awaitTermination()


@command("history", "--warehouse", "--output")
def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the load history of the fact table."""
    return (
        _require_loaded_warehouse(spark, args.warehouse)
        .fact.load_history()
        .orderBy("load_id", "taxi_type")
    )


@command("truncate", "table", "--warehouse")
def _truncate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate a staging table, preserving its schema."""
    Warehouse(spark, args.warehouse).truncate_staging(args.table)


@command("archive", "--warehouse", "--service", "--archive")
def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a service's staged trips to an archive partitioned by vendor."""
    VendorArchive(spark, args.archive).append(
        Warehouse(spark, args.warehouse).staging(args.service).read()
    )


@command(
    "export",
    "--warehouse",
    "--service",
    "--target",
    "--format",
    "--option",
    "--in-catalog",
    "--output",
)
def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite an external table with a service's staged trips."""
    target = ExportTarget(args.target, args.format, dict(args.option), args.in_catalog)
    return export_staging(
        Warehouse(spark, args.warehouse).staging(args.service), target
    )


@command("publish", "--warehouse", "--prefix", "--format", "--option", "--in-catalog")
def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or replace the fact and the five dimensions as named tables."""
    namespace = ExportTarget(
        args.prefix, args.format, dict(args.option), args.in_catalog
    )
    publishing.publish(_require_loaded_warehouse(spark, args.warehouse), namespace)


@command("report", "report", "--warehouse", "--airport-labels", "--output")
def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a report or audit from the fact table."""
    warehouse = _require_loaded_warehouse(spark, args.warehouse)
    report = REPORTS[args.report]
    input_loaders = {
        "zones": lambda: dimensions.read_locations(warehouse),
        "airport_labels": lambda: args.airport_labels,
    }
    params = inspect.signature(report).parameters
    return report(
        warehouse.fact.read(),
        **{name: loader() for name, loader in input_loaders.items() if name in params},
    )


@command("run", "name", "--data", "--output")
def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query against a dataset directory."""
    return QUERIES[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farehouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(settings=dict(args.conf)), args)
    except FarehouseError as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(60, truncate=50)
    return 0
