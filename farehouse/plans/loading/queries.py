"""Pipelines that load a dataset into a new warehouse. Each reads its output back from storage and returns it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farehouse.errors import NoFilesError
from farehouse.operators.conform import FACT_COLUMNS, FEE_COLUMNS, fact_rows, union_all
from farehouse.operators.keyed import (
    build_prior_keys_lookup,
    filter_first_arrivals,
    join_lookup,
)
from farehouse.plans.workspace import create_scratch_warehouse
from farehouse.scratch import materialize, create_scratch_folder, temporary_folder
from farehouse.services import FILE_COLUMNS, GREEN, SERVICES, YELLOW, Service
from farehouse.session import run_in_parallel, create_local_df
from farehouse.sources.dataset import Dataset
from farehouse.sources.resends import (
    file_months,
    file_sort_key,
    latest_revisions,
    revision_batches,
)
from farehouse.sources.zones import write_zone_csv
from farehouse.warehouse import dimensions, publishing
from farehouse.warehouse.archive import VendorArchive
from farehouse.warehouse.compaction import (
    MONTH_KEYS,
    compact,
    monthly_file_stats,
    pickup_month_partition,
)
from farehouse.warehouse.daily_summary import DailySummary
from farehouse.warehouse.export import ExportTarget, export_staging
from farehouse.warehouse.fact import KEY, Match
from farehouse.warehouse.landing import land_year
from farehouse.warehouse.layout import STAGING_TABLES, Warehouse
from farehouse.warehouse.load import DEFAULT_YEAR, backfill, load_fact, load_year
from farehouse.warehouse.migration import add_fees
from farehouse.warehouse.quarantine import load_validated, validation_outcomes
from farehouse.warehouse.requests import run_requests
from farehouse.warehouse.staging import stage_year
from farehouse.warehouse.table import ParquetTable
from farehouse.warehouse.withdrawal import ReversibleLoads
from farehouse.warehouse.zone_history import ZoneHistory


def _build_staged_warehouse(
    data: Dataset, services: Sequence[Service] = SERVICES
) -> Warehouse:
    """Create a warehouse and stage the full history of each service."""
    warehouse = create_scratch_warehouse(data.spark)

    def stage_service(service: Service) -> None:
        table = warehouse.staging(service)
        table.replace(table.clustered(data.staged(service)))

    run_in_parallel(data.spark, stage_service, services)
    return warehouse


def _stage_default_year(data: Dataset, service: Service) -> DataFrame:
    warehouse = create_scratch_warehouse(data.spark)
    data.publish(warehouse.raw_zone, [service], [DEFAULT_YEAR])
    stage_year(warehouse.staging(service), service, DEFAULT_YEAR, warehouse.raw_zone)
    return warehouse.staging(service).read()


def land_raw_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land green 2022, yellow 2022 and yellow 2023, and report on each of their twelve months."""
    service_years = [(GREEN, 2022), (YELLOW, 2022), (YELLOW, 2023)]
    raw_zone = create_scratch_warehouse(spark).raw_zone
    with temporary_folder(spark) as source_dir:
        Dataset(spark, data_dir).publish(
            source_dir, years=[2022, 2023], all_layouts=True
        )
        reports = run_in_parallel(
            spark,
            lambda args: land_year(spark, *args, source_dir, raw_zone).report(spark),
            service_years,
        )
    return union_all(reports)


def stage_green_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green staging table from the 2022 monthly files."""
    return _stage_default_year(Dataset(spark, data_dir), GREEN)


def stage_yellow_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow staging table from the 2022 monthly files."""
    return _stage_default_year(Dataset(spark, data_dir), YELLOW)


def stage_with_file_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage yellow trips in at most ten files per month and return monthly row, key and file counts."""
    table = create_scratch_warehouse(spark).staging(YELLOW)
    table.replace_capped(Dataset(spark, data_dir).staged(YELLOW), max_files=10)
    return table.month_inventory()


def restage_resent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each re-sent month in the yellow staging table with its latest revision."""
    data = Dataset(spark, data_dir)
    table = _build_staged_warehouse(data, [YELLOW]).staging(YELLOW)
    table.replace_months(latest_revisions(data.staged_resends()))
    return table.read()


def truncate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate yellow staging twice and report the size of both staging tables before and after."""
    warehouse = _build_staged_warehouse(Dataset(spark, data_dir))

    def get_shape(service: Service) -> tuple[int, int]:
        df = warehouse.staging(service).read()
        return df.count(), len(df.columns)

    shapes_before = run_in_parallel(spark, get_shape, STAGING_TABLES.values())
    for _ in range(2):
        warehouse.truncate_staging("staging_yellow")
    shapes_after = run_in_parallel(spark, get_shape, STAGING_TABLES.values())
    report = [
        (name, before[0], *after)
        for name, before, after in zip(STAGING_TABLES, shapes_before, shapes_after)
    ]
    return create_local_df(
        spark,
        report,
        "table_name string, rows_before bigint, rows_after bigint, column_count int",
    )


def export_staging_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both staging tables to Parquet directories and return the export summaries."""
    warehouse = _build_staged_warehouse(Dataset(spark, data_dir))
    export_dir = create_scratch_folder(spark, "export")

    def export_service(service: Service) -> DataFrame:
        return export_staging(
            warehouse.staging(service),
            ExportTarget(f"{export_dir}/{service.name}_trips"),
        )

    return union_all(run_in_parallel(spark, export_service, SERVICES))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish after the green load and again after the yellow, then query code usage from the catalog tables.

    A load of the re-sent files is written but uncommitted at the second publish, and must not be visible.
    """
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    name = f"farehouse_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {name} LOCATION {{folder}}",
        folder=create_scratch_folder(spark, "published"),
    )
    namespace = ExportTarget(f"{name}.", in_catalog=True)
    dimensions.rebuild_dimensions(warehouse, data.zones())
    warehouse.fact.append_new(data.trips([GREEN]))
    publishing.publish(warehouse, namespace)
    warehouse.fact.append_new(data.trips([YELLOW]))
    warehouse.fact.append_new(data.resent_trips(), commit=False)
    publishing.publish(warehouse, namespace)
    return publishing.code_usage(spark, namespace)


def archive_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the yellow history to a vendor archive year by year and return its control totals."""
    staged_df = Dataset(spark, data_dir).staged(YELLOW)
    archive = VendorArchive(spark, create_scratch_folder(spark, "archive"))
    for batch in [year_df for _, year_df in _split_by_year(staged_df)] or [staged_df]:
        archive.append(batch)
    return archive.manifest()


def load_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location dimension from the zone lookup CSV."""
    warehouse = create_scratch_warehouse(spark)
    path = f"{warehouse.raw_zone}/zones.csv"
    write_zone_csv(Dataset(spark, data_dir).zones(), path)
    dimensions.load_location_csv(warehouse, path)
    return dimensions.read_locations(warehouse)


def rebuild_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five dimension tables and return their rows."""
    warehouse = create_scratch_warehouse(spark)
    dimensions.rebuild_dimensions(warehouse, Dataset(spark, data_dir).zones())
    return dimensions.dimension_listing(warehouse)


def new_trips_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the latest re-sent files would add to the history, without writing them."""
    data = Dataset(spark, data_dir)
    return filter_first_arrivals(
        fact_rows(latest_revisions(data.staged_resends()), YELLOW),
        KEY,
        known=data.trips(),
    )


def fact_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial fact table load from both staging tables."""
    warehouse = _build_staged_warehouse(Dataset(spark, data_dir))
    load_fact(warehouse)
    return warehouse.fact.read()


def fact_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each revision and load it into the fact table, then rerun the last load."""
    data = Dataset(spark, data_dir)
    warehouse = _build_staged_warehouse(data, [GREEN])
    warehouse.fact.append(data.trips())
    yellow_staging = warehouse.staging(YELLOW)
    for _, batch in revision_batches(data.staged_resends()):
        yellow_staging.replace(yellow_staging.clustered(batch))
        load_fact(warehouse)
    load_fact(warehouse)
    return warehouse.fact.read()


def fact_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each revision into the fact table so that corrections replace existing rows."""
    data = Dataset(spark, data_dir)
    fact = create_scratch_warehouse(spark).fact
    fact.append(data.trips())
    for _, batch in revision_batches(data.resent_trips()):
        fact.merge(batch)
    return fact.read()


def fact_load_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, deduplicating on the trip key."""
    fact = create_scratch_warehouse(spark).fact
    fact.append_new(Dataset(spark, data_dir).trips(), deduplicate=True)
    return fact.read()


def fact_load_collision_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each revision, matching trips by value, and return the inserted rows with a key collision flag."""
    data = Dataset(spark, data_dir)
    fact = create_scratch_warehouse(spark).fact
    fact.append(data.trips([YELLOW]))
    batches = revision_batches(data.resent_trips())
    revision_by_load_id = {
        fact.append_new(batch, Match.IDENTITY): revision for revision, batch in batches
    }
    revisions_df = create_local_df(
        spark, revision_by_load_id.items(), "load_id int, revision int"
    )
    appended_df = fact.with_key_collisions(list(revision_by_load_id)).join(
        revisions_df, "load_id"
    )
    return appended_df.select(*FACT_COLUMNS, "revision", "key_collision")


def fact_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a validated load and report row counts and revenue for accepted rows and each quarantine reason."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load_validated(warehouse, data.trips(), data.zones())
    return validation_outcomes(warehouse)


def fact_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical trips and then each revision, and return the fact table's load history."""
    data = Dataset(spark, data_dir)
    fact = create_scratch_warehouse(spark).fact
    fact.append(data.trips())
    for _, batch in revision_batches(data.resent_trips()):
        fact.append_new(batch)
    return fact.load_history()


def _split_by_year(trips: DataFrame) -> list[tuple[int, DataFrame]]:
    years = sorted({year for year, _ in file_months(trips)})
    return [(year, trips.filter(col("file_year") == year)) for year in years]


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table by month, compact it, and return each row with its month's file counts before and after."""
    trips = Dataset(spark, data_dir).trips(keep=list(FILE_COLUMNS))
    fact = create_scratch_warehouse(spark).fact
    with temporary_folder(spark) as temp_dir:
        # Partition by monthly source file so each load scans only its own rows instead of the full history.
        source_table = ParquetTable(spark, f"{temp_dir}/rows", FILE_COLUMNS)
        source_table.replace(trips)
        trips = source_table.read(dict(trips.dtypes))
        # The fact table starts empty, so before each load it contains exactly the keys of the earlier files.
        get_prior_keys = build_prior_keys_lookup(
            trips, KEY, file_sort_key(col("file_year"), col("file_month")), materialize
        )
        for year, month in file_months(trips):
            existing_keys = get_prior_keys(file_sort_key(year, month))
            fact.append_new(
                trips.filter(f"file_year = {year} AND file_month = {month}"),
                held=existing_keys,
            )
    file_stats = monthly_file_stats(fact)
    counts_before = file_stats.selectExpr(*MONTH_KEYS, "files AS files_before")
    compact(fact, months=file_stats)
    file_counts = materialize(
        counts_before.join(
            monthly_file_stats(fact).selectExpr(*MONTH_KEYS, "files AS files_after"),
            MONTH_KEYS,
        )
    )
    return join_lookup(
        fact.read().select("*", pickup_month_partition()), file_counts, MONTH_KEYS
    ).drop("month")


def fact_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table year by year, add the fee columns, then append from the newer yellow files."""
    data = Dataset(spark, data_dir)
    fact = create_scratch_warehouse(spark).fact
    history_df = data.trips(keep=[*FEE_COLUMNS, *FILE_COLUMNS])
    for _, batch in _split_by_year(history_df):
        fact.append_new(batch)
    add_fees(fact, history_df, col("file_year"))
    fact.append_new(
        fact_rows(data.staged(YELLOW, "yellow_trips_v2"), YELLOW, list(FEE_COLUMNS))
    )
    return fact.read()


def fact_undo_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table by service and year, then by revision, and roll back the yellow 2022 load."""
    data = Dataset(spark, data_dir)
    loads = ReversibleLoads(create_scratch_warehouse(spark))
    load_ids = {
        (service.name, year): loads.load(batch)
        for service in (GREEN, YELLOW)
        for year, batch in _split_by_year(
            data.trips([service], keep=list(FILE_COLUMNS))
        )
    }
    for _, batch in revision_batches(data.resent_trips()):
        loads.load(batch)
    loads.withdraw(load_ids.get((YELLOW.name, DEFAULT_YEAR), 0))
    return loads.fact.read()


def zone_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zone history from the initial list and its later editions, and report trip usage per zone version."""
    data = Dataset(spark, data_dir)
    history = ZoneHistory(create_scratch_warehouse(spark))
    history.apply(data.zones())
    history.apply_editions(data.table("zone_editions"))
    return history.usage(data.trips())


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yellow daily zone summary from the original files and refresh it with the re-sent files."""
    data = Dataset(spark, data_dir)
    summary = DailySummary(create_scratch_warehouse(spark))
    summary.build(data.trips([YELLOW], keep=list(FILE_COLUMNS)))
    summary.refresh(
        fact_rows(
            latest_revisions(data.staged_resends()), YELLOW, keep=list(FILE_COLUMNS)
        )
    )
    return summary.read()


def warehouse_load_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three end-to-end loads: the defaults, yellow 2022, and the defaults again."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    zones = data.zones()
    with temporary_folder(spark) as source_dir:
        data.publish(source_dir, years=[DEFAULT_YEAR])
        for load_kwargs in ({}, {"service": " Yellow ", "year": 2022}, {}):
            with suppress(NoFilesError):
                load_year(warehouse, source_dir, zones, **load_kwargs)
    return warehouse.fact.read()


def warehouse_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the operators' load requests against an initially empty warehouse and report each outcome."""
    data = Dataset(spark, data_dir)
    with temporary_folder(spark) as source_dir:
        data.publish(source_dir, all_layouts=True)
        return run_requests(
            create_scratch_warehouse(spark),
            source_dir,
            data.zones(),
            data.table("load_requests"),
        )


def warehouse_backfill_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table for all services, years and layouts in a single run."""
    warehouse = create_scratch_warehouse(spark)
    Dataset(spark, data_dir).publish(warehouse.raw_zone, all_layouts=True)
    with suppress(NoFilesError):
        backfill(warehouse)
    return warehouse.fact.read()
