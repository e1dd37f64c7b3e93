"""The end-to-end load pipeline: land, stage, rebuild the dimensions and append to the fact table.

Every step is idempotent and depends only on persisted state, so a run interrupted at any
point can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.errors import FarehouseError, NoFilesError
from farehouse.operators.conform import FACT_COLUMNS, fact_rows, union_all
from farehouse.services import SERVICES, Service, parse_service, parse_year
from farehouse.session import to_ddl, create_local_df
from farehouse.sources import filesystem, monthly
from farehouse.sources.monthly import MonthlyFile
from farehouse.warehouse.dimensions import rebuild_dimensions
from farehouse.warehouse.fact import Match
from farehouse.warehouse.landing import land_year
from farehouse.warehouse.layout import Warehouse
from farehouse.warehouse.staging import stage_files

log = logging.getLogger(__name__)

Result = TypeVar("Result")

DEFAULT_SERVICE = "green"
DEFAULT_YEAR = 2022


@dataclass(frozen=True)
class RetryPolicy:
    """The number of retries for a failed step and the delay between attempts."""

    retries: int = 2
    delay_seconds: float = 5.0

    def run(self, step_name: str, action: Callable[[], Result]) -> Result:
        for _ in range(self.retries):
            try:
                return action()
            except FarehouseError:
                raise
            except Exception:
                log.exception(
                    "%s failed; trying again in %g seconds",
                    step_name,
                    self.delay_seconds,
                )
                time.sleep(self.delay_seconds)
        return action()


@dataclass(frozen=True)
class LoadResult:
    """Metrics from one run of the load pipeline."""

    months_loaded: int = 0
    staged_rows: int = 0
    appended_rows: int = 0


class StaleTablesError(FarehouseError):
    """The fact load described by ``result`` was committed, but promoting staging and the dimensions failed."""

    def __init__(self, result: LoadResult):
        super().__init__(
            "the trips are loaded, but staging and the dimensions are not current; run the load again"
        )
        self.result = result


def read_staged_trips(
    warehouse: Warehouse,
    staging_override: StagingTable | None = None,
    services: Sequence[Service] = SERVICES,
) -> DataFrame:
    """Read the services' staging tables in the fact schema, skipping missing or partially written tables.

    ``staging_override`` is read in place of the staging table for its service.
    """
    dfs, fee_columns = [], warehouse.fact.fees
    for service in services:
        table = (
            staging_override
            if staging_override and staging_override.service == service
            else warehouse.staging(service)
        )
        if table.is_complete():
            dfs.append(
                fact_rows(
                    table.read(service.staged_columns | fee_columns),
                    service,
                    list(fee_columns),
                )
            )
        elif filesystem.exists(warehouse.spark, table.path):
            log.warning(
                "leaving out %s, which is half written; stage it again", table.path
            )
    return (
        union_all(dfs)
        if dfs
        else create_local_df(warehouse.spark, [], to_ddl(FACT_COLUMNS))
    )


def load_fact(
    warehouse: Warehouse, match: Match = Match.KEY, deduplicate: bool = False
) -> int:
    """Append staged trips that are not yet in the fact table and return the load ID."""
    return warehouse.fact.append_new(read_staged_trips(warehouse), match, deduplicate)


def load_year(
    warehouse: Warehouse,
    source: str,
    zones: DataFrame,
    service: str | Service = DEFAULT_SERVICE,
    year: str | int = DEFAULT_YEAR,
    match: Match = Match.KEY,
    retry: RetryPolicy = RetryPolicy(),
    staging_is_loaded: bool = False,
) -> LoadResult:
    """Load one year of one service from ``source`` into the warehouse.

    Invalid arguments raise ``InvalidRequestError`` before anything is written, and a year without a usable
    month raises ``NoFilesError``. Staging and the dimensions are built in a draft warehouse and promoted only
    after the fact load commits, so any failure other than ``StaleTablesError`` leaves every table unchanged.

    Pending trips in the other service's staging table are also appended. Set ``staging_is_loaded`` to skip
    reading that table when it is known to have none, e.g. immediately after another successful run.
    """
    spark = warehouse.spark
    raw_zone = warehouse.raw_zone
    service, year = parse_service(service), parse_year(year)
    landing_result = retry.run(
        "landing",
        lambda: land_year(spark, service, year, source, raw_zone, skip_unchanged=True),
    )
    if not landing_result.files:
        raise NoFilesError(
            f"{source} has no readable January file for {service.name} {year}"
        )
    with warehouse.draft() as draft:
        staging = draft.staging(service)
        fact = warehouse.fact
        staging_result = retry.run(
            "staging", lambda: stage_files(staging, landing_result.files)
        )
        retry.run("rebuilding the dimensions", lambda: rebuild_dimensions(draft, zones))
        pending_services = [service] if staging_is_loaded else SERVICES
        load_id = retry.run(
            "loading",
            lambda: fact.append_new(
                read_staged_trips(warehouse, staging, pending_services),
                match,
                commit=False,
            ),
        )
        appended_count = retry.run(
            "counting the new rows", lambda: fact.read([load_id]).count()
        )
        retry.run("committing", lambda: fact.commit(load_id))
        log.info("load %d appended %d rows", load_id, appended_count)
        result = LoadResult(
            staging_result.files_loaded, staging_result.row_count, appended_count
        )
        try:
            warehouse.take_over(draft)
        except Exception as error:
            raise StaleTablesError(result) from error
    return result


def backfill(warehouse: Warehouse) -> list[MonthlyFile]:
    """Load every monthly file in the raw zone into the fact table and return the files found.

    Equivalent to loading the years in order: each trip keeps its rows from the earliest year that
    contains it. All years are written as one load, bypassing staging. Missing months do not stop
    the backfill, and an invalid file is skipped and returned with its ``fault`` set.
    """
    spark = warehouse.spark

    def append_files(files: list[MonthlyFile]) -> None:
        dfs = []
        for service in SERVICES:
            if service_files := [file for file in files if file.service == service]:
                dfs.append(
                    fact_rows(
                        monthly.read_staged(spark, service_files),
                        service,
                        ["file_year", *warehouse.fact.fees],
                    )
                )
        warehouse.fact.append_new(union_all(dfs), arrival=col("file_year"))

    raw_files = monthly.validate_files(
        spark, monthly.find_files(spark, warehouse.raw_zone)
    )
    return monthly.load_valid_files(spark, raw_files, append_files)
