"""Process the queue of load requests submitted by operators."""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, Row

from farehouse.errors import InvalidRequestError, NoFilesError
from farehouse.services import parse_service, parse_year
from farehouse.session import create_local_df
from farehouse.warehouse.layout import Warehouse
from farehouse.warehouse.load import (
    DEFAULT_SERVICE,
    DEFAULT_YEAR,
    LoadResult,
    RetryPolicy,
    StaleTablesError,
    load_year,
)

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "request_id bigint, service string, file_year int, status string, "
    "months_loaded int, staged_rows bigint, appended_rows bigint, fact_rows bigint"
)


def run_requests(
    warehouse: Warehouse,
    source: str,
    zones_df: DataFrame,
    requests_df: DataFrame,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Run the load pipeline for each request in ``request_id`` order and return one report row per request.

    ``service_arg`` and ``year_arg`` are raw input strings, or null for the default. The status is
    ``loaded``, ``rejected`` (invalid arguments), ``no_files``, or ``failed`` if a step kept failing.
    Only loaded requests modify tables, and a failure does not block later requests. Each load
    depends on the previous one, so requests are processed sequentially.

    A successful run leaves no pending trips in staging, so later requests load only the data they stage.
    """
    staging_is_loaded = False

    def process_request(request: Row) -> tuple[str | None, int | None, str, LoadResult]:
        nonlocal staging_is_loaded
        try:
            service = parse_service(
                DEFAULT_SERVICE if request.service_arg is None else request.service_arg
            )
            year = parse_year(
                DEFAULT_YEAR if request.year_arg is None else request.year_arg
            )
        except InvalidRequestError as error:
            log.warning("request %s is rejected: %s", request.request_id, error)
            return None, None, "rejected", LoadResult()
        try:
            load_result = load_year(
                warehouse,
                source,
                zones_df,
                service,
                year,
                retry=retry,
                staging_is_loaded=staging_is_loaded,
            )
            staging_is_loaded = True
            return service.name, year, "loaded", load_result
        except NoFilesError as error:
            log.warning("request %s has nothing to load: %s", request.request_id, error)
            return service.name, year, "no_files", LoadResult()
        except StaleTablesError as error:
            log.exception(
                "request %s is loaded but has to be run again", request.request_id
            )
            return service.name, year, "loaded", error.result
        except Exception:
            log.exception("request %s failed", request.request_id)
            return service.name, year, "failed", LoadResult()

    report_rows, fact_row_count = [], warehouse.fact.read().count()
    queue_df = requests_df.select("request_id", "service_arg", "year_arg").orderBy(
        "request_id"
    )
    for request in queue_df.toLocalIterator():
        *outcome, result = process_request(request)
        fact_row_count += result.appended_rows
        report_rows.append(
            (request.request_id, *outcome, *astuple(result), fact_row_count)
        )
    return create_local_df(warehouse.spark, report_rows, REPORT_SCHEMA)
