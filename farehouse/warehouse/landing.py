"""Land a year of monthly files by copying them unchanged from the publisher into the raw zone."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, takewhile

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import NoFilesError
from farehouse.services import Service, parse_service, parse_year
from farehouse.session import run_in_parallel, create_local_df
from farehouse.sources import filesystem, monthly
from farehouse.sources.monthly import MONTHS, MonthlyFile

log = logging.getLogger(__name__)

RECEIPT_FILE = "_RECEIPT"
REPORT_SCHEMA = "service string, file_year int, file_month int, status string, row_count bigint, raw_path string"


@dataclass(frozen=True)
class LandingResult:
    """The files landed in the raw zone: consecutive months starting from January."""

    service: Service
    year: int
    files: list[MonthlyFile]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each month's status (``landed``, ``failed`` or ``not_tried``) and raw zone row count."""
        counts = run_in_parallel(
            spark, lambda file: monthly.read_raw(spark, file).count(), self.files
        )
        outcomes = [
            ("landed", count, file.relative_path)
            for file, count in zip(self.files, counts)
        ]
        outcomes += [("failed", 0, None)] + [("not_tried", 0, None)] * len(MONTHS)
        rows = [
            (self.service.name, self.year, month, *outcome)
            for month, outcome in zip(MONTHS, outcomes)
        ]
        return create_local_df(spark, rows, REPORT_SCHEMA)


def land_year(
    spark: SparkSession,
    service: str | Service,
    year: str | int,
    source: str,
    raw_zone: str,
    skip_unchanged: bool = False,
) -> LandingResult:
    """Copy months 1 to 12 from ``source`` to ``raw_zone``, stopping at the first that is unavailable.

    Each month keeps its own schema and overwrites its previous copy. A corrupt file never overwrites
    a valid copy, and no month lands after a gap. With ``skip_unchanged``, each copy gets a checksum file,
    and a month is skipped if its source and target listings still match it, so reruns are cheap.
    """
    service = parse_service(service)
    year = parse_year(year)
    is_flat_layout = not filesystem.exists(spark, f"{source}/{service.name}/{year}")

    def copy_to_raw_zone(files: list[MonthlyFile]) -> None:
        if is_flat_layout or not filesystem.is_same_path(spark, source, raw_zone):
            (_copy_changed if skip_unchanged else monthly.copy_files)(
                spark, files, raw_zone
            )

    expected_files = monthly.expected_year_files(source, service, year, is_flat_layout)
    source_files = run_in_parallel(
        spark, lambda file: monthly.infer_file_schema(spark, file), expected_files
    )
    try:
        landed_files = _take_until_first_error(
            monthly.load_valid_files(
                spark, source_files, copy_to_raw_zone, choose=_take_until_first_error
            )
        )
    except NoFilesError:
        landed_files = []
    log.info("landed %d months of %s %d", len(landed_files), service.name, year)
    return LandingResult(
        service, year, [file.copy_under(raw_zone) for file in landed_files]
    )


def _take_until_first_error(files: Sequence[MonthlyFile]) -> list[MonthlyFile]:
    return list(takewhile(lambda file: file.fault is None, files))


def _copy_changed(
    spark: SparkSession, files: Sequence[MonthlyFile], raw_zone: str
) -> None:
    """Copy the files whose source and target listings do not match the stored checksum."""
    # List sources first, so a file that changes during the copy is copied again on the next run.
    listings = run_in_parallel(
        spark, lambda file: filesystem.list_entries(spark, file.path), files
    )
    sources_by_month = {
        file.month: (file.path, listing) for file, listing in zip(files, listings)
    }

    def get_checksum_entry(file: MonthlyFile) -> tuple[str, str]:
        target_path = file.copy_under(raw_zone).path
        state = json.dumps(
            [sources_by_month[file.month], filesystem.list_entries(spark, target_path)]
        )
        return (
            f"{target_path}/{RECEIPT_FILE}",
            hashlib.sha256(state.encode()).hexdigest(),
        )

    def has_changed(file: MonthlyFile) -> bool:
        path, checksum = get_checksum_entry(file)
        return filesystem.read_text(spark, path) != checksum

    changed_files = list(compress(files, run_in_parallel(spark, has_changed, files)))
    monthly.copy_files(spark, changed_files, raw_zone)
    run_in_parallel(
        spark,
        lambda file: filesystem.write_text(spark, *get_checksum_entry(file)),
        changed_files,
    )
