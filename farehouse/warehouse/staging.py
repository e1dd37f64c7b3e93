"""Staging layer: one table per service of typed, tagged and keyed trips, partitioned by month."""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, pmod, spark_partition_id

from farehouse.errors import InvalidRequestError, TableStateError
from farehouse.functions.conversions import quote_identifier
from farehouse.services import (
    FILE_COLUMNS,
    TAG_COLUMNS,
    Service,
    parse_service,
    parse_year,
)
from farehouse.session import to_ddl, create_local_df
from farehouse.sources import filesystem, monthly
from farehouse.sources.monthly import MonthlyFile
from farehouse.warehouse.rewrites import RewriteManager
from farehouse.warehouse.table import ROWS_PER_FILE, ParquetTable

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "file_month int, status string, staged_rows bigint, files_loaded int, detail string"
)


class StagingTable(ParquetTable):
    """Staging table for one service, partitioned by the year and month of the source file."""

    def __init__(self, spark: SparkSession, path: str, service: Service):
        super().__init__(spark, path, FILE_COLUMNS)
        self.service = service

    def is_stream_fed(self) -> bool:
        """Return whether the table is a streaming sink, in which case readers see only committed batches."""
        return filesystem.exists(self.spark, f"{self.path}/_spark_metadata")

    def is_complete(self) -> bool:
        return super().is_complete() or self.is_stream_fed()

    def read(self, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Read the staged rows, using the declared schema if a stream has not written any yet."""
        RewriteManager(self).require_finished()
        if columns is None and not any(filesystem.names(self.spark, self.path)):
            columns = self.service.staged_columns
        df = super().read(columns)
        return df if columns is not None else restore_column_order(df)

    def truncate(self) -> None:
        """Delete all rows. A missing or partially written table is created with the declared schema."""
        if self.is_complete():
            super().truncate()
        else:
            self.replace(
                create_local_df(self.spark, [], to_ddl(self.service.staged_columns))
            )

    def replace_months(self, staged_df: DataFrame) -> None:
        """Overwrite the month partitions present in ``staged_df``, leaving other months unchanged."""
        self.require_complete()
        if self.is_stream_fed():
            raise TableStateError(
                f"{self.path} is written by a stream, so its months cannot be replaced"
            )
        rewrites = RewriteManager(self)
        rewrites.finish_all()
        rewrites.run(f"months-{uuid.uuid4().hex}", staged_df)

    def replace_capped(
        self,
        staged_df: DataFrame,
        max_files: int = 10,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Overwrite the table, writing as few files per month as needed and at most ``max_files``.

        Each file is written by one task, so the cap also limits write parallelism per month.
        """
        row_counts = staged_df.groupBy(*FILE_COLUMNS).count().collect()
        file_counts = [
            (year, month, min(max_files, -(-count // rows_per_file)))
            for year, month, count in row_counts
        ]
        file_counts_df = create_local_df(
            self.spark, file_counts, "file_year int, file_month int, _files int"
        )
        # Salt with the input partition ID: hashing values alone would put all duplicates of a trip in one bucket.
        bucket = pmod(F.hash("code_trip", spark_partition_id()), "_files")
        bucketed_df = staged_df.join(file_counts_df, list(FILE_COLUMNS)).withColumn(
            "_part", bucket
        )
        self.replace(
            bucketed_df.repartition(*FILE_COLUMNS, "_part").drop("_files", "_part"),
            maxRecordsPerFile="0",
        )

    def month_inventory(self) -> DataFrame:
        """Return the number of rows, distinct trip keys and data files for each stored month."""
        df = self.read(FILE_COLUMNS | {"code_trip": "bigint"})
        file_stats_df = df.groupBy(*FILE_COLUMNS).agg(
            F.count("*").alias("row_count"),
            count_distinct("_metadata.file_name").cast("int").alias("file_count"),
        )
        key_counts_df = df.groupBy(*FILE_COLUMNS).agg(
            count_distinct("code_trip").alias("distinct_keys")
        )
        inventory_df = file_stats_df.join(key_counts_df, list(FILE_COLUMNS))
        return inventory_df.select(
            *FILE_COLUMNS, "row_count", "distinct_keys", "file_count"
        )


def restore_column_order(df: DataFrame) -> DataFrame:
    """Restore the staging column order, since Spark moves partition columns to the end on read."""
    first = ["vendorid"]
    last = [*FILE_COLUMNS, *TAG_COLUMNS]
    return df.select(
        *first,
        *[quote_identifier(name) for name in df.columns if name not in first + last],
        *last,
    )


@dataclass(frozen=True)
class StagingResult:
    """Result of a staging run: every attempted file and the stored row count for each month."""

    files: list[MonthlyFile]
    rows_by_month: dict[int, int]

    @property
    def files_loaded(self) -> int:
        return len(monthly.usable(self.files))

    @property
    def row_count(self) -> int:
        return sum(self.rows_by_month.values())

    def report(self, spark: SparkSession) -> DataFrame:
        """Report each month as ``loaded``, ``missing``, ``unreadable`` or ``missing_column``, with error details."""
        counts = self.rows_by_month
        rows = [
            (
                file.month,
                file.fault or "loaded",
                counts.get(file.month, 0),
                self.files_loaded,
                file.detail,
            )
            for file in self.files
        ]
        return create_local_df(spark, rows, REPORT_SCHEMA)


def stage_year(
    table: StagingTable, service: str | Service, year: str | int, raw_zone: str
) -> StagingResult:
    """Overwrite ``table`` with the twelve months of a year. ``service`` must match the table's service."""
    service = parse_service(service)
    year = parse_year(year)
    if service != table.service:
        raise InvalidRequestError(
            f"{table.path} stages {table.service.name} trips, not {service.name}"
        )
    return stage_files(table, monthly.expected_year_files(raw_zone, service, year))


def stage_files(table: StagingTable, files: Sequence[MonthlyFile]) -> StagingResult:
    """Overwrite ``table`` with the given months of one year, in a single write without a shuffle.

    Files that are missing, unreadable or lack a declared column are skipped and reported. Raises
    ``NoFilesError`` if none can be loaded. In that case, or if the write fails, the table is unchanged.
    """
    spark = table.spark
    files = monthly.validate_files(spark, files)
    with _replace_table(table) as target:
        files = monthly.load_valid_files(
            spark,
            files,
            lambda valid: target.replace(monthly.read_staged(spark, valid)),
        )
    result = StagingResult(
        files, dict(table.read(FILE_COLUMNS).groupBy("file_month").count().collect())
    )
    for file in monthly.usable(files):
        log.info(
            "staged %d rows of %s",
            result.rows_by_month.get(file.month, 0),
            file.relative_path,
        )
    log.info(
        "loaded %d of %d files into %s", result.files_loaded, len(files), table.path
    )
    return result


@contextmanager
def _replace_table(table: StagingTable) -> Iterator[StagingTable]:
    """Yield ``table`` if it is missing or incomplete, otherwise a temporary table that replaces it on success."""
    if not table.is_complete():
        yield table
        return
    with filesystem.work_folder(
        table.spark, posixpath.dirname(table.path.rstrip("/")) or "."
    ) as temp_dir:
        temp_table = StagingTable(table.spark, f"{temp_dir}/rows", table.service)
        yield temp_table
        table.take_over(temp_table.path)
