"""Monthly trip files, laid out as ``{service}/{year}/{service}_tripdata_{year}-{MM}.parquet``.

A monthly file may be a single Parquet file or a flat directory of them. Each has its own schema,
and any of them may be missing or corrupt.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructType

from farehouse.errors import InvalidInputError, NoFilesError
from farehouse.functions.conversions import quote_identifier
from farehouse.operators.conform import staged_rows, union_all
from farehouse.services import FILE_COLUMNS, SERVICES, Service
from farehouse.session import run_in_parallel
from farehouse.sources import filesystem
from farehouse.sources.parquet import (
    ROWS_PER_FILE,
    microsecond_timestamps,
    concurrent_writers,
    with_utc_timestamps,
)

log = logging.getLogger(__name__)

MONTHS = range(1, 13)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_CORRUPT_FILE_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE_SCHEMAS).*"
)
# Extract "yyyy-MM" from the parent directory name if the monthly file is a directory, else from the file name.
_FILE_YEAR_MONTH_SQL = "substring_index(substring_index(substring_index(_metadata.file_path, '/', -2), '.parquet', 1), '_', -1)"
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


@dataclass(frozen=True)
class MonthlyFile:
    """A service's trip file for one month under ``root``, with its validation results.

    If ``is_flat`` is set, the file is directly in ``root``, as in a mirror of the publisher's downloads.
    ``fault`` is ``missing``, ``unreadable``, ``missing_column`` or, for a usable file, ``None``.
    """

    root: str
    service: Service
    year: int
    month: int
    is_flat: bool = False
    schema: StructType | None = None
    fault: str | None = None
    detail: str | None = None

    @property
    def stamp(self) -> str:
        return f"{self.year}-{self.month:02d}"

    @property
    def name(self) -> str:
        return f"{self.service.name}_tripdata_{self.stamp}.parquet"

    @property
    def relative_path(self) -> str:
        return f"{self.service.name}/{self.year}/{self.name}"

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name if self.is_flat else self.relative_path}"

    def copy_under(self, root: str) -> MonthlyFile:
        """Return the corresponding file in the nested layout under another root."""
        return replace(self, root=root, is_flat=False)

    def with_fault(self, fault: str, detail: str) -> MonthlyFile:
        log.warning("%s is %s: %s", self.relative_path, fault, detail)
        return replace(self, fault=fault, detail=detail)


def expected_year_files(
    root: str, service: Service, year: int, is_flat: bool = False
) -> list[MonthlyFile]:
    """Return the expected files for a year, whether or not they exist."""
    return [MonthlyFile(root, service, year, month, is_flat) for month in MONTHS]


def find_files(spark: SparkSession, root: str) -> list[MonthlyFile]:
    """List all monthly files under ``root``, ordered by service, year and month."""
    files = []
    for service in SERVICES:
        dir_names = filesystem.names(spark, f"{root}/{service.name}")
        for year in sorted(
            int(name) for name in dir_names if re.fullmatch("[1-9][0-9]*", name)
        ):
            file_names = set(filesystem.names(spark, f"{root}/{service.name}/{year}"))
            files += [
                file
                for file in expected_year_files(root, service, year)
                if file.name in file_names
            ]
    return files


def usable(files: Iterable[MonthlyFile]) -> list[MonthlyFile]:
    return [file for file in files if file.fault is None]


def read_raw(
    spark: SparkSession, *files: MonthlyFile, schema: StructType | None = None
) -> DataFrame:
    """Read files that share an already inferred schema, optionally overriding it with ``schema``."""
    reader = spark.read.options(**_STRICT_READ_OPTIONS).schema(
        schema or files[0].schema
    )
    return reader.parquet(*[file.path for file in files])


def _describe_file_error(error: Exception) -> str:
    """Return a message for a file-related error. Re-raise any other error, such as a cluster failure."""
    if isinstance(error, AnalysisException):
        return str(error).splitlines()[0]
    if match := _CORRUPT_FILE_PATTERN.search(str(error)):
        return match.group()
    raise error


def infer_file_schema(spark: SparkSession, file: MonthlyFile) -> MonthlyFile:
    """Return the file with its schema inferred from the Parquet footers, or with a fault if that fails."""
    if file.schema is not None:
        return file
    if not filesystem.exists(spark, file.path):
        return file.with_fault("missing", "no such file")
    if filesystem.exists(spark, f"{file.path}/_temporary"):
        return file.with_fault("unreadable", "the write that made it never finished")
    try:
        return replace(
            file,
            schema=spark.read.options(**_STRICT_READ_OPTIONS)
            .parquet(file.path, mergeSchema=True)
            .schema,
        )
    except _SPARK_ERRORS as error:
        return file.with_fault("unreadable", _describe_file_error(error))


def scan_file(spark: SparkSession, file: MonthlyFile) -> MonthlyFile:
    """Fully scan a file with a known schema to detect corruption not visible in its footers."""
    if file.fault is None:
        try:
            read_raw(spark, file).write.format("noop").mode("append").save()
        except _SPARK_ERRORS as error:
            return file.with_fault("unreadable", _describe_file_error(error))
    return file


def _group_by_schema(files: Iterable[MonthlyFile]) -> list[list[MonthlyFile]]:
    files_by_schema = defaultdict(list)
    for file in usable(files):
        files_by_schema[file.service, file.schema.json()].append(file)
    return list(files_by_schema.values())


def _find_schema_error(
    spark: SparkSession, file: MonthlyFile
) -> tuple[str, str] | None:
    if missing := file.service.missing_columns(file.schema.names):
        return "missing_column", f"no column {', '.join(missing)}"
    try:
        _read_as_staged(spark, [file])
    except AnalysisException as error:
        return "unreadable", _describe_file_error(error)
    return None


def validate_files(
    spark: SparkSession, files: Sequence[MonthlyFile]
) -> list[MonthlyFile]:
    """Infer each file's schema and check that the declared columns exist with compatible types."""
    files_by_path = {
        file.path: file
        for file in run_in_parallel(
            spark, lambda file: infer_file_schema(spark, file), files
        )
    }
    for schema_group in _group_by_schema(files_by_path.values()):
        if schema_error := _find_schema_error(spark, schema_group[0]):
            files_by_path |= {
                file.path: file.with_fault(*schema_error) for file in schema_group
            }
    return list(files_by_path.values())


def with_file_month(raw_df: DataFrame) -> DataFrame:
    """Set ``file_year`` and ``file_month`` from the name of each row's monthly source file."""
    return raw_df.selectExpr(
        *[
            quote_identifier(column)
            for column in raw_df.columns
            if column.lower() not in FILE_COLUMNS
        ],
        f"int(substring_index({_FILE_YEAR_MONTH_SQL}, '-', 1)) AS file_year",
        f"int(substring_index({_FILE_YEAR_MONTH_SQL}, '-', -1)) AS file_month",
    )


def _read_as_staged(spark: SparkSession, files: Sequence[MonthlyFile]) -> DataFrame:
    service = files[0].service
    schema = with_utc_timestamps(files[0].schema, service.columns)
    return staged_rows(with_file_month(read_raw(spark, *files, schema=schema)), service)


def read_staged(spark: SparkSession, files: Iterable[MonthlyFile]) -> DataFrame:
    """Read one service's usable files into a single staged DataFrame, with one scan per source schema."""
    return union_staged_frames(
        [
            _read_as_staged(spark, schema_group)
            for schema_group in _group_by_schema(files)
        ]
    )


def union_staged_frames(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union staged DataFrames, reconciling their schemas.

    An undeclared column is null for files without it. On a type conflict, numeric types are widened
    and anything else is cast to string, so schema drift in one month cannot fail the others.
    """
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name.lower()].add(field.dataType)
    conflicting_columns = {
        name
        for name, data_types in types_by_column.items()
        if len(data_types) > 1
        and not all(isinstance(data_type, NumericType) for data_type in data_types)
    }
    return union_all(
        df.withColumns(
            {
                name: col(quote_identifier(name)).cast("string")
                for name in df.columns
                if name.lower() in conflicting_columns
            }
        )
        for df in dfs
    )


def load_valid_files(
    spark: SparkSession,
    files: Sequence[MonthlyFile],
    load: Callable[[list[MonthlyFile]], object],
    choose: Callable[[Sequence[MonthlyFile]], list[MonthlyFile]] = usable,
) -> list[MonthlyFile]:
    """Run ``load`` on the files selected by ``choose`` as one batch, and return every file's final status.

    Corrupt data pages are only detected at read time. If one fails the load, each file is scanned
    separately and the load is retried without the corrupt files, so ``load`` must overwrite its earlier output.
    """

    def attempt_load(candidates: Sequence[MonthlyFile]) -> list[MonthlyFile]:
        if not (selected_files := choose(candidates)):
            faults = "; ".join(
                f"{file.relative_path} is {file.fault}"
                for file in candidates
                if file.fault
            )
            raise NoFilesError(
                f"no monthly file can be loaded: {faults or 'there are none'}",
                candidates,
            )
        load(selected_files)
        return list(candidates)

    try:
        return attempt_load(files)
    except _SPARK_ERRORS as error:
        log.warning("looking for damaged files after: %s", _describe_file_error(error))
    return attempt_load(
        run_in_parallel(spark, lambda file: scan_file(spark, file), files)
    )


def copy_files(spark: SparkSession, files: Sequence[MonthlyFile], root: str) -> None:
    """Copy files with known schemas, unchanged, to their relative paths under ``root``, overwriting existing copies.

    Files that share a schema are copied to a temporary directory in a single job. No month is added
    or overwritten under ``root`` until every file has been read in full.
    """
    with microsecond_timestamps(spark), concurrent_writers(
        spark
    ), filesystem.work_folder(spark, root) as temp_dir:
        pending_copies = []
        for index, schema_group in enumerate(_group_by_schema(files)):
            with_month_df = read_raw(spark, *schema_group).selectExpr(
                "*", f"{_FILE_YEAR_MONTH_SQL} AS file_stamp"
            )
            with_month_df.write.partitionBy("file_stamp").parquet(f"{temp_dir}/{index}")
            if unexpected := set(filesystem.names(spark, f"{temp_dir}/{index}")) - {
                f"file_stamp={f.stamp}" for f in schema_group
            }:
                raise InvalidInputError(
                    f"cannot tell the month of rows that were read as {sorted(unexpected)}"
                )
            pending_copies += [
                (file, f"{temp_dir}/{index}/file_stamp={file.stamp}")
                for file in schema_group
            ]

        def commit_copy(file: MonthlyFile, partition_path: str) -> None:
            target_path = file.copy_under(root).path
            if not filesystem.exists(spark, partition_path):
                read_raw(spark, file).limit(0).write.mode("overwrite").parquet(
                    target_path
                )
            elif filesystem.exists(spark, target_path):
                spark.read.schema(file.schema).parquet(partition_path).write.mode(
                    "overwrite"
                ).parquet(target_path)
            else:
                filesystem.move(spark, partition_path, target_path)

        run_in_parallel(spark, lambda args: commit_copy(*args), pending_copies)


def publish(raw_df: DataFrame, service: Service, root: str) -> None:
    """Split raw rows by ``file_year`` and ``file_month`` into new monthly files, in one pass.

    Columns and types are preserved. Fails if a month already exists under ``root``.
    """
    spark = raw_df.sparkSession
    with_month_df = raw_df.filter("file_month BETWEEN 1 AND 12").selectExpr(
        "*", "file_year * 100 + file_month AS stamp"
    )
    with microsecond_timestamps(spark), concurrent_writers(
        spark
    ), filesystem.work_folder(spark, root) as temp_dir:
        with_month_df.write.mode("append").option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).partitionBy("stamp").parquet(temp_dir)
        for partition_name in filesystem.names(spark, temp_dir):
            year, month = divmod(int(partition_name.removeprefix("stamp=")), 100)
            filesystem.move(
                spark,
                f"{temp_dir}/{partition_name}",
                MonthlyFile(root, service, year, month).path,
            )
