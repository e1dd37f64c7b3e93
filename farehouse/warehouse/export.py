"""Export staged trips to an external table through any Spark connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.types import StructType

from farehouse.errors import TableStateError
from farehouse.functions.money import revenue
from farehouse.services import FILE_COLUMNS
from farehouse.sources import filesystem
from farehouse.warehouse.staging import StagingTable

FILE_FORMATS = ("parquet", "orc", "avro", "csv", "json")
# Marker file that identifies a directory as an export.
EXPORT_MARKER = "_EXPORTED"
# Options that make text formats preserve microseconds, leading/trailing whitespace and line breaks.
TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
LOSSLESS_FORMAT_OPTIONS = {
    "json": TIMESTAMP_OPTIONS,
    "csv": TIMESTAMP_OPTIONS | PRESERVE_WHITESPACE_OPTIONS | {"header": "true"},
}


@dataclass(frozen=True)
class ExportTarget:
    """A target table that Spark writes in ``format`` with connector-specific ``options``.

    ``name`` is the connector's path argument, such as a directory or ``dataset.table``, or
    ``None`` if an option specifies the table. With ``in_catalog`` it is a Spark catalog table name.
    """

    name: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    in_catalog: bool = False

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating it if it does not exist."""
        spark, directory = df.sparkSession, self._folder()
        # Overwrite mode deletes the directory's contents first, so guard against a mistyped path.
        if (
            directory
            and any(filesystem.names(spark, directory))
            and not filesystem.exists(spark, f"{directory}/{EXPORT_MARKER}")
        ):
            raise TableStateError(
                f"{directory} holds something other than an earlier export"
            )
        writer = (
            df.write.format(self.format).options(**self._options()).mode("overwrite")
        )
        if self.in_catalog:
            writer.saveAsTable(self.name)
        else:
            writer.save(self.name)
        if directory:
            filesystem.write_text(spark, f"{directory}/{EXPORT_MARKER}", "")

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the table. Text formats do not store types, so they need the ``schema`` used on write."""
        if self.in_catalog:
            return spark.table(self.name)
        reader = spark.read.format(self.format).options(**self._options())
        return (reader.schema(schema) if schema and self._folder() else reader).load(
            self.name
        )

    def _folder(self) -> str | None:
        return (
            (self.name or self.options["path"])
            if self.format in FILE_FORMATS and not self.in_catalog
            else None
        )

    def _options(self) -> dict[str, str]:
        return {**LOSSLESS_FORMAT_OPTIONS.get(self.format, {}), **self.options}


def export_staging(staging: StagingTable, target: ExportTarget) -> DataFrame:
    """Overwrite the target with all staged months in one write and return a reconciliation report.

    The report has one row per month with the target's totals. ``verified`` indicates whether the
    row count, revenue and trip key checksum match staging. A missing or partially written staging
    table raises ``TableStateError`` before the target is modified.
    """
    staged_df = staging.read()
    target.replace(staged_df)
    group_keys = ["taxi_type", *FILE_COLUMNS]

    def aggregate_totals(df: DataFrame, alias: str) -> DataFrame:
        checksum = expr("sum(CAST(code_trip AS decimal(28, 0))) AS checksum")
        return df.groupBy(*group_keys).agg(
            struct(count("*").alias("rows"), revenue(), checksum).alias(alias)
        )

    joined_df = aggregate_totals(staged_df, "sent").join(
        aggregate_totals(target.read(staging.spark, staged_df.schema), "found"),
        group_keys,
        "full",
    )
    return joined_df.selectExpr(
        *group_keys,
        "coalesce(sent.rows, 0) AS staged_rows",
        "coalesce(found.rows, 0) AS exported_rows",
        "found.revenue AS exported_revenue",
        "sent <=> found AS verified",
    )
