"""A Parquet archive of staged trips, partitioned by meter vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from farehouse.functions.money import revenue
from farehouse.warehouse.staging import restore_column_order
from farehouse.warehouse.table import ParquetTable


class VendorArchive:
    """Staged rows under ``path``, partitioned by ``vendorid``, with a separate partition for null vendors."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, {"vendorid": "bigint"})

    def append(self, staged_df: DataFrame) -> None:
        """Append rows without modifying existing files. The largest vendor is split across tasks to avoid skew."""
        self.table.append(self.table.clustered(staged_df))

    def read(self) -> DataFrame:
        """Read the archived rows with their original staging schema."""
        return restore_column_order(self.table.read())

    def manifest(self) -> DataFrame:
        """Return control totals per vendor and file year, for reconciling the archive with its source."""
        by_vendor_year = self.read().groupBy("vendorid", "file_year")
        return by_vendor_year.agg(
            count("*").alias("row_count"),
            count_distinct("code_trip").alias("distinct_keys"),
            F.min("code_trip").alias("min_key"),
            F.max("code_trip").alias("max_key"),
            revenue(),
        )
