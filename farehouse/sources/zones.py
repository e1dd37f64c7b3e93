"""Read and write the zone lookup as a UTF-8 CSV file with a header row and RFC 4180 quoting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import InvalidInputError
from farehouse.scratch import checkpoint
from farehouse.session import to_ddl
from farehouse.sources import filesystem

ZONE_COLUMNS = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup by column position. An empty field is null and ``""`` is an empty string.

    The file is parsed and validated eagerly, so invalid input fails before it overwrites valid data.
    """
    if not filesystem.exists(spark, path):
        raise InvalidInputError(f"there is no zone list at {path}")
    # By default Spark also reads "" as null. A unique nullValue sentinel keeps empty strings distinct from nulls.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    zones_df = checkpoint(reader.schema(to_ddl(ZONE_COLUMNS)).csv(path))
    if (
        invalid_row := zones_df.groupBy("locationid")
        .count()
        .filter("locationid IS NULL OR count > 1")
        .first()
    ):
        raise InvalidInputError(
            f"zone ids must be present and unique, but {path} has id {invalid_row.locationid}"
        )
    return zones_df


def write_zone_csv(zones_df: DataFrame, path: str) -> None:
    """Export zones to a new CSV directory that round-trips through :func:`read_zone_csv`."""
    zones_df.select(*ZONE_COLUMNS).write.options(**_CSV_OPTIONS).csv(path)
