"""Storage layout of the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from farehouse.errors import InvalidRequestError
from farehouse.services import SERVICES, Service, parse_service
from farehouse.session import run_in_parallel, use_utc
from farehouse.sources import filesystem
from farehouse.warehouse.fact import FactTable
from farehouse.warehouse.staging import StagingTable
from farehouse.warehouse.table import ParquetTable

STAGING_TABLES = {f"staging_{service.name}": service for service in SERVICES}


class Warehouse:
    """Stateless access to the raw zone and all tables, each in a directory under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/raw"

    @property
    def fact(self) -> FactTable:
        return FactTable(self.spark, f"{self.root}/fact_trips")

    @property
    def quarantine(self) -> FactTable:
        return FactTable(self.spark, f"{self.root}/quarantine", {"reason": "string"})

    def staging(self, service: str | Service) -> StagingTable:
        service = parse_service(service)
        return StagingTable(self.spark, f"{self.root}/staging_{service.name}", service)

    def table(
        self, name: str, partitions: Mapping[str, str] | None = None
    ) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.root}/{name}", partitions)

    @contextmanager
    def draft(self) -> Iterator[Warehouse]:
        """Yield a hidden, empty warehouse for building new table versions. It is deleted on exit."""
        with filesystem.work_folder(self.spark, self.root) as temp_dir:
            yield type(self)(self.spark, temp_dir)

    def take_over(self, draft: Warehouse) -> None:
        """Promote each table in ``draft`` to the current version."""
        table_names = list(filesystem.names(self.spark, draft.root))
        run_in_parallel(
            self.spark,
            lambda name: self.table(name).take_over(f"{draft.root}/{name}"),
            table_names,
        )

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to table ``name``."""
        return f"{self.root}/_streams/{name}"

    def truncate_staging(self, table_name: str) -> None:
        """Truncate ``staging_green`` or ``staging_yellow``, preserving its schema. Other names are rejected."""
        if table_name not in STAGING_TABLES:
            raise InvalidRequestError(
                f"{table_name!r} is not one of {list(STAGING_TABLES)}"
            )
        self.staging(STAGING_TABLES[table_name]).truncate()
