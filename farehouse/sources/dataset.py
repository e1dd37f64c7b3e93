"""Access to a dataset folder of historical source data, consolidated into one Parquet table per file layout."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farehouse.operators.conform import fact_rows, staged_rows, union_all
from farehouse.services import GREEN, SERVICES, YELLOW, Service
from farehouse.session import run_in_parallel, use_utc
from farehouse.sources import monthly
from farehouse.sources.parquet import with_utc_timestamps
from farehouse.sources.resends import file_month_predicate

# Maps each file layout's table name to its service, older layouts first.
LAYOUTS = {"green_trips": GREEN, "yellow_trips": YELLOW, "yellow_trips_v2": YELLOW}


class Dataset:
    """A collection of tables stored at ``{folder}/{name}.parquet``.

    ``green_trips``, ``yellow_trips`` and ``yellow_trips_v2`` (the newer yellow layout) contain raw
    rows with ``file_year`` and ``file_month``. The other tables are ``yellow_resends`` (republished
    files), ``zone_lookup`` (zones), ``zone_editions`` (later versions of the zone lookup) and
    ``load_requests`` (user-submitted load requests).
    """

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def zones(self) -> DataFrame:
        return self.table("zone_lookup")

    def raw(self, service: Service) -> DataFrame:
        return self.table(f"{service.name}_trips")

    def staged(self, service: Service, table: str | None = None) -> DataFrame:
        """Return staged rows from one of the service's tables, defaulting to its main table."""
        name = table or f"{service.name}_trips"
        schema = with_utc_timestamps(self.table(name).schema, service.columns)
        return staged_rows(
            self.spark.read.schema(schema).parquet(self.path(name)), service
        )

    def trips(
        self, services: Sequence[Service] = SERVICES, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return fact rows for the given services, appending the staged columns listed in ``keep``."""
        return union_all(
            run_in_parallel(
                self.spark,
                lambda service: fact_rows(self.staged(service), service, keep),
                services,
            )
        )

    def staged_resends(self) -> DataFrame:
        """Return the re-sent yellow files as staged rows with their ``revision``."""
        return self.staged(YELLOW, "yellow_resends")

    def resent_trips(self) -> DataFrame:
        """Return the re-sent yellow files as fact rows with their ``revision``."""
        return fact_rows(self.staged_resends(), YELLOW, keep=["revision"])

    def layouts(self) -> list[tuple[Service, DataFrame]]:
        """Return the raw rows of all monthly files as one ``(service, df)`` pair per layout."""
        return self._monthly_files(self.table)

    def staged_files(self) -> DataFrame:
        """Union the staged rows of all monthly files across services and layouts."""
        return union_all(
            df
            for _, df in self._monthly_files(
                lambda name: self.staged(LAYOUTS[name], name)
            )
        )

    def _monthly_files(
        self, read_table: Callable[[str], DataFrame]
    ) -> list[tuple[Service, DataFrame]]:
        """Load each layout with ``read_table``. The newer yellow layout takes precedence for overlapping months."""
        green, yellow_v1, yellow_v2 = run_in_parallel(self.spark, read_table, LAYOUTS)
        layouts = [
            (GREEN, green),
            (YELLOW, yellow_v1.filter(~file_month_predicate(yellow_v2))),
            (YELLOW, yellow_v2),
        ]
        return [
            (service, df.filter("file_month BETWEEN 1 AND 12"))
            for service, df in layouts
        ]

    def publish(
        self,
        root: str,
        services: Sequence[Service] = SERVICES,
        years: Collection[int] | None = None,
        all_layouts: bool = False,
    ) -> None:
        """Write the historical data as monthly files under ``root``, preserving rows and types."""
        layouts = (
            self.layouts()
            if all_layouts
            else [(service, self.raw(service)) for service in services]
        )
        year_filter = lit(True) if years is None else col("file_year").isin(list(years))
        selected_layouts = [
            (raw_df.filter(year_filter), service)
            for service, raw_df in layouts
            if service in services
        ]
        run_in_parallel(
            self.spark, lambda layout: monthly.publish(*layout, root), selected_layouts
        )
