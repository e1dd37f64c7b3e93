"""The five dimensions of the star schema: four code lookup tables and the location dimension."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.conform import FACT_COLUMNS, FACT_COLUMN_RENAMES
from farehouse.session import to_ddl, run_in_parallel, create_local_df
from farehouse.sources.zones import ZONE_COLUMNS, read_zone_csv
from farehouse.warehouse.layout import Warehouse

LOCATION_TABLE = "dim_location"


@dataclass(frozen=True)
class CodeDimension:
    """A static dimension defined by the publisher's data dictionary."""

    table: str
    code_column: str
    label_column: str
    labels: Mapping[int | str, str]

    @property
    def fact_column(self) -> str:
        return FACT_COLUMN_RENAMES.get(self.code_column, self.code_column)

    @property
    def columns(self) -> dict[str, str]:
        return {
            self.code_column: FACT_COLUMNS[self.fact_column],
            self.label_column: "string",
        }

    def rows(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.labels.items(), to_ddl(self.columns))

    def label(self, df: DataFrame, dimension_df: DataFrame | None = None) -> DataFrame:
        """Left join the label column onto ``df`` by code. Unmatched codes get a null label."""
        lookup_df = self.rows(df.sparkSession) if dimension_df is None else dimension_df
        return df.join(
            lookup_df.withColumnRenamed(self.code_column, self.fact_column),
            self.fact_column,
            "left",
        )


# Code-to-label mappings for the trip records.
VENDORS = CodeDimension(
    "dim_vendor",
    "vendorid",
    "vendor_name",
    {
        1: "Creative Mobile Technologies, LLC",
        2: "Curb Mobility, LLC",
        6: "Myle Technologies Inc",
        7: "Helix",
    },
)
RATE_CODES = CodeDimension(
    "dim_rate_code",
    "ratecodeid",
    "rateid_desc",
    {
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
        99: "Null/unknown",
    },
)
PAYMENTS = CodeDimension(
    "dim_payment",
    "payment_type",
    "payment_desc",
    {
        0: "Flex Fare trip",
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
)
STORE_AND_FORWARD = CodeDimension(
    "dim_store_fwd_flag",
    "store_and_fwd_flag",
    "store_and_fwd_desc",
    {"Y": "Store and forward trip", "N": "Not a store and forward trip"},
)
CODE_DIMENSIONS = (VENDORS, RATE_CODES, PAYMENTS, STORE_AND_FORWARD)


def rebuild_dimensions(warehouse: Warehouse, zones_df: DataFrame) -> None:
    """Create or overwrite all five dimension tables."""
    spark = warehouse.spark
    dimension_dfs = {dim.table: dim.rows(spark).coalesce(1) for dim in CODE_DIMENSIONS}
    dimension_dfs[LOCATION_TABLE] = zones_df.selectExpr(
        *[f"CAST({name} AS {dtype})" for name, dtype in ZONE_COLUMNS.items()]
    )
    run_in_parallel(
        spark,
        lambda name: warehouse.table(name).replace(dimension_dfs[name]),
        dimension_dfs,
    )


def load_location_csv(warehouse: Warehouse, path: str) -> None:
    """Overwrite the location dimension with the zone lookup CSV at ``path``."""
    warehouse.table(LOCATION_TABLE).replace(read_zone_csv(warehouse.spark, path))


def read_codes(warehouse: Warehouse, dim: CodeDimension) -> DataFrame:
    return warehouse.table(dim.table).read(dim.columns)


def read_locations(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(LOCATION_TABLE).read(ZONE_COLUMNS)


def dimension_listing(warehouse: Warehouse) -> DataFrame:
    """Union all dimension tables into a common schema, with codes cast to strings."""
    listing_df = read_locations(warehouse).selectExpr(
        f"'{LOCATION_TABLE}' AS dimension",
        "CAST(locationid AS string) AS code",
        "zone_name AS label",
        "borough",
        "service_zone",
    )
    for dim in CODE_DIMENSIONS:
        dimension_df = read_codes(warehouse, dim).selectExpr(
            f"'{dim.table}' AS dimension",
            f"CAST({dim.code_column} AS string) AS code",
            f"{dim.label_column} AS label",
        )
        listing_df = listing_df.unionByName(dimension_df, allowMissingColumns=True)
    return listing_df
