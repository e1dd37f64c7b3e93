"""Taxi service definitions and the required schemas of their monthly files.

Every job is driven by these definitions, so adding a service only requires a new entry.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from farehouse.errors import InvalidRequestError

FILE_COLUMNS = {"file_year": "int", "file_month": "int"}
TAG_COLUMNS = {"taxi_type": "string", "code_trip": "bigint"}


@dataclass(frozen=True)
class Service:
    """A taxi service, identified by ``name`` in staged rows and by ``label`` in fact rows."""

    name: str
    label: str
    pickup_column: str
    dropoff_column: str
    columns: dict[str, str] = field(compare=False, repr=False)

    def staged_name(self, column: str) -> str:
        """Return the staging name of a declared raw column."""
        renames = {
            self.pickup_column: "pickup_datetime",
            self.dropoff_column: "dropoff_datetime",
        }
        return renames.get(column, column)

    @property
    def staged_columns(self) -> dict[str, str]:
        """Column names and types of the staging schema, excluding any undeclared columns in a source file."""
        declared = {
            self.staged_name(column): dtype for column, dtype in self.columns.items()
        }
        return declared | FILE_COLUMNS | TAG_COLUMNS

    def missing_columns(self, actual_columns: list[str]) -> list[str]:
        """Return the declared columns missing from ``actual_columns``, ignoring case."""
        present = {column.lower() for column in actual_columns}
        return [column for column in self.columns if column not in present]


# Source columns for each service, mapped to their staging types.
GREEN = Service(
    name="green",
    label="Green",
    pickup_column="lpep_pickup_datetime",
    dropoff_column="lpep_dropoff_datetime",
    columns={
        "vendorid": "bigint",
        "lpep_pickup_datetime": "timestamp",
        "lpep_dropoff_datetime": "timestamp",
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecodeid": "int",
        "store_and_fwd_flag": "string",
        "pulocationid": "int",
        "dolocationid": "int",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "ehail_fee": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "trip_type": "int",
    },
)
YELLOW = Service(
    name="yellow",
    label="Yellow",
    pickup_column="tpep_pickup_datetime",
    dropoff_column="tpep_dropoff_datetime",
    columns={
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp",
        "tpep_dropoff_datetime": "timestamp",
        "passenger_count": "int",
        "trip_distance": "double",
        "ratecodeid": "int",
        "store_and_fwd_flag": "string",
        "pulocationid": "int",
        "dolocationid": "int",
        "payment_type": "int",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
    },
)
SERVICES = (GREEN, YELLOW)


def parse_service(service: str | Service) -> Service:
    """Resolve a user-supplied service name, ignoring case and surrounding spaces."""
    if isinstance(service, Service):
        return service
    for candidate in SERVICES:
        if candidate.name == service.strip(" ").lower():
            return candidate
    raise InvalidRequestError(
        f"unknown service {service!r}; use one of {[s.name for s in SERVICES]}"
    )


def parse_year(year: str | int) -> int:
    """Parse a user-supplied year, which must be four ASCII digits after trimming spaces."""
    digits = str(year).strip(" ") if isinstance(year, str) else f"{year:04d}"
    if not re.fullmatch("[0-9]{4}", digits):
        raise InvalidRequestError(f"a year has four digits, not {year!r}")
    return int(digits)
