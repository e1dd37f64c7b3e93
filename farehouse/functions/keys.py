"""Expressions for the trip key ``code_trip`` and for filtering on composite keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, lit, xxhash64

# The staged columns that identify a trip, in hashing order. Stored keys depend on this order.
KEY_INPUTS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pulocationid",
    "dolocationid",
    "taxi_type",
)


def trip_key() -> Column:
    """Return the XXH64 hash of a staged row's natural key columns.

    The hash is type-sensitive, so it is computed after casting. Amounts are excluded, so a trip
    shares its key with its duplicates, corrections and reversals. Nulls are skipped, so zones
    (74, null) and (null, 74) produce the same key.
    """
    return xxhash64(*KEY_INPUTS).alias("code_trip")


def matches_any_key(columns: Sequence[str], keys: Collection[tuple]) -> Column:
    """Build a predicate matching ``columns`` against ``keys``, a small collection of file or partition keys.

    The per-column filters are logically redundant but enable Parquet predicate pushdown.
    """
    if not keys:
        return lit(False)
    condition = concat_ws("/", *columns).isin(["/".join(map(str, key)) for key in keys])
    for position, column in enumerate(columns):
        condition = (
            col(column).isin(sorted({key[position] for key in keys})) & condition
        )
    return condition


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return ``_fingerprint``, a 64-bit hash of ``columns`` that, unlike the trip key, is sensitive to nulls."""
    return expr(
        f"xxhash64({seed}L, {', '.join(f'isnull({name}), {name}' for name in columns)}) AS _fingerprint"
    )
