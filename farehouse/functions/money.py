"""Exact money arithmetic on amounts that are stored as doubles.

Floating-point sums depend on row order, so amounts are converted to cents and summed as
integers. This is exact and several times faster than summing decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, expr, lit

# Charge columns that make up a fact row's total amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

_CENTS_SPLIT_BASE = 1_000_000_000


def to_cents(column: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. NaN and magnitudes >= 10^16 become null.

    Nearly all amounts are already whole cents and take a fast path that skips the decimal cast.
    """
    return expr(
        f"""CASE WHEN abs({column}) < 1e12 AND rint({column} * 100) / 100 = {column}
                 THEN CAST(rint({column} * 100) AS bigint)
                 WHEN abs({column}) < 1e16
                 THEN CAST(try_cast({column} AS decimal(18, 2)) * 100 AS bigint) END"""
    )


def cents_to_amount(cents: Column | str, precision: int = 18) -> Column:
    """Convert integer cents to a decimal amount with scale 2."""
    value = col(cents) if isinstance(cents, str) else cents
    return (value.cast(f"decimal({precision}, 0)") * expr("0.01BD")).cast(
        f"decimal({precision}, 2)"
    )


def sum_cents(cents: Column | str) -> Column:
    """The exact sum of whole cents as a ``decimal(28, 2)`` amount; 0 when there is nothing to add.

    The billions and the remainders are added apart, so absurd amounts do not overflow 64 bits.
    """
    value = col(cents) if isinstance(cents, str) else cents
    billions = F.sum(call_function("div", value, lit(_CENTS_SPLIT_BASE))).cast(
        "decimal(19, 0)"
    )
    return cents_to_amount(
        coalesce(
            billions * _CENTS_SPLIT_BASE + F.sum(value % _CENTS_SPLIT_BASE), lit(0)
        ),
        28,
    )


def sum_amounts(amounts: Column | str) -> Column:
    """The sum of decimal subtotals, again as ``decimal(28, 2)``; 0 when there is nothing to add."""
    return coalesce(F.sum(amounts), lit(0)).cast("decimal(28, 2)")


def revenue() -> Column:
    """Return the ``revenue`` aggregate: the total billed, net of reversals."""
    return sum_cents(to_cents("total_amount")).alias("revenue")


def trip_revenue_aggs() -> list[Column]:
    """Return the ``trips`` and ``revenue`` aggregates for trip-level rows."""
    return [count("*").alias("trips"), revenue()]


def trip_revenue_rollup_aggs() -> list[Column]:
    """Return the ``trips`` and ``revenue`` aggregates for rolling up pre-aggregated rows."""
    return [F.sum("trips").alias("trips"), sum_amounts("revenue").alias("revenue")]
