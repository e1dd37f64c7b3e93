"""Calendar and duration expressions over staged and fact rows. All of them mean UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Lengths of time in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def pickup_date() -> Column:
    return expr("CAST(pickup_datetime AS date) AS pickup_date")


def pickup_month() -> Column:
    """The first day of the pickup's month."""
    return expr("trunc(pickup_datetime, 'month') AS pickup_month")


def duration_micros() -> Column:
    """Microseconds from pickup to drop-off; null if either is unknown."""
    return expr("unix_micros(dropoff_datetime) - unix_micros(pickup_datetime)")


def time_bucket(column: str, length: int) -> Column:
    """The number of the period of ``length`` microseconds that a time falls in, also before 1970."""
    return expr(
        f"(unix_micros({column}) - pmod(unix_micros({column}), {length})) div {length}"
    )


def month_number(column: str) -> Column:
    """The month of a date or time on a scale where neighbouring months differ by 1."""
    return expr(f"year({column}) * 12 + month({column}) - 1")


def file_month_number() -> Column:
    """The month of the file that brought a row, on the scale of :func:`month_number`."""
    return expr("file_year * 12 + file_month - 1")


def month_partition(time: str) -> Column:
    """``trip_month``, the folder of a stored row: the month of ``time`` as yyyymm.

    Null times and those outside this century share folder 0, so broken clocks cannot flood a table with folders.
    """
    is_plausible = f"{time} >= DATE '2000-01-01' AND {time} < DATE '2100-01-01'"
    return expr(
        f"IF({is_plausible}, year({time}) * 100 + month({time}), 0) AS trip_month"
    )


def trip_partition() -> Column:
    """The ``trip_month`` of a trip. The key skips nulls, so a lone drop-off time counts like a pickup."""
    return month_partition("coalesce(pickup_datetime, dropoff_datetime)")
