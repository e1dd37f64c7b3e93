"""Monthly files that the publisher resent in full with an increasing ``revision``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farehouse.functions.keys import matches_any_key
from farehouse.services import FILE_COLUMNS


def file_months(df: DataFrame) -> list[tuple[int, int]]:
    """Collect the sorted, distinct (year, month) pairs of the source files in ``df``, about twelve per year."""
    return sorted(tuple(row) for row in df.select(*FILE_COLUMNS).distinct().collect())


def file_sort_key(year: Column | int, month: Column | int) -> Column | int:
    """Return a numeric sort key consistent with :func:`file_months`, even for months outside 1 to 12."""
    return year * 2**32 + month


def revision_batches(resends_df: DataFrame) -> list[tuple[int, DataFrame]]:
    """Split resent rows into (revision, DataFrame) pairs, oldest first."""
    revisions = sorted(
        row.revision for row in resends_df.select("revision").distinct().collect()
    )
    return [
        (revision, resends_df.filter(col("revision") == revision).drop("revision"))
        for revision in revisions
    ]


def latest_revisions(resends_df: DataFrame) -> DataFrame:
    """Return the rows of each month's latest revision.

    The latest revisions are collected first, so rows are filtered in the scan instead of being
    shuffled on low-cardinality join keys.
    """
    latest_keys = resends_df.groupBy(*FILE_COLUMNS).agg(F.max("revision")).collect()
    return resends_df.filter(
        matches_any_key([*FILE_COLUMNS, "revision"], latest_keys)
    ).drop("revision")


def file_month_predicate(df: DataFrame) -> Column:
    """Build a predicate matching rows of any table whose ``file_year`` and ``file_month`` occur in ``df``."""
    return matches_any_key(list(FILE_COLUMNS), file_months(df))
