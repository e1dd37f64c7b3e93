"""Key-based joins, filtering and deduplication for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from farehouse.operators.sieve import build_bloom_filter
from farehouse.scratch import Materializer
from farehouse.sources.parquet import shuffle_tasks

MIN_ARRIVAL = -(2**63)
# Inputs up to this row count are joined directly: avoiding the shuffle would cost more than it saves.
SMALL_ROW_THRESHOLD = 20_000


class KnownKeys(NamedTuple):
    """A DataFrame of existing keys and its row count."""

    rows: DataFrame
    size: int


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle. With plain equality, the join would reuse the partitioning of an
    aggregated ``lookup_df`` and disable skew handling; null-safe equality keeps it enabled.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    if also is not None:
        condition &= also
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_first_arrivals(
    df: DataFrame,
    keys: Sequence[str],
    known: DataFrame | None = None,
    arrival: Column | None = None,
    store: Materializer | None = None,
) -> DataFrame:
    """Return rows whose key appears neither in ``known`` nor in an earlier ``arrival``.

    This is a single-pass equivalent of loading the batches in arrival order and inserting only new
    keys. Rows that share a key within the same batch are not deduplicated.

    Only the key columns of ``known`` are read, filtered to keys also in ``df``. Full rows are joined
    only to keys that arrived more than once, or to those selected by :func:`split_new_and_existing`.
    If ``store`` materializes those keys, Spark knows their size and avoids shuffling ``known`` and
    ``df`` whenever the keys can be broadcast.
    """
    if arrival is None:
        return (
            df if known is None else split_new_and_existing(df, known, keys, store)[0]
        )
    store = store or (lambda x: x)
    arrival_order = arrival.cast("bigint")
    arrival_ranges = df.groupBy(*keys).agg(
        F.min(arrival_order).alias("_first"), F.max(arrival_order).alias("_last")
    )
    if known is not None:
        arrival_ranges = store(arrival_ranges)
        existing_keys = intersect_keys(arrival_ranges, known, keys).withColumn(
            "_first", lit(MIN_ARRIVAL)
        )
        repeated_keys = arrival_ranges.filter("_first < _last").drop("_last")
        duplicate_keys = (
            repeated_keys.unionByName(existing_keys)
            .groupBy(*keys)
            .agg(F.min("_first").alias("_first"))
        )
    else:
        duplicate_keys = arrival_ranges.filter("_first < _last").drop("_last")
    return join_lookup(
        df, store(duplicate_keys), keys, "left_anti", also=arrival_order > col("_first")
    )


def build_prior_keys_lookup(
    df: DataFrame, keys: Sequence[str], arrival: Column, store: Materializer
) -> Callable[[int], KnownKeys]:
    """Return a function mapping an ``arrival`` to the earlier keys that recur in that batch or a later one.

    No other earlier key can appear in that batch. The keys of ``df`` are scanned once for all batches
    and aggregated with one task per input partition, so the work per task does not grow with the table.
    """
    arrival_ranges = df.groupBy(*keys).agg(
        F.min(arrival).alias("_first"), F.max(arrival).alias("_last")
    )
    with shuffle_tasks(df.sparkSession, max(df.rdd.getNumPartitions(), 1)):
        repeated_keys = store(arrival_ranges.filter("_first < _last"))
    range_counts = repeated_keys.groupBy("_first", "_last").count().collect()

    def get_prior_keys(batch_id: int) -> KnownKeys:
        prior_keys = repeated_keys.filter(
            f"_first < {batch_id} AND {batch_id} <= _last"
        ).select(*keys)
        return KnownKeys(
            prior_keys,
            sum(
                count for first, last, count in range_counts if first < batch_id <= last
            ),
        )

    return get_prior_keys


def split_new_and_existing(
    df: DataFrame,
    known: DataFrame,
    keys: Sequence[str],
    store: Materializer | None = None,
    group_id: Column | None = None,
    known_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into new and existing rows, based on whether their key is in ``known``.

    With ``store``, only keys are shuffled to classify the rows. ``group_id`` divides the rows into a
    few groups, such as months, that each tend to be mostly new or mostly existing. Full rows are joined
    only to keys that differ from their group's majority, and are not shuffled if those can be broadcast.
    If ``known_count`` indicates that ``known`` is small, full rows are joined to its keys directly.
    """
    if store is None or (row_count := df.count()) <= SMALL_ROW_THRESHOLD:
        shared_keys = intersect_keys(df, known, keys)
        return _split_by_keys(df, store(shared_keys) if store else shared_keys, keys)
    candidate_keys = known.select(*keys).filter(build_bloom_filter(df, keys, row_count))
    if known_count is not None and known_count <= SMALL_ROW_THRESHOLD:
        return _split_by_keys(df, store(candidate_keys), keys)
    group_id = lit(0) if group_id is None else coalesce(group_id, lit(0))
    combined_keys = df.select(*keys, group_id.alias("_part")).unionByName(
        candidate_keys, allowMissingColumns=True
    )
    key_status = store(
        combined_keys.groupBy(*keys)
        .agg(
            expr("min(_part) AS _part"),
            expr("max(_part) AS _last"),
            expr("bool_or(_part IS NULL) AS _known"),
        )
        .filter("_part IS NOT NULL")
    )
    match_rates = key_status.groupBy("_part").agg(expr("avg(int(_known))")).collect()
    if not any(rate for _, rate in match_rates):
        return df, df.limit(0)
    mostly_known_groups = [group for group, rate in match_rates if rate > 0.5]
    needs_lookup = expr("_part < _last") | (
        col("_known") != col("_part").isin(mostly_known_groups)
    )
    flagged_df = join_lookup(
        df, store(key_status.filter(needs_lookup).select(*keys, "_known")), keys, "left"
    )
    is_known = coalesce("_known", group_id.isin(mostly_known_groups))
    return flagged_df.filter(~is_known).drop("_known"), flagged_df.filter(
        is_known
    ).drop("_known")


def _split_by_keys(
    df: DataFrame, known: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    return join_lookup(df, known, keys, "left_anti"), join_lookup(
        df, known, keys, "left_semi"
    )


def intersect_keys(df: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in both inputs. ``known`` is not shuffled if the keys of ``df`` can be broadcast."""
    return join_lookup(
        known.select(*keys), df.select(*keys).distinct(), keys, "left_semi"
    ).distinct()


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark applies the one-row group limit in each input task before the shuffle, so a skewed key
    contributes only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
