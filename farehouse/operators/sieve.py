"""Bloom filtering to drop non-matching rows before a join, so they are not shuffled."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get, lit

KEYS_PER_WORD = 8
# The Bloom filter is capped at 8 MB. Beyond MAX_KEYS keys, most rows would pass as false positives.
MAX_WORDS = 2**20
MAX_KEYS = 32 * MAX_WORDS
MASKS = np.bitwise_or.reduce(
    1 << np.random.default_rng(0).integers(64, size=(4, 4096), dtype=np.int64)
)


def build_bloom_filter(df: DataFrame, keys: Sequence[str], row_count: int) -> Column:
    """Return a non-null predicate that matches every key in ``df``, with few false positives.

    This is a blocked Bloom filter sized for ``row_count`` rows, in which each key sets up to four bits
    of one 64-bit word. Looking up a precomputed mask is cheaper than hashing the key for each bit.
    """
    if row_count > MAX_KEYS:
        return lit(True)
    num_words = min(row_count // KEYS_PER_WORD + 1, MAX_WORDS)
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"int(pmod(shiftright({hash_sql}, 24), {num_words}))")
    mask_index = expr(f"int(pmod({hash_sql}, {len(MASKS)}))")
    mask = get(_array_subquery(df.sparkSession, MASKS), mask_index)
    word_masks = (
        df.select(word_index.alias("word"), mask.alias("mask"))
        .groupBy("word")
        .agg(bit_or("mask"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return mask.bitwiseAND(
        get(_array_subquery(df.sparkSession, ~bitset), word_index)
    ).eqNullSafe(0)


def _array_subquery(spark: SparkSession, values: np.ndarray) -> Column:
    """Wrap an array in a scalar subquery, since a literal would be inlined in every query plan."""
    return spark.createDataFrame(
        pa.table({"numbers": pa.ListArray.from_arrays([0, len(values)], values)})
    ).scalar()
