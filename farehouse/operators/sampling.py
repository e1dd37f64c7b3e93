"""Reproducible stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from farehouse.functions.keys import fingerprint
from farehouse.operators.keyed import first_row_per_key, join_lookup
from farehouse.operators.ordered import running_totals
from farehouse.scratch import materialize

COPIES_PER_CHUNK = 100_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows, adding ``stratum_rows`` and ``sample_weight``.

    Each row, including each duplicate, gets a pseudorandom score from a hash of its values, and the
    lowest scores are selected. The sample therefore depends on the seed but not on row order. As in
    Meng's scalable simple random sampling (2013), only scores below a threshold are ranked. The
    threshold is high enough that the probability of too few candidates is below 1e-21. Selection
    uses only the hashes, and full rows are fetched only if they could be in the sample.
    """
    stratum_sizes = materialize(
        df.groupBy(*strata)
        .agg(count("*").alias("stratum_rows"))
        .withColumn("_wanted", expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
        .withColumn(
            "_cut_off",
            expr("least((_wanted + 10 * sqrt(_wanted) + 100) / stratum_rows, 1)"),
        )
    )
    hashed_df = df.select("*", fingerprint(df.columns, seed))
    hash_counts = join_lookup(
        hashed_df.groupBy(*strata, "_fingerprint").agg(count("*").alias("_copies")),
        stratum_sizes,
        strata,
    )
    candidates = (
        _explode_copies(
            hash_counts.filter(f"_copies > 1 OR {_uniform_hash_sql('1L')} < _cut_off"),
            "_copies",
        )
        .withColumns({"_ticket": expr(_uniform_hash_sql("_copy")), "_drawn": lit(1)})
        .filter("_ticket < _cut_off")
    )
    ranked_df = running_totals(
        candidates, strata, ["_ticket", "_fingerprint"], ["_drawn"]
    )
    keys = [*strata, "_fingerprint"]
    sample_counts = (
        ranked_df.filter("_drawn_so_far <= _wanted")
        .groupBy(*keys, "_cut_off")
        .agg(count("*").alias("_times"))
    )
    sampled_keys = materialize(sample_counts)
    population_df = join_lookup(hashed_df, stratum_sizes, strata)
    # Nearly all sampled rows are among the few whose first copy scores low. The rest were selected via a duplicate.
    is_below_threshold = expr(f"{_uniform_hash_sql('1L')} < _cut_off")
    first_copy_df = join_lookup(
        population_df.filter(is_below_threshold), sampled_keys.drop("_cut_off"), keys
    )
    later_copy_df = join_lookup(
        population_df,
        materialize(sampled_keys.filter(~is_below_threshold).drop("_cut_off")),
        keys,
    )
    sample_df = _explode_copies(
        first_row_per_key(
            first_copy_df.unionByName(later_copy_df), keys, [col("_times")]
        ),
        "_times",
    )
    return sample_df.selectExpr(
        *df.columns, "stratum_rows", "stratum_rows / _wanted AS sample_weight"
    )


def _explode_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a 1-based ``_copy``, chunking to spread large counts across tasks."""
    chunks = df.withColumn(
        "_from", expr(f"explode(sequence(1L, {count_col}, {COPIES_PER_CHUNK}))")
    )
    copy_index_sql = (
        f"explode(sequence(_from, least(_from + {COPIES_PER_CHUNK - 1}, {count_col})))"
    )
    return chunks.repartition("_fingerprint", "_from").withColumn(
        "_copy", expr(copy_index_sql)
    )


def _uniform_hash_sql(copy_index_sql: str) -> str:
    """Return SQL that hashes the fingerprint and copy index to a uniform value in [0, 1)."""
    return f"shiftrightunsigned(xxhash64(_fingerprint, {copy_index_sql}), 11) / {2**53}"
