"""Running totals and exact order statistics that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    spark_partition_id,
)

from farehouse.operators.keyed import join_lookup
from farehouse.scratch import materialize

BUCKETS_PER_DOUBLING = 8


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the cumulative sum ``{name}_so_far`` and group total ``{name}_total`` for each of ``sum_cols``.

    Rows are accumulated in ``order_by`` order. Range partitioning splits them into similarly sized
    partitions regardless of value distribution, and materializing them fixes the boundaries. Only the
    partition subtotals are combined in one task. Each partition then gets a leading offset row holding
    the sum of the preceding partitions, and is summed independently.
    """
    ranged_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_band", spark_partition_id()
    )
    partitioned_df = materialize(ranged_df).withColumn("_is_carry", lit(False))
    subtotals = partitioned_df.groupBy(*group_cols, "_band").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_band")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *group_cols,
        "_band",
        lit(True).alias("_is_carry"),
        *[F.sum(name).over(preceding_window).alias(name) for name in sum_cols],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_cols],
    )
    # The leading hash lets the sort resolve most comparisons without reading the other columns.
    running_window = (
        Window.partitionBy(F.hash(*group_cols, "_band"), *group_cols, "_band")
        .orderBy(desc("_is_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in sum_cols
    }
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    combined_df = partitioned_df.unionByName(
        offsets, allowMissingColumns=True
    ).withColumns(running_sums | totals)
    return combined_df.filter("NOT _is_carry").drop("_band", "_is_carry")


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with the counts ``copies``, ``copies_so_far`` and ``copies_total``.

    ``copies_so_far`` is the position of a value's last occurrence in ascending order.
    """
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("copies"))
    return running_totals(counts, group_cols, [value_col], ["copies"])


def percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return each group's ``row_count`` and one nearest-rank percentile column per entry in ``percents``.

    A percentile is the value at rank ceil(row_count * percent / 100). A histogram with a bounded number
    of buckets locates each rank. The result is often that bucket's minimum or maximum; values are
    ranked only within the target buckets that remain unresolved.
    """
    bucket = expr(
        f"signum({value_col}) * rint({BUCKETS_PER_DOUBLING} * log2(1 + abs(double({value_col})))) AS _bucket"
    )
    bucketed_df = df.select(*group_cols, value_col, bucket)
    bucket_keys = [*group_cols, "_bucket"]
    histogram = bucketed_df.groupBy(*bucket_keys).agg(
        count("*").alias("_size"),
        F.min(value_col).alias("_least"),
        F.max(value_col).alias("_greatest"),
    )
    window = Window.partitionBy(*group_cols)
    cumulative_histogram = histogram.withColumns(
        {
            "row_count": F.sum("_size").over(window),
            "_through": F.sum("_size").over(window.orderBy("_bucket")),
        }
    )
    targets = materialize(
        cumulative_histogram.withColumn(
            "_percent", explode(lit(sorted(set(percents.values()))))
        )
        .withColumn(
            "_rank",
            expr(
                "greatest((row_count * _percent + 99) div 100, 1) - (_through - _size)"
            ),
        )
        .filter("_rank BETWEEN 1 AND _size")
        .selectExpr(
            *bucket_keys,
            "row_count",
            "_percent",
            "_rank",
            "CASE WHEN _rank = 1 OR _least = _greatest THEN _least WHEN _rank = _size THEN _greatest END AS _found",
        )
    )
    unresolved = targets.filter("_found IS NULL")
    counts = cumulative_value_counts(
        join_lookup(
            bucketed_df, unresolved.select(*bucket_keys), bucket_keys, "left_semi"
        ),
        bucket_keys,
        value_col,
    )
    contains_rank = expr("_rank BETWEEN copies_so_far - copies + 1 AND copies_so_far")
    resolved = join_lookup(
        counts, unresolved, bucket_keys, also=contains_rank
    ).withColumn("_found", col(value_col))
    agg_exprs = [
        expr(f"max(IF(_percent = {percent}, _found, NULL)) AS {name}")
        for name, percent in percents.items()
    ]
    return (
        targets.unionByName(resolved.select(*targets.columns))
        .groupBy(*group_cols, "row_count")
        .agg(*agg_exprs)
    )
