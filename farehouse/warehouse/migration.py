"""Schema migration that adds the fee columns to an existing fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from farehouse.functions.keys import fingerprint
from farehouse.operators.conform import FACT_COLUMNS, FEE_COLUMNS, union_all
from farehouse.operators.keyed import join_lookup
from farehouse.operators.ordered import running_totals
from farehouse.operators.sieve import build_bloom_filter
from farehouse.scratch import temporary_tables
from farehouse.warehouse.fact import ADD_FEES_MIGRATION, KEY, PARTITIONS, FactTable

ROW_KEY_COLUMNS = ["code_trip", "_fingerprint"]


def add_fees(fact: FactTable, source_df: DataFrame, arrival: Column) -> None:
    """Backfill each fact row's fees from its source row. Subsequent reads and loads include the fee columns.

    ``source_df`` holds the source rows in the fact schema with their fees, and ``arrival`` is their ingestion
    order. Duplicate fact rows are matched one-to-one with identical source rows, earliest first. Unmatched
    rows get nulls. Rerunning is a no-op, or resumes an interrupted migration.

    Only trips that may have a fee are joined. The remaining rows are rewritten without a shuffle.
    """
    fact.rewrites.finish_all()
    if fact.fees:
        return
    with_fees_df = source_df.filter(coalesce(*FEE_COLUMNS).isNotNull())
    may_have_fee = build_bloom_filter(with_fees_df, KEY, with_fees_df.count())
    fact_df = fact.read_partitioned()
    source_df = source_df.filter(may_have_fee)
    candidates_df = fact_df.filter(may_have_fee)
    candidates_df = candidates_df.select("*", fingerprint(list(FACT_COLUMNS)))
    fee_groups = source_df.groupBy(
        "code_trip",
        fingerprint(list(FACT_COLUMNS)),
        arrival.alias("arrival"),
        *FEE_COLUMNS,
    )
    row_key_window = Window.partitionBy(*ROW_KEY_COLUMNS)
    fee_ranges_df = fee_groups.count().select(
        *ROW_KEY_COLUMNS,
        *FEE_COLUMNS,
        "count",
        F.sum("count")
        .over(row_key_window.orderBy("arrival", *FEE_COLUMNS))
        .alias("through"),
        (count("*").over(row_key_window) > 1).alias("is_ambiguous"),
    )
    with temporary_tables(fact.spark) as materialize:
        fee_ranges_df = materialize(fee_ranges_df)
        ambiguous_keys_df = materialize(
            fee_ranges_df.filter("is_ambiguous").select(*ROW_KEY_COLUMNS).distinct()
        )
        # Number only rows with multiple fee matches, using buckets to split heavily duplicated keys.
        ambiguous_df = join_lookup(
            candidates_df, ambiguous_keys_df, ROW_KEY_COLUMNS, "left_semi"
        )
        ambiguous_df = materialize(
            ambiguous_df.withColumns(
                {"copy": lit(1), "id": monotonically_increasing_id()}
            )
        )
        numbered_df = running_totals(
            ambiguous_df, ROW_KEY_COLUMNS, ["load_id", "id"], ["copy"]
        )
        combined_df = union_all(
            [
                join_lookup(
                    candidates_df, ambiguous_keys_df, ROW_KEY_COLUMNS, "left_anti"
                ),
                numbered_df,
            ]
        )
        range_condition = expr(
            "coalesce(copy_so_far, 1) BETWEEN through - count + 1 AND through"
        )
        enriched_df = join_lookup(
            combined_df, fee_ranges_df, ROW_KEY_COLUMNS, "left", also=range_condition
        )
        clustered_df = fact.rewrites.table.clustered(
            enriched_df.select(*(FACT_COLUMNS | FEE_COLUMNS | PARTITIONS))
        )
        fact.rewrites.run(
            ADD_FEES_MIGRATION,
            union_all([clustered_df, fact_df.filter(~may_have_fee)]),
            gather=False,
        )
