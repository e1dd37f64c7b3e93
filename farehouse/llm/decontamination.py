"""Detect benchmark contamination in training text with suffix arrays and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and looks up
every suffix of every benchmark item in it. The training text is never shuffled for the search.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from farehouse.llm.arrays import to_list_array, lengths_to_offsets, to_struct_array
from farehouse.llm.frames import (
    sliced_udf,
    carried,
    unpack_columns,
    unique_column_name,
    with_fields,
)
from farehouse.llm.suffix_array import maximal_matches
from farehouse.llm.words import Words, split_normalized_words
from farehouse.scratch import materialize

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
SEARCH_RESULT_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compare each ``text`` with the ``benchmark`` items ``(item_id, text)``, ignoring ASCII case and punctuation.

    Adds the following columns:

    - ``n_words``: the number of words in the text.
    - ``matches``: every maximal exact match of at least ``window`` words, or of an entire shorter
      item, with zero-based word offsets.
    - ``n_hit``: the number of words covered by matches.
    - ``item_ids``: the matched item ids, sorted as strings.
    - ``contaminated``: true if ``n_hit`` is positive and at least ``threshold_percent`` of ``n_words``.

    Every row is returned and evaluated on its text alone. Null texts and items have no words. Items
    that share an id are listed once; an item with a null id counts toward ``n_hit`` but is omitted
    from ``item_ids``. The benchmark is sent to the tasks in blocks of about ``block_bytes``, with one
    pass over the documents per block.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    block_id = pmod(
        xxhash64("item_id", "text"), lit(math.ceil(total_bytes / block_bytes))
    )
    search_cols = (
        _build_search_column(items.filter(block_id == i), window)
        for i in range(math.ceil(total_bytes / block_bytes))
    )
    results = with_fields(docs, next(search_cols))
    extra_matches = [
        materialize(_matches_by_text(docs, search_col)) for search_col in search_cols
    ]
    if extra_matches:
        results = _merge_matches(results, reduce(DataFrame.union, extra_matches))
    item_ids = array_sort(array_distinct(array_compact("matches.item_id")))
    with_counts = results.withColumns(
        {"n_hit": _count_covered_words(col("matches")), "item_ids": item_ids}
    )
    return with_counts.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, threshold_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    results = find_contamination(
        carried(docs, "text"), benchmark, window, threshold_percent
    )
    return unpack_columns(results.filter("NOT contaminated"), docs.columns)


def longest_matches(results: DataFrame) -> DataFrame:
    """Return each matched item's longest match across all shards, given :func:`find_contamination` output.

    Ties are broken by the lowest ``doc_id``, then ``start``, then ``item_start``.
    """
    matches = results.select("doc_id", inline("matches"))
    best = F.min(
        struct(-col("length"), "doc_id", "start", "item_start", "length")
    ).alias("best")
    per_item = matches.groupBy("item_id").agg(best, count("*").alias("n_matches"))
    return per_item.select(
        "item_id",
        "n_matches",
        "best.length",
        "best.item_start",
        "best.doc_id",
        "best.start",
    )


def _build_search_column(block: DataFrame, window: int) -> Column:
    items = block.toArrow()
    search_fn = partial(
        _search_shard,
        split_normalized_words(items["text"]),
        items["item_id"].combine_chunks(),
        window,
    )
    return sliced_udf(search_fn, SEARCH_RESULT_SCHEMA, SHARD_BYTES)("text")


def _search_shard(
    items: Words, item_ids: pa.Array, window: int, texts: pa.Array
) -> pa.Array:
    shard = split_normalized_words(texts)
    tokens, doc_starts = _append_end_tokens(
        shard.codes, shard, len(shard.vocabulary) + np.arange(len(texts))
    )
    item_to_shard_code = pc.fill_null(
        pc.index_in(items.vocabulary, value_set=shard.vocabulary), -1
    ).to_numpy()
    query, item_starts = _append_end_tokens(item_to_shard_code[items.codes], items, -1)
    min_lengths = np.full(len(query), window)
    min_lengths[item_starts[:-1]] = np.minimum(items.counts(), window)
    matches = np.concatenate(
        [
            np.empty((0, 3), np.int64),
            *maximal_matches(tokens, query, min_lengths, window),
        ]
    )
    shard_pos, query_pos, lengths = matches.T
    doc_idx = np.searchsorted(doc_starts, shard_pos, "right") - 1
    item_idx = np.searchsorted(item_starts, query_pos, "right") - 1
    match_structs = to_struct_array(
        start=shard_pos - doc_starts[doc_idx],
        length=lengths,
        item_id=item_ids.take(item_idx),
        item_start=query_pos - item_starts[item_idx],
    )
    order = pc.sort_indices(
        match_structs,
        [(field.name, "ascending") for field in match_structs.type],
        null_placement="at_start",
    )
    sorted_matches = match_structs.take(order).take(
        np.argsort(doc_idx[order], kind="stable")
    )
    match_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    return to_struct_array(
        n_words=shard.counts(), matches=to_list_array(sorted_matches, match_offsets)
    )


def _append_end_tokens(
    codes: np.ndarray, words: Words, end_tokens: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Append an end token to each text so matches cannot span texts. Return the new codes and text offsets."""
    return np.insert(codes, words.bounds[1:], end_tokens), lengths_to_offsets(
        words.counts() + 1
    )


def _matches_by_text(docs: DataFrame, search_col: Column) -> DataFrame:
    matched_docs = docs.select("text", search_col.alias("found")).filter(
        "size(found.matches) > 0"
    )
    return matched_docs.select(
        sha2("text", 256).alias("digest"), "found.matches"
    ).dropDuplicates(["digest"])


def _merge_matches(results: DataFrame, matches: DataFrame) -> DataFrame:
    join_key = unique_column_name(results, "_digest")
    extra_col = unique_column_name(results, "_more")
    by_text = matches.groupBy(col("digest").alias(join_key)).agg(
        flatten(collect_list("matches")).alias(extra_col)
    )
    joined = results.withColumn(join_key, sha2("text", 256)).join(
        by_text, join_key, "left"
    )
    return joined.withColumn(
        "matches", sort_array(concat("matches", coalesce(extra_col, array())))
    ).drop(join_key, extra_col)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start offset."""

    def merge_span(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(matches, expr("struct(0L AS words, 0L AS end)"), merge_span)[
        "words"
    ]
