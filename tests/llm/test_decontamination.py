"""Tests for suffix arrays and benchmark contamination, compared with brute-force implementations."""

import random

import numpy as np
import pytest

from farehouse.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from farehouse.llm.suffix_array import suffix_array
from farehouse.session import create_local_df
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    sorted_rows,
    make_documents_df,
    normalized_words,
    random_text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def brute_force_matches(text, items, window):
    words = normalized_words(text)
    for item_id, item_words in (
        (item_id, normalized_words(item_text)) for item_id, item_text in set(items)
    ):
        for doc_start, item_start in (
            (i, j)
            for j, word in enumerate(item_words)
            for i in range(len(words))
            if words[i] == word
        ):
            if not (
                doc_start
                and item_start
                and words[doc_start - 1] == item_words[item_start - 1]
            ):
                pairs = list(
                    zip(
                        words[doc_start : doc_start + len(item_words)],
                        item_words[item_start:],
                    )
                )
                length = next(
                    (offset for offset, (a, b) in enumerate(pairs) if a != b),
                    len(pairs),
                )
                if length >= min(window, len(item_words)):
                    yield doc_start, length, (
                        None if item_id is None else str(item_id)
                    ), item_start


def assert_matches_brute_force(result_df, items, window):
    for row in result_df.collect():
        matches = sorted_rows(brute_force_matches(row.text, items, window))
        matched_positions = {
            start + offset
            for start, length, _, _ in matches
            for offset in range(length)
        }
        assert sorted_rows(row.matches) == matches
        assert (row.n_words, row.n_hit) == (
            len(normalized_words(row.text)),
            len(matched_positions),
        )
        assert row.item_ids == sorted(
            {item_id for _, _, item_id, _ in matches if item_id}
        )
        assert row.contaminated == (
            bool(matched_positions) and 20 * len(matched_positions) >= row.n_words
        )


@pytest.mark.parametrize("alphabet", [1, 2, 50, 100_000])
def test_suffix_array_matches_naive_sort(alphabet):
    tokens = np.append(
        np.tile(np.random.default_rng(1).integers(alphabet, size=150), 3), alphabet
    )
    assert suffix_array(tokens).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:].tolist()
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_all_maximal_matches_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(3)
    items = [
        (seed % 11, random_text(100 + seed, rng.randrange(3, 30), 3))
        for seed in range(15)
    ]
    docs_df = make_documents_df(
        spark,
        [(seed, random_text(seed % 50, rng.randrange(60), 3)) for seed in range(60)]
        * 2,
    )
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), 5, block_bytes=block_bytes
    )
    assert result_df.count() == 120
    assert_matches_brute_force(result_df, items, 5)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, random_text(9006, 30).upper()),
        (2, None),
        (3, "?!"),
        (None, "One"),
        (10, "again " * 15),
        (9, "ünï"),
    ]
    items += [(5, "Ünï"), (5, "Ünï")]
    result_df = find_contamination(
        make_documents_df(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, items)
    )
    assert sorted_rows(result_df.select("doc_id", "text")) == sorted_rows(
        EDGE_CASE_DOCS
    )
    assert_matches_brute_force(result_df, items, 13)


def test_removes_documents_at_five_percent_contamination(spark):
    item_text = random_text(1, 40)
    twelve_words, thirteen_words = (
        ", ".join(item_text.split()[5 : 5 + size]) for size in (12, 13)
    )
    rows = [
        (1, f"{thirteen_words} {random_text(2, 247)}"),
        (2, f"{thirteen_words} {random_text(3, 248)}"),
        (3, twelve_words),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_hit", "contaminated"
    )
    clean_df = remove_contaminated(docs_df, make_benchmark_df(spark, [(1, item_text)]))
    assert clean_df.dtypes == docs_df.dtypes and sorted_rows(clean_df) == sorted_rows(
        docs_df.filter("doc_id > 1")
    )


def test_finds_longest_match_of_long_item_across_shards(spark):
    words = random_text(1, 3000).split()
    rows = [
        (1, " ".join(words[:20])),
        (2, "x y " + " ".join(words[100:2600])),
        (3, " ".join(words[-14:])),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(7, " ".join(words))])
    )
    assert sorted_rows(longest_matches(result_df)) == [("7", 3, 2500, 100, 2, 2)]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS[:8]), "MATCHES", "item_id", "n_hit"
    )
    result_df = find_contamination(docs_df, make_benchmark_df(spark, []))
    assert_conflicting_columns_preserved(result_df)
    assert result_df.filter("n_hit > 0 OR contaminated").isEmpty()
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
