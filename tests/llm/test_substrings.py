"""Tests for substring deduplication, compared with a brute-force sliding-window implementation."""

import random

import pytest

from farehouse.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    sorted_rows,
    make_documents_df,
    random_text,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, window):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, _, words in ranked_docs:
        for passage in word_ngrams(words, window):
            min_ranks[passage] = min(rank, min_ranks.get(passage, rank))
    for rank, doc_id, words in ranked_docs:
        starts = [
            start
            for start, passage in enumerate(word_ngrams(words, window))
            if min_ranks[passage] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), sorted(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def collect_removals(result_df):
    for row in result_df.collect():
        removed_positions = [
            position
            for span in row.removed
            for position in range(span.start, span.start + span.length)
        ]
        assert row.n_removed == len(removed_positions)
        yield row.doc_id, row.n_words, removed_positions, split_words(row.text)


@pytest.mark.parametrize("period", range(1, 14))
def test_any_two_positions_share_a_shift_into_difference_cover(period):
    cover = set(difference_cover(period))
    pairs = [(first, second) for first in range(period) for second in range(period)]
    assert all(
        any(
            {(a + shift) % period, (b + shift) % period} <= cover
            for shift in range(period)
        )
        for a, b in pairs
    )


def test_finds_minimum_length_passage_at_every_alignment(spark):
    rows = []
    for case, (first_offset, second_offset, size) in enumerate(
        (a, b, n) for a in range(7) for b in range(7) for n in (12, 13)
    ):
        passage = random_text(case, size)
        rows += [
            (2 * case, "a " * first_offset + passage),
            (2 * case + 1, "b " * second_offset + passage),
        ]
    actual = sorted_rows(
        collect_removals(
            remove_repeated_passages(make_documents_df(spark, rows + EDGE_CASE_DOCS))
        )
    )
    assert actual == sorted_rows(brute_force(rows + EDGE_CASE_DOCS, 13))
    assert sum(len(row[2]) == 13 for row in actual) == 49


@pytest.mark.parametrize("window, period", [(13, 7), (13, 13), (6, 3)])
def test_matches_brute_force_on_small_vocabulary(spark, window, period):
    rng = random.Random(period)
    rows = [
        (
            rng.randrange(80),
            random_text(seed, rng.randrange(70), 2 if window == 13 else 4),
        )
        for seed in range(100)
    ]
    actual = collect_removals(
        remove_repeated_passages(make_documents_df(spark, rows), window, period)
    )
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    passage = random_text(1, 13)
    rows = [
        (1, passage),
        (2, f" Head,\n\n{passage}\ntail\tend\n"),
        (3, passage),
        (4, None),
        (5, " "),
    ]
    texts = dict(
        remove_repeated_passages(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: passage, 2: " Head,\n\ntail\tend\n", 3: "", 4: None, 5: " "}


def test_reuses_one_text_shuffle_across_all_three_passes(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(doc_id, random_text(1, 20)) for doc_id in range(6)])
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == 2 and plan.count("LocalTableScan") == 1
    assert "ENSURE_REQUIREMENTS" not in plan


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCS[:8]), "N_WORDS", "removed"
    )
    assert_conflicting_columns_preserved(remove_repeated_passages(docs_df))
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
