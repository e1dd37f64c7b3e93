"""Tests for the quality rules and the ranking classifier. All documents are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from farehouse.llm import frames
from farehouse.llm.quality_ranking import (
    Ranker,
    Ranking,
    fit_ranker,
    learn_quality,
    preferences_from_labels,
)
from farehouse.llm.quality_rules import apply_quality_rules, fit_ratio_model
from farehouse.session import create_local_df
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

HIGH_QUALITY_DOCS = [
    (seed, random_text(seed, 40 + seed % 60, 30)) for seed in range(160)
]
LOW_QUALITY_DOCS = [
    (
        seed,
        random_text(seed, 40 + seed % 60, 30).replace(
            " ", "$$$ " if seed % 2 else " | "
        ),
    )
    for seed in range(160, 200)
]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(8)})
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_without_python_udfs(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b ", "b ", "\n", "\r\n", "<é>\t"]
    rows = [
        (seed, "".join(rng.choices(parts, k=rng.randrange(300)))) for seed in range(150)
    ] + EDGE_CASE_DOCS
    rows += [(size, "x " * size) for size in range(11)] + [
        (size, random_text(1, size)) for size in (19, 20)
    ]
    rows += [
        (size, f"{random_text(2, 9)} {random_text(3, size)} {random_text(2, 9)}")
        for size in (41, 42)
    ]
    docs_df = make_documents_df(spark, rows)
    scored_df = apply_quality_rules(
        docs_df, fit_ratio_model(docs_df, make_documents_df(spark, []))
    )
    counts_df = scored_df.select(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert sorted_rows(counts_df) == sorted_rows(base_counts(text) for _, text in rows)
    assert scored_df.filter("kept = base_failed OR log_ratio != 0").isEmpty()
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    raw = [(1, "a b a"), (2, "c c c c"), (3, "a")]
    trusted = [(1, "a b a")]
    model = fit_ratio_model(
        make_documents_df(spark, raw),
        make_documents_df(spark, trusted),
        buckets=1000,
        smoothing=0.001,
    )

    def log_ratio(raw_count, trusted_count):
        return math.log((trusted_count + 0.001) / (raw_count * 5 / 13 + 0.001))

    expected = {
        1: (2 * log_ratio(3, 2) + 3 * log_ratio(1, 1)) / 5,
        2: (4 * log_ratio(4, 0) + 3 * log_ratio(3, 0)) / 7,
        3: log_ratio(3, 2),
    }
    scored_df = apply_quality_rules(make_documents_df(spark, raw), model).select(
        "doc_id", "log_ratio"
    )
    assert dict(scored_df.collect()) == pytest.approx(expected, abs=1e-3)


def test_rejects_documents_dissimilar_to_trusted_corpus(spark):
    docs_df = make_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    scored_df = apply_quality_rules(
        docs_df,
        fit_ratio_model(docs_df, make_documents_df(spark, HIGH_QUALITY_DOCS[::2])),
    )
    assert sorted_rows(
        scored_df.filter("kept").select("doc_id", "text")
    ) == sorted_rows(HIGH_QUALITY_DOCS)


def test_rules_handle_conflicting_columns_and_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_ratio_model(empty_df, empty_df)
    assert_conflicting_columns_preserved(
        apply_quality_rules(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_DOCS[:8]), "KEPT", "n_words"
            ),
            model,
        )
    )
    assert apply_quality_rules(empty_df, model).collect() == []


def test_ids_are_not_broadcast_above_threshold(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_IDS", 2)
    for count in (2, 3):
        filtered_df = frames.filter_by_ids(
            make_documents_df(spark, HIGH_QUALITY_DOCS),
            make_documents_df(spark, HIGH_QUALITY_DOCS[:count]),
        )
        assert sorted_rows(filtered_df) == sorted_rows(HIGH_QUALITY_DOCS[:count])
        assert (
            "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
        ) == (count == 2)


def test_classifier_predicts_quality_of_unlabelled_documents(spark):
    label_rows = [(doc_id, int(doc_id < 160)) for doc_id in range(0, 200, 3)] + [
        (0, 1),
        (None, 0),
        (1, None),
        (777, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCS),
        "SCORE",
        "quality",
        "strength",
    )
    ranking, quantile = learn_quality(docs_df, labels(spark, label_rows))
    scored_df = ranking.classify(docs_df, quantile)
    rows = scored_df.collect()
    assert len(rows) == 200 + len(EDGE_CASE_DOCS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert all(
        row.predicted == (row.doc_id < 160) for row in rows if row.doc_id in range(200)
    )
    assert len({row.score for row in rows if row.text == random_text(9006, 40)}) == 1
    assert len({row.score for row in rows if not row.text}) == 1
    assert sorted_rows(ranking.keep(docs_df, quantile).select("doc_id")) == sorted_rows(
        (row.doc_id,) for row in rows if row.predicted
    )
    assert_conflicting_columns_preserved(scored_df)


def test_strength_difference_equals_preference_log_odds(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, "plain words" if doc_id % 2 else "LOUD!!") for doc_id in range(800)],
    )
    pairs = [(2 * n + 1, 2 * n) if n % 4 else (2 * n, 2 * n + 1) for n in range(400)]
    ranker = fit_ranker(
        docs_df, create_local_df(spark, pairs, "winner_id long, loser_id long")
    )
    loud_strength, plain_strength = Ranking.of(docs_df, ranker).strengths
    assert plain_strength - loud_strength == pytest.approx(math.log(3), abs=0.02)


def test_preference_pairs_are_capped_and_prefer_high_quality(spark):
    labels_df = labels(spark, [(doc_id, int(doc_id < 160)) for doc_id in range(200)])
    pairs = preferences_from_labels(labels_df, per_label=50, pairings=3).collect()
    assert len(set(pairs)) == 150 and all(
        winner < 160 <= loser for winner, loser in pairs
    )


@pytest.mark.parametrize(
    "quantile, below", [(0, 0), (0.1, 1), (0.69, 1), (0.7, 7), (1, 10)]
)
def test_quantile_cutoff_does_not_split_ties(quantile, below):
    ranking = Ranking(Ranker(), np.array([-1.0, 0.0, 4.0]), np.array([1, 6, 3]))
    assert ranking.counts[ranking.strengths < ranking.cut(quantile)].sum() == below


@pytest.mark.parametrize(
    "rows, known", [([], []), ([], [(1, 1), (2, 0)]), (HIGH_QUALITY_DOCS[:3], [(1, 1)])]
)
def test_accepts_all_documents_when_there_are_no_preference_pairs(spark, rows, known):
    docs_df = make_documents_df(spark, rows)
    ranking, quantile = learn_quality(docs_df, labels(spark, known))
    assert [row.predicted for row in ranking.classify(docs_df, quantile).collect()] == [
        1
    ] * len(rows)
