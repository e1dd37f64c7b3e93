"""Tests for the n-gram Jaccard similarity join, compared with a brute-force all-pairs implementation."""

import random

import numpy as np
import pytest

from farehouse.llm.components import connected_components
from farehouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from farehouse.llm.minhash import Banding, band_keys
from farehouse.scratch import temporary_tables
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


def brute_force(rows):
    ngram_sets = [
        set(word_ngrams(split_words(text), 5)) or {tuple(split_words(text))}
        for _, text in rows
    ]

    def is_similar(a, b):
        return 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))

    adjacency = [
        {index for index, b in enumerate(ngram_sets) if is_similar(a, b)}
        for a in ngram_sets
    ]
    for (doc_id, text), neighbors in zip(rows, adjacency):
        visited, frontier = set(), neighbors
        while frontier:
            visited |= frontier
            frontier = set().union(*[adjacency[index] for index in frontier]) - visited
        yield doc_id, text, min(
            {rows[index][0] for index in visited} - {None}, default=None
        ), len(neighbors) - 1


def make_corpus():
    """Build a corpus with a large near-duplicate cluster, a long chain, duplicates and pairs around the threshold."""
    rng, texts = random.Random(1), []
    for i in range(90):
        words = random_text(1, 100).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(100)] = f"x{i}"
        texts.append(" ".join(words))
    texts += [
        " ".join(random_text(2, 500).split()[start : start + 100])
        for start in range(0, 400, 9)
    ]
    texts += [
        random_text(3, 54),
        random_text(3, 44),
        random_text(4, 55),
        random_text(4, 44),
        "a b",
        "a\nb",
        "a b c",
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts)) + EDGE_CASE_DOCS


def test_banding_chooses_longest_bands_that_meet_target_recall():
    banding = Banding.choose(0.8, 0.99999, 256)
    assert banding == (38, 6) and banding.collision_probability(0.8) >= 0.99999
    assert Banding(37, 6).collision_probability(0.8) < 0.99999
    with pytest.raises(ValueError):
        Banding.choose(0.01, 0.999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    hashes = (
        np.random.default_rng(1).integers(1 << 63, size=(2000, 50)).astype(np.uint64)
        * 2
    )
    offsets = np.arange(2001) * 45
    banding = SimilarityConfig().banding()
    collisions = band_keys(hashes[:, :45].ravel(), offsets, banding) == band_keys(
        hashes[:, 5:].ravel(), offsets, banding
    )
    assert (
        collisions.mean() == pytest.approx(0.8**banding.rows, abs=0.01)
        and collisions.any(axis=1).all()
    )


@pytest.mark.parametrize("cell_ngrams", [250_000, 8000])
def test_clusters_match_brute_force_regardless_of_hot_bucket_splitting(
    spark, cell_ngrams
):
    result_df = cluster_near_duplicates(
        make_documents_df(spark, make_corpus()),
        SimilarityConfig(cell_ngrams=cell_ngrams),
    )
    assert sorted_rows(result_df) == sorted_rows(brute_force(make_corpus()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_corpus()), "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        (doc_id, text)
        for doc_id, text, class_id, _ in brute_force(make_corpus())
        if doc_id == class_id
    }
    assert deduplicated_df.dtypes == docs_df.dtypes and sorted_rows(
        deduplicated_df.select("doc_id", "text")
    ) == sorted_rows(expected)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (200, leaf) for leaf in range(100, 150)
    ]
    with temporary_tables(spark) as store:
        roots = connected_components(
            create_local_df(spark, edges, "node long, root long"), store
        ).collect()
    assert sorted_rows(roots) == sorted_rows(
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in [*range(101, 150), 200]]
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    assert_conflicting_columns_preserved(
        cluster_near_duplicates(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_DOCS[:8]), "CLASS_ID", "node"
            )
        )
    )
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
