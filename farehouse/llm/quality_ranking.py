"""A quality classifier trained on pairwise document preferences using the Bradley-Terry model.

A document's *strength* is a linear function of its text features, and one document is preferred to
another with probability ``sigmoid(difference of strengths)``. Strengths are only defined up to an
additive constant, so the classification threshold is set at a quantile of the corpus-wide distribution.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, exp, explode, xxhash64

from farehouse.llm.arrays import (
    run_start_mask,
    to_list_array,
    offsets_to_parent_indices,
    to_byte_buffer,
)
from farehouse.llm.frames import sliced_udf, filter_by_ids
from farehouse.llm.words import Words, mix, ngram_hashes, split_words
from farehouse.scratch import materialize

# ASCII character classes whose ratios are used as features. All other bytes fall into one extra class.
CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{}~",
    "|",
)
SHORT_WORD_BYTES = 3
REPEAT_LENGTHS = (1, 2, 8)
# Strengths are rounded to multiples of this value, which bounds their cardinality in any corpus.
RESOLUTION = 1 / 64


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of character class, word and repetition features per text, each between 0 and 1."""
    data, offsets = to_byte_buffer(texts)
    num_classes = len(CHARACTER_KINDS) + 1
    byte_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, characters in enumerate(CHARACTER_KINDS):
        byte_class[list(characters.encode())] = class_id
    characters = np.bincount(
        offsets_to_parent_indices(offsets) * num_classes + byte_class[data],
        minlength=len(texts) * num_classes,
    )
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    is_short = (np.diff(to_byte_buffer(words.vocabulary)[1]) <= SHORT_WORD_BYTES)[
        words.codes
    ]
    features = np.column_stack(
        [
            characters.reshape(-1, num_classes)
            / np.maximum(np.diff(offsets), 1)[:, None],
            np.bincount(words.owners(), is_short, len(texts))
            / np.maximum(words.counts(), 1),
            *[_repeated_ngram_ratio(words, n) for n in REPEAT_LENGTHS],
            _repeated_ngram_ratio(lines, 1),
            np.exp(-words.counts() / 20),
            np.exp(-words.counts() / 500),
        ]
    )
    return np.hstack([features, np.sqrt(features), features**2])


def _repeated_ngram_ratio(words: Words, n: int) -> np.ndarray:
    """Return the fraction of each text's words that start an n-gram seen earlier in the same text."""
    doc_indices = words.owners()
    is_full_ngram = (
        np.repeat(words.bounds[1:], words.counts()) - np.arange(len(doc_indices)) >= n
    )
    hashes = ngram_hashes(mix(words.codes.astype(np.uint64)), n)
    keys = np.sort((doc_indices.astype(np.uint64) << 40 | hashes >> 24)[is_full_ngram])
    repeat_counts = np.bincount(
        (keys[~run_start_mask(keys)] >> 40).astype(np.int64),
        minlength=len(words.bounds) - 1,
    )
    return repeat_counts / np.maximum(words.counts(), 1)


@dataclass(frozen=True)
class Ranker:
    """A linear model over :func:`text_features`. With no weights, all texts get the same strength."""

    weights: tuple[float, ...] = ()

    def strength(self, text: Column | str) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            raw_strengths = (text_features(texts) * (self.weights or 0)).sum(axis=1)
            return pa.array(np.round(raw_strengths / RESOLUTION) * RESOLUTION)

        return sliced_udf(score, "double")(text)


def preferences_from_labels(
    labels: DataFrame, per_label: int = 10_000, pairings: int = 8
) -> DataFrame:
    """Build ``(winner_id, loser_id)`` pairs in which the winner has ``quality`` 1 and the loser has quality 0.

    At most ``per_label`` ids per class are sampled by hash. Each id in the majority class is paired
    round-robin with up to ``pairings`` ids from the other. Other labels, null labels and null ids are ignored.
    """

    def sample_ids(quality: int) -> np.ndarray:
        ids_df = (
            labels.filter(F.col("quality") == quality)
            .select(F.col("doc_id").cast("long"))
            .dropna()
            .distinct()
        )
        return (
            ids_df.orderBy(xxhash64("doc_id"))
            .limit(per_label)
            .toArrow()["doc_id"]
            .to_numpy()
        )

    positives = sample_ids(1)
    negatives = sample_ids(0)
    majority_size = max(len(positives), len(negatives))
    num_rounds = min(pairings, len(positives), len(negatives))
    shift, index = np.divmod(
        np.arange(majority_size * num_rounds), max(majority_size, 1)
    )
    pairs = {
        "winner_id": positives.take(index, mode="wrap"),
        "loser_id": negatives.take(index + shift, mode="wrap"),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    ridge: float = 1e-4,
) -> Ranker:
    """Fit a ranker by minimising logistic loss on ``(winner_id, loser_id)`` feature differences with Newton's method.

    Training uses at most ``max_pairs`` distinct pairs, sampled by hash. Only those documents' features are
    collected to the driver. Pairs with an unknown id are ignored, and duplicate ids resolve to the
    lexicographically smallest feature vector. With no valid pairs, all texts get the same strength.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna().distinct()
    pairs = materialize(
        pairs.orderBy(xxhash64(*pairs.columns), *pairs.columns).limit(max_pairs)
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        rows = text_features(texts)
        return to_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])

    train_df = filter_by_ids(
        docs.select("doc_id", "text"),
        pairs.select(explode(array(*pairs.columns)).alias("doc_id")),
    )
    features_df = train_df.select(
        "doc_id",
        sliced_udf(extract_features, "array<double>")("text").alias("features"),
    )
    doc_features = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = doc_features["doc_id"].to_numpy()
    pair_ids = np.stack([col.to_numpy() for col in pairs.toArrow().columns])
    winners, losers = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)]
    )
    if not len(winners):
        return Ranker()
    features = (
        doc_features["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1)
    )
    scale = np.maximum(features.std(axis=0), 0.01)
    return Ranker(
        tuple(
            (
                _fit_newton((features[winners] - features[losers]) / scale, ridge)
                / scale
            ).tolist()
        )
    )


def _fit_newton(
    differences: np.ndarray, ridge: float, max_steps: int = 50
) -> np.ndarray:
    weights = np.zeros(differences.shape[1])
    penalty = 1 + ridge * len(differences)
    for _ in range(max_steps):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (misrank_prob * (1 - misrank_prob))
        ) @ differences + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, differences.T @ misrank_prob - penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class Ranking:
    """A ranker and the exact histogram of its strengths over a corpus: each distinct value and its row count."""

    ranker: Ranker
    strengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, ranker: Ranker) -> Ranking:
        scored_df = docs.select(ranker.strength("text").alias("strength"))
        histogram = scored_df.groupBy("strength").count().toArrow().sort_by("strength")
        return cls(
            ranker, histogram["strength"].to_numpy(), histogram["count"].to_numpy()
        )

    def cut(self, quantile: float) -> float:
        """Return the strength threshold with at most a ``quantile`` fraction of the corpus below it.

        The threshold is midway between two values. Documents tied at the quantile all stay above it.
        """
        if not 0 <= quantile <= 1:
            raise ValueError("the quantile must lie between 0 and 1")
        max_rows_below = math.floor(quantile * self.counts.sum() * (1 + 1e-12))
        return float(
            self._cuts()[
                np.searchsorted(np.cumsum(self.counts), max_rows_below, "right")
            ]
        )

    def best_quantile(
        self, docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
    ) -> float:
        """Return the quantile that minimises classification error on up to ``max_labels`` labels, sampled by hash.

        Ties go to the threshold with the largest margin to the labelled documents. Returns 0 without labels.
        """
        valid_labels_df = (
            labels.filter(F.col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .distinct()
        )
        sample_df = valid_labels_df.orderBy(xxhash64("doc_id", "quality")).limit(
            max_labels
        )
        labelled_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
        scored_df = labelled_df.select(
            self.ranker.strength("text").alias("strength"), "quality"
        )
        net_positives = (
            scored_df.groupBy("strength")
            .agg(F.sum(2 * F.col("quality") - 1))
            .toArrow()
            .sort_by("strength")
        )
        if not len(net_positives):
            return 0.0
        thresholds = self._cuts()
        errors = np.append(0, np.cumsum(net_positives[1].to_numpy()))[
            np.searchsorted(net_positives["strength"].to_numpy(), thresholds)
        ]
        candidates = np.flatnonzero(errors == errors.min())
        midpoint = self.strengths.take(
            [candidates[0] - 1, candidates[-1]], mode="clip"
        ).mean()
        best_idx = candidates[np.argmin(np.abs(thresholds[candidates] - midpoint))]
        return float(self.counts[:best_idx].sum() / self.counts.sum())

    def classify(self, docs: DataFrame, quantile: float) -> DataFrame:
        """Add ``strength``, ``score`` and ``predicted`` columns.

        ``score`` is the probability of being preferred to a document at the quantile, and ``predicted``
        is 1 if it is at least 0.5, otherwise 0. All rows are returned, and each is scored independently
        on its full ``text``. Null text is scored as an empty string.
        """
        score = 1 / (1 + exp(self.cut(quantile) - F.col("strength")))
        scored_df = docs.withColumn(
            "strength", self.ranker.strength("text")
        ).withColumn("score", score)
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep(self, docs: DataFrame, quantile: float) -> DataFrame:
        """Filter to the rows that :meth:`classify` predicts as 1, without adding columns."""
        return docs.filter(self.ranker.strength("text") >= self.cut(quantile))

    def _cuts(self) -> np.ndarray:
        """Return candidate thresholds: below the minimum, between adjacent strengths, and above the maximum."""
        if not len(self.strengths):
            return np.zeros(1)
        padded = np.concatenate(
            [
                self.strengths[:1] - RESOLUTION,
                self.strengths,
                self.strengths[-1:] + RESOLUTION,
            ]
        )
        return (padded[:-1] + padded[1:]) / 2


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[Ranking, float]:
    """Fit a ranker to ``labels`` ``(doc_id, quality)``, rank all ``docs``, and select the threshold quantile."""
    ranking = Ranking.of(docs, fit_ranker(docs, preferences_from_labels(labels)))
    return ranking, ranking.best_quantile(docs, labels)
