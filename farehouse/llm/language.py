"""Language identification for web pages by Bayesian fusion of their text, markup and URL.

``P(language | page)`` is proportional to ``P(text | language) P(declared language | language) P(language | host)``.
The first factor is a naive Bayes model of byte trigrams. The others are estimated from the input
pages, each of which contributes its text posterior as a soft vote. Priors are smoothed hierarchically:
host toward domain, domain toward suffix (TLD), and suffix toward a mix of the crawl-wide prior and the
suffix's default language.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    transform,
    zip_with,
)

from farehouse.errors import InvalidInputError
from farehouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    to_byte_buffer,
    split_batches,
)
from farehouse.llm.frames import sliced_udf, let, map_batches
from farehouse.scratch import materialize

BUCKET_BITS = 15
MAX_LANGUAGES = 256
UNDETERMINED = "und"
# Votes are fixed-point integers with this many units per page, so their sums are order-independent.
VOTE_UNITS = 10_000
# Prior weight of a country-code TLD's default language, before any page is observed.
SUFFIX_TRUST = 0.8
# Country-code TLDs, keyed by their default language.
SUFFIXES = {
    "ar": ("ae", "eg", "sa"),
    "cs": ("cz",),
    "da": ("dk",),
    "de": ("at", "de"),
    "el": ("gr",),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fi": ("fi",),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "uk": ("ua",),
    "zh": ("cn", "tw"),
}

MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
HTML_LANG = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
META_LANG = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|com?|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model with the log probability of each byte-trigram hash bucket per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return log likelihoods per text and language, relative to the best language. Null if a text has no trigrams."""
        buckets, offsets = _hash_trigrams(texts)
        # Divide by 3 because each byte appears in three trigrams and would otherwise be triple-counted.
        scores = (
            np.column_stack(
                [segment_sums(row[buckets], offsets) for row in self.log_probabilities]
            )
            / 3
        )
        relative_scores = to_list_array(
            (scores - scores.max(axis=1, keepdims=True)).ravel(),
            np.arange(len(offsets)) * scores.shape[1],
        )
        return pc.if_else(np.diff(offsets) > 0, relative_scores, None)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each byte trigram, ignoring ASCII case, and the offsets that delimit the texts."""
    data, offsets = to_byte_buffer(texts)
    padded = data.tobytes().lower() + bytes(4)
    trigrams = np.ndarray(len(data), "<u4", padded, strides=(1,)) & 0xFFFFFF
    is_complete = np.ones(len(data), bool)
    sizes = np.diff(offsets)
    for from_end in (1, 2):
        is_complete[offsets[1:][sizes >= from_end] - from_end] = False
    return (trigrams[is_complete] * np.uint32(0x9E3779B1)) >> (
        32 - BUCKET_BITS
    ), lengths_to_offsets(np.maximum(sizes - 2, 0))


def fit_text_model(docs: DataFrame, smoothing: float = 0.1) -> TextModel:
    """Fit a trigram model on each full ``text`` and its ``lang`` label, for up to ``MAX_LANGUAGES`` languages.

    Unlabelled rows are ignored. If no rows are labelled, the model's only language is ``UNDETERMINED``.
    """
    labelled = docs.select(
        lower("lang").alias("lang"), col("text").alias("text")
    ).filter("lang != ''")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise InvalidInputError(
            f"the documents name more than {MAX_LANGUAGES} languages"
        )
    num_cells = len(languages) << BUCKET_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_cells, np.int64)
        for batch in split_batches(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            lang_indices = (
                pc.index_in(batch["lang"], value_set=pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            totals += np.bincount(
                np.repeat(lang_indices << BUCKET_BITS, np.diff(offsets)) + buckets,
                minlength=num_cells,
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    sparse_counts = (
        map_batches(labelled, count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = smoothing + np.bincount(
        sparse_counts["cell"].to_numpy(), sparse_counts["n"].to_numpy(), num_cells
    ).reshape(len(languages), -1)
    return TextModel(
        tuple(languages),
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    concentration: float = 5.0,
    markup_trust: float = 0.9,
) -> DataFrame:
    """Predict the most likely ``lang`` and its ``confidence`` for each row of ``pages`` ``(page_id, url, html)``.

    The output also includes the evidence: ``text_lang``, ``declared_lang``, ``host`` and ``host_lang``,
    the most likely language under the prior alone. Other input columns are ignored. ``concentration``
    is the weight of the parent prior as a pseudo-count of pages, and ``markup_trust`` is the expected
    accuracy of language declarations before any are observed.

    Missing evidence (no visible text, no host, or a declaration that is absent or unknown to the model)
    is null and does not affect the prediction. A page's own vote is excluded from its prior, but
    duplicate rows contribute to each other's priors. Ties go to the first language alphabetically.
    """
    evidence = materialize(_extract_evidence(pages, model))
    num_languages = len(model.languages)
    by_declaration = {
        row[0]: np.array(row[1]) / VOTE_UNITS
        for row in _sum_votes(evidence, "declared", num_languages).collect()
    }
    votes = np.array(
        [
            by_declaration.get(i, np.zeros(num_languages))
            for i in range(num_languages + 1)
        ]
    )
    global_prior = (votes.sum(axis=0) + 1) / (votes.sum() + num_languages)

    hosts = materialize(
        _sum_votes(evidence.filter("host IS NOT NULL"), "host", num_languages)
    )
    priors = materialize(
        _host_priors(hosts, model.languages, global_prior, concentration)
    )
    joined = evidence.join(priors, "host", "left")
    host_prior = _smoothed_shares(
        col("host_votes"), col("votes"), col("domain_prior"), concentration
    )
    prior = coalesce(host_prior, lit(global_prior.tolist()))
    markup_likelihoods = _markup_likelihoods(votes[1:], concentration, markup_trust)[
        col("declared")
    ]
    text_likelihoods = coalesce("likelihoods", array_repeat(lit(1.0), num_languages))
    scored = joined.withColumn("prior", prior).withColumn(
        "posterior",
        _elementwise_product(
            _elementwise_product(text_likelihoods, markup_likelihoods), col("prior")
        ),
    )

    language_codes = lit(list(model.languages))

    def argmax_language(weights_col: str) -> Column:
        return element_at(
            language_codes,
            array_position(weights_col, array_max(weights_col)).cast("int"),
        )

    return scored.select(
        "page_id",
        argmax_language("posterior").alias("lang"),
        (array_max("posterior") / _array_sum(col("posterior"))).alias("confidence"),
        argmax_language("likelihoods").alias("text_lang"),
        get(language_codes, col("declared") - 1).alias("declared_lang"),
        "host",
        argmax_language("prior").alias("host_lang"),
    )


def _extract_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's host, text ``likelihoods``, ``votes`` and ``declared`` language index (1-based, 0 for none)."""

    def score_texts(texts: pa.Array) -> pa.Array:
        visible_texts = [
            " ".join(html.unescape(text or "").split()) for text in texts.to_pylist()
        ]
        return model.log_likelihoods(pa.array(visible_texts, pa.string()))

    def extract_first_match(column: Column | str, pattern: str) -> Column:
        return nullif(lower(regexp_extract(column, pattern, 1)), lit(""))

    declared = coalesce(
        extract_first_match("html", HTML_LANG),
        extract_first_match("html", META_LANG),
        lit(""),
    )
    evidence = pages.select(
        col("page_id").alias("page_id"),
        extract_first_match(lower("url"), HOST).alias("host"),
        array_position(lit(list(model.languages)), declared)
        .cast("int")
        .alias("declared"),
        sliced_udf(score_texts, "array<double>")(
            regexp_replace("html", MARKUP, " ")
        ).alias("likelihoods"),
    ).withColumn("likelihoods", transform("likelihoods", lambda x: exp(x)))
    likelihood_sum = _array_sum(col("likelihoods"))
    votes = let(
        likelihood_sum,
        lambda total: transform(
            "likelihoods", lambda x: F.round(x / total * VOTE_UNITS)
        ),
    )
    zero_votes = array_repeat(lit(0.0), len(model.languages))
    return evidence.withColumn("votes", coalesce(votes, zero_votes).cast("array<long>"))


def _sum_votes(df: DataFrame, group_col: str, num_languages: int) -> DataFrame:
    return df.groupBy(group_col).agg(
        array(*[F.sum(col("votes")[i]) for i in range(num_languages)]).alias("votes")
    )


def _host_priors(
    hosts: DataFrame,
    languages: tuple[str, ...],
    global_prior: np.ndarray,
    concentration: float,
) -> DataFrame:
    """Return each host's votes and its leave-one-out domain prior, so that a vote counts at only one level."""
    domain = coalesce(nullif(regexp_extract("host", DOMAIN, 1), lit("")), "host")
    hosts = hosts.withColumn("domain", domain)
    domains = _sum_votes(hosts, "domain", len(languages)).withColumn(
        "suffix", substring_index("domain", ".", -1)
    )
    domains = materialize(domains)
    suffixes = materialize(
        _sum_votes(domains, "suffix", len(languages))
    ).withColumnRenamed("votes", "suffix_votes")

    suffix_weights = [
        col("suffix").isin(list(SUFFIXES.get(lang, ()))).cast("int") * SUFFIX_TRUST
        for lang in languages
    ]
    base_prior = let(
        array(*suffix_weights),
        lambda weights: zip_with(
            weights,
            lit(global_prior.tolist()),
            lambda a, b: a + (1 - array_max(weights)) * b,
        ),
    )
    suffix_prior = _smoothed_shares(
        col("suffix_votes"), col("votes"), base_prior, concentration
    )
    domains = domains.join(suffixes, "suffix").select(
        "domain", col("votes").alias("domain_votes"), suffix_prior.alias("suffix_prior")
    )
    domain_prior = _smoothed_shares(
        col("domain_votes"), col("votes"), col("suffix_prior"), concentration
    )
    return hosts.join(domains, "domain").select(
        "host", col("votes").alias("host_votes"), domain_prior.alias("domain_prior")
    )


def _smoothed_shares(
    group_votes: Column,
    member_votes: Column,
    parent_prior: Column,
    concentration: float,
) -> Column:
    """Return a group's vote shares excluding ``member_votes``, with Dirichlet smoothing toward ``parent_prior``."""
    other_votes = zip_with(
        group_votes, member_votes, lambda group, member: (group - member) / VOTE_UNITS
    )
    smoothed_counts = zip_with(
        other_votes,
        parent_prior,
        lambda observed, prior: observed + concentration * prior,
    )
    return let(
        smoothed_counts,
        lambda counts: let(
            _array_sum(counts), lambda total: transform(counts, lambda x: x / total)
        ),
    )


def _markup_likelihoods(
    votes: np.ndarray, concentration: float, markup_trust: float
) -> Column:
    """Return ``P(declaration | language)`` indexed by declaration. Row 0 is all ones and stands for no declaration."""
    num_languages = len(votes)
    counts = votes + concentration * (
        markup_trust * np.eye(num_languages) + (1 - markup_trust) / num_languages
    )
    rows = np.vstack([np.ones(num_languages), counts / counts.sum(axis=0)]).tolist()
    return array(
        *[
            split(lit(" ".join(map(str, row))), " ").cast("array<double>")
            for row in rows
        ]
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
