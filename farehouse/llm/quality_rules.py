"""Quality rules in native Spark SQL: per-document counts and a likelihood ratio against trusted text.

Word unigrams and bigrams are hashed into a fixed number of buckets. The trusted and raw corpora each
define a multinomial over the buckets, and a document's score is the mean log ratio of the two over its
n-grams (the importance weight of Xie et al., 2023, normalised by length). No sampling is used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farehouse.llm.frames import let, with_fields
from farehouse.llm.words import SPACE_CLASS

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# Fixed-point units per nat. Log ratios are stored as integers so that sums are order-independent.
UNITS = 1000


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log ratios of trusted probability to raw corpus probability, scaled by ``UNITS``."""

    log_ratios: tuple[int, ...]

    def column(self) -> Column:
        """Return the log ratios as an array expression that Spark constant-folds into a single literal."""
        return split(lit(" ".join(map(str, self.log_ratios))), " ").cast("array<int>")


def fit_ratio_model(
    raw: DataFrame, trusted: DataFrame, buckets: int = 1 << 15, smoothing: float = 20
) -> RatioModel:
    """Fit log ratios from hashed n-gram counts of ``text`` in both tables. Only per-bucket totals are collected.

    ``smoothing`` is a pseudocount added to each trusted bucket, and the raw distribution is mixed with the
    uniform distribution in the same proportion. This down-weights rare n-grams that a small trusted set
    may lack by chance. With no trusted text, every ratio is 1.
    """
    texts_df = raw.select("text", lit(False).alias("is_trusted")).union(
        trusted.select("text", lit(True))
    )
    ngrams = let(_word_hashes(_words()), lambda hashes: _ngram_buckets(hashes, buckets))
    exploded_df = texts_df.select("is_trusted", explode(ngrams).alias("bucket"))
    counts = (
        exploded_df.groupBy("bucket")
        .agg(count_if(~col("is_trusted")), count_if("is_trusted"))
        .collect()
    )
    raw_total = sum(row[1] for row in counts)
    trusted_total = sum(row[2] for row in counts)
    uniform_weight = smoothing * buckets / (trusted_total + smoothing * buckets)
    log_ratios = [0] * buckets

    def estimate_prob(count: int, total: int) -> float:
        return (1 - uniform_weight) * count / max(total, 1) + uniform_weight / buckets

    for bucket, n_raw, n_trusted in counts:
        log_ratios[bucket] = round(
            UNITS
            * math.log(
                estimate_prob(n_trusted, trusted_total)
                / estimate_prob(n_raw, raw_total)
            )
        )
    return RatioModel(tuple(log_ratios))


def apply_quality_rules(
    docs: DataFrame,
    model: RatioModel,
    min_log_ratio: float = -0.1,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Evaluate each ``text`` independently, splitting words on ASCII whitespace and treating null as empty. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters matching ``SYMBOLS``);
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by 8-grams that occur more than once in the text;
    - ``base_failed``, true if there are fewer than ``min_words`` words or over ``max_repeat_percent`` are repeated;
    - ``kept``, true unless ``base_failed`` is true or ``log_ratio`` is below ``min_log_ratio``;
    - ``log_ratio``, in nats per n-gram, or 0 if there are no words.

    All rows are returned, and identical texts always get identical results.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))

    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, f"{SYMBOLS}+", "")),
            "n_dup_lines": let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(hashes),
        }
        count_cols = [value.cast("long").alias(name) for name, value in counts.items()]
        return struct(*count_cols, _mean_log_ratio(hashes, model).alias("log_ratio"))

    metrics = let(
        _words(),
        lambda words: let(
            _word_hashes(words), lambda hashes: compute_metrics(words, hashes)
        ),
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    passed_all = ~failed & (col("log_ratio") >= min_log_ratio)
    return with_fields(docs, metrics).withColumns(
        {"base_failed": failed, "kept": passed_all}
    )


def _words() -> Column:
    """Split ``text`` into words. Whitespace is converted to spaces first, as a single-character split avoids a regex."""
    normalized = regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _ngram_buckets(hashes: Column, buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram."""
    count = greatest(size(hashes) - 1, lit(0))
    unigrams = transform(hashes, lambda word_hash: pmod(word_hash, lit(buckets)))
    bigrams = zip_with(
        F.slice(hashes, 1, count),
        F.slice(hashes, 2, count),
        lambda a, b: pmod(xxhash64(a, b), lit(buckets)),
    )
    return concat(unigrams, bigrams)


def _mean_log_ratio(hashes: Column, model: RatioModel) -> Column:
    log_ratios = model.column()
    ngrams = _ngram_buckets(hashes, len(model.log_ratios))
    total = aggregate(
        ngrams,
        expr("0L"),
        lambda acc, bucket: acc + get(log_ratios, bucket.cast("int")),
    )
    return total / greatest(2 * size(hashes) - 1, lit(1)) / UNITS


def _count_repeated_words(hashes: Column) -> Column:
    starts = sequence(lit(1), size(hashes) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
    )

    def count_covered_words(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        repeat_starts = sort_array(
            let(sort_array(indexed), _filter_adjacent_duplicates)["start"]
        )
        return when(
            size(array_distinct(ngrams)) < size(ngrams), let(repeat_starts, _union_size)
        ).otherwise(0)

    return when(
        size(hashes) > REPEAT_WINDOW, let(windows, count_covered_words)
    ).otherwise(0)


def _filter_adjacent_duplicates(ordered: Column) -> Column:
    def is_duplicate(entry: Column, idx: Column) -> Column:
        prev_entry = get(ordered, idx - 1)
        next_entry = get(ordered, idx + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.filter(ordered, is_duplicate)


def _union_size(starts: Column) -> Column:
    """Count the words covered by the union of the windows at ``starts``, which must be sorted ascending."""
    lengths = transform(
        starts,
        lambda start, idx: least(get(starts, idx + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
