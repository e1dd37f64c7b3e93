"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from farehouse.session import create_local_df


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def word_ngrams(words: list, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


# Covers nulls, empty and blank text, special characters, a duplicate row, a duplicate ID and very long text.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "Ünï cödé no split 😀 \x00 nul\u0085 <s> </s>"),
    (9006, random_text(9006, 40)),
    (9006, random_text(9006, 40)),
    (9006, random_text(9007, 40)),
    (None, random_text(9006, 40)),
    (None, None),
    (-5, random_text(9008, 60_000)),
    (9009, "again " * 20_000),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns for ``names`` and for internal column names, each with its own name as its value."""
    extra_columns = [
        *names,
        "_fields",
        "_block",
        "_digest",
        "_row",
        "_carried",
        "address",
        "key",
        "a.b",
    ]
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in extra_columns])


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    names = [
        "_fields",
        "_block",
        "_digest",
        "_row",
        "_carried",
        "address",
        "key",
        "a.b",
    ]
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {tuple(row[name] for name in names) for row in result_df.collect()} == {
        tuple(names)
    }


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
