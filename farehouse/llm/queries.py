"""Predefined queries that run the text operators on a dataset directory, each taking ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
    xxhash64,
)

from farehouse.llm import pieces, warc
from farehouse.llm.chat import ChatTokenizer, render_perspectives, with_token_masks
from farehouse.llm.decontamination import find_contamination
from farehouse.llm.frames import filter_by_ids
from farehouse.llm.jaccard import cluster_near_duplicates
from farehouse.llm.language import fit_text_model, identify_languages
from farehouse.llm.licenses import scan_licenses
from farehouse.llm.piece_model import PieceModel
from farehouse.llm.quality_ranking import learn_quality
from farehouse.llm.quality_rules import apply_quality_rules, fit_ratio_model
from farehouse.llm.substrings import remove_repeated_passages
from farehouse.llm.words import SPACE_CLASS
from farehouse.scratch import materialize, create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
CHAT_RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of the documents whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~is_held_out())


def sql_definition(query: Callable) -> str:
    """Read the DuckDB SQL that defines the expected output of ``query``."""
    return Path(__file__).with_name(f"{query.__name__}.sql").read_text()


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using a text model trained on all documents."""
    return identify_languages(
        table(spark, data_dir, "pages"),
        fit_text_model(table(spark, data_dir, "documents")),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results per document, using all documents labelled good as the reference."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_ratio_model(
        docs,
        filter_by_ids(docs, table(spark, data_dir, "labels").filter("quality = 1")),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render each conversation from each participant's perspective as text, tokens and token masks."""
    examples = render_perspectives(table(spark, data_dir, "conversations"))
    return with_token_masks(
        examples, ChatTokenizer.load(tokenizer_file(CHAT_RANKS, tokenizer_dir))
    ).drop("messages")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), archive_dir)
    page_id = col("headers")["page-id"].cast("long")
    records = warc.read_archives(spark, archive_dir).withColumns(
        {
            "page_id": page_id,
            "holder": page_id,
            "payload_bytes": length("payload").cast("long"),
        }
    )
    index = materialize(records.drop("payload", "headers", "url", "path"))
    resolved_df = warc.resolve_revisits(
        index, "holder", "payload_bytes", "payload_digest"
    )
    refers_to = when(col("record_type") == "revisit", col("holder")).alias("refers_to")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs).select("doc_id", "class_id", "n_links")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_matches"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    return pieces.encode(docs, model, decode_again=True).select(
        "doc_id",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        "token_ids",
        (xxhash64("text") == col("text_hash")).alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = trim(
        regexp_replace(
            coalesce("text", lit("")), rf"[{SPACE_CLASS}]{{2,}}|[\x09-\x0D]", " "
        )
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the holdout labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model, quantile = learn_quality(docs, training_labels(spark, data_dir))
    return model.classify(docs, quantile).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
