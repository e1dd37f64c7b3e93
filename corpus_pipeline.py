"""Pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the dataset directory. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, length, lit

from farehouse.llm import pieces
from farehouse.llm.decontamination import remove_contaminated
from farehouse.llm.frames import carried, unpack_columns
from farehouse.llm.jaccard import drop_near_duplicates
from farehouse.llm.piece_model import PieceModel
from farehouse.llm.quality_ranking import learn_quality
from farehouse.llm.queries import PIECE_MODEL, table, tokenizer_file, training_labels
from farehouse.llm.substrings import remove_repeated_passages
from farehouse.scratch import make_iteration_materializer, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Nothing is dropped unless both label classes are present."""
    ranking, quantile = learn_quality(docs, training_labels(spark, sf_dir))
    return ranking.keep(docs, quantile)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents this leaves empty, and update ``n_chars``."""
    deduplicated = remove_repeated_passages(carried(docs, "doc_id", "text"))
    filtered = unpack_columns(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"), docs.columns
    )
    return filtered.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``token_ids`` and token count, ``n_tokens``."""
    encoded = pieces.encode(docs, PieceModel.load(tokenizer_file(PIECE_MODEL)))
    return encoded.withColumn(
        "n_tokens", coalesce(array_size("token_ids"), lit(0)).cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's scratch tables are deleted as soon as its result is materialized.
    """
    docs = table(spark, sf_dir, "documents")
    materializer = make_iteration_materializer(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materializer(stage(spark, docs, sf_dir))
    return docs
