"""Tests for the corpus pipeline, using a synthetic dataset with content for each stage to remove."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from farehouse.llm.piece_model import PieceModel
from farehouse.llm.pieces import decode
from farehouse.llm.queries import PIECE_MODEL, tokenizer_file
from farehouse.scratch import get_checkpoint_folder
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

CLEAN_DOCS = {doc_id: random_text(doc_id, 100 + doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: random_text(doc_id, 120).replace(" ", "### ") for doc_id in range(60, 80)
}
BENCHMARK_ITEM = random_text(500, 30)
INJECTED_DOCS = {
    100: CLEAN_DOCS[1],
    101: f"{CLEAN_DOCS[2]} w1",
    102: f"{random_text(102, 80)} {random_text(3, 60)}",
    103: f"{random_text(4, 60)} {random_text(5, 60)}",
    104: f"{random_text(104, 100)} {BENCHMARK_ITEM}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": list(map(len, texts.values())),
        },
        "labels": {
            "doc_id": range(80),
            "quality": [int(doc_id in CLEAN_DOCS) for doc_id in range(80)],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_each_filter_and_preserves_clean_documents(spark, folder):
    decoded_text = decode("token_ids", PieceModel.load(tokenizer_file(PIECE_MODEL)))
    checkpoint_folder = Path(get_checkpoint_folder(spark))
    existing_paths = set(checkpoint_folder.iterdir())
    rows = corpus_pipeline.run(spark, folder).withColumn("text", decoded_text).collect()
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_folder.iterdir()) - existing_paths
    ] == ["loop"]
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | {
        102: f"{random_text(102, 80)} "
    }
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        for row in rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*CLEAN_DOCS.items(), *LOW_QUALITY_DOCS.items(), *EDGE_CASE_DOCS]
        ),
        "n_words",
        "score",
        "matches",
    )
    result_df = stage(spark, docs_df, folder)
    assert_conflicting_columns_preserved(result_df)
    assert (
        result_df.dtypes == docs_df.dtypes
        or (name, stage) == corpus_pipeline.STAGES[-1]
    )
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
