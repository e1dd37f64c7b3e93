"""Tests for the predefined queries on the small dataset, compared with SQL, labels or directly computed results."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

from farehouse.llm import queries
from farehouse.llm.warc_format import base32_sha1
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_DOCS, sorted_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def any_folder(request, folder, tmp_path_factory):
    if request.param == "ordinary":
        return folder
    path = tmp_path_factory.mktemp("odd")
    rows = [row for row in EDGE_CASE_DOCS if len(row[1] or "") < 1000]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), path / "documents.parquet"
    )
    pq.write_table(
        pa.table(list(zip(*rows)), ["item_id", "text"]), path / "benchmark.parquet"
    )
    return str(path)


def column_by_id(folder, table_name, key_column, value_column):
    table = pq.read_table(f"{folder}/{table_name}.parquet").to_pydict()
    return dict(zip(table[key_column], table[value_column]))


@pytest.mark.parametrize(
    "run",
    [
        queries.benchmark_contamination,
        queries.similar_documents,
        queries.repeated_passages,
    ],
)
def test_query_matches_sql_definition(spark, any_folder, run):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{any_folder}/{name}.parquet").create_view(name)
        assert_same_rows(
            run(spark, any_folder),
            pa.table(connection.sql(queries.sql_definition(run)).arrow()),
        )


def test_quality_accuracy_on_held_out_labels(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    labels_df = queries.table(spark, folder, "labels").filter(queries.is_held_out())
    scores = queries.quality_scores(spark, folder).join(labels_df, "doc_id").collect()
    assert all(row.held_out for row in scores)
    assert sum(row.predicted == row.quality for row in scores) >= 0.95 * len(scores)
    (tmp_path / "documents.parquet").symlink_to(
        Path(folder, "documents.parquet").resolve()
    )
    queries.training_labels(spark, folder).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rule_results = (
        queries.quality_verdicts(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .collect()
    )
    base_passed_rows = [row for row in rule_results if not row.base_failed]
    assert sum(row.kept == row.quality for row in base_passed_rows) >= 0.95 * len(
        base_passed_rows
    )


def test_predicted_languages_match_held_out_labels_in_url_path(spark, folder):
    urls = column_by_id(folder, "pages", "page_id", "url")
    rows = queries.page_languages(spark, folder).collect()
    assert len(rows) == len(urls) and sum(
        f"/{row.lang}/" in urls[row.page_id] for row in rows
    ) >= 0.95 * len(rows)


def test_detects_all_documents_with_license_notices(spark, folder):
    texts = column_by_id(folder, "documents", "doc_id", "text")
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("[Ll]icense|All rights", text)
    }
    actual = {
        row.doc_id
        for row in queries.document_licenses(spark, folder).collect()
        if row.licenses
    }
    assert expected and actual == expected


def test_token_ids_match_sentencepiece(spark, folder):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.PIECE_MODEL))
    )
    expected = {
        doc_id: processor.encode(text)
        for doc_id, text in column_by_id(folder, "documents", "doc_id", "text").items()
    }
    assert sorted_rows(queries.document_pieces(spark, folder)) == sorted_rows(
        (doc_id, len(token_ids), token_ids, True)
        for doc_id, token_ids in expected.items()
    )


def test_revisit_records_report_original_response_payload(spark, tmp_path):
    html = ["é", "é", None, "", "other", "é"]
    pq.write_table(
        pa.table({"page_id": range(6), "url": ["u"] * 6, "html": html}),
        tmp_path / "pages.parquet",
    )
    accent_digest = base32_sha1("é".encode())
    empty_digest = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert sorted_rows(queries.archived_pages(spark, str(tmp_path))) == [
        (0, 2, accent_digest, "revisit", 5),
        (1, 2, accent_digest, "revisit", 5),
        (2, 0, empty_digest, "revisit", 3),
        (3, 0, empty_digest, "response", None),
        (4, 5, base32_sha1(b"other"), "response", None),
        (5, 2, accent_digest, "response", None),
    ]
