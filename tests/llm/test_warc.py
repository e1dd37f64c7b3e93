"""Tests that WARC archives round-trip and each record is read exactly once across splits. All pages are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest

from farehouse.errors import InvalidInputError, TableStateError
from farehouse.llm.warc import read_archives, resolve_revisits, write_archives
from farehouse.llm.warc_format import GZIP_MAGIC, ArchiveReader, compress_record
from farehouse.session import create_local_df
from tests.llm.samples import sorted_rows, random_text, with_conflicting_columns

PAGES = [
    (1, "http://a.example/", "<p>same ü</p>"),
    (7, "http://b.example/a b\r\nWARC-Type: forged", "<p>same ü</p>"),
    (7, "http://b.example/a b\r\nWARC-Type: forged", "<p>same ü</p>"),
    (None, "http://c.example/", "<p>same ü</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (5, "http://e.example/", random_text(1, 500_000)),
    (None, None, "alone"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string"),
        "payload",
        "original",
    )


def read_in_splits(content, split_bytes):
    splits = [
        (start, start + split_bytes) for start in range(0, len(content), split_bytes)
    ]
    return [
        record.block
        for split in splits
        for record in ArchiveReader(pa.BufferReader(content), "test").records(*split)
    ]


def build_archive(blocks, level=6):
    return b"".join(
        compress_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


@pytest.mark.parametrize("split_bytes", [1, 2, 61, 1000, 10**6])
def test_each_record_is_read_by_exactly_one_split(split_bytes):
    blocks = [random_text(seed, seed).encode() for seed in range(12)]
    assert read_in_splits(build_archive(blocks), split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [9001, 50_000])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(
    split_bytes,
):
    nested_archive = build_archive(
        [random.Random(seed).randbytes(4000) for seed in range(50)]
    )
    blocks = [
        b"first",
        GZIP_MAGIC * 400,
        nested_archive,
        gzip.compress(b"WARC/1.1\r\nno record"),
        nested_archive[:20_000],
        nested_archive,
    ]
    assert read_in_splits(build_archive(blocks, level=0), split_bytes) == blocks


@pytest.mark.parametrize("place", [0, 500, 30_000, 100_000, -3])
def test_raises_on_corrupt_archive(place):
    content = bytearray(
        build_archive([random.Random(seed).randbytes(3000) for seed in range(50)])
    )
    content[place] ^= 0xFF  # Deliberately corrupt one byte
    with pytest.raises(InvalidInputError):
        read_in_splits(bytes(content), 10_000)


@pytest.mark.parametrize(
    "min_bytes, revisits", [(0, ["1", "2", None]), (1, ["1", None])]
)
def test_round_trip(spark, tmp_path, min_bytes, revisits):
    folder = str(tmp_path / "web archives")
    assert write_archives(make_pages_df(spark, PAGES), folder, min_bytes) == len(PAGES)
    records = resolve_revisits(
        read_archives(spark, folder, 100_000), "payload"
    ).collect()
    expected = [
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    ]
    assert sorted_rows(
        (row.headers.get("page-id"), bytes(row.payload)) for row in records
    ) == sorted_rows(expected)
    assert (
        sorted(
            (
                row.headers.get("page-id")
                for row in records
                if row.record_type == "revisit"
            ),
            key=str,
        )
        == revisits
    )
    urls = {row.url for row in records}
    assert {
        "about:blank",
        "http://b.example/a%20b%0D%0AWARC-Type:%20forged",
        "http://d.example/é",
    } <= urls
    files = sorted((tmp_path / "web archives").glob("*.warc.gz"))
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: re")
        for file in files
    )
    with pytest.raises(TableStateError):
        write_archives(make_pages_df(spark, PAGES), folder)


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path / "none")) == 0
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
