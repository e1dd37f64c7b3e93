"""Write web pages as gzipped WARC archives and read archives in byte-range splits.

Tasks open files through ``pyarrow.fs``, so the directory must be on a supported filesystem shared by all
executors: HDFS, S3, GCS, Azure or a mounted path.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.errors import TableStateError
from farehouse.llm.arrays import iter_slices
from farehouse.llm.frames import unique_column_name
from farehouse.llm.warc_format import (
    ArchiveReader,
    Record,
    base32_sha1,
    compress_record,
)
from farehouse.scratch import materialize
from farehouse.sources import filesystem

SPLIT_BYTES = 8 << 20
BATCH_BYTES = 4 << 20
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per row of ``pages`` ``(page_id, url, html)`` to an empty directory and return the count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id`` become response records
    and the rest become revisit records that refer to them; a null id sorts first. The id is stored in
    the ``Page-ID`` header. A missing URL is written as ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. Other columns are ignored. Record ids are derived from the page id and
    payload, so rows that match on both share a record id.

    Each task writes to a hidden temporary file and then renames it, so task retries do not
    duplicate records. A ``_SUCCESS`` marker indicates that the output is complete.
    """
    spark = pages.sparkSession
    if any(filesystem.names(spark, output_dir)):
        raise TableStateError(f"{output_dir} is not empty")
    payload = coalesce("html", lit("")).cast("binary")
    keyed_df = pages.select(
        col("page_id").alias("page_id"),
        col("url").alias("url"),
        payload.alias("payload"),
    )
    keyed_df = keyed_df.withColumn("key", unhex(sha2("payload", 256)))
    payload_groups = keyed_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "key"
    )
    originals = payload_groups.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    output_df = keyed_df.join(
        materialize(originals.drop("copies")), "key", "left"
    ).drop("key")
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_counts = output_df.mapInArrow(
        partial(_write_file, filesystem.to_uri(spark, output_dir), timestamp),
        "records long",
    )
    total = record_counts.agg(F.sum("records")).first()[0] or 0
    if not filesystem.exists(spark, f"{output_dir}/_SUCCESS"):
        filesystem.write_text(spark, f"{output_dir}/_SUCCESS", "")
    return total


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each record of the ``*.warc.gz`` files under ``path`` exactly once, using ``RECORD_SCHEMA``.

    No index is required. Files are divided into splits of ``split_bytes``; each task scans its split for the
    gzip magic bytes, validates each candidate by decoding it, and reads the records that start in the split.

    ``payload_digest`` is the base32 SHA-1 of ``payload`` as read. Both are null for a revisit record; see
    :func:`resolve_revisits`. Empty directories and empty files produce no rows. A corrupt file raises an error.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = (
        reader.load(path)
        .where("length > 0")
        .select(col("_metadata.file_path").alias("path"), "length")
    )
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits = files.select("path", starts.alias("start")).withColumn(
        "stop", col("start") + split_bytes
    )
    partitioned_df = splits.repartition(max(splits.count(), 1), "path", "start")
    return partitioned_df.mapInArrow(_read_splits, from_arrow_schema(RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate ``columns`` of each revisit record from the response it refers to, or with nulls if that is missing."""
    join_key = unique_column_name(records, "_key")
    original_col = unique_column_name(records, "_original")
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias(join_key)
    )
    originals = responses.agg(first(struct(*columns)).alias(original_col))
    revisits = records.where("record_type = 'revisit'").withColumn(
        join_key, col("refers_to_id")
    )
    referenced_df = materialize(
        originals.join(revisits.select(join_key).distinct(), join_key, "left_semi")
    )
    resolved_df = revisits.join(referenced_df, join_key, "left").withColumns(
        {name: col(original_col)[name] for name in columns}
    )
    return records.where("record_type IS DISTINCT FROM 'revisit'").unionByName(
        resolved_df.drop(join_key, original_col)
    )


def _record_id(page_id: object, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _build_page_record(
    stamp: str, page_id: object, url: str | None, payload: bytes, original: object
) -> bytes:
    digest = base32_sha1(payload)
    is_revisit = original not in (None, page_id)
    block = HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": stamp,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return compress_record(headers, block)


def _write_file(
    folder_uri: str, stamp: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, output_dir = pafs.FileSystem.from_uri(folder_uri)
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/.attempt-{uuid.uuid4().hex}"
    record_count = 0
    try:
        with fs.open_output_stream(temp_path) as file:
            for chunk in chain([first_chunk], chunks):
                file.write(
                    b"".join(
                        _build_page_record(stamp, **page) for page in chunk.to_pylist()
                    )
                )
                record_count += len(chunk)
    except Exception:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
    fs.move(
        temp_path, f"{output_dir}/part-{TaskContext.get().partitionId():05d}.warc.gz"
    )
    yield pa.record_batch({"records": [record_count]})


def _read_splits(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in splits for split in batch.to_pylist()):
        fs, path = pafs.FileSystem.from_uri(split["path"])
        rows, buffered_bytes = [], 0
        with fs.open_input_file(path) as file:
            for record in ArchiveReader(file, split["path"]).records(
                split["start"], split["stop"]
            ):
                rows.append(_row(split["path"], record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _row(path: str, record: Record) -> dict:
    record_type = record.headers.get("warc-type")
    payload = None if record_type == "revisit" else record.payload()
    return {
        "path": path,
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": record_type,
        "record_id": record.headers.get("warc-record-id"),
        "refers_to_id": record.headers.get("warc-refers-to"),
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "payload": payload,
        "payload_digest": None if payload is None else base32_sha1(payload),
    }
