"""Metadata operations on any Hadoop-compatible file system. This module never reads or writes table rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    size: int
    modified: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths, such as a relative path and a URI, resolve to the same location."""
    resolved = [_resolve(spark, path) for path in (first, second)]
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def _list_visible(spark: SparkSession, path: str) -> Iterator[tuple]:
    fs, hadoop_path = _resolve(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name, status


def names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names in a folder, skipping those Spark treats as hidden. For a file, yield its own name."""
    return (name for name, _ in _list_visible(spark, path))


def list_entries(spark: SparkSession, path: str) -> list[Entry]:
    """Like :func:`names`, but sorted and with sizes and modification times."""
    return sorted(
        Entry(name, status.getLen(), status.getModificationTime())
        for name, status in _list_visible(spark, path)
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which must not exist yet."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder to ``destination``, which must not exist yet."""
    fs, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent`` and mark it for deletion at application exit."""
    path = create_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def work_folder(
    spark: SparkSession, parent: str, keep_on_failure: bool = False
) -> Iterator[str]:
    """Create a uniquely named hidden folder under ``parent`` and delete it when the block exits."""
    path = create_unique_folder(spark, parent, "_work")
    fs, hadoop_path = _resolve(spark, path)
    succeeded = False
    try:
        yield path
        succeeded = True
    finally:
        if succeeded or not keep_on_failure:
            fs.delete(hadoop_path, True)
