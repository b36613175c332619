"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or folder in a directory listing."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves the same way without Spark's configuration."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """Return the entries that match a glob pattern, sorted by path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        FileEntry(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in fs.globStatus(hadoop_path) or []
    )


def list_entries(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the entries that match a glob pattern, plus the direct children of matching folders."""
    return glob(spark, pattern) + glob(spark, f"{pattern}/*")


def fingerprint(spark: SparkSession, patterns: Iterable[str]) -> str:
    """Hash the patterns' :func:`list_entries` output to detect added, removed or modified files."""
    listings = [list_entries(spark, pattern) for pattern in patterns]
    return hashlib.sha256(repr(listings).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_last_byte(spark: SparkSession, uri: str) -> int:
    """Read the last byte of a file. The file must not be empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
    stream = fs.open(hadoop_path)
    try:
        stream.seek(fs.getFileStatus(hadoop_path).getLen() - 1)
        return stream.read()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
