"""Read a feed from CSV files as string columns, preserving export order.

Order matters because the first record of a document defines its header. Files of any size are
parsed with the grammar in ``functions.csv``, each using its own header line.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.errors import FeedError
from tallyworks.functions.csv import split_fields
from tallyworks.session import (
    COMPACT_PARQUET,
    materialize_to_parquet,
    create_small_dataframe,
)
from tallyworks.sources import files
from tallyworks.sources.csv_lines import assemble_records
from tallyworks.sources.feeds import FIELDS, Feeds, conform_to_feed_schema, feed_schema

EMPTY, REFUSED, READ = "empty", "refused", "read"


@dataclass(frozen=True)
class CsvFeed:
    """A CSV source given as a file, folder or glob. Files are ordered by path.

    Set ``multiline`` to false if no field contains a line break. A line with an unclosed quote then
    raises an error instead of consuming the records after it. A multiline record larger than
    ``max_record_bytes`` always raises an error.
    """

    path: str
    encoding: str = "UTF-8"
    multiline: bool = True
    max_record_bytes: int = 64 << 20


class FileStatus(NamedTuple):
    """A file's status (``empty``, ``refused`` or ``read``) and any missing required columns."""

    file: str
    status: str
    missing_columns: str


class ParsedFeed(NamedTuple):
    """The status of each file in a feed, and the records parsed from the accepted files.

    ``records`` has ``pos``, the feed's fields, and ``file_no``, an index into ``files``.
    """

    files: list[FileStatus]
    records: DataFrame
    n_records: int


class StagedFeed(NamedTuple):
    """Where the parsed records of a feed lie in the shared folder, and in how many files."""

    folder: str
    parts: int

    @classmethod
    def of(cls, records: DataFrame) -> StagedFeed:
        """Describe the staged files backing a DataFrame returned by :func:`land_csv_feed`."""
        part_files = records.inputFiles()
        return cls(unquote(part_files[0].rpartition("/")[0]), len(part_files))

    def read(self, spark: SparkSession, feed: str) -> DataFrame | None:
        """Return the records, or None if the folder is inaccessible or any file is missing."""
        try:
            records = spark.read.schema(feed_schema(feed)).parquet(self.folder)
        except (PySparkException, Py4JJavaError):
            return None
        return (
            conform_to_feed_schema(records, feed)
            if len(records.inputFiles()) == self.parts
            else None
        )


class CsvFeeds(Feeds):
    """An export's CSV feeds, whose records are counted as they are parsed."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, CsvFeed],
        version: Callable[[], str],
    ):
        self._counts: dict[str, int] = {}
        super().__init__(
            lambda feed: land_csv_feed(spark, sources[feed], feed, self._counts),
            version,
        )

    def count(self, feed: str) -> int:
        """Open a feed and return its record count without an extra scan."""
        self._open(feed)
        return self._counts[feed]


def read_csv_feeds(spark: SparkSession, sources: Mapping[str, CsvFeed]) -> CsvFeeds:
    """Open an export from the CSV files of each feed."""

    def get_version() -> str:
        return f"{sources} {files.fingerprint(spark, (source.path for source in sources.values()))}"

    return CsvFeeds(spark, sources, get_version)


def land_csv_feed(
    spark: SparkSession,
    source: CsvFeed,
    feed: str,
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """Return all records of a feed, numbered from 1. Raise ``FeedError`` if any file is rejected.

    If ``counts`` is given, the record count is stored in it under the feed's name.
    """
    parsed = land_delivery(spark, source, feed)
    if not parsed.files:
        raise FeedError(f"Can't read {feed} from {source.path}: there is no file")
    for file, status, missing in parsed.files:
        if status == REFUSED:
            raise FeedError(f"The header of {file} lacks columns of {feed}: {missing}")
    if counts is not None:
        counts[feed] = parsed.n_records
    return conform_to_feed_schema(parsed.records, feed)


def land_delivery(spark: SparkSession, source: CsvFeed, feed: str) -> ParsedFeed:
    """Parse a feed's files once into the shared folder, leaving out those that lack a column.

    Of a repeated column name the last counts. Fields stay verbatim, except that every kind of line
    break in them reads as LF, and those that a short record lacks are empty.
    """
    try:
        scan = spark.read.text(source.path)
    except AnalysisException as error:
        raise FeedError(
            f"Can't read {feed} from {source.path}: {error.getCondition()}"
        ) from error
    assembled = assemble_records(
        scan, source.encoding, source.multiline, source.max_record_bytes
    )

    required_columns = [name.upper() for name in FIELDS[feed]]
    statuses = []
    layouts = []
    for file_no, (file, header) in enumerate(assembled.headers.items()):
        column_indices = {name: index for index, name in enumerate(header or [])}
        missing = ", ".join(
            name for name in required_columns if name not in column_indices
        )
        if header is None:
            statuses.append(FileStatus(file, EMPTY, ""))
        elif missing:
            statuses.append(FileStatus(file, REFUSED, missing))
        else:
            statuses.append(FileStatus(file, READ, ""))
            layouts.append(
                (file, file_no, [column_indices[name] for name in required_columns])
            )

    field_exprs = (
        f"coalesce(get(fields, places[{i}]), '') AS {name}"
        for i, name in enumerate(FIELDS[feed])
    )
    records = (
        assembled.records.withColumn("fields", split_fields(col("record")))
        .join(
            create_small_dataframe(
                spark, layouts, "file string, file_no int, places array<int>"
            ),
            "file",
        )
        .selectExpr("file_no", "pos", *field_exprs)
    )
    n_records = sum(
        assembled.counts[file] for file, status, _ in statuses if status == READ
    )
    return ParsedFeed(
        statuses, materialize_to_parquet(records, feed, **COMPACT_PARQUET), n_records
    )
