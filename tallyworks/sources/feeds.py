"""The five feeds of a bookkeeping export, as raw strings in export order."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyworks.sources import files

JOURNALS = "feed_journals"
ACCOUNTS = "feed_accounts"
PARTIES = "feed_parties"
GENERAL_LEDGER = "feed_gl"
SUBLEDGER = "feed_subledger"

MASTER_FEEDS = (JOURNALS, ACCOUNTS, PARTIES)
LEDGER_FEEDS = (GENERAL_LEDGER, SUBLEDGER)

_DOCUMENT_FIELDS = ("hyear", "hmonth", "hdbk", "hdocno", "hdocdate")
_LINE_FIELDS = ("hamount", "hstatus", "hmatchno")

# Fields read by the import. They are uppercase in CSV headers. The first field of a master feed
# is its ID.
FIELDS = {
    JOURNALS: ("dbid", "heading1", "dbtype"),
    ACCOUNTS: ("aid", "aistitle", "longheading1", "abalance"),
    PARTIES: ("cid", "cname1", "ccustype", "csuptype", "ccuscat"),
    GENERAL_LEDGER: (*_DOCUMENT_FIELDS, "hrem", "hid", "hcussup", *_LINE_FIELDS),
    SUBLEDGER: (*_DOCUMENT_FIELDS, "hremint", "hid", *_LINE_FIELDS),
}

# General-ledger CSV files submitted by branch offices. ``file_id`` is their arrival order.
FILE_SCHEMA = "file_id bigint, file_name string, csv_text string"


def feed_schema(feed: str) -> StructType:
    """Return a feed's schema: ``pos`` (unique position in the export), then its string fields."""
    fields = [StructField(name, StringType()) for name in FIELDS[feed]]
    return StructType([StructField("pos", LongType()), *fields])


def conform_to_feed_schema(df: DataFrame, feed: str) -> DataFrame:
    """Select the feed's columns and replace null fields with empty strings."""
    return df.selectExpr(
        "pos", *(f"coalesce({name}, '') AS {name}" for name in FIELDS[feed])
    )


class Feeds:
    """An export's feeds, keyed by name. Feeds are loaded lazily and their fields are never null.

    ``version`` identifies the export, so that a restart only resumes work on the same input.
    By default it returns a new value on every call, so the export is always treated as new.
    """

    def __init__(
        self,
        load_feed: Callable[[str], DataFrame],
        version: Callable[[], str] = lambda: uuid.uuid4().hex,
    ):
        self._open = cache(lambda feed: conform_to_feed_schema(load_feed(feed), feed))
        self.version = version

    @classmethod
    def of(cls, feeds: Mapping[str, DataFrame]) -> Feeds:
        """Create feeds from DataFrames that have the columns of :func:`feed_schema`."""
        return cls(dict(feeds).__getitem__)

    def __getitem__(self, feed: str) -> DataFrame:
        return self._open(feed)


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Read the feeds landed in ``folder`` as Parquet tables."""
    paths = {feed: f"{folder}/{feed}.parquet" for feed in FIELDS}
    return Feeds(
        lambda feed: spark.read.schema(feed_schema(feed)).parquet(paths[feed]),
        partial(files.fingerprint, spark, paths.values()),
    )


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of CSV files submitted by branch offices, one row per file."""
    return spark.read.schema(FILE_SCHEMA).parquet(f"{folder}/feed_files.parquet")
