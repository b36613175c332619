"""The common schema for rejected records from all feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyworks.operators.keyed import union_all
from tallyworks.sources.feeds import FIELDS
from tallyworks.sources.store import TableStore

QUARANTINE = "quarantine"


def raw_record(feed: str) -> Column:
    """Build a map column from each field name to its raw text, exactly as exported."""
    entries = ", ".join(f"'{name}', {name}" for name in FIELDS[feed])
    return expr(f"map({entries})")


def build_quarantine_records(
    screened: DataFrame, feed: str, *extra_cols: str
) -> DataFrame:
    """Select feed, pos, reason, raw record and ``extra_cols`` for rows with a rejection reason."""
    rejected = screened.filter("reason IS NOT NULL")
    return rejected.select(
        lit(feed).alias("feed"), "pos", "reason", "record", *extra_cols
    )


def replace_quarantine_for_feeds(
    store: TableStore, rejected: DataFrame, *feeds: str
) -> DataFrame:
    """Return the stored quarantine table with the rows for ``feeds`` replaced by ``rejected``."""
    if QUARANTINE not in store:
        return rejected
    return union_all(
        [store.read(QUARANTINE).filter(~col("feed").isin(*feeds)), rejected]
    )
