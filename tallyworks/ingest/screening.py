"""Parse and validate ledger records, classifying each as skipped, rejected or accepted.

Records are grouped into documents by the raw text of year, journal and number, so ``7`` and ``07``
are different documents. The first general-ledger record in export order sets the document's period,
date and description for both ledgers; these fields are ignored on later records, even if invalid.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyworks.functions.amounts import split_debit_credit
from tallyworks.functions.parsing import (
    blank_to_null,
    parse_amount,
    parse_date,
    parse_integer,
    parse_year,
)
from tallyworks.functions.periods import period_key
from tallyworks.ingest.quarantine import raw_record
from tallyworks.operators.keyed import join_summary, broadcast_if_small
from tallyworks.sources.feeds import ACCOUNTS, GENERAL_LEDGER, PARTIES, SUBLEDGER, Feeds

DOCUMENT_KEY = ["hyear", "hdbk", "hdocno"]

VALID_HEADER_CONDITION = (
    "period_id IS NOT NULL AND number IS NOT NULL AND dt IS NOT NULL"
)


class KnownIds(NamedTuple):
    """The accounts and parties that a record may reference, each with an ``id`` column."""

    accounts: DataFrame
    parties: DataFrame

    @classmethod
    def in_feeds(cls, feeds: Feeds) -> KnownIds:
        return cls(
            feeds[ACCOUNTS].selectExpr("aid AS id"),
            feeds[PARTIES].selectExpr("cid AS id"),
        )


def in_excluded_year(exclude_years: Collection[int]) -> Column:
    """Check whether a record's year is valid and excluded. The result is never null."""
    return parse_year("hyear").isin(list(exclude_years)).eqNullSafe(True)


def in_included_year(exclude_years: Collection[int]) -> Column:
    """Check whether a record's year is valid and not excluded."""
    invalid_year = 0
    return ~coalesce(parse_year("hyear"), lit(invalid_year)).isin(
        invalid_year, *exclude_years
    )


def record_period() -> Column:
    """Parse a record's own period, which may differ from its document's period."""
    return period_key(parse_year("hyear"), parse_integer("hmonth"))


def header_aggregates() -> list[Column]:
    """Build aggregates for the position, period and date of each group's first record."""
    return [
        F.min("pos").alias("header_pos"),
        min_by(record_period(), "pos").alias("period_id"),
        min_by(parse_date("hdocdate"), "pos").alias("dt"),
    ]


def document_headers(records: DataFrame, exclude_years: Collection[int]) -> DataFrame:
    """Return one general-ledger header per raw document key, including invalid headers."""
    return (
        records.filter(in_included_year(exclude_years))
        .groupBy(*DOCUMENT_KEY)
        .agg(*header_aggregates(), min_by("hrem", "pos").alias("description"))
        .withColumns(_key_columns())
    )


def screen_general_ledger(
    records: DataFrame,
    headers: DataFrame,
    known: KnownIds,
    exclude_years: Collection[int],
) -> DataFrame:
    """Parse and validate records outside the excluded years, and join their document headers.

    ``reason`` is null for an accepted record; a rejected one also has its raw fields in ``record``.
    ``headers`` must cover the documents of all records, as :func:`document_headers` does.
    """
    with_ids = records.withColumns(
        {"account_id": col("hid"), "party_id": blank_to_null("hcussup")}
    )
    account_lookup = known.accounts.selectExpr(
        "id AS account_id", "true AS account_listed"
    ).distinct()
    parsed = _parse_records(with_ids, known.parties, exclude_years)
    lines = join_summary(parsed, broadcast_if_small(account_lookup), ["account_id"])
    return _resolve_rejection_reason(
        _join_headers(lines, headers, GENERAL_LEDGER, doubtful=lit(False))
    )


def screen_subledger(
    records: DataFrame,
    headers: DataFrame,
    known: KnownIds,
    exclude_years: Collection[int],
) -> DataFrame:
    """Parse and validate customer and supplier records, as in :func:`screen_general_ledger`.

    A record that matches no general-ledger document supplies its own header and is flagged with
    ``own_document``.
    """
    is_unmatched = col("header_pos").isNull()
    with_ids = records.withColumn("party_id", col("hid"))
    parsed = _parse_records(with_ids, known.parties, exclude_years).withColumns(
        {
            "own_period_id": record_period(),
            "own_dt": parse_date("hdocdate"),
            "account_listed": lit(True),
        }
    )
    own_header_invalid = (
        isnull("own_period_id") | isnull("own_dt") | parse_integer("hdocno").isNull()
    )
    lines = _join_headers(parsed, headers, SUBLEDGER, own_header_invalid).withColumns(
        {
            "own_document": is_unmatched,
            "period_id": when(is_unmatched, col("own_period_id")).otherwise(
                col("period_id")
            ),
            "dt": when(is_unmatched, col("own_dt")).otherwise(col("dt")),
            "description": when(is_unmatched, col("hremint")),
        }
    )
    return _resolve_rejection_reason(lines.drop("own_period_id", "own_dt"))


def filter_valid_records(screened: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the quarantine columns."""
    return screened.filter("reason IS NULL").drop("reason", "record")


def _key_columns() -> dict[str, Column]:
    return {"journal_id": col("hdbk"), "number": parse_integer("hdocno")}


def _parse_records(
    records: DataFrame, parties: DataFrame, exclude_years: Collection[int]
) -> DataFrame:
    """Parse records outside the excluded years and flag unknown parties with ``party_unlisted``.

    The party table can be too large to broadcast, but the set of unknown party ids rarely is.
    Joining against that set avoids shuffling the records.
    """
    included = records.filter(~in_excluded_year(exclude_years))
    party_ids = included.select("party_id").dropna().distinct()
    unknown_ids = party_ids.join(
        parties.selectExpr("id AS party_id"), "party_id", "left_anti"
    )
    parsed_cols = {
        "year": parse_year("hyear"),
        "amount": parse_amount("hamount"),
        "tallied": expr("hstatus = 'T'"),
        "tally_number": parse_integer("hmatchno"),
    }
    unknown_lookup = broadcast_if_small(
        unknown_ids.withColumn("party_unlisted", lit(True))
    )
    return join_summary(included, unknown_lookup, ["party_id"]).withColumns(parsed_cols)


def _join_headers(
    lines: DataFrame, headers: DataFrame, feed: str, doubtful: Column
) -> DataFrame:
    """Join each line to its header and set ``reason`` to its first line-level validation error.

    The raw fields make up most of a record's size and are only needed for quarantine. They are
    therefore carried through the join, in ``record``, only for lines that may be rejected: those
    with an error, those matching ``doubtful``, and those whose key hash matches an invalid header.
    """
    key_hash = xxhash64(*DOCUMENT_KEY)
    invalid_headers = headers.withColumns(_key_columns()).filter(
        f"NOT ({VALID_HEADER_CONDITION})"
    )
    invalid_hashes = broadcast_if_small(
        invalid_headers.select(key_hash.alias("suspect")).distinct()
    )
    error_sql = """CASE WHEN year IS NULL THEN 'year'
                        WHEN amount IS NULL THEN 'amount'
                        WHEN tally_number IS NULL AND hmatchno != '' THEN 'tally'
                        WHEN account_listed IS NULL THEN 'account'
                        WHEN party_unlisted THEN 'party' END"""
    may_be_rejected = isnotnull("reason") | isnotnull("suspect") | doubtful
    validated = (
        lines.join(invalid_hashes, key_hash == col("suspect"), "left")
        .withColumn("reason", expr(error_sql))
        .withColumn("record", when(may_be_rejected, raw_record(feed)))
        .drop("suspect")
    )
    joined = join_summary(
        validated, headers.drop(*_key_columns(), "description"), DOCUMENT_KEY
    )
    return joined.withColumns(_key_columns())


def _resolve_rejection_reason(lines: DataFrame) -> DataFrame:
    """Set the final ``reason``: an invalid header overrides every error except an invalid year."""
    reason_sql = (
        f"IF(reason <=> 'year' OR ({VALID_HEADER_CONDITION}), reason, 'header')"
    )
    return (
        lines.withColumns(split_debit_credit(col("amount")))
        .withColumn("reason", expr(reason_sql))
        .withColumn("record", when(col("reason").isNotNull(), col("record")))
    )
