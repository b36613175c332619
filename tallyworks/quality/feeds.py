"""Data quality checks for raw feeds. Each returns its violations, or no rows for a valid feed."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from tallyworks.functions.parsing import (
    parse_amount,
    parse_date,
    parse_integer,
    parse_year,
)
from tallyworks.ingest.screening import (
    DOCUMENT_KEY,
    KnownIds,
    document_headers,
    in_excluded_year,
    in_included_year,
    record_period,
)
from tallyworks.operators.keyed import join_summary, union_all
from tallyworks.sources.feeds import (
    FIELDS,
    GENERAL_LEDGER,
    LEDGER_FEEDS,
    MASTER_FEEDS,
    SUBLEDGER,
    Feeds,
)


def count_feed_records(feeds: Feeds, exclude_years: Collection[int]) -> DataFrame:
    """Count the total records and the records in excluded years for each feed."""
    is_excluded = in_excluded_year(exclude_years)
    return union_all(
        feeds[feed].select(
            lit(feed).alias("feed"),
            count("*").alias("rows_read"),
            count_if(is_excluded if feed in LEDGER_FEEDS else lit(False)).alias(
                "rows_excluded"
            ),
        )
        for feed in FIELDS
    )


def find_duplicate_ids(feeds: Feeds) -> DataFrame:
    """Find duplicate ids in each master feed and count their distinct ``versions``."""
    records = union_all(
        feeds[feed].select(
            lit(feed).alias("feed"),
            col(FIELDS[feed][0]).alias("id"),
            array(*FIELDS[feed][1:]).alias("content"),
            "pos",
        )
        for feed in MASTER_FEEDS
    )
    return (
        records.groupBy("feed", "id")
        .agg(
            count("*").alias("n"),
            count_distinct("content").alias("versions"),
            F.min("pos").alias("first_pos"),
        )
        .filter("n > 1")
    )


def find_unmatched_ids(feeds: Feeds, exclude_years: Collection[int]) -> DataFrame:
    """Find account and party ids referenced by ledger records but missing from the master feeds.

    References are aggregated before the anti join, so each distinct one is looked up only once.
    """
    general_ledger, subledger = (
        feeds[feed].filter(in_included_year(exclude_years)) for feed in LEDGER_FEEDS
    )
    general_ledger_refs = general_ledger.selectExpr(
        f"'{GENERAL_LEDGER}' AS feed",
        "stack(2, 'hid', 'account', hid, 'hcussup', 'party', nullif(hcussup, ''))"
        " AS (field, kind, id)",
    )
    subledger_refs = subledger.selectExpr(
        f"'{SUBLEDGER}' AS feed", "'hid' AS field", "'party' AS kind", "hid AS id"
    )
    referenced_ids = general_ledger_refs.union(subledger_refs).filter("id IS NOT NULL")

    known_ids = KnownIds.in_feeds(feeds)
    master_ids = known_ids.accounts.selectExpr("'account' AS kind", "id").union(
        known_ids.parties.selectExpr("'party'", "id")
    )
    return (
        referenced_ids.groupBy("feed", "field", "kind", "id")
        .count()
        .join(master_ids, ["kind", "id"], "left_anti")
        .selectExpr("feed", "field", "id AS value", "count AS n")
    )


def find_unparsable_values(feeds: Feeds, exclude_years: Collection[int]) -> DataFrame:
    """Find numeric and date values that would fail to parse on import.

    Month, document number and date are only validated on a document's header record.
    """
    records = _union_ledger_feeds(feeds)
    is_included = in_included_year(exclude_years)
    line_checks = {
        "hyear": parse_year("hyear").isNull(),
        "hamount": is_included & parse_amount("hamount").isNull(),
        "hmatchno": is_included
        & (col("hmatchno") != "")
        & parse_integer("hmatchno").isNull(),
    }
    header_checks = {
        "hmonth": parse_integer("hmonth").isNull(),
        "hdocno": parse_integer("hdocno").isNull(),
        "hdocdate": parse_date("hdocdate").isNull(),
    }
    candidates = records.filter(is_included & greatest(*header_checks.values()))
    headers = document_headers(feeds[GENERAL_LEDGER], exclude_years)
    invalid_headers = join_summary(candidates, headers, DOCUMENT_KEY).filter(
        f"header_pos IS NULL OR (feed = '{GENERAL_LEDGER}' AND pos = header_pos)"
    )
    errors = _find_invalid_fields(records, line_checks).union(
        _find_invalid_fields(invalid_headers, header_checks)
    )
    return errors.groupBy("feed", "field", "value").agg(count("*").alias("n"))


def header_conflicts(records: DataFrame, exclude_years: Collection[int]) -> DataFrame:
    """Find general ledger records whose period differs from their document header's period."""
    headers = document_headers(records, exclude_years).selectExpr(
        *DOCUMENT_KEY, "header_pos", "period_id AS booked_period"
    )
    records_with_period = records.filter(in_included_year(exclude_years)).withColumn(
        "own_period", record_period()
    )
    return (
        join_summary(records_with_period, headers, DOCUMENT_KEY, "inner")
        .filter("own_period != booked_period")
        .selectExpr(
            "pos", "header_pos", "own_period", "booked_period", "hid AS account_id"
        )
    )


def find_duplicate_records(feeds: Feeds) -> DataFrame:
    """Find groups of exact duplicate ledger records. The import does not deduplicate them."""
    return union_all(
        feeds[feed]
        .groupBy(*FIELDS[feed])
        .agg(
            lit(feed).alias("feed"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("feed", "first_pos", "last_pos", "copies", *DOCUMENT_KEY, "hamount")
        for feed in LEDGER_FEEDS
    )


def _union_ledger_feeds(feeds: Feeds) -> DataFrame:
    common_fields = [
        name for name in FIELDS[GENERAL_LEDGER] if name in FIELDS[SUBLEDGER]
    ]
    return union_all(
        feeds[feed].select(lit(feed).alias("feed"), "pos", *common_fields)
        for feed in LEDGER_FEEDS
    )


def _find_invalid_fields(records: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one (feed, field, value) row for each invalid field of each record."""
    invalid_values = (
        when(is_invalid, col(field)).alias(field)
        for field, is_invalid in checks.items()
    )
    unpivoted = records.select("feed", *invalid_values).unpivot(
        "feed", list(checks), "field", "value"
    )
    return unpivoted.filter("value IS NOT NULL")
