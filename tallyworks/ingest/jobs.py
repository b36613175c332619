"""Import jobs that read the feed tables in a folder.

Jobs that save tables write to ``target``, which defaults to a new store in the shared folder.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.config import EXCLUDED_YEARS
from tallyworks.ingest import ledger, screening
from tallyworks.ingest.masters import MASTER_TABLES, import_master
from tallyworks.ingest.quarantine import (
    QUARANTINE,
    build_quarantine_records,
    replace_quarantine_for_feeds,
)
from tallyworks.ingest.screening import KnownIds
from tallyworks.operators.keyed import union_all
from tallyworks.plans.storage import save_books
from tallyworks.reports.balances import trial_balance_of
from tallyworks.sources import csv_texts
from tallyworks.sources.feeds import (
    ACCOUNTS,
    GENERAL_LEDGER,
    JOURNALS,
    LEDGER_FEEDS,
    PARTIES,
    SUBLEDGER,
    Feeds,
    read_feed_files,
    read_feeds,
)
from tallyworks.sources.store import TableStore, open_store

log = logging.getLogger(__name__)

_AMOUNTS_AND_TALLY = ["debit", "credit", "tallied", "tally_number"]


def scan_csv_feed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Parse branch office CSVs by header name, as strings, and save a list of rejected files."""
    parsed = csv_texts.parse_files(read_feed_files(spark, folder))
    store = open_store(spark, target)
    store.save({"refused_files": parsed.refused})
    log.info("Files that lack a column are listed in refused_files at %s", store.root)
    return parsed.records.drop("file_name")


def import_journals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the journal feed into the journal table, quarantining duplicate ids."""
    return _store_master(spark, folder, target, JOURNALS)


def import_accounts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load the chart of accounts into the account table, quarantining duplicate ids."""
    return _store_master(spark, folder, target, ACCOUNTS)


def import_parties(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load customers and suppliers into the party table, quarantining duplicate ids."""
    return _store_master(spark, folder, target, PARTIES)


def _store_master(
    spark: SparkSession, folder: str, target: str | None, feed: str
) -> DataFrame:
    result = import_master(read_feeds(spark, folder)[feed], feed)
    store = open_store(spark, target)
    quarantine_df = replace_quarantine_for_feeds(store, result.rejected, feed)
    save_books(store, {MASTER_TABLES[feed]: result.table, QUARANTINE: quarantine_df})
    return store.read(MASTER_TABLES[feed])


def import_documents(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    exclude_years: Collection[int] = EXCLUDED_YEARS,
) -> DataFrame:
    """Save one document with an id per general ledger key, using its first record as the header.

    Existing lines are removed from the store because they reference the overwritten documents.
    """
    headers = ledger.assign_document_ids(
        read_feeds(spark, folder)[GENERAL_LEDGER], exclude_years
    )
    store = open_store(spark, target)
    save_books(store, {"document": ledger.headers_to_documents(headers.rows)})
    return store.read("document")


def import_account_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    exclude_years: Collection[int] = EXCLUDED_YEARS,
) -> DataFrame:
    """Save the general ledger, and return its lines with their source record positions."""
    feeds = read_feeds(spark, folder)
    known_ids = KnownIds.in_feeds(feeds)
    gl_import = ledger.import_general_ledger(
        feeds[GENERAL_LEDGER], known_ids, exclude_years
    )
    _store_ledgers(open_store(spark, target), feeds, {GENERAL_LEDGER: gl_import})
    return gl_import.lines.select(
        "id",
        "pos",
        "document_id",
        "period_id",
        "account_id",
        "party_id",
        *_AMOUNTS_AND_TALLY,
    )


def import_party_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    exclude_years: Collection[int] = EXCLUDED_YEARS,
) -> DataFrame:
    """Append the subledger to the general ledger, and return its lines with their documents."""
    store = open_store(spark, target)
    feeds = read_feeds(spark, folder)
    known_ids = KnownIds.in_feeds(feeds)
    gl_import = ledger.import_general_ledger(
        feeds[GENERAL_LEDGER], known_ids, exclude_years
    )
    subledger_import = ledger.import_subledger(
        feeds[SUBLEDGER],
        gl_import.headers,
        gl_import.last_ids,
        known_ids,
        exclude_years,
    )
    _store_ledgers(
        store, feeds, {GENERAL_LEDGER: gl_import, SUBLEDGER: subledger_import}
    )

    documents_df = (
        store.read("document").withColumnRenamed("id", "document_id").drop("period_id")
    )
    header_columns = ["period_id", "journal_id", "number", "dt", "description"]
    return subledger_import.lines.join(documents_df, "document_id").select(
        "id",
        "pos",
        "document_id",
        "own_document",
        *header_columns,
        "party_id",
        *_AMOUNTS_AND_TALLY,
    )


def _store_ledgers(
    store: TableStore, feeds: Feeds, imports: Mapping[str, ledger.LedgerImport]
) -> None:
    """Overwrite the stored documents and lines of both ledgers in a single commit."""
    outputs = [result.tables() for result in imports.values()]
    tables = {
        name: union_all(output[name] for output in outputs) for name in outputs[0]
    }
    tables[QUARANTINE] = replace_quarantine_for_feeds(
        store, tables[QUARANTINE], *LEDGER_FEEDS
    )
    records_read = {feed: feeds[feed].count() for feed in imports}
    save_books(store, tables, {"records_read": records_read})
    for feed, record_count in records_read.items():
        log.info("Read %d records from %s", record_count, feed)


def quarantine_ledger_records(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    exclude_years: Collection[int] = EXCLUDED_YEARS,
) -> DataFrame:
    """Quarantine invalid ledger records with their raw fields and first validation error."""
    feeds = read_feeds(spark, folder)
    known_ids = KnownIds.in_feeds(feeds)
    headers_df = screening.document_headers(feeds[GENERAL_LEDGER], exclude_years)
    gl_df = screening.screen_general_ledger(
        feeds[GENERAL_LEDGER], headers_df, known_ids, exclude_years
    )
    subledger_df = screening.screen_subledger(
        feeds[SUBLEDGER], headers_df, known_ids, exclude_years
    )
    rejected_df = build_quarantine_records(gl_df, GENERAL_LEDGER).union(
        build_quarantine_records(subledger_df, SUBLEDGER)
    )
    store = open_store(spark, target)
    store.save(
        {QUARANTINE: replace_quarantine_for_feeds(store, rejected_df, *LEDGER_FEEDS)}
    )
    ledger_quarantine_df = store.read(QUARANTINE).filter(
        col("feed").isin(*LEDGER_FEEDS)
    )
    return ledger_quarantine_df.select("feed", "pos", "reason")


def feeds_to_trial_balance(
    spark: SparkSession, folder: str, exclude_years: Collection[int] = EXCLUDED_YEARS
) -> DataFrame:
    """Compute the monthly trial balance with prior-year totals from the feeds, without saving."""
    feeds = read_feeds(spark, folder)
    records_df = feeds[GENERAL_LEDGER]
    headers_df = screening.document_headers(records_df, exclude_years)
    validated_df = screening.screen_general_ledger(
        records_df, headers_df, KnownIds.in_feeds(feeds), exclude_years
    )
    accounts_df = import_master(feeds[ACCOUNTS], ACCOUNTS).table
    return trial_balance_of(
        screening.filter_valid_records(validated_df), accounts_df
    ).select(
        "period_id",
        "account_id",
        "account_label",
        "debit",
        "credit",
        "debit1",
        "credit1",
    )
