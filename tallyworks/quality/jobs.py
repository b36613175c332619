"""Data quality jobs for the feed and book tables in a folder."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyworks.config import EXCLUDED_YEARS, STANDARD_SETTINGS
from tallyworks.plans.storage import save_model
from tallyworks.quality import feeds, files, model
from tallyworks.sources.books import read_books
from tallyworks.sources.feeds import GENERAL_LEDGER, read_feed_files, read_feeds
from tallyworks.sources.layout import load_model
from tallyworks.sources.store import TableStore, open_store


def import_counts(
    spark: SparkSession, folder: str, exclude_years: Collection[int] = EXCLUDED_YEARS
) -> DataFrame:
    """Count total and excluded-year records per feed, to reconcile with the source system."""
    return feeds.count_feed_records(read_feeds(spark, folder), exclude_years)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids in the journal, account and party feeds."""
    return feeds.find_duplicate_ids(read_feeds(spark, folder))


def check_foreign_keys(
    spark: SparkSession, folder: str, exclude_years: Collection[int] = EXCLUDED_YEARS
) -> DataFrame:
    """Find account and party ids referenced by ledger feeds but missing from the master feeds."""
    return feeds.find_unmatched_ids(read_feeds(spark, folder), exclude_years)


def check_field_types(
    spark: SparkSession, folder: str, exclude_years: Collection[int] = EXCLUDED_YEARS
) -> DataFrame:
    """Find numeric and date values in the ledger feeds that cannot be parsed."""
    return feeds.find_unparsable_values(read_feeds(spark, folder), exclude_years)


def header_conflicts(
    spark: SparkSession, folder: str, exclude_years: Collection[int] = EXCLUDED_YEARS
) -> DataFrame:
    """Find records that change period on import because their document header's period differs."""
    return feeds.header_conflicts(
        read_feeds(spark, folder)[GENERAL_LEDGER], exclude_years
    )


def repeated_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ledger records that would inflate the totals."""
    return feeds.find_duplicate_records(read_feeds(spark, folder))


def check_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check branch office CSVs for missing columns, field count mismatches and duplicate files."""
    return files.validate_files(read_feed_files(spark, folder))


def check_model_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find dangling document, account and party references in ledger lines."""
    return model.find_dangling_ids(read_books(spark, folder))


def check_stored_model(spark: SparkSession, folder: str) -> DataFrame:
    """Check every primary and foreign key of a stored model without modifying it.

    If the folder has no published release, its book tables are first saved to the shared store
    with the standard KPIs.
    """
    store = TableStore(spark, folder)
    if not store.release:
        store = open_store(spark)
        save_model(store, read_books(spark, folder), STANDARD_SETTINGS)
    return model.check_key_constraints(load_model(store))
