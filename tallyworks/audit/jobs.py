"""Audit jobs over the book tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.audit import amounts, completeness, duplicates, party_names, unusual
from tallyworks.sources.books import read_books


def unbalanced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents whose general-ledger debits and credits don't balance."""
    return completeness.unbalanced_documents(read_books(spark, folder))


def subledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the months in which a party's sub-ledger differs from receivables and payables."""
    return completeness.subledger_reconciliation(read_books(spark, folder))


def document_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find skipped and reused document numbers, which may indicate missing or duplicate entries."""
    return completeness.document_number_gaps(read_books(spark, folder).document)


def cutoff_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the costs and revenues posted outside the month of their document date."""
    return completeness.cutoff_postings(read_books(spark, folder))


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Flag bills with the same supplier and amount as a previous bill within seven days."""
    return duplicates.duplicate_invoices(read_books(spark, folder))


def reversed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Match each reversal to its original entry, such as the previous month's accrual."""
    return duplicates.find_reversed_documents(read_books(spark, folder))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag postings that exceed twenty times their account's median amount."""
    return amounts.amount_outliers(read_books(spark, folder).history)


def first_digit_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test each account class's first digits against Benford's law to detect fabricated amounts."""
    return amounts.first_digit_test(read_books(spark, folder).history)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 100 monetary units from each year's costs for auditors to trace to source bills."""
    return amounts.draw_audit_sample(read_books(spark, folder))


def unusual_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each journal's documents from most to least anomalous, with a reason for each."""
    return unusual.score_document_anomalies(read_books(spark, folder))


def duplicate_party_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicate customer and supplier records by fuzzy name matching."""
    return party_names.cluster_duplicate_parties(read_books(spark, folder).party)
