"""Streaming ingestion of general-ledger records and branch office CSV files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.amounts import (
    sum_debit_and_credit,
    split_debit_credit,
    sum_counts,
)
from tallyworks.functions.parsing import parse_amount
from tallyworks.ingest import screening
from tallyworks.ingest.quarantine import QUARANTINE, build_quarantine_records
from tallyworks.operators.keyed import join_summary
from tallyworks.session import materialize
from tallyworks.sources import csv_texts
from tallyworks.sources.feeds import GENERAL_LEDGER, conform_to_feed_schema
from tallyworks.sources.store import TableStore
from tallyworks.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    BatchChanges,
    Trigger,
    split_rows_and_summaries,
    start_streaming_query,
    with_running_summary,
    union_with_stored,
)

IMPORTED_LINES = "imported_lines"
INBOX_FILES = "inbox_files"
INBOX_RECORDS = "inbox_records"
BRANCH_TOTALS = "branch_totals"

_STATUSES = ("loaded", "resent", "refused")


def start_ledger_import(
    records_df: DataFrame,
    known_ids: screening.KnownIds,
    exclude_years: Collection[int],
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append valid records to ``imported_lines`` and rejected ones to ``quarantine``.

    Each document's first record is kept in state indefinitely, so late-arriving records still
    inherit its period and date. Records must arrive in ``pos`` order.
    """

    def process_batch(batch_df: DataFrame, _: int) -> BatchChanges:
        incoming_df, headers_df = split_rows_and_summaries(store.spark, batch_df)
        screened_df = materialize(
            screening.screen_general_ledger(
                incoming_df, headers_df, known_ids, exclude_years
            )
        )
        valid_df = screening.filter_valid_records(screened_df).select(
            "pos",
            "header_pos",
            "period_id",
            "dt",
            "account_id",
            "party_id",
            "debit",
            "credit",
        )
        rejected_df = build_quarantine_records(screened_df, GENERAL_LEDGER)
        return BatchChanges(append={IMPORTED_LINES: valid_df, QUARANTINE: rejected_df})

    filtered_df = conform_to_feed_schema(records_df, GENERAL_LEDGER).filter(
        ~screening.in_excluded_year(exclude_years)
    )
    stream_df = with_running_summary(
        filtered_df, screening.DOCUMENT_KEY, screening.header_aggregates()
    )
    return start_streaming_query(
        "import_ledger", stream_df, store, process_batch, trigger
    )


def start_csv_import(
    files_df: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Ingest CSV files, log each as loaded, resent or refused, and maintain totals per branch.

    Files are deduplicated by name and content digest, which are kept in state; duplicates are
    logged as resent. Files must arrive in ``file_id`` order. The branch is the file name up to its
    first slash.
    """
    dedup_key = ["file_name", "digest"]

    def process_batch(batch_df: DataFrame, _: int) -> BatchChanges:
        incoming_df, first_seen_df = split_rows_and_summaries(store.spark, batch_df)
        status_expr = """CASE WHEN file_id > first_id THEN 'resent'
                         WHEN missing_columns != '' THEN 'refused' ELSE 'loaded' END"""
        screened_df = join_summary(
            csv_texts.with_csv_structure(incoming_df), first_seen_df, dedup_key
        ).withColumns(
            {
                "branch": substring_index("file_name", "/", 1),
                "status": expr(status_expr),
            }
        )
        file_log_df = screened_df.select(
            "file_id", "file_name", "branch", "status", "missing_columns"
        )
        new_files_df = screened_df.filter("file_id = first_id").select(
            "file_id", "branch", "csv_text"
        )
        records_df = csv_texts.parse_files(new_files_df).records
        return BatchChanges(
            replace={
                BRANCH_TOTALS: _compute_branch_totals(store, file_log_df, records_df)
            },
            append={INBOX_FILES: file_log_df, INBOX_RECORDS: records_df},
        )

    hashed_df = files_df.withColumn("digest", csv_texts.content_digest())
    stream_df = with_running_summary(
        hashed_df, dedup_key, [F.min("file_id").alias("first_id")]
    )
    return start_streaming_query("csv_inbox", stream_df, store, process_batch, trigger)


def _compute_branch_totals(
    store: TableStore, file_log_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    file_metrics_df = file_log_df.selectExpr(
        "branch",
        *(f"bigint(status = '{status}') AS files_{status}" for status in _STATUSES),
    )
    record_metrics_df = (
        records_df.withColumn("amount", parse_amount("hamount"))
        .withColumns(split_debit_credit(col("amount")))
        .selectExpr(
            "branch",
            "1L AS n_records",
            "bigint(amount IS NULL) AS bad_amounts",
            "debit",
            "credit",
        )
    )
    deltas_df = file_metrics_df.unionByName(record_metrics_df, allowMissingColumns=True)
    count_columns = [*file_metrics_df.columns[1:], "n_records", "bad_amounts"]
    return (
        union_with_stored(store, BRANCH_TOTALS, deltas_df)
        .groupBy("branch")
        .agg(*sum_counts(*count_columns), *sum_debit_and_credit())
    )
