"""Assemble documents from headers and ledger lines that arrive on separate streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.amounts import sum_debit_and_credit
from tallyworks.operators.keyed import last_per_key
from tallyworks.sources.store import TableStore
from tallyworks.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    BatchChanges,
    Trigger,
    start_streaming_query,
)

DOCUMENT_VERSIONS = "document_versions"


def start_document_assembly(
    documents_df: DataFrame,
    lines_df: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Track each document's header and line totals, allowing late and out-of-order data.

    A stream-stream join would keep every line in state indefinitely, whereas aggregating the union
    of both streams keeps one row per document. Each batch appends its changed rows instead of
    rewriting the table; :func:`read_assembled_documents` returns the latest versions, and
    compaction drops superseded ones.
    """
    headers_df = documents_df.selectExpr(
        "id AS document_id", "struct(period_id, journal_id) AS header"
    )
    amounts_df = lines_df.selectExpr("document_id", "1 AS line", "debit", "credit")
    events_df = headers_df.unionByName(amounts_df, allowMissingColumns=True).dropna(
        subset="document_id"
    )
    status_expr = """CASE WHEN header IS NULL THEN 'no_header'
                     WHEN n_lines = 0 THEN 'no_lines' ELSE 'matched' END"""
    assembled_df = (
        events_df.groupBy("document_id")
        .agg(
            F.max("header").alias("header"),
            count("line").alias("n_lines"),
            *sum_debit_and_credit(),
        )
        .selectExpr(
            "document_id",
            f"{status_expr} AS status",
            "header.*",
            "n_lines",
            "debit",
            "credit",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> BatchChanges:
        versions_df = batch_df.withColumn("version", lit(batch_id).cast("long"))
        return BatchChanges(append={DOCUMENT_VERSIONS: versions_df})

    return start_streaming_query(
        "assemble_documents",
        assembled_df,
        store,
        process_batch,
        trigger,
        thin=_get_latest_versions,
    )


def read_assembled_documents(store: TableStore) -> DataFrame:
    """Return each document's latest version, with ``status`` matched, no_lines or no_header."""
    return _get_latest_versions(store.read(DOCUMENT_VERSIONS)).drop("version")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["document_id"], "version")
