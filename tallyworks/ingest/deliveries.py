"""Multi-file general ledger import with per-file reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyworks.functions.amounts import sum_debit_and_credit, sum_counts
from tallyworks.ingest.ledger import import_general_ledger
from tallyworks.ingest.quarantine import QUARANTINE, replace_quarantine_for_feeds
from tallyworks.ingest.screening import KnownIds, in_excluded_year
from tallyworks.operators.keyed import union_all
from tallyworks.plans.storage import LINE_SOURCES, save_books
from tallyworks.session import create_small_dataframe
from tallyworks.sources.csv_feeds import REFUSED, CsvFeed, land_delivery
from tallyworks.sources.feeds import GENERAL_LEDGER, LEDGER_FEEDS
from tallyworks.sources.store import TableStore

log = logging.getLogger(__name__)

LEDGER_FILES = "ledger_files"


def import_ledger_files(
    store: TableStore,
    source: CsvFeed,
    known_ids: KnownIds,
    exclude_years: Collection[int] = (),
) -> DataFrame:
    """Overwrite the stored documents and lines with those in the files, read in path order.

    A document may span files. Files with missing columns are rejected and the rest are loaded;
    ``ledger_files`` lists them all. Rejected records are quarantined with their ``file``, and
    ``line_sources`` maps each line to its source file.

    Returns one row per ``file`` with its ``status``; its ``n_records``, split into ``loaded``,
    ``excluded`` and ``quarantined``; the number of ``documents`` that start in it; and its minimum
    line id and debit and credit totals. Each metric is computed from its rows' destination.
    """
    batch = land_delivery(store.spark, source, GENERAL_LEDGER)
    files_df = create_small_dataframe(
        store.spark,
        ((file_no, *status) for file_no, status in enumerate(batch.files)),
        "file_no int, file string, status string, missing_columns string",
    )
    ledger = import_general_ledger(
        batch.records, known_ids, exclude_years, carried=["file_no"]
    )
    rejected_df = ledger.rejected.join(
        files_df.select("file_no", "file"), "file_no"
    ).drop("file_no")
    audit_tables = {
        LEDGER_FILES: files_df,
        LINE_SOURCES: ledger.lines.select("id", "file_no", "pos"),
        QUARANTINE: replace_quarantine_for_feeds(store, rejected_df, *LEDGER_FEEDS),
    }
    save_books(store, ledger.tables() | audit_tables)
    if n_rejected := sum(file.status == REFUSED for file in batch.files):
        log.warning(
            "%d files lack a column; see %s at %s", n_rejected, LEDGER_FILES, store.root
        )

    one = lit(1).cast("long")
    is_excluded = in_excluded_year(exclude_years).cast("long")
    header_pos_df = ledger.headers.filter("document_id IS NOT NULL").selectExpr(
        "header_pos AS pos"
    )
    metric_dfs = [
        files_df.select("file_no"),
        batch.records.select(
            "file_no", one.alias("n_records"), is_excluded.alias("excluded")
        ),
        batch.records.join(header_pos_df, "pos").select(
            "file_no", one.alias("documents")
        ),
        store.read(QUARANTINE)
        .join(files_df, "file")
        .select("file_no", one.alias("quarantined")),
        store.read("history")
        .join(store.read(LINE_SOURCES), "id")
        .select("file_no", one.alias("loaded"), "id", "debit", "credit"),
    ]
    file_metrics_df = (
        union_all(metric_dfs)
        .groupBy("file_no")
        .agg(
            *sum_counts("n_records", "loaded", "excluded", "quarantined", "documents"),
            F.min("id").alias("first_line_id"),
            *sum_debit_and_credit(),
        )
    )
    return (
        files_df.drop("missing_columns")
        .join(file_metrics_df, "file_no")
        .drop("file_no")
    )
