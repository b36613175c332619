"""Incremental monthly account totals and KPIs from ledger lines that may arrive in any order.

Each batch is merged into the stored table, which serves as the state. The join with the documents
therefore runs as a regular batch query, where Spark can split a skewed document across tasks. Each
batch reads only the document ID ranges that its lines reference, so keep documents sorted by ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions import accounts
from tallyworks.functions.accounts import Prefixes, in_classes
from tallyworks.functions.amounts import (
    sum_debit_and_credit,
    to_kpi_value,
    percentage,
    total,
)
from tallyworks.lines import account_postings
from tallyworks.model import Model
from tallyworks.operators.keyed import prune_by_id_ranges
from tallyworks.sources.store import TableStore
from tallyworks.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    BatchChanges,
    Trigger,
    start_streaming_query,
    union_with_stored,
)

LIVE_TOTALS = "live_totals"
LIVE_KPIS = "live_kpis"


def start_trial_balance(
    lines_df: DataFrame,
    documents_df: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain posting counts and totals per period and account in ``live_totals``."""

    def process_batch(batch_df: DataFrame, _: int) -> BatchChanges:
        deltas_df = _build_postings(batch_df, documents_df).selectExpr(
            "period_id",
            "account_id",
            "1L AS n_lines",
            "debit",
            "credit",
            "id AS last_line_id",
        )
        totals_df = (
            union_with_stored(store, LIVE_TOTALS, deltas_df)
            .groupBy("period_id", "account_id")
            .agg(
                F.sum("n_lines").alias("n_lines"),
                *sum_debit_and_credit(),
                total(expr("debit - credit")).alias("debit_credit"),
                F.max("last_line_id").alias("last_line_id"),
            )
        )
        return BatchChanges(replace={LIVE_TOTALS: totals_df})

    return start_streaming_query(
        "trial_balance", lines_df, store, process_batch, trigger
    )


def kpis(
    lines_df: DataFrame,
    documents_df: DataFrame,
    store: TableStore,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    sales: Prefixes = accounts.SALES,
    cost_of_sales: Prefixes = accounts.GOODS,
    profit_and_loss: Prefixes = accounts.COSTS + accounts.REVENUES,
) -> StreamingQuery:
    """Maintain sales, gross and net profit, and both margins per period in ``live_kpis``."""
    prefixes_by_kpi = {
        "revenue_sales": sales,
        "profit_gross": sales + cost_of_sales,
        "profit_net": profit_and_loss,
    }

    def process_batch(batch_df: DataFrame, _: int) -> BatchChanges:
        kpi_columns = (
            when(in_classes(prefixes), -col("net")).alias(name)
            for name, prefixes in prefixes_by_kpi.items()
        )
        postings_df = _build_postings(batch_df, documents_df).filter(
            in_classes(sales + cost_of_sales + profit_and_loss)
        )
        totals_df = (
            union_with_stored(
                store, LIVE_KPIS, postings_df.select("period_id", *kpi_columns)
            )
            .groupBy("period_id")
            .agg(*(to_kpi_value(F.sum(name)).alias(name) for name in prefixes_by_kpi))
        )
        margins = {
            f"margin_{kind}": percentage(col(f"profit_{kind}"), col("revenue_sales"))
            for kind in ("gross", "net")
        }
        return BatchChanges(replace={LIVE_KPIS: totals_df.withColumns(margins)})

    return start_streaming_query("kpis", lines_df, store, process_batch, trigger)


def _build_postings(lines_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    pruned_documents_df = prune_by_id_ranges(
        documents_df, lines_df.select("document_id")
    )
    return account_postings(
        Model.of({"history": lines_df, "document": pruned_documents_df})
    )
