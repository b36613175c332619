"""Completeness checks: document balance, sub-ledger reconciliation, numbering and period cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, shiftright

from tallyworks.functions import accounts
from tallyworks.functions.accounts import Prefixes, in_classes
from tallyworks.functions.amounts import TOTAL, sum_debit_and_credit, total
from tallyworks.functions.periods import period_of_date, period_year
from tallyworks.lines import postings, lines_with_net, join_documents
from tallyworks.model import Model
from tallyworks.reports.statements import (
    cost_and_revenue_subtotals,
    cost_and_revenue_totals,
)

# Splitting 32-bit document numbers at 16 bits caps each window partition at 65,536 rows, both for
# the numbers in a block and for the blocks in a series.
_BLOCK_BITS = 16


def unbalanced_documents(model: Model) -> DataFrame:
    """Find documents whose general-ledger debits and credits differ, treating null amounts as 0."""
    unbalanced = (
        model.history.filter("account_id IS NOT NULL")
        .groupBy("document_id")
        .agg(count("*").alias("n_lines"), *sum_debit_and_credit())
        .withColumn("difference", expr("debit - credit").cast(TOTAL))
        .filter("difference != 0")
    )
    return join_documents(unbalanced, model.document).select(
        "document_id", "period_id", "journal_id", "number", *unbalanced.columns[1:]
    )


def subledger_reconciliation(
    model: Model, control_accounts: Prefixes = accounts.CONTROL_ACCOUNTS
) -> DataFrame:
    """Return differences between the sub-ledger and the control accounts by period and party.

    Both ledgers are in the same table, so a single aggregation avoids joining them.
    """
    in_general_ledger = in_classes(control_accounts)
    in_subledger = col("account_id").isNull()
    return (
        postings(model)
        .filter(in_general_ledger | in_subledger)
        .groupBy("period_id", "party_id")
        .agg(
            count_if(in_general_ledger).alias("gl_lines"),
            count_if(in_subledger).alias("subledger_lines"),
            total("net", where=in_general_ledger).alias("gl_net"),
            total("net", where=in_subledger).alias("subledger_net"),
        )
        .withColumn("difference", expr("gl_net - subledger_net").cast(TOTAL))
        .filter("difference != 0")
    )


def document_number_gaps(documents: DataFrame) -> DataFrame:
    """Find gaps and duplicates in the document number sequence of each journal and year."""
    series_keys = ["period_year", "journal_id"]
    number_counts = (
        documents.dropna(subset=["period_id", "journal_id", "number"])
        .groupBy(period_year().alias("period_year"), "journal_id", "number")
        .agg(count("*").alias("uses"))
        .withColumn("block", shiftright("number", _BLOCK_BITS))
    )
    block_window = Window.partitionBy(*series_keys, "block").orderBy("number")
    within_blocks = number_counts.withColumn(
        "previous", lag("number").over(block_window)
    )
    between_blocks = (
        number_counts.groupBy(*series_keys, "block")
        .agg(F.min("number").alias("number"), F.max("number").alias("highest"))
        .withColumn(
            "previous",
            lag("highest").over(Window.partitionBy(*series_keys).orderBy("block")),
        )
    )
    findings = """stack(2, previous + 1L, number - 1L, 'gap', number - 1L - previous,
                           bigint(number), bigint(number), 'repeat', nullif(uses, 1)
                  ) AS (from_number, to_number, finding, n)"""
    return (
        within_blocks.unionByName(between_blocks, allowMissingColumns=True)
        .selectExpr(*series_keys, findings)
        .filter("n > 0")
        .withColumns(
            {name: col(name).cast("int") for name in ("from_number", "to_number")}
        )
    )


def cutoff_postings(
    model: Model,
    costs: Prefixes = accounts.COSTS,
    revenues: Prefixes = accounts.REVENUES,
) -> DataFrame:
    """Sum costs and revenues whose posting period differs from the month of the document date."""
    out_of_period_documents = model.document.withColumn(
        "dated_period", period_of_date("dt")
    ).filter("dated_period != period_id")
    per_document = (
        lines_with_net(model.history)
        .filter(in_classes(costs + revenues))
        .groupBy("document_id")
        .agg(*cost_and_revenue_totals(costs, revenues))
    )
    return (
        join_documents(per_document, out_of_period_documents)
        .groupBy("period_id", "dated_period")
        .agg(count("*").alias("documents"), *cost_and_revenue_subtotals())
        .withColumn("crosses_year", period_year() != period_year("dated_period"))
    )
