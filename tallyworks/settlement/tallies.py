"""Reports on recorded tallies. A tally number links a party's invoices to their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, min_by, struct

from tallyworks.functions.amounts import total
from tallyworks.lines import dated_documents, party_items, party_lines, join_documents
from tallyworks.model import Model
from tallyworks.operators.components import connected_components
from tallyworks.operators.keyed import join_summary

TALLY_KEY = ["party_id", "tally_number"]


def settlements(model: Model) -> DataFrame:
    """Return one row per tally of two or more marked, dated lines, with its duration in ``days``.

    ``terms`` holds the payment terms of its earliest document, in days.
    """
    lines = party_lines(model.history).filter("tallied AND tally_number IS NOT NULL")
    document_order = struct("dt", "document_id")
    return (
        join_documents(lines, dated_documents(model))
        .groupBy(*TALLY_KEY)
        .agg(
            count("*").alias("n_lines"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.min("duedt").alias("first_due"),
            min_by(datediff("duedt", "dt"), document_order).alias("terms"),
        )
        .filter("n_lines > 1")
        .withColumn("days", datediff("last_dt", "first_dt"))
    )


def days_to_settle(model: Model) -> DataFrame:
    """Return total and late settlement counts and duration statistics for each party.

    The exact median is computed from a histogram of days, so even the largest party's window
    partition holds one row per distinct duration rather than one per settlement.
    """
    party_window = Window.partitionBy("party_id")
    histogram = (
        settlements(model)
        .groupBy("party_id", "days")
        .agg(count("*").alias("n"), count_if(expr("last_dt > first_due")).alias("late"))
        .withColumn("so_far", F.sum("n").over(party_window.orderBy("days")))
        .withColumn("in_all", F.sum("n").over(party_window))
    )
    lower_median = expr("min(IF(2 * so_far >= in_all, days, NULL))")
    upper_median = expr("min(IF(2 * so_far > in_all, days, NULL))")
    return histogram.groupBy("party_id").agg(
        F.sum("n").alias("settlements"),
        F.sum("late").alias("late_settlements"),
        expr("sum(n * days) / sum(n)").alias("mean_days"),
        ((lower_median + upper_median) / 2).alias("median_days"),
        F.max("days").alias("max_days"),
    )


def tally_exceptions(history: DataFrame) -> DataFrame:
    """Return tallies whose ``tallied`` flags are inconsistent with their amounts.

    ``not_marked``: it nets to zero but isn't fully marked. ``not_zero``: it is fully marked but
    leaves a residual. ``mixed``: it leaves a residual and is partly marked.
    """
    problem = """CASE WHEN residual = 0 THEN IF(marked_items < n_items, 'not_marked', NULL)
                      WHEN marked_items = n_items THEN 'not_zero'
                      WHEN marked_items > 0 THEN 'mixed' END"""
    return (
        party_items(history)
        .filter("tally_number IS NOT NULL")
        .groupBy(*TALLY_KEY)
        .agg(
            count("*").alias("n_items"),
            count_if("tallied").alias("marked_items"),
            total("net").alias("residual"),
        )
        .selectExpr(
            *TALLY_KEY, f"{problem} AS problem", "n_items", "marked_items", "residual"
        )
        .filter("problem IS NOT NULL")
    )


def settlement_clusters(history: DataFrame) -> DataFrame:
    """Cluster documents that are connected by shared tallies, directly or transitively.

    Each document gets an edge only to the minimum document ID in its tally, which yields the same
    connected components as linking every pair.
    """
    tallied = (
        party_lines(history)
        .filter("document_id IS NOT NULL AND tally_number IS NOT NULL")
        .select(*TALLY_KEY, col("document_id").alias("a"))
    )
    min_document_ids = tallied.groupBy(*TALLY_KEY).agg(F.min("a").alias("b"))
    edges = join_summary(tallied, min_document_ids, TALLY_KEY, "inner").select("a", "b")
    return connected_components(edges).withColumnRenamed("node", "document_id")
