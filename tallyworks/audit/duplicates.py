"""Detect duplicate invoices and reversal entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    concat_ws,
    datediff,
    last,
    lit,
    unix_date,
    when,
    xxhash64,
)

from tallyworks.functions.amounts import total
from tallyworks.lines import (
    dated_documents,
    party_items,
    lines_with_net,
    join_documents,
)
from tallyworks.model import Model
from tallyworks.operators.keyed import join_summary
from tallyworks.operators.ordered import previous_values
from tallyworks.session import materialize


def duplicate_invoices(
    model: Model, within_days: int = 7, journal_category: str = "buying"
) -> DataFrame:
    """Find bills with the same supplier and amount as a previous bill within ``within_days``."""
    journals = model.journal.filter(col("category") == journal_category)
    purchases = dated_documents(model).join(
        journals.selectExpr("id AS journal_id"), "journal_id", "left_semi"
    )
    bills = (
        party_items(model.history)
        .groupBy("document_id", "party_id")
        .agg(total(-col("net")).alias("amount"))
        .filter("amount > 0")
    )
    bills_with_previous = previous_values(
        join_documents(bills, purchases.select("id", "dt")),
        group_by=["party_id", "amount"],
        order_by=["dt", "document_id"],
        values={"earlier_document_id": col("document_id"), "earlier_dt": col("dt")},
    )
    return (
        bills_with_previous.withColumn("days_apart", datediff("dt", "earlier_dt"))
        .filter(col("days_apart") <= within_days)
        .select(
            "document_id",
            "party_id",
            "amount",
            "dt",
            "earlier_document_id",
            "days_apart",
        )
    )


def find_reversed_documents(model: Model, within_days: int = 31) -> DataFrame:
    """Match each exact reversal to the latest original dated 1 to ``within_days`` days earlier.

    Thousands of documents can share a fingerprint, so candidate originals are first deduplicated
    by fingerprint and day. The lookback window then scans days rather than documents.
    """
    documents = materialize(
        join_documents(
            _fingerprint_documents(model.history), dated_documents(model)
        ).select(
            "document_id", unix_date("dt").alias("day"), "effect", "undoes", "amount"
        )
    )
    candidates_and_probes = documents.selectExpr(
        "day",
        "stack(2, effect, document_id, false, undoes, NULL, true) AS (undoes, offer, sought)",
    )
    lookback = (
        Window.partitionBy("undoes")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_candidate_day = F.max(when(col("offer").isNotNull(), col("day"))).over(
        lookback
    )
    originals = (
        candidates_and_probes.groupBy("undoes", "day")
        .agg(F.max("offer").alias("offer"), bool_or("sought").alias("sought"))
        .withColumn("original_id", last("offer", True).over(lookback))
        .withColumn("days_apart", col("day") - last_candidate_day)
        .filter(col("sought") & (col("days_apart") <= within_days))
    )
    return join_summary(documents, originals, ["undoes", "day"], "inner").select(
        "document_id", "original_id", "days_apart", "amount"
    )


def _fingerprint_documents(history: DataFrame) -> DataFrame:
    """Fingerprint each document's net amounts per account, both as posted and negated."""
    net_by_account = (
        lines_with_net(history)
        .filter("account_id IS NOT NULL")
        .groupBy("document_id", "account_id")
        .agg(F.sum("net").alias("net"))
        .filter("net != 0")
    )
    net = col("net")
    return net_by_account.groupBy("document_id").agg(
        _fingerprint(net).alias("effect"),
        _fingerprint(-net).alias("undoes"),
        total(net, where=net > 0).alias("amount"),
    )


def _fingerprint(net: Column) -> Column:
    """Compute an order-independent 192-bit hash of a set of (account, amount) pairs.

    Unlike a collected list, its size is fixed regardless of the number of accounts in a document.
    The collision probability among a trillion documents is below one in 10^30.
    """
    entry = concat_ws(" ", net, "account_id")
    return array(*(bit_xor(xxhash64(lit(seed), entry)) for seed in range(3)))
