"""Sort-based matching of each party's debits and credits, avoiding pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, struct, when

from tallyworks.functions.amounts import NET
from tallyworks.lines import dated_items
from tallyworks.model import Model
from tallyworks.operators.ordered import previous_values, running_sums

OLDEST_FIRST = ["dt", "id"]


def with_side_and_amount(items: DataFrame) -> DataFrame:
    """Return dated items with a non-zero net, split into ``is_debit`` and a positive ``amount``."""
    return items.filter("net != 0").selectExpr(
        "id", "party_id", "dt", "net > 0 AS is_debit", "abs(net) AS amount"
    )


def counts_per_side() -> dict[str, Column]:
    """Return 0/1 indicator expressions for computing running counts of debits and credits."""
    return {"debits": expr("IF(is_debit, 1, 0)"), "credits": expr("IF(is_debit, 0, 1)")}


def rank_open_items_by_amount(model: Model) -> DataFrame:
    """Rank untallied items oldest first within each party, amount and side, as column ``turn``.

    ``has_partner`` is true if the opposite side has an item with the same amount and rank.
    """
    untallied = dated_items(model).filter(
        "tally_number IS NULL AND tallied IS NOT TRUE"
    )
    items = with_side_and_amount(untallied)
    running_counts = running_sums(
        items,
        group_by=["party_id", "amount"],
        order_by=OLDEST_FIRST,
        sums=counts_per_side(),
        totals={"all_debits": "debits", "all_credits": "credits"},
    )
    return running_counts.selectExpr(
        *items.columns,
        "IF(is_debit, debits, credits) AS turn",
        "IF(is_debit, debits <= all_credits, credits <= all_debits) AS has_partner",
    )


def match_open_items(model: Model) -> DataFrame:
    """Match each party's open debits and credits of equal amount one-to-one, in FIFO order."""

    def max_if(condition: str, column: str) -> Column:
        return expr(f"max(IF({condition}, {column}, NULL))")

    debit_date = max_if("is_debit", "dt")
    credit_date = max_if("NOT is_debit", "dt")
    return (
        rank_open_items_by_amount(model)
        .filter("has_partner")
        .groupBy("party_id", "amount", "turn")
        .agg(
            max_if("is_debit", "id").alias("debit_line_id"),
            max_if("NOT is_debit", "id").alias("credit_line_id"),
            datediff(credit_date, debit_date).alias("days_apart"),
        )
        .select("debit_line_id", "credit_line_id", "party_id", "amount", "days_apart")
    )


def allocate_payments(model: Model) -> DataFrame:
    """Allocate each party's credits to its debits in FIFO order.

    A running sum maps each side's items to contiguous intervals starting at zero. Two intervals
    overlap exactly when one starts inside the other, so with both sides sorted together by start,
    each item only needs to be compared with the closest preceding item on the opposite side.
    """
    intervals = running_sums(
        with_side_and_amount(dated_items(model)),
        group_by=["party_id", "is_debit"],
        order_by=OLDEST_FIRST,
        sums={"finish": col("amount")},
    ).selectExpr("party_id", "is_debit", "id", "finish - amount AS start", "finish")

    item = struct("id", "finish")
    is_debit = col("is_debit")
    with_previous = previous_values(
        intervals,
        group_by=["party_id"],
        order_by=["start", "is_debit"],
        values={"debit": when(is_debit, item), "credit": when(~is_debit, item)},
    )
    return (
        with_previous.withColumn("other", expr("IF(is_debit, credit, debit)"))
        .filter("other.finish > start")
        .select(
            expr("IF(is_debit, id, other.id)").alias("debit_line_id"),
            expr("IF(is_debit, other.id, id)").alias("credit_line_id"),
            "party_id",
            expr("least(finish, other.finish) - start").cast(NET).alias("amount"),
        )
    )
