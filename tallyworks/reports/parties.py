"""Customer and supplier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    max_by,
    struct,
    unix_date,
    when,
    year,
)

from tallyworks.functions import accounts
from tallyworks.functions.accounts import Prefixes, in_classes
from tallyworks.functions.amounts import TOTAL, sum_debit_and_credit, total
from tallyworks.lines import dated_items, postings
from tallyworks.model import Model
from tallyworks.operators.calendar import stack_with_shifted
from tallyworks.operators.ordered import running_sums
from tallyworks.session import materialize


def party_statements(model: Model) -> DataFrame:
    """Return one statement of account per party and calendar year.

    Each row has the opening balance, debits, credits, closing balance, and the highest and lowest
    end-of-day balance. Items are pre-aggregated by day before computing the running balance, so
    even the largest party's window partition has at most one row per day.
    """
    balance_window = Window.partitionBy("party_id").orderBy("dt")
    daily_balances = (
        dated_items(model)
        .groupBy("party_id", "dt")
        .agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
        .withColumn(
            "balance", F.sum(expr("debit - credit")).over(balance_window).cast(TOTAL)
        )
    )
    peak_balance_key = struct(
        "balance", -unix_date("dt")
    )  # Break ties by earliest date.
    yearly_summary = daily_balances.groupBy(
        "party_id", year("dt").alias("statement_year")
    ).agg(
        *sum_debit_and_credit(),
        max_by("balance", "dt").alias("closing"),
        F.max("balance").alias("highest"),
        F.min("balance").alias("lowest"),
        max_by("dt", peak_balance_key).alias("highest_dt"),
    )
    opening = expr("closing - debit + credit").cast(TOTAL).alias("opening")
    return yearly_summary.select(
        *yearly_summary.columns[:2], opening, *yearly_summary.columns[2:]
    )


def customer_concentration(
    model: Model, sales_prefixes: Prefixes = accounts.SALES
) -> DataFrame:
    """Rank customers with positive sales per year, with their revenue and cumulative shares."""
    customer_revenue = _yearly_customer_revenue(model, sales_prefixes)
    ranked = running_sums(
        customer_revenue,
        group_by=["period_year"],
        order_by=[-col("revenue"), "party_id"],
        sums={"revenue_rank": lit(1), "so_far": col("revenue")},
        totals={"turnover": "so_far"},
    )
    return ranked.selectExpr(
        *customer_revenue.columns,
        "revenue_rank",
        "double(revenue) / double(turnover) AS share",
        "double(so_far) / double(turnover) AS cumulative_share",
    )


def supplier_spend_change(
    model: Model, cost_prefixes: Prefixes = accounts.COSTS
) -> DataFrame:
    """Return yearly and prior-year spend per supplier, labelled ``new``, ``kept`` or ``dropped``.

    Results end at the latest year with any supplier activity, so no supplier is marked as
    ``dropped`` after that year.
    """
    suppliers = model.party.filter("supplier").selectExpr("id AS party_id")
    yearly_spend = materialize(
        postings(model)
        .filter(in_classes(cost_prefixes) & col("party_id").isNotNull())
        .groupBy("party_id", "period_year")
        .agg(total("net").alias("amount"))
        .join(suppliers, "party_id")
    )
    max_year = yearly_spend.select(F.max("period_year")).scalar()
    status = (
        when(count("before") == 0, "new")
        .when(count("now") == 0, "dropped")
        .otherwise("kept")
    )
    return (
        stack_with_shifted(yearly_spend, "amount", {"period_year": 1})
        .filter(col("period_year") <= max_year)
        .groupBy("party_id", "period_year")
        .agg(
            total("now").alias("spend"),
            total("before").alias("spend1"),
            status.alias("status"),
        )
    )


def customer_cohorts(
    model: Model, sales_prefixes: Prefixes = accounts.SALES
) -> DataFrame:
    """Return yearly active customers, revenue and retention per cohort (year of first sale)."""
    cohort_year = F.min("period_year").over(Window.partitionBy("party_id"))
    cohort_window = Window.partitionBy("cohort_year").orderBy("period_year")
    cohort_size = first("customers").over(cohort_window)
    return (
        _yearly_customer_revenue(model, sales_prefixes)
        .withColumn("cohort_year", cohort_year)
        .groupBy("cohort_year", "period_year")
        .agg(count("*").alias("customers"), total("revenue").alias("revenue"))
        .withColumn("retention", col("customers") / cohort_size)
    )


def _yearly_customer_revenue(model: Model, sales_prefixes: Prefixes) -> DataFrame:
    return (
        postings(model)
        .filter(in_classes(sales_prefixes) & col("party_id").isNotNull())
        .groupBy("period_year", "party_id")
        .agg(total(-col("net")).alias("revenue"))
        .filter("revenue > 0")
    )
