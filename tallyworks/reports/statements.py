"""Yearly financial statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    grouping_id,
    left,
    lit,
    when,
)

from tallyworks.functions import accounts
from tallyworks.functions.accounts import (
    CLASS_LEVELS,
    Prefixes,
    account_class,
    in_classes,
)
from tallyworks.functions.amounts import TOTAL, coalesce_to_zero, total
from tallyworks.functions.periods import period_year
from tallyworks.lines import (
    booked_documents,
    booked_periods,
    postings,
    lines_with_net,
    join_documents,
)
from tallyworks.model import Model
from tallyworks.operators.calendar import fill_calendar
from tallyworks.reports.lookups import with_class_name, with_journal, with_party


def cost_and_revenue_totals(
    cost_prefixes: Prefixes, revenue_prefixes: Prefixes
) -> list[Column]:
    """Return ``amount_cost`` and ``amount_revenue`` sums over postings, both normally positive."""
    return [
        total("net", where=in_classes(cost_prefixes)).alias("amount_cost"),
        total(-col("net"), where=in_classes(revenue_prefixes)).alias("amount_revenue"),
    ]


def cost_and_revenue_subtotals() -> list[Column]:
    """Return aggregate expressions that sum the output of :func:`cost_and_revenue_totals`."""
    return [total(name).alias(name) for name in ("amount_cost", "amount_revenue")]


def profit_loss_statement(
    model: Model,
    cost_prefixes: Prefixes = accounts.COSTS,
    revenue_prefixes: Prefixes = accounts.REVENUES,
) -> DataFrame:
    """Return yearly costs, revenues and profit, in total (level 0) and per class (levels 1-3)."""
    leaf_totals = (
        postings(model)
        .filter(in_classes(cost_prefixes + revenue_prefixes))
        .groupBy("period_year", account_class(max(CLASS_LEVELS)).alias("finest_class"))
        .agg(*cost_and_revenue_totals(cost_prefixes, revenue_prefixes))
    )
    prior_year_window = (
        Window.partitionBy("class_level", "class_id")
        .orderBy("period_year")
        .rangeBetween(-1, -1)
    )
    class_totals = (
        leaf_totals.withColumn("class_level", explode(lit([0, *CLASS_LEVELS])))
        .withColumn("class_id", left("finest_class", "class_level"))
        .groupBy("period_year", "class_level", "class_id")
        .agg(*cost_and_revenue_subtotals())
        .withColumn("profit", expr("amount_revenue - amount_cost").cast(TOTAL))
        .withColumn(
            "profit1", coalesce_to_zero(F.max("profit").over(prior_year_window))
        )
    )
    return with_class_name(class_totals, model.account.filter("id != ''")).select(
        *["period_year", "class_level", "class_id", "class_name"],
        *["amount_cost", "amount_revenue", "profit", "profit1"],
    )


def profit_loss_cube(
    model: Model,
    cost_prefixes: Prefixes = accounts.COSTS,
    revenue_prefixes: Prefixes = accounts.REVENUES,
) -> DataFrame:
    """Build a cube of costs and revenues by year, journal category and party category.

    ``totalled`` is the grouping id, which distinguishes a subtotal from a null category: a bitmask
    of the rolled-up dimensions (4, 2 and 1, in that order). Lines are pre-aggregated to the finest
    grain so the cube does not expand each line into eight rows.
    """
    dimensions = ["period_year", "journal_category", "party_category"]
    lines = postings(model, with_headers=True).filter(
        in_classes(cost_prefixes + revenue_prefixes)
    )
    pre_aggregated = (
        with_party(with_journal(lines, model.journal), model.party)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("n_lines"),
            *cost_and_revenue_totals(cost_prefixes, revenue_prefixes),
        )
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("n_lines").alias("n_lines"),
            *cost_and_revenue_subtotals(),
        )
        .select("totalled", *dimensions, "n_lines", "amount_cost", "amount_revenue")
    )


def balance_sheet(
    model: Model,
    balance_prefixes: Prefixes = accounts.BALANCE_SHEET,
    profit_loss_prefixes: Prefixes = accounts.COSTS + accounts.REVENUES,
) -> DataFrame:
    """Return year-end balances per two-character class, with cumulative P&L as class ``result``.

    Balances are debit minus credit, so liabilities and profits are negative.
    """
    class_id = when(in_classes(balance_prefixes), account_class(2)).otherwise("result")
    movements = (
        postings(model)
        .filter(in_classes(balance_prefixes + profit_loss_prefixes))
        .groupBy(class_id.alias("class_id"), "period_year")
        .agg(total("net").alias("net"))
    )
    years = booked_periods(model).select(period_year().alias("period_year")).distinct()
    balance_window = Window.partitionBy("class_id").orderBy("period_year")
    closing_balances = (
        fill_calendar(movements, ["class_id"], years)
        .withColumn("closing", F.sum("net").over(balance_window).cast(TOTAL))
        .withColumn("closing1", expr("closing - net").cast(TOTAL))
    )
    return with_class_name(closing_balances, model.account).select(
        "period_year", "class_id", "class_name", "closing", "closing1"
    )


def cash_flow_statement(
    model: Model,
    cash_prefixes: Prefixes = accounts.CASH,
    investing_prefixes: Prefixes = accounts.INVESTMENTS,
    financing_prefixes: Prefixes = accounts.FINANCING,
) -> DataFrame:
    """Return yearly cash receipts and payments by activity and two-character account class.

    In a document with a net cash movement, each non-cash class counts as a receipt if it has a net
    credit and as a payment if it has a net debit. The residual of an unbalanced document is
    ``unexplained``, so a year's ``net_flow`` always sums to the change in its cash accounts.
    """
    activity = (
        when(in_classes(cash_prefixes), "cash")
        .when(in_classes(investing_prefixes), "investing")
        .when(in_classes(financing_prefixes), "financing")
        .otherwise("operating")
    )
    class_id = when(in_classes(cash_prefixes), "").otherwise(account_class(2))
    # Pre-aggregate by class so window partitions stay small even for the largest document.
    document_window = Window.partitionBy("document_id")
    is_cash = col("activity") == "cash"
    flows = (
        lines_with_net(model.history)
        .filter("account_id IS NOT NULL")
        .groupBy("document_id", activity.alias("activity"), class_id.alias("class_id"))
        .agg(F.sum("net").alias("net"))
        .select(
            "document_id",
            "class_id",
            when(is_cash, "unexplained").otherwise(col("activity")).alias("activity"),
            when(is_cash, F.sum("net").over(document_window))
            .otherwise(-col("net"))
            .alias("flow"),
            bool_or(is_cash & (col("net") != 0))
            .over(document_window)
            .alias("moves_cash"),
        )
        .filter("moves_cash AND flow != 0")
    )
    flow = col("flow")
    return (
        join_documents(flows, booked_documents(model))
        .groupBy(period_year().alias("period_year"), "activity", "class_id")
        .agg(
            total(flow, where=flow > 0).alias("receipts"),
            total(-flow, where=flow < 0).alias("payments"),
            total(flow).alias("net_flow"),
        )
    )
