"""Account movements and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    left,
    lit,
    nullif,
    struct,
    when,
)

from tallyworks.functions.accounts import account_class
from tallyworks.functions.amounts import TOTAL, sum_debit_and_credit, signed_measures
from tallyworks.functions.periods import (
    prior_year_value,
    period_window,
    period_parts,
    period_year,
)
from tallyworks.lines import (
    account_postings,
    booked_documents,
    booked_periods,
    lines_with_period,
    lines_with_net,
    join_documents,
)
from tallyworks.model import Model
from tallyworks.operators.calendar import fill_calendar
from tallyworks.operators.ordered import running_sums
from tallyworks.reports.detail import PERIOD_COLUMNS
from tallyworks.reports.lookups import ACCOUNT_COLUMNS, with_account

_MEASURES = ["debit", "credit", "debit_credit", "credit_debit", "balance"]


def trial_balance(model: Model) -> DataFrame:
    """Return each account's movements per period, with prior-year values (suffix ``1``).

    Totals are not cumulative, and periods in which an account has no postings are omitted.
    """
    return trial_balance_of(lines_with_period(model), model.account)


def trial_balance_of(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute :func:`trial_balance` from lines that already have a ``period_id`` column."""
    totals = (
        lines.filter("account_id IS NOT NULL")
        .withColumns(signed_measures())
        .groupBy("period_id", "account_id")
        .agg(*(F.sum(name).cast(TOTAL).alias(name) for name in _MEASURES))
    )
    prior_year_columns = {
        f"{name}1": prior_year_value(name, "account_id") for name in _MEASURES
    }
    totals_with_prior_year = totals.withColumns(
        {**period_parts(), **prior_year_columns}
    )
    return with_account(totals_with_prior_year, accounts).selectExpr(
        *PERIOD_COLUMNS, *ACCOUNT_COLUMNS, *_MEASURES, *prior_year_columns
    )


def closing_balances(model: Model) -> DataFrame:
    """Return each account's opening and closing balance for every booked period since its first."""
    movements = (
        account_postings(model)
        .groupBy("account_id", "period_id")
        .agg(*sum_debit_and_credit())
    )
    closing_balance = F.sum(expr("debit - credit")).over(period_window("account_id"))
    return (
        fill_calendar(movements, ["account_id"], booked_periods(model))
        .withColumn("closing", closing_balance.cast(TOTAL))
        .withColumn("opening", expr("closing - debit + credit").cast(TOTAL))
        .select("account_id", "period_id", "opening", "debit", "credit", "closing")
    )


def account_ledger(model: Model) -> DataFrame:
    """Return every posting with its line number and running balance within its account.

    Postings are ordered by period, then date (nulls last), then line id.
    """
    columns = ["id AS line_id", "account_id", "period_id", "dt", "document_id"]
    ledger = running_sums(
        account_postings(model, with_headers=True).selectExpr(*columns, "net"),
        group_by=["account_id"],
        order_by=["period_id", isnull("dt"), "dt", "line_id"],
        sums={"line_no": lit(1), "running_balance": col("net")},
    )
    return ledger.select("line_id", *columns[1:], "line_no", "net", "running_balance")


def chart_rollup(model: Model) -> DataFrame:
    """Roll up yearly movements to each account from all accounts whose id starts with its id.

    Totals are aggregated per account and then exploded to every prefix of the account id, which
    turns the prefix match into an equi-join at any hierarchy depth.
    """
    account_totals = (
        account_postings(model)
        .groupBy(col("account_id").alias("posted_to"), "period_year")
        .agg(count("*").alias("n"), *sum_debit_and_credit())
    )
    rolled_up = (
        _with_each_prefix(account_totals, "posted_to", "account_id")
        .groupBy("account_id", "period_year")
        .agg(
            F.sum("n").alias("n_lines"),
            F.sum(expr("IF(account_id = posted_to, n, 0)")).alias("own_lines"),
            *sum_debit_and_credit(),
        )
    )
    return rolled_up.join(chart_parents(model.account), "account_id").select(
        "account_id",
        "period_year",
        "parent_id",
        "n_lines",
        "own_lines",
        "debit",
        "credit",
    )


def chart_parents(accounts: DataFrame) -> DataFrame:
    """Map each ``account_id`` to its ``parent_id``, the longest other id that is a prefix of it."""
    candidates = _with_each_prefix(
        accounts.selectExpr("id AS account_id"), "account_id", "prefix"
    )
    ancestors = candidates.join(
        accounts.selectExpr("id AS prefix"), "prefix", "left_semi"
    )
    # Prefixes of the same string sort by length, so max() returns the longest.
    return ancestors.groupBy("account_id").agg(
        F.max(nullif("prefix", "account_id")).alias("parent_id")
    )


def _with_each_prefix(df: DataFrame, column: str, output_column: str) -> DataFrame:
    exploded = df.selectExpr("*", f"explode(sequence(0, length({column}))) AS size")
    return exploded.withColumn(output_column, left(column, "size"))


def account_flows(model: Model, level: int = 2) -> DataFrame:
    """Compute the yearly flow between each pair of account classes.

    Within a document, each class's net credit is allocated pro rata to the classes with a net
    debit. Lines are netted per class before credits are paired with debits, so even the largest
    document yields at most one row per pair of classes.
    """
    class_nets = (
        lines_with_net(model.history)
        .filter("account_id IS NOT NULL")
        .groupBy("document_id", account_class(level).alias("class_id"))
        .agg(F.sum("net").cast("double").alias("net"))
    )
    class_entry = struct("class_id", "net")
    document_entries = class_nets.groupBy("document_id").agg(
        collect_list(when(col("net") < 0, class_entry)).alias("givers"),
        collect_list(when(col("net") > 0, class_entry)).alias("receivers"),
        F.sum(greatest("net", lit(0.0))).alias("received"),
    )
    return (
        join_documents(document_entries, booked_documents(model))
        .withColumn("giver", explode("givers"))
        .withColumn("receiver", explode("receivers"))
        .groupBy(
            period_year().alias("period_year"),
            col("giver.class_id").alias("from_class"),
            col("receiver.class_id").alias("to_class"),
        )
        .agg(
            F.sum(expr("-giver.net * receiver.net / received")).alias("amount"),
            count("*").alias("documents"),
        )
    )
