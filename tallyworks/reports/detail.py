"""The ledger detail report and the six reports derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, stack

from tallyworks.config import Settings
from tallyworks.functions.amounts import NET, signed_measures
from tallyworks.functions.periods import period_parts
from tallyworks.lines import lines_with_document, party_lines
from tallyworks.model import Model
from tallyworks.reports.lookups import (
    ACCOUNT_COLUMNS,
    PARTY_COLUMNS,
    with_account,
    with_journal,
    with_party,
)

PERIOD_COLUMNS = ["period_year", "period_month", "period_quarter", "period_id"]
DETAIL_COLUMNS = [
    *PERIOD_COLUMNS,
    *["journal_id", "number", "journal_category", "journal_name", "dt", "description"],
    *ACCOUNT_COLUMNS,
    *PARTY_COLUMNS,
    *[
        "debit",
        "credit",
        "credit_debit",
        "debit_credit",
        "balance",
        "tallied",
        "tally_number",
    ],
]


def ledger_detail(model: Model) -> DataFrame:
    """Enrich every line of both ledgers with its document, journal, account classes and party.

    Invoices appear in both ledgers, so summing this report by party double-counts them.
    """
    # Party and document joins may need a shuffle, so do them while the rows are still narrow.
    lines = lines_with_document(
        model.with_lines(lambda lines: with_party(lines, model.party))
    )
    lines = with_account(with_journal(lines, model.journal), model.account)
    # Keep the existing period_year column so that filters on it prune a stored model's partitions.
    derived_columns = (
        period_parts() | signed_measures() | {"period_year": col("period_year")}
    )
    return lines.withColumns(derived_columns).selectExpr(*DETAIL_COLUMNS)


def with_optional_lookups(model: Model) -> Model:
    """Return an equivalent model that lets Spark eliminate unused lookup joins.

    Spark drops an unused left join if it can prove that the right side's join key is unique, which
    ``dropDuplicates`` guarantees. Rebalancing afterwards keeps skewed keys splittable in the joins
    that remain. If lines are stored with their period, documents are also treated as a lookup.
    """
    lookups = [
        "journal",
        "account",
        "party",
        *(["document"] if model.booked_lines else []),
    ]

    def load_table(name: str) -> DataFrame:
        df = model.table(name)
        return df.dropDuplicates(["id"]).hint("rebalance") if name in lookups else df

    return Model(load_table, model.booked_lines)


def cost_amounts() -> dict[str, Column]:
    """Return the two profit-and-loss amount columns for a cost line."""
    return {"amount_cost": col("debit_credit"), "amount_revenue": lit(0).cast(NET)}


def revenue_amounts() -> dict[str, Column]:
    """Return the two profit-and-loss amount columns for a revenue line."""
    return {"amount_cost": lit(0).cast(NET), "amount_revenue": col("credit_debit")}


def cost_detail(detail: DataFrame, settings: Settings) -> DataFrame:
    """Return the ledger detail lines that match the cost filter."""
    return detail.filter(settings.cost_filter).withColumns(cost_amounts())


def revenue_detail(detail: DataFrame, settings: Settings) -> DataFrame:
    """Return the ledger detail lines that match the revenue filter."""
    return detail.filter(settings.revenue_filter).withColumns(revenue_amounts())


def profit_loss_detail(detail: DataFrame, settings: Settings) -> DataFrame:
    """Return cost and revenue lines together; a line that matches both filters appears twice.

    Each line is unpivoted to one row per matching filter, so the ledger is scanned and joined once
    rather than once per filter.
    """
    is_cost = expr(settings.cost_filter)
    is_revenue = expr(settings.revenue_filter)
    stacked_amounts = stack(
        lit(2),
        "is_cost",
        *cost_amounts().values(),
        "is_revenue",
        *revenue_amounts().values(),
    ).alias("counts", "amount_cost", "amount_revenue")
    flagged = detail.filter(is_cost | is_revenue).withColumns(
        {"is_cost": is_cost, "is_revenue": is_revenue}
    )
    return (
        flagged.select(*detail.columns, stacked_amounts).filter("counts").drop("counts")
    )


def party_detail(model: Model) -> DataFrame:
    """Return the ledger detail for the sub-ledger only. Its lines need no account lookup."""
    return ledger_detail(
        model.with_lines(party_lines).replace(account=model.account.limit(0))
    )


def customer_detail(subledger: DataFrame) -> DataFrame:
    """Filter the party detail to customers, including purchases if they are also suppliers."""
    return subledger.filter("party_customer")


def supplier_detail(subledger: DataFrame) -> DataFrame:
    """Filter the party detail to suppliers, including sales if they are also customers."""
    return subledger.filter("party_supplier")
