"""Report jobs that read the book tables or a stored model from a folder.

If ``settings`` is omitted, the filters saved with a stored model are used.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.config import CLOSING_DATE, STANDARD_SETTINGS, Settings, account_filter
from tallyworks.plans.storage import open_books
from tallyworks.reports import aging, balances, detail, parties, statements
from tallyworks.reports.views import register_model
from tallyworks.sources.books import read_books

# Recharged costs (743) are revenue, but are also offset against the costs they recover.
RECHARGE_SETTINGS = replace(STANDARD_SETTINGS, cost_filter=account_filter("6", "743"))

JOURNAL_QUARTERS = """
    SELECT period_quarter, journal_id, journal_name,
           count(*) AS n_lines,
           count(DISTINCT account_id) AS accounts,
           CAST(sum(debit) AS DECIMAL(26, 2)) AS debit,
           CAST(sum(credit) AS DECIMAL(26, 2)) AS credit
    FROM v_history
    WHERE account_id IS NOT NULL
    GROUP BY period_quarter, journal_id, journal_name
"""

JOURNAL_QUARTERS_SETTINGS = replace(
    STANDARD_SETTINGS, views={"journal_quarters": JOURNAL_QUARTERS}
)


def v_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines of both ledgers with document, journal, account class and party columns."""
    return detail.ledger_detail(read_books(spark, folder))


def v_history_cost(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the ledger lines matching the cost filter, with their cost amount."""
    books = open_books(spark, folder, settings)
    return detail.cost_detail(detail.ledger_detail(books.model), books.settings)


def v_history_revenue(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return the ledger lines matching the revenue filter, with their revenue amount."""
    books = open_books(spark, folder, settings)
    return detail.revenue_detail(detail.ledger_detail(books.model), books.settings)


def v_history_profit_loss(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Union the cost and revenue lines; for plain book tables, recharges count as both."""
    books = open_books(spark, folder, settings, default=RECHARGE_SETTINGS)
    return detail.profit_loss_detail(detail.ledger_detail(books.model), books.settings)


def v_history_party(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the party sub-ledger lines, so invoices are not double-counted."""
    return detail.party_detail(read_books(spark, folder))


def v_history_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer sub-ledger lines."""
    return detail.customer_detail(v_history_party(spark, folder))


def v_history_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the supplier sub-ledger lines."""
    return detail.supplier_detail(v_history_party(spark, folder))


def v_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly trial balance, with figures for the same month of the prior year."""
    return balances.trial_balance(read_books(spark, folder))


def custom_view(
    spark: SparkSession,
    folder: str,
    settings: Settings = JOURNAL_QUARTERS_SETTINGS,
    name: str = "journal_quarters",
) -> DataFrame:
    """Run a SQL report defined in ``settings``; defaults to a quarterly summary per journal.

    For a stored model, the report uses the filters, KPIs and reports saved with that model.
    """
    books = open_books(spark, folder, None, default=settings)
    views = {**books.settings.views, **settings.views}
    register_model(books.with_kpis(), replace(books.settings, views=views))
    return spark.table(name)


def closing_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly closing balances per account, carried forward through inactive months."""
    return balances.closing_balances(read_books(spark, folder))


def account_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the general ledger: each account's postings in order, with a running balance."""
    return balances.account_ledger(read_books(spark, folder))


def chart_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up yearly debits and credits to every level of the chart of accounts."""
    return balances.chart_rollup(read_books(spark, folder))


def account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the yearly amount transferred between each pair of account classes."""
    return balances.account_flows(read_books(spark, folder))


def profit_loss_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the yearly profit-and-loss statement, with class subtotals and prior-year profit."""
    return statements.profit_loss_statement(read_books(spark, folder))


def profit_loss_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of costs and revenues by year, journal category and party category."""
    return statements.profit_loss_cube(read_books(spark, folder))


def balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Build the year-end balance sheet by account class, with prior-year balances."""
    return statements.balance_sheet(read_books(spark, folder))


def cash_flow_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the yearly cash-flow statement from the entries that affect cash accounts."""
    return statements.cash_flow_statement(read_books(spark, folder))


def open_items_aging(
    spark: SparkSession, folder: str, as_of: date = CLOSING_DATE
) -> DataFrame:
    """Group each party's open receivables and payables into aging buckets."""
    return aging.open_items_aging(read_books(spark, folder), as_of)


def aging_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the aging snapshot for every past month-end to track overdue amounts over time."""
    return aging.aging_history(read_books(spark, folder))


def party_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Build each party's yearly statement of account, with its highest and lowest balance."""
    return parties.party_statements(read_books(spark, folder))


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by yearly sales to measure revenue concentration."""
    return parties.customer_concentration(read_books(spark, folder))


def supplier_spend_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare spend per supplier year over year, and flag new and dropped suppliers."""
    return parties.supplier_spend_change(read_books(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly customer retention by acquisition cohort."""
    return parties.customer_cohorts(read_books(spark, folder))
