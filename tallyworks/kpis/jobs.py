"""KPI jobs over the book tables or the stored model in a folder.

If ``settings`` is omitted, a stored model's own settings and stored KPIs are used.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.config import STANDARD_SETTINGS, Settings
from tallyworks.errors import StoreError
from tallyworks.kpis import breakdown, series
from tallyworks.kpis.catalogue import Query, build_kpi_catalogue
from tallyworks.kpis.custom import append_kpi, with_kpis
from tallyworks.model import KPI_TABLES
from tallyworks.plans.storage import (
    open_books,
    settings_to_metadata,
    read_stored_settings,
)
from tallyworks.session import materialize
from tallyworks.sources.books import read_books
from tallyworks.sources.files import get_qualified_uri
from tallyworks.sources.store import TableStore, open_store

# Third-party results only: costs from the purchase journals, and no intercompany sales.
THIRD_PARTY_SETTINGS = Settings(
    cost_filter="account_class1 = '6' AND journal_category = 'buying'",
    revenue_filter="account_class1 = '7' AND party_category <> 'GROUP'",
    kpis={
        "financial.cost.overhead": {
            "account_filter": "account_class2 = '61' AND debit_credit >= 100"
        },
        "financial.revenue.sales": {
            "account_filter": "account_class2 = '70' AND party_customer"
        },
        "financial.profit.gross": {"account_filter": "account_class2 IN ('60', '70')"},
        "financial.profit.net": {},
        "financial.margin.net": {},
    },
)

SALES_PER_PARTY = {
    "name": "Chiffre d'affaire par tiers",
    "unit": "amount",
    "prefix": "70",
    "query": """
        WITH buyers AS (
            SELECT period_id, count(DISTINCT party_id) AS parties
            FROM v_history
            WHERE startswith(account_id, :prefix)
            GROUP BY period_id
        )
        SELECT period_id, try_divide(value, parties)
        FROM kpidata JOIN buyers USING (period_id)
        WHERE kpi_id = 'financial.revenue.sales'
    """,
}

SALES_PER_PARTY_SETTINGS = replace(
    STANDARD_SETTINGS,
    kpis={**STANDARD_SETTINGS.kpis, "financial.revenue.perparty": SALES_PER_PARTY},
)


def calculate_kpis(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Calculate the enabled monthly KPIs and overwrite the stored catalogue and values."""
    store = _kpi_store(spark, folder, target)
    books = open_books(spark, folder, settings)
    model = with_kpis(books.model, books.settings)
    store.save(
        {"kpi": model.kpi, "kpidata": model.kpidata},
        notes=settings_to_metadata(books.settings),
    )
    return store.read("kpidata")


def custom_kpi(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    settings: Settings = SALES_PER_PARTY_SETTINGS,
) -> DataFrame:
    """Append custom KPIs to the stored KPIs; by default, sales per buying party.

    Only query-based KPIs are taken from ``settings``. The values and ids of other series and the
    store's filters are preserved. If the store has no KPIs yet, it is first populated with the
    KPIs of the source books.
    """
    custom_kpis = [
        kpi for kpi in settings.enabled_kpis() if isinstance(kpi.formula, Query)
    ]
    custom_params = {kpi.id: settings.kpis[kpi.id] for kpi in custom_kpis}
    base_settings = replace(
        settings,
        kpis={k: v for k, v in settings.kpis.items() if k not in custom_params},
    )

    store = _kpi_store(spark, folder, target)
    books = open_books(
        spark, folder, read_stored_settings(store), default=base_settings
    )
    if "kpidata" in store:
        kpidata = store.read("kpidata")
    else:
        kpidata = materialize(books.with_kpis().kpidata)
    merged_settings = replace(
        books.settings, kpis={**books.settings.kpis, **custom_params}
    )
    model = books.model.replace(
        kpi=build_kpi_catalogue(spark, merged_settings.catalogue()), kpidata=kpidata
    )
    for kpi in custom_kpis:
        model = append_kpi(
            model, merged_settings, kpi.id, kpi.formula.sql, custom_params[kpi.id]
        )
    store.save(
        {table: model.table(table) for table in KPI_TABLES},
        notes=settings_to_metadata(merged_settings),
    )
    return store.read("kpidata").filter(col("kpi_id").isin(*custom_params)).drop("id")


def _kpi_store(spark: SparkSession, folder: str, target: str | None) -> TableStore:
    store = open_store(spark, target)
    if "history" in store and get_qualified_uri(spark, folder) != get_qualified_uri(
        spark, store.root
    ):
        raise StoreError(
            f"{store.root} has books of its own, so its KPIs can't come from {folder}"
        )
    return store


def kpi_line_filters(
    spark: SparkSession, folder: str, settings: Settings = THIRD_PARTY_SETTINGS
) -> DataFrame:
    """Calculate KPIs with filters on journal, party and amount, without storing them."""
    return open_books(spark, folder, settings).with_kpis().kpidata.drop("id")


def v_kpi(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Report each monthly KPI value with its name, unit, month-end date and prior-year value."""
    return series.build_kpi_report(open_books(spark, folder, settings).with_kpis())


def kpi_scorecard(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Pivot the KPIs into columns, one row per month, for a dashboard or spreadsheet."""
    books = open_books(spark, folder, settings)
    return series.kpi_scorecard(books.with_kpis().kpidata, books.settings.catalogue())


def kpi_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate YTD, prior YTD and trailing-year totals for cost, revenue and net profit."""
    return series.kpi_year_to_date(read_books(spark, folder))


def quick_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate the quick ratio (quick assets / current liabilities) from month-end balances."""
    return series.quick_ratio(read_books(spark, folder))


def kpi_breakdown(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Break down each amount KPI by account to explain its year-over-year change."""
    books = open_books(spark, folder, settings)
    return breakdown.kpi_breakdown(books.model, books.settings)


def working_capital_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate monthly days sales outstanding (DSO) and days payable outstanding (DPO)."""
    return series.working_capital_days(read_books(spark, folder))
