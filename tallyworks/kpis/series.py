"""Monthly time series reports. All window functions run over data aggregated by period."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from tallyworks.functions import accounts
from tallyworks.functions.accounts import Prefixes, in_classes
from tallyworks.functions.amounts import TOTAL, coalesce_to_zero, ratio, total
from tallyworks.functions.periods import (
    ONE_YEAR,
    prior_year_value,
    period_window,
    period_end,
    period_parts,
    period_year,
    trailing_year_window,
)
from tallyworks.kpis.catalogue import STANDARD_KPIS, Kpi
from tallyworks.lines import booked_documents, postings
from tallyworks.model import Model
from tallyworks.operators.calendar import stack_with_shifted
from tallyworks.reports.detail import PERIOD_COLUMNS
from tallyworks.reports.statements import cost_and_revenue_totals


def build_kpi_report(model: Model) -> DataFrame:
    """Return stored KPI values with the KPI name, unit, period end date and prior-year value."""
    kpi_metadata = model.kpi.selectExpr(
        "id AS kpi_id", "name AS kpi_name", "unit AS kpi_unit"
    )
    kpi_values = model.kpidata.withColumns(
        {
            **period_parts(),
            "dt": period_end(),
            "value1": prior_year_value("value", "kpi_id"),
        }
    )
    return kpi_values.join(kpi_metadata, "kpi_id").select(
        *PERIOD_COLUMNS, "dt", "kpi_id", "kpi_name", "kpi_unit", "value", "value1"
    )


def kpi_scorecard(kpidata: DataFrame, kpis: Iterable[Kpi] = STANDARD_KPIS) -> DataFrame:
    """Pivot KPI values to one row per period and one column per KPI. Missing values are null."""
    kpi_id, value = col("kpi_id"), col("value")
    kpi_columns = (
        F.max(when(kpi_id == kpi.id, value)).alias(kpi.column) for kpi in kpis
    )
    return (
        kpidata.filter("period_id IS NOT NULL").groupBy("period_id").agg(*kpi_columns)
    )


def calculate_monthly_totals(
    model: Model, classes: Prefixes, *aggregates: Column
) -> DataFrame:
    """Aggregate postings in the given account ``classes`` for every period that has a document."""
    lines = (
        postings(model)
        .filter(in_classes(classes))
        .select("period_id", "account_id", "net")
    )
    periods = booked_documents(model).select("period_id")
    combined = lines.unionByName(periods, allowMissingColumns=True)
    return combined.groupBy("period_id").agg(*aggregates)


def kpi_year_to_date(
    model: Model,
    costs: Prefixes = accounts.COSTS,
    revenues: Prefixes = accounts.REVENUES,
) -> DataFrame:
    """Calculate monthly, year-to-date and trailing-year cost, revenue and net profit.

    ``year_to_date1`` is the prior year-to-date total. The matching prior-year month may have no
    documents, so each value is also shifted forward one year and accumulated there.
    """
    monthly_totals = calculate_monthly_totals(
        model, costs + revenues, *cost_and_revenue_totals(costs, revenues)
    )
    series = monthly_totals.withColumn("year", period_year()).selectExpr(
        "year",
        "period_id",
        """stack(3, 'financial.cost.total', amount_cost,
                    'financial.revenue.total', amount_revenue,
                    'financial.profit.net', CAST(amount_revenue - amount_cost AS DECIMAL(26, 2))
           ) AS (kpi_id, amount)""",
    )
    ytd_window = period_window("kpi_id", "year")
    window_totals = {
        "year_to_date": coalesce_to_zero(F.sum("now").over(ytd_window)),
        "year_to_date1": coalesce_to_zero(F.sum("before").over(ytd_window)),
        "trailing_year": coalesce_to_zero(
            F.sum("now").over(trailing_year_window("kpi_id"))
        ),
    }
    return (
        stack_with_shifted(series, "amount", {"year": 1, "period_id": ONE_YEAR})
        .withColumns(window_totals)
        .filter("now IS NOT NULL")
        .selectExpr("kpi_id", "period_id", "now AS value", *window_totals)
    )


def quick_ratio(
    model: Model,
    assets: Prefixes = accounts.QUICK_ASSETS,
    debts: Prefixes = accounts.SHORT_TERM_DEBTS,
) -> DataFrame:
    """Calculate the period-end ratio of cash, investments and receivables to short-term debts."""
    movements = calculate_monthly_totals(
        model,
        assets + debts,
        total("net", where=in_classes(assets)).alias("quick_assets"),
        total(-col("net"), where=in_classes(debts)).alias("current_liabilities"),
    )
    balances = movements.withColumns(
        {
            name: F.sum(name).over(period_window()).cast(TOTAL)
            for name in movements.columns[1:]
        }
    )
    return balances.withColumn(
        "quick_ratio", ratio(col("quick_assets"), col("current_liabilities"))
    )


def working_capital_days(
    model: Model,
    receivables: Prefixes = accounts.RECEIVABLES,
    sales: Prefixes = accounts.SALES,
    payables: Prefixes = accounts.PAYABLES,
    purchases: Prefixes = accounts.PURCHASES,
) -> DataFrame:
    """Calculate month-end days sales outstanding (DSO) and days payable outstanding (DPO).

    These use trailing-year sales and purchases. With less than a year of history, the day count
    covers only the elapsed months, at 365 / 12 days each.
    """
    net_debit = col("net")
    net_credit = -col("net")
    movements = calculate_monthly_totals(
        model,
        receivables + sales + payables + purchases,
        total(net_debit, where=in_classes(receivables)).alias("receivables"),
        total(net_credit, where=in_classes(sales)).alias("sales"),
        total(net_credit, where=in_classes(payables)).alias("payables"),
        total(net_debit, where=in_classes(purchases)).alias("purchases"),
    )
    windows = {
        "receivables": period_window(),
        "sales": trailing_year_window(),
        "payables": period_window(),
        "purchases": trailing_year_window(),
    }
    window_totals = {
        name: F.sum(name).over(window).cast(TOTAL) for name, window in windows.items()
    }
    month_index = expr(
        "12L * (period_id div 100) + least(greatest(period_id % 100, 1), 12)"
    )
    months = least(
        month_index - F.min(month_index).over(period_window()) + 1, lit(12)
    ).cast("decimal(2)")

    def days_outstanding(balance_col: str, turnover_col: str) -> Column:
        return ratio(col(balance_col) * (col("months") * 365), col(turnover_col) * 12)

    return movements.withColumns(window_totals | {"months": months}).select(
        *movements.columns,
        days_outstanding("receivables", "sales").alias("days_receivable"),
        days_outstanding("payables", "purchases").alias("days_payable"),
    )
