"""Reconciliation tests for reports built from the same books."""

from collections import Counter

from tallyworks.kpis import jobs as kpis
from tallyworks.reports import jobs as reports
from tests.support import rows


def test_cash_flows_reconcile_with_balance_sheet_cash_change(spark, tables):
    cash_flows, balance_changes = Counter(), Counter()
    for row in reports.cash_flow_statement(spark, tables).collect():
        cash_flows[row.period_year] += row.net_flow
    for row in (
        reports.balance_sheet(spark, tables)
        .filter("class_id IN ('55', '57')")
        .collect()
    ):
        balance_changes[row.period_year] += row.closing - row.closing1
    assert cash_flows and cash_flows == balance_changes


def test_kpi_breakdown_reconciles_with_kpi_values_and_changes(spark, tables):
    totals_df = (
        kpis.kpi_breakdown(spark, tables)
        .groupBy("kpi_id", "period_id")
        .sum("amount", "change")
    )
    kpis_df = kpis.v_kpi(spark, tables).filter("kpi_unit = 'amount'")
    expected = rows(
        kpis_df.selectExpr("kpi_id", "period_id", "value", "value - value1").dropna()
    )
    assert expected and set(expected) <= set(rows(totals_df))
