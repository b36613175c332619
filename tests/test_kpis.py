from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyworks.config import STANDARD_SETTINGS, account_filter
from tallyworks.errors import ConfigError, ModelError
from tallyworks.kpis.calculation import calculate_kpis, calculate_kpi_series
from tallyworks.kpis.custom import append_kpi, with_kpis
from tallyworks.model import Model
from tallyworks.reports.detail import ledger_detail, profit_loss_detail
from tallyworks.reports.views import register_model
from tests.support import make_model, line, rows

# Calculated by hand from the small firm's export. A dash means that the KPI has no row.
EXPECTED_KPIS = """
kpi                202107  202201  202207   202210  202211  202212
cost.total         100     -       700.01   -       -       40
cost.sales         -       -       500      -       -       -
cost.overhead      100     -       -        -       -       -
cost.staff         -       -       200.01   -       -       -
profit.gross       1000    -       1000     -       -       0
profit.net         900     -       849.99   -       -       -40
profit.addedvalue  900     -       1050     -       -       0
revenue.total      1000    -       1550     -       -       0
revenue.sales      1000    -       1500     -       -       0
revenue.other      -       -       50       -       -       -
solvency           10      null    2.2143   null    null    null
liquidity          1       1       1        1       1       1
margin.gross       100     null    66.6667  null    null    null
margin.net         90      null    56.6660  null    null    null
"""


@pytest.fixture
def model(small_firm):
    return Model(small_firm.read)


def only(**kpis):
    entries = {
        f"financial.{name.replace('_', '.')}": entry for name, entry in kpis.items()
    }
    return replace(STANDARD_SETTINGS, kpis=entries)


def test_standard_kpis_match_expected_values_and_order(model):
    (_, *periods), *series = map(str.split, EXPECTED_KPIS.strip().splitlines())
    expected = [
        (f"financial.{name}", int(period), None if value == "null" else Decimal(value))
        for name, *values in series
        for period, value in zip(periods, values)
        if value != "-"
    ]
    assert rows(model.kpidata) == [(id, *row) for id, row in enumerate(expected, 1)]


def test_line_matching_cost_and_revenue_filters_is_counted_twice(model):
    overlap_settings = replace(STANDARD_SETTINGS, cost_filter=account_filter("6", "74"))
    assert profit_loss_detail(ledger_detail(model), overlap_settings).count() == 9
    net_profit = dict(
        rows(calculate_kpi_series(model, overlap_settings, "financial.profit.net"))
    )
    assert net_profit[202207] == Decimal("899.99")


def test_margins_use_only_calculated_kpis_and_their_periods(model):
    margin_df = calculate_kpi_series(
        model, only(profit_net={}, margin_net={}), "financial.margin.net"
    )
    assert rows(margin_df) == [(202107, None), (202207, None), (202212, None)]


@pytest.mark.parametrize("settings", [only(), only(margin_net={})])
def test_calculate_kpis_returns_no_rows_without_base_kpi(model, settings):
    assert rows(calculate_kpis(model, settings)) == []


def test_amount_columns_resolve_separately_in_cost_and_revenue_filters(model):
    settings = only(
        cost_total={"account_filter": "amount_cost > 150 AND amount_revenue = 0"},
        revenue_sales={
            "account_filter": "amount_revenue > 1200 AND amount_cost = 0 -- large ones"
        },
    )
    assert rows(calculate_kpis(model, settings), "value") == [
        (Decimal("700.01"),),
        (1500,),
    ]


def test_filter_subquery_resolves_tables_from_same_model(spark, model):
    spark.range(0).createOrReplaceTempView("account")
    rent_filter = "account_id IN (SELECT id FROM account WHERE name = 'Rent')"
    settings = only(cost_total={"account_filter": rent_filter})
    assert rows(with_kpis(model, settings).kpidata, "period_id", "value") == [
        (202107, 100)
    ]


def test_kpi_value_overflow_raises(spark):
    model = make_model(
        spark, document=[{"period_id": 202401}], history=[line(1, "7", -(10**11))]
    )
    with pytest.raises(PySparkException, match="too large for a KPI"):
        calculate_kpis(model, only(revenue_total={})).collect()


def test_custom_kpis_follow_standard_kpis_and_can_reference_earlier_ones(model):
    def make_custom_kpi(query, **parameters):
        return {"name": "Own", "unit": "amount", "query": query, **parameters}

    settings = only(
        first=make_custom_kpi(
            """SELECT period_id, count(*) / :parts, 'unused'
               FROM v_history WHERE {{ lines }} GROUP BY period_id""",
            parts=3,
            lines="journal_id = 'BNK'",
        ),
        second=make_custom_kpi(
            "SELECT period_id, 2 * value FROM v_kpi WHERE kpi_id = 'financial.first'"
        ),
        cost_staff={"account_filter": account_filter("62")},
    )
    assert rows(with_kpis(model, settings).kpidata) == [
        (1, "financial.cost.staff", 202207, Decimal("200.01")),
        (2, "financial.first", 202210, Decimal("0.3333")),
        (3, "financial.first", 202211, Decimal("0.6667")),
        (4, "financial.second", 202210, Decimal("0.6666")),
        (5, "financial.second", 202211, Decimal("1.3334")),
    ]


@pytest.mark.parametrize(
    ("kpi_id", "sql", "error", "message"),
    [
        ("financial.unheard", "SELECT 202201, 1", ModelError, "not in the catalogue"),
        ("financial.liquidity", "SELECT 202201", ConfigError, "a period and a value"),
        (
            "financial.liquidity",
            "SELECT 202201, {{value}}",
            ConfigError,
            "parameter value",
        ),
        (
            "financial.liquidity",
            "SELECT 202201, id FROM history",
            PySparkException,
            "several",
        ),
    ],
)
def test_invalid_custom_kpis_are_rejected(model, kpi_id, sql, error, message):
    with pytest.raises(error, match=message):
        append_kpi(model, STANDARD_SETTINGS, kpi_id, sql, {})


def test_custom_view_cannot_shadow_standard_view(model):
    with pytest.raises(ConfigError, match="is taken"):
        register_model(
            model, replace(STANDARD_SETTINGS, views={"V_Balance": "SELECT 1"})
        )
