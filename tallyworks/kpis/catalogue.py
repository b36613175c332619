"""Definitions of the fourteen standard KPIs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession

from tallyworks.model import SCHEMAS
from tallyworks.session import create_small_dataframe


class LineScope(Enum):
    """The subset of the ledger detail that a sum applies to."""

    ALL = auto()
    COSTS = auto()
    REVENUES = auto()
    PROFIT_AND_LOSS = auto()


@dataclass(frozen=True)
class Sum:
    """A measure summed over the lines that match the SQL condition in the setting ``filter_key``.

    As a KPI, it has a row only in periods with a matching line.
    """

    lines: LineScope
    measure: str
    filter_key: str | None = "account_filter"


@dataclass(frozen=True)
class Quotient:
    """The ratio of two sums, calculated for every period that has a document."""

    numerator: Sum
    divisor: Sum


@dataclass(frozen=True)
class Constant:
    """A fixed value for every period that has a document."""

    value: int


@dataclass(frozen=True)
class Margin:
    """One KPI as a percentage of another, calculated for every period that has any other KPI.

    It uses calculated values only: if either input KPI is disabled, the margin is null.
    """

    part: str
    whole: str


@dataclass(frozen=True)
class Query:
    """A user-defined SQL query whose first two columns are period and value."""

    sql: str


@dataclass(frozen=True)
class Kpi:
    """A KPI definition in the catalogue."""

    id: str
    name: str
    unit: str
    formula: Sum | Quotient | Constant | Margin | Query

    @property
    def sums(self) -> tuple[Sum, ...]:
        """The sums over ledger lines that the formula needs."""
        match self.formula:
            case Sum():
                return (self.formula,)
            case Quotient(numerator, divisor):
                return numerator, divisor
        return ()

    @property
    def column(self) -> str:
        """The KPI's name as a column: ``financial.cost.total`` becomes ``cost_total``."""
        return self.id.removeprefix("financial.").replace(".", "_")


_COSTS = Sum(LineScope.COSTS, "debit_credit")
_REVENUES = Sum(LineScope.REVENUES, "credit_debit")
_ALL_REVENUES = Sum(LineScope.REVENUES, "credit_debit", filter_key=None)
_RESULT = Sum(LineScope.ALL, "credit_debit")
_NET_RESULT = Sum(LineScope.PROFIT_AND_LOSS, "credit_debit", filter_key=None)
_SOLVENCY = Quotient(
    Sum(LineScope.ALL, "credit_debit", "account_filter_assets"),
    Sum(LineScope.ALL, "debit_credit", "account_filter_liabilities"),
)
_GROSS_MARGIN = Margin("financial.profit.gross", "financial.revenue.sales")
_NET_MARGIN = Margin("financial.profit.net", "financial.revenue.sales")

# Ids, display names and units of the standard KPIs, in storage order. Dashboards match on the exact
# names, including the trailing space in "Marge net ". Solvency compares monthly movements, not
# balances. Liquidity is a placeholder; use the quick ratio report for actual liquidity.
STANDARD_KPIS = (
    Kpi("financial.cost.total", "Charges", "amount", _COSTS),
    Kpi("financial.cost.sales", "Charges marchandises", "amount", _COSTS),
    Kpi("financial.cost.overhead", "Charges frais généraux", "amount", _COSTS),
    Kpi("financial.cost.staff", "Charges personnel", "amount", _COSTS),
    Kpi("financial.profit.gross", "Bénéfice brut", "amount", _RESULT),
    Kpi("financial.profit.net", "Bénéfice net", "amount", _NET_RESULT),
    Kpi("financial.profit.addedvalue", "Valeur ajoutée", "amount", _RESULT),
    Kpi("financial.revenue.total", "Revenus", "amount", _ALL_REVENUES),
    Kpi("financial.revenue.sales", "Chiffre d'affaire", "amount", _REVENUES),
    Kpi("financial.revenue.other", "Autres revenus", "amount", _REVENUES),
    Kpi("financial.solvency", "Solvabilité", "ratio", _SOLVENCY),
    Kpi("financial.liquidity", "Liquidité", "ratio", Constant(1)),
    Kpi("financial.margin.gross", "Marge brut", "percentage", _GROSS_MARGIN),
    Kpi("financial.margin.net", "Marge net ", "percentage", _NET_MARGIN),
)


def build_kpi_catalogue(
    spark: SparkSession, kpis: Iterable[Kpi] = STANDARD_KPIS
) -> DataFrame:
    """Build the model's ``kpi`` table."""
    return create_small_dataframe(
        spark, ((kpi.id, kpi.name, kpi.unit) for kpi in kpis), SCHEMAS["kpi"]
    )
