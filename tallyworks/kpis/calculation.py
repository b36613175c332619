"""Calculate the standard KPIs in a single pass over the ledger.

Every sum becomes a conditional aggregate of a single ``groupBy(period)``. Quotients and margins
are derived from the resulting row per period, which is then unpivoted into a row per KPI.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, row_number, when

from tallyworks.config import Settings
from tallyworks.errors import ConfigError
from tallyworks.functions.amounts import (
    KPI_VALUE,
    TOTAL,
    to_kpi_value,
    percentage,
    ratio,
)
from tallyworks.kpis.catalogue import (
    STANDARD_KPIS,
    Constant,
    Kpi,
    LineScope,
    Margin,
    Query,
    Quotient,
    Sum,
    build_kpi_catalogue,
)
from tallyworks.model import SCHEMAS, Model, conform
from tallyworks.reports.detail import (
    cost_amounts,
    ledger_detail,
    revenue_amounts,
    with_optional_lookups,
)
from tallyworks.session import create_small_dataframe


class Term(NamedTuple):
    """One sum in a KPI formula, with its configured filter and output column."""

    column: str
    lines: LineScope
    measure: str
    condition: str

    def amount(self) -> Column:
        """Return the amount of a :func:`filter_matching_lines` row, or null if not in this term."""
        amount = self.measure
        if self.lines is LineScope.PROFIT_AND_LOSS:
            amount = f"IF(_cost AND _revenue, {amount} + {amount}, {amount})"
        return expr(f"IF(in_{self.column}, {amount}, NULL)")


def get_kpi_terms(kpi: Kpi, settings: Settings) -> list[Term]:
    """Return the terms needed to calculate an enabled KPI."""
    parameters = settings.kpis[kpi.id]
    return [
        Term(
            f"{kpi.column}_{index}",
            sum_spec.lines,
            sum_spec.measure,
            parameters[sum_spec.filter_key] if sum_spec.filter_key else "true",
        )
        for index, sum_spec in enumerate(kpi.sums)
    ]


def filter_matching_lines(
    model: Model, settings: Settings, terms: Sequence[Term]
) -> DataFrame:
    """Return the ledger detail rows that match any term, with an ``in_<column>`` flag per term.

    A filter may use any detail column, so lines can't be pre-aggregated. It may also use
    ``amount_cost`` and ``amount_revenue``, which differ between cost and revenue lines; each flag
    is therefore evaluated with its own scope's definition of those columns.
    """
    lines = ledger_detail(with_optional_lookups(model)).withColumns(
        {"_cost": expr(settings.cost_filter), "_revenue": expr(settings.revenue_filter)}
    )
    for scope, scope_filter, amounts in (
        (LineScope.ALL, "true", {}),
        (LineScope.PROFIT_AND_LOSS, "_cost OR _revenue", {}),
        (LineScope.COSTS, "_cost", cost_amounts()),
        (LineScope.REVENUES, "_revenue", revenue_amounts()),
    ):
        flags = {
            f"in_{term.column}": expr(scope_filter) & expr(term.condition)
            for term in terms
            if term.lines is scope
        }
        lines = lines.withColumns(amounts).withColumns(flags)
    return lines.filter(_any(col(f"in_{term.column}") for term in terms))


def calculate_kpis(model: Model, settings: Settings) -> DataFrame:
    """Calculate ``kpidata`` for the enabled standard KPIs, with ids ordered by KPI and period.

    The result distinguishes three cases: a KPI can be absent from a period (no matching line),
    null (no usable amount, or a zero or missing divisor) or 0.
    """
    kpis = [
        kpi for kpi in settings.enabled_kpis() if not isinstance(kpi.formula, Query)
    ]
    if not kpis:
        return create_small_dataframe(
            model.document.sparkSession, [], SCHEMAS["kpidata"]
        )
    stack_args = ", ".join(
        f"{index}, '{kpi.id}', has_{kpi.column}, {kpi.column}"
        for index, kpi in enumerate(kpis)
    )
    values = _calculate_kpis_wide(model, settings, kpis).selectExpr(
        "period_id",
        f"stack({len(kpis)}, {stack_args}) AS (place, kpi_id, present, value)",
    )
    # An unpartitioned window is safe: at most fourteen rows per month, regardless of ledger size.
    id_window = Window.orderBy("place", col("period_id").asc_nulls_last())
    numbered = values.filter("present").withColumn("id", row_number().over(id_window))
    return conform(numbered, "kpidata")


def calculate_kpi_series(model: Model, settings: Settings, kpi_id: str) -> DataFrame:
    """Calculate one standard KPI as ``period_id`` and ``value``, reading only the lines it needs.

    A margin takes its periods from all other KPIs, so those are calculated along with it.
    """
    formulas = {kpi.id: kpi.formula for kpi in STANDARD_KPIS}
    if kpi_id not in formulas:
        raise ConfigError(f"{kpi_id} is no standard KPI")
    if not isinstance(formulas[kpi_id], Margin):
        settings = replace(settings, kpis={kpi_id: settings.kpis.get(kpi_id)})
    values = calculate_kpis(model, settings)
    return values.filter(col("kpi_id") == kpi_id).select("period_id", "value")


def with_standard_kpis(model: Model, settings: Settings) -> Model:
    """Return the model with its ``kpi`` catalogue and a lazily evaluated ``kpidata``."""
    catalogue = build_kpi_catalogue(model.document.sparkSession, settings.catalogue())
    return model.replace(kpi=catalogue, kpidata=calculate_kpis(model, settings))


def _sum_terms_by_period(
    model: Model, settings: Settings, kpis: Sequence[Kpi]
) -> DataFrame:
    """Sum each term by period, with ``any_<column>`` flagging whether any line matched it."""
    terms = [term for kpi in kpis for term in get_kpi_terms(kpi, settings)]
    term_amounts = filter_matching_lines(model, settings, terms).select(
        "period_id",
        *(f"in_{term.column}" for term in terms),
        *(term.amount().alias(term.column) for term in terms),
    )
    if any(isinstance(kpi.formula, Quotient | Constant) for kpi in kpis):
        term_amounts = term_amounts.unionByName(
            model.document.select("period_id"), allowMissingColumns=True
        )
    return term_amounts.groupBy("period_id").agg(
        count("*"),
        *(F.sum(term.column).cast(TOTAL).alias(term.column) for term in terms),
        *(bool_or(f"in_{term.column}").alias(f"any_{term.column}") for term in terms),
    )


def _calculate_kpis_wide(
    model: Model, settings: Settings, kpis: Sequence[Kpi]
) -> DataFrame:
    """Return one row per period with each KPI's value and a ``has_<column>`` presence flag.

    Every period here has at least one sum, quotient or constant, so margins are always present.
    """
    has_period = col("period_id").isNotNull()
    kpi_cols = {kpi.id: col(kpi.column) for kpi in kpis}
    null_value = lit(None).cast(KPI_VALUE)
    presence_flags = {f"has_{kpi.column}": lit(True) for kpi in kpis}
    values, margins = {}, {}
    for kpi in kpis:
        sum_cols = [term.column for term in get_kpi_terms(kpi, settings)]
        match kpi.formula:
            case Sum():
                values[kpi.column] = to_kpi_value(col(sum_cols[0]))
                presence_flags[f"has_{kpi.column}"] = col(f"any_{sum_cols[0]}")
            case Quotient():
                values[kpi.column] = when(
                    has_period, ratio(col(sum_cols[0]), col(sum_cols[1]))
                )
            case Constant(value):
                values[kpi.column] = lit(value).cast(KPI_VALUE)
            case Margin(numerator_id, divisor_id):
                inputs = (
                    kpi_cols.get(kpi_id, null_value)
                    for kpi_id in (numerator_id, divisor_id)
                )
                margins[kpi.column] = when(has_period, percentage(*inputs))
    return (
        _sum_terms_by_period(model, settings, kpis)
        .withColumns(values | presence_flags)
        .withColumns(margins)
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
