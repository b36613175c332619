"""Break down KPI values by contributing account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyworks.config import Settings
from tallyworks.errors import ConfigError
from tallyworks.functions.amounts import TOTAL, total
from tallyworks.functions.periods import ONE_YEAR
from tallyworks.kpis.calculation import filter_matching_lines, get_kpi_terms
from tallyworks.kpis.catalogue import Sum
from tallyworks.lines import booked_periods
from tallyworks.model import Model
from tallyworks.operators.calendar import stack_with_shifted


def kpi_breakdown(model: Model, settings: Settings) -> DataFrame:
    """Calculate account contributions per amount KPI and period, with year-over-year change.

    Accounts with activity only in the prior-year period are included, so the ``change`` column
    sums to the change in the KPI itself.
    """
    terms = {
        kpi.id: get_kpi_terms(kpi, settings)[0]
        for kpi in settings.enabled_kpis()
        if isinstance(kpi.formula, Sum)
    }
    if not terms:
        raise ConfigError("No KPI that sums ledger lines is enabled")
    stack_args = ", ".join(
        f"'{kpi_id}', {term.column}" for kpi_id, term in terms.items()
    )
    contributions = (
        filter_matching_lines(model, settings, list(terms.values()))
        .groupBy("period_id", "account_id")
        .agg(
            *(
                F.sum(term.amount()).cast(TOTAL).alias(term.column)
                for term in terms.values()
            )
        )
        .selectExpr(
            "period_id",
            "account_id",
            f"stack({len(terms)}, {stack_args}) AS (kpi_id, part)",
        )
        .filter("part IS NOT NULL")
    )
    return (
        stack_with_shifted(contributions, "part", {"period_id": ONE_YEAR})
        .join(booked_periods(model), "period_id", "left_semi")
        .groupBy("kpi_id", "period_id", "account_id")
        .agg(total("now").alias("amount"), total("before").alias("amount1"))
        .withColumn("change", expr("amount - amount1").cast(TOTAL))
    )
