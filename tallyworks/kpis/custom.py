"""Custom KPIs defined as SQL queries."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, raise_error, when

from tallyworks.config import Settings
from tallyworks.errors import ConfigError, ModelError
from tallyworks.functions.amounts import to_kpi_value
from tallyworks.kpis.calculation import with_standard_kpis
from tallyworks.kpis.catalogue import Query
from tallyworks.model import Model, conform
from tallyworks.reports.views import register_filter_dependencies, register_model
from tallyworks.session import materialize

log = logging.getLogger(__name__)


def append_kpi(
    model: Model,
    settings: Settings,
    kpi_id: str,
    sql: str,
    parameters: Mapping[str, Any],
) -> Model:
    """Run a KPI's query and return the model with its series appended to ``kpidata``.

    The query can reference any table or report, so it can build on existing KPIs. Its first two
    columns are read as period and value. ``:name`` binds a parameter as a value, and
    ``{{name}}`` substitutes it as SQL text, which is how a filter is passed.
    """
    if model.kpi.filter(col("id") == kpi_id).isEmpty():
        raise ModelError(f"KPI {kpi_id} is not in the catalogue")
    register_model(model, settings)
    series = materialize(_run_query(model, kpi_id, sql, parameters))

    other_kpis = model.kpidata.filter(col("kpi_id") != kpi_id)
    last_id = other_kpis.select(coalesce(F.max("id"), lit(0))).scalar()
    row_number = F.row_number().over(Window.orderBy(col("period_id").asc_nulls_last()))
    numbered = series.withColumns({"id": last_id + row_number, "kpi_id": lit(kpi_id)})
    return model.replace(kpidata=other_kpis.union(conform(numbered, "kpidata")))


def with_kpis(model: Model, settings: Settings) -> Model:
    """Return the model with all enabled KPIs: standard KPIs first, then custom KPIs in order."""
    register_filter_dependencies(model, settings)
    model = with_standard_kpis(model, settings)
    for kpi in settings.catalogue():
        enabled = settings.is_enabled(kpi.id)
        log.info("KPI %s: %s", kpi.id, "calculated" if enabled else "skipped")
        if enabled and isinstance(kpi.formula, Query):
            materialized = model.replace(kpidata=materialize(model.kpidata))
            model = append_kpi(
                materialized, settings, kpi.id, kpi.formula.sql, settings.kpis[kpi.id]
            )
    return model


def _run_query(
    model: Model, kpi_id: str, sql: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run the query and return one row per period. A duplicate period fails the job."""

    def substitute_parameter(match: re.Match) -> str:
        if match[1] not in parameters:
            raise ConfigError(f"KPI {kpi_id} needs the parameter {match[1]}")
        return str(parameters[match[1]])

    rendered_sql = re.sub(r"\{\{\s*(\w+)\s*\}\}", substitute_parameter, sql)
    bind_params = {
        name: value for name, value in parameters.items() if f":{name}" in rendered_sql
    }
    result = model.kpidata.sparkSession.sql(rendered_sql, args=bind_params)
    if len(result.columns) < 2:
        raise ConfigError(f"The query of KPI {kpi_id} must return a period and a value")

    by_position = result.toDF(
        *(f"column{index}" for index in range(len(result.columns)))
    )
    duplicate_error = raise_error(
        lit(f"KPI {kpi_id} has several values for one period")
    )
    value = when(count("*") > 1, duplicate_error).otherwise(
        F.max(to_kpi_value(col("column1")))
    )
    period = col("column0").cast("int").alias("period_id")
    return by_position.groupBy(period).agg(value.alias("value"))
