"""Register a model's tables, standard reports and user-defined reports as temporary SQL views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.config import Settings
from tallyworks.errors import ConfigError
from tallyworks.kpis.series import build_kpi_report
from tallyworks.model import BOOK_TABLES, KPI_TABLES, SCHEMAS, Model
from tallyworks.reports import detail
from tallyworks.reports.balances import trial_balance


def standard_reports(
    model: Model, settings: Settings
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of the nine standard reports, keyed by view name.

    Order matters: a report's filter may reference the reports listed before it.
    """
    model = detail.with_optional_lookups(model)
    lines = detail.ledger_detail(model)
    subledger = detail.party_detail(model)
    return {
        "v_history": lambda: lines,
        "v_history_party": lambda: subledger,
        "v_history_customer": lambda: detail.customer_detail(subledger),
        "v_history_supplier": lambda: detail.supplier_detail(subledger),
        "v_balance": lambda: trial_balance(model),
        "v_history_cost": lambda: detail.cost_detail(lines, settings),
        "v_history_revenue": lambda: detail.revenue_detail(lines, settings),
        "v_history_profit_loss": lambda: detail.profit_loss_detail(lines, settings),
        "v_kpi": lambda: build_kpi_report(model),
    }


def register_filter_dependencies(model: Model, settings: Settings) -> None:
    """Register the tables and reports that filters reference, replacing any stale views.

    KPIs depend on the filters, so a filter cannot reference them.
    """
    filter_tokens = settings.filter_words()
    kpi_views = {*KPI_TABLES, "v_kpi"}
    for name in filter_tokens & kpi_views:
        model.history.sparkSession.catalog.dropTempView(name)
    for name in filter_tokens & set(BOOK_TABLES):
        model.table(name).createOrReplaceTempView(name)
    if any(token.startswith("v_") for token in filter_tokens):
        report_builders = standard_reports(model, settings)
        referenced_reports = [
            name for name in report_builders if name in filter_tokens - kpi_views
        ]
        for name in referenced_reports:
            model.history.sparkSession.catalog.dropTempView(name)
        for name in referenced_reports:
            report_builders[name]().createOrReplaceTempView(name)


def register_model(model: Model, settings: Settings) -> dict[str, str]:
    """Create a temporary view for each table and report, and return a mapping of name to type.

    User-defined reports are registered last and in order, so each can reference earlier ones.
    """
    for name in SCHEMAS:
        model.table(name).createOrReplaceTempView(name)
    relation_types = dict.fromkeys(SCHEMAS, "table")
    for name, build_report in standard_reports(model, settings).items():
        build_report().createOrReplaceTempView(name)
        relation_types[name] = "view"
    for name, sql in settings.views.items():
        if name.lower() in relation_types:
            raise ConfigError(f"The report name {name} is taken")
        model.history.sparkSession.sql(sql).createOrReplaceTempView(name)
        relation_types[name.lower()] = "view"
    return relation_types
