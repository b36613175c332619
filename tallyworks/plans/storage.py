"""Save, update and open stored models while keeping their tables consistent."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyworks.config import STANDARD_SETTINGS, Settings
from tallyworks.errors import StoreError
from tallyworks.kpis.custom import with_kpis
from tallyworks.model import BOOK_TABLES, KPI_TABLES, SCHEMAS, Model
from tallyworks.reports.views import register_filter_dependencies, register_model
from tallyworks.sources.books import read_books_from_store
from tallyworks.sources.layout import apply_storage_layout, load_model
from tallyworks.sources.store import StoredTable, TableStore

ACCOUNT_TOTALS = "account_totals"
COUNTED_LINES = "counted_lines"
LINE_SOURCES = "line_sources"

# These tables depend on the stored line ids, so they are dropped when the lines are replaced.
LINE_DEPENDENT_TABLES = (ACCOUNT_TOTALS, COUNTED_LINES, LINE_SOURCES)

_SETTINGS_KEY = "reports"


class Books(NamedTuple):
    """A model, its report settings, and whether its stored KPIs match those settings."""

    model: Model
    settings: Settings
    kpis_are_stored: bool

    def with_kpis(self) -> Model:
        return (
            self.model if self.kpis_are_stored else with_kpis(self.model, self.settings)
        )


def open_books(
    spark: SparkSession,
    path: str,
    settings: Settings | None,
    default: Settings = STANDARD_SETTINGS,
) -> Books:
    """Open the books with ``settings``, falling back to the stored settings and then ``default``.

    This keeps jobs on a stored model consistent with SQL queries on it. Tables referenced by
    filters resolve to these books, regardless of what was opened before.
    """
    store = TableStore(spark, path)
    stored_settings = read_stored_settings(store)
    settings = settings or stored_settings or default
    model = read_books_from_store(store)
    register_filter_dependencies(model, settings)
    return Books(
        model,
        settings,
        settings == stored_settings and all(table in store for table in SCHEMAS),
    )


def settings_to_metadata(settings: Settings) -> dict[str, dict]:
    """Serialize the settings to the metadata that a published model needs to be complete."""
    return {_SETTINGS_KEY: json.loads(json.dumps(asdict(settings), default=str))}


def read_stored_settings(store: TableStore) -> Settings | None:
    """Return the settings that a stored model was built with, if any."""
    return (
        Settings(**store.notes[_SETTINGS_KEY]) if _SETTINGS_KEY in store.notes else None
    )


def save_model(
    store: TableStore,
    model: Model,
    settings: Settings,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Atomically replace the store's books, KPIs and settings, along with ``extra_tables``."""
    books = {table: model.table(table) for table in BOOK_TABLES}
    save_books(store, {**books, **(extra_tables or {})}, settings_to_metadata(settings))


def save_books(
    store: TableStore,
    tables: Mapping[str, DataFrame],
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Replace some of a model's book tables; see :func:`publish_books`."""
    publish_books(store, store.stage_all(apply_storage_layout(tables)), metadata)


def publish_books(
    store: TableStore,
    staged: Mapping[str, StoredTable],
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Publish changed book tables and update their dependent tables in the same release.

    Existing lines are dropped when their documents are replaced. KPIs that the change can affect
    are recomputed, or dropped if the store is missing a book table or the settings.
    """
    to_drop: Collection[str] = (
        ("history", *LINE_DEPENDENT_TABLES) if "document" in staged else ()
    )
    preview = store.preview(staged, metadata, to_drop)
    settings = read_stored_settings(preview)
    if not settings or not all(table in preview for table in BOOK_TABLES):
        to_drop = (*to_drop, *KPI_TABLES)
    elif (
        "kpidata" not in preview
        or "history" in staged
        or any(map(settings.may_read, staged))
    ):
        model = with_kpis(load_model(preview), settings)
        staged = {
            **staged,
            **store.stage_all({table: model.table(table) for table in KPI_TABLES}),
        }
    store.publish(staged, metadata, to_drop)


def open_model(store: TableStore) -> dict[str, str]:
    """Register a stored model's tables and reports in Spark SQL; return each name with its kind."""
    settings = read_stored_settings(store)
    if not settings or not all(table in store for table in SCHEMAS):
        raise StoreError(f"{store.root} holds no complete model")
    return register_model(load_model(store), settings)


def count_rows(spark: SparkSession, kinds_by_name: Mapping[str, str]) -> DataFrame:
    """Count the rows in each table and view returned by :func:`open_model`."""
    count_queries = (
        f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS n_rows FROM {name}"
        for name, kind in kinds_by_name.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def reconcile_kpis(spark: SparkSession) -> DataFrame:
    """Return the open model's cost and revenue totals alongside its stored KPIs, per period."""
    return spark.sql("""
        SELECT period_id, sum(cost_lines) AS cost_lines, sum(revenue_lines) AS revenue_lines,
               CAST(coalesce(sum(amount_cost), 0) AS DECIMAL(26, 2)) AS amount_cost,
               CAST(coalesce(sum(amount_revenue), 0) AS DECIMAL(26, 2)) AS amount_revenue,
               max(value) FILTER (WHERE kpi_id = 'financial.profit.net') AS profit_net,
               max(value) FILTER (WHERE kpi_id = 'financial.cost.sales') AS cost_sales
        FROM (
            SELECT period_id, 1 AS cost_lines, 0 AS revenue_lines, amount_cost, amount_revenue,
                   NULL AS kpi_id, NULL AS value
            FROM v_history_cost
            UNION ALL
            SELECT period_id, 0, 1, amount_cost, amount_revenue, NULL, NULL FROM v_history_revenue
            UNION ALL
            SELECT period_id, 0, 0, NULL, NULL, kpi_id, value FROM v_kpi
        )
        GROUP BY period_id
        HAVING count(*) > count(kpi_id)
    """)
