"""Ingest book tables supplied by an external system."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyworks.errors import ModelError
from tallyworks.functions.amounts import sum_debit_and_credit, sum_counts
from tallyworks.model import BOOK_TABLES, Model, conform
from tallyworks.operators.keyed import union_all
from tallyworks.plans.storage import save_books
from tallyworks.quality.model import (
    find_primary_key_violations,
    find_schema_errors,
    with_rejection_reason,
)
from tallyworks.sources.store import TableStore

REJECTED_LINES = "rejected_lines"

_MAX_EXAMPLES = 5


def adopt_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Store an external system's five book tables as a model and return reconciliation counts.

    Missing columns, incompatible types or primary key violations fail validation before anything
    is written. Lines with foreign key violations are quarantined in ``rejected_lines``.
    """
    model = build_validated_model(tables)
    lines = with_rejection_reason(model)
    valid_model = model.replace(history=lines.filter("reason IS NULL").drop("reason"))
    rejected = {REJECTED_LINES: lines.filter("reason IS NOT NULL")}
    save_books(
        store, {table: valid_model.table(table) for table in BOOK_TABLES} | rejected
    )
    return _count_ingested_rows(store, model)


def build_validated_model(tables: Mapping[str, DataFrame]) -> Model:
    """Build a model from the tables, raising :class:`ModelError` if they fail validation."""
    if missing := [table for table in BOOK_TABLES if table not in tables]:
        raise ModelError(f"These tables are missing: {', '.join(missing)}")
    if errors := [
        error
        for table in BOOK_TABLES
        for error in find_schema_errors(tables[table], table)
    ]:
        raise ModelError("; ".join(errors))
    model = Model.of({table: conform(tables[table], table) for table in BOOK_TABLES})
    if violations := find_primary_key_violations(model, BOOK_TABLES).take(
        _MAX_EXAMPLES
    ):
        examples = ", ".join(f"{row.table_name} {row.id!r}" for row in violations)
        raise ModelError(f"Some ids are null or repeated, such as {examples}")
    return model


def _count_ingested_rows(store: TableStore, source: Model) -> DataFrame:
    """Count rows read, stored and rejected per table, directly from the source and the store."""

    def count_table(df: DataFrame, table: str, metric: str) -> DataFrame:
        amounts = (
            sum_debit_and_credit()
            if (table, metric) == ("history", "rows_stored")
            else []
        )
        return df.agg(
            lit(table).alias("table_name"), count("*").alias(metric), *amounts
        )

    counts = [
        count_table(source.table(table), table, "rows_read") for table in BOOK_TABLES
    ]
    counts += [
        count_table(store.read(table), table, "rows_stored") for table in BOOK_TABLES
    ]
    counts.append(count_table(store.read(REJECTED_LINES), "history", "rows_rejected"))
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            *sum_counts("rows_read", "rows_stored", "rows_rejected"),
            F.max("debit").alias("debit"),
            F.max("credit").alias("credit"),
        )
    )
