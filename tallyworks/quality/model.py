"""Validation of the model's schema, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if
from pyspark.sql.types import DataType, DecimalType

from tallyworks.functions.amounts import sum_debit_and_credit, sum_counts
from tallyworks.model import SCHEMAS, Model
from tallyworks.operators.keyed import union_all
from tallyworks.session import materialize_to_parquet

# Parent tables of a history line, each referenced by the foreign key ``<table>_id``. A document's
# journal is not required to exist in the journal table.
LINE_PARENTS = ("document", "account", "party")

_INTEGER_WIDTHS = ["tinyint", "smallint", "int", "bigint"]


def find_schema_errors(df: DataFrame, table: str) -> list[str]:
    """Return the schema errors that prevent storing ``df`` losslessly as a model table."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{table} lacks the column {field.name}")
        elif not _is_safe_upcast(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{table}.{field.name} is {actual}, not {expected}")
    return errors


def _is_safe_upcast(source: DataType, target: DataType) -> bool:
    source_name = source.simpleString()
    target_name = target.simpleString()
    if source_name in _INTEGER_WIDTHS and target_name in _INTEGER_WIDTHS:
        return _INTEGER_WIDTHS.index(source_name) <= _INTEGER_WIDTHS.index(target_name)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            source.precision - source.scale <= target.precision - target.scale
        )
        return integer_digits_fit and source.scale <= target.scale
    return source_name in (target_name, "void")


def find_primary_key_violations(
    model: Model, tables: Iterable[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Find null or duplicate ids, returning ``table_name``, ``id`` and the row count ``n``."""
    per_table = (
        model.table(table)
        .groupBy("id")
        .count()
        .filter("count > 1 OR id IS NULL")
        .selectExpr(
            f"'{table}' AS table_name", "CAST(id AS STRING) AS id", "count AS n"
        )
        for table in tables
    )
    return union_all(per_table)


def find_dangling_ids(model: Model) -> DataFrame:
    """Find document, account and party ids on lines that have no parent row. Nulls are ignored.

    Lines are aggregated by id first, so a hot account or party key is a single row in the join.
    """
    per_parent = (
        model.history.filter(f"{parent}_id IS NOT NULL")
        .groupBy(col(f"{parent}_id").alias("missing_id"))
        .agg(count("*").alias("n"), F.min("id").alias("first_line_id"))
        .join(
            model.table(parent).selectExpr("id AS missing_id"),
            "missing_id",
            "left_anti",
        )
        .selectExpr(
            f"'{parent}' AS reference",
            "CAST(missing_id AS STRING)",
            "n",
            "first_line_id",
        )
        for parent in LINE_PARENTS
    )
    return union_all(per_parent)


def check_key_constraints(model: Model) -> DataFrame:
    """Return a result for each of the seven primary and four foreign keys, even for empty tables.

    ``bad_values`` counts duplicate ids or dangling references, and ``bad_rows`` counts the rows
    that contain them. A null primary key is also a violation; a null foreign key is allowed. Rows
    are aggregated by value before joining, so a hot account or party key is a single row.
    """

    def count_by_value(table: str, column: str) -> DataFrame:
        return (
            model.table(table)
            .groupBy(col(column).alias("value"))
            .agg(count("*").alias("n"))
        )

    def summarize_check(
        counts: DataFrame, table: str, column: str, key_type: str, violation_expr: str
    ) -> DataFrame:
        return counts.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"'{key_type}' AS kind",
            "coalesce(sum(n), 0) AS n_rows",
            "coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS null_rows",
            "count(value) AS distinct_values",
            f"count(value) FILTER (WHERE {violation_expr}) AS bad_values",
            f"coalesce(sum(n) FILTER (WHERE {violation_expr}), 0) AS bad_rows",
        )

    results = [
        summarize_check(
            count_by_value(table, "id"),
            table,
            "id",
            "primary_key",
            "n > 1 OR value IS NULL",
        )
        for table in SCHEMAS
    ]
    for table, parent in [
        *(("history", parent) for parent in LINE_PARENTS),
        ("kpidata", "kpi"),
    ]:
        column, parent_ids = f"{parent}_id", count_by_value(
            parent, "id"
        ).withColumnRenamed("n", "listed")
        joined = count_by_value(table, column).join(parent_ids, "value", "left")
        dangling_expr = "value IS NOT NULL AND listed IS NULL"
        results.append(
            summarize_check(joined, table, column, "foreign_key", dangling_expr)
        )
    return union_all(results).withColumn("passed", col("bad_rows") == 0)


def with_rejection_reason(model: Model) -> DataFrame:
    """Add a ``reason`` to each line: the first parent table missing its referenced id, or null.

    Lines are joined to the dangling ids rather than to the three parent tables. Any usable ledger
    has few enough dangling ids to broadcast, which avoids shuffling the lines.
    """
    dangling_ids = materialize_to_parquet(find_dangling_ids(model), "dangling")
    lines = model.history
    for parent in LINE_PARENTS:
        foreign_key = SCHEMAS["history"][f"{parent}_id"]
        missing_ids = dangling_ids.filter(col("reference") == parent).select(
            col("missing_id").try_cast(foreign_key.dataType).alias(foreign_key.name),
            col("reference").alias(parent),
        )
        lines = lines.join(missing_ids, foreign_key.name, "left")
    return lines.select(*model.history.columns, coalesce(*LINE_PARENTS).alias("reason"))


def control_totals(model: Model) -> DataFrame:
    """Compute document counts, id ranges, line counts and amounts per period to reconcile loads."""
    in_general_ledger = col("account_id").isNotNull()
    document_totals = model.history.groupBy(col("document_id").alias("id")).agg(
        count_if(in_general_ledger).alias("gl_lines"),
        count_if(~in_general_ledger).alias("party_lines"),
        *sum_debit_and_credit(),
    )
    return (
        model.document.join(document_totals, "id", "left")
        .groupBy("period_id")
        .agg(
            count("*").alias("documents"),
            F.min("id").alias("first_document_id"),
            F.max("id").alias("last_document_id"),
            *sum_counts("gl_lines", "party_lines"),
            *sum_debit_and_credit(),
        )
    )
