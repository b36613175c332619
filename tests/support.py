"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.model import BOOK_TABLES, SCHEMAS, Model
from tallyworks.session import create_small_dataframe


def make_df(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = (
        tuple(map(record.get, schema.names)) if isinstance(record, Mapping) else record
        for record in records
    )
    return create_small_dataframe(spark, tuples, schema)


def make_model(spark: SparkSession, **tables: Iterable[Mapping]) -> Model:
    """Create a model from a few rows per table. A missing ID defaults to the 1-based row number."""

    def assign_default_ids(table: str) -> list[Mapping]:
        return [
            {"id": row_number, **row}
            for row_number, row in enumerate(tables.get(table, []), 1)
        ]

    return Model.of(
        {
            table: make_df(spark, SCHEMAS[table], assign_default_ids(table))
            for table in BOOK_TABLES
        }
    )


def line(
    document_id: int | None, account_id: str | None, net_amount: str | int, **overrides
) -> dict:
    """Build a history row: a debit if ``net_amount`` is positive, otherwise a credit."""
    amount, zero = Decimal(net_amount), Decimal(0)
    debit_credit = {"debit": max(amount, zero), "credit": max(-amount, zero)}
    return {
        "document_id": document_id,
        "account_id": account_id,
        **debit_credit,
        **overrides,
    }


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. The sort key excludes floats and dicts."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | dict)
        ]

    return sorted(map(tuple, records), key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL on the Parquet tables in ``data_dir``; return column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the query's columns and rows, with a tolerance for floats."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    actual = rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def get_shuffle_write_metrics(df: DataFrame) -> tuple[int, int]:
    """Run the query and return the total shuffle records and bytes written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    records_written = 0
    bytes_written = 0
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
            bytes_written += node.metrics().apply("shuffleBytesWritten").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return records_written, bytes_written


def get_scan_row_counts(df: DataFrame) -> list[int]:
    """Run the query and return the output row count of each Parquet scan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            row_counts.append(node.metrics().apply("numOutputRows").value())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return row_counts


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
