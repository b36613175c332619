"""Parse general-ledger CSV files stored as table rows, each with its own column layout.

Spark's CSV reader needs files on storage that share a header. Branch offices send small files
with differing columns, so these are parsed in place using built-in expressions.
Input is any DataFrame with a ``csv_text`` column.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    expr,
    length,
    lit,
    posexplode_outer,
    sha2,
    substr,
    unhex,
    when,
)

from tallyworks.functions import csv
from tallyworks.session import materialize_to_parquet
from tallyworks.sources.feeds import FIELDS, GENERAL_LEDGER

REQUIRED_FIELDS = FIELDS[GENERAL_LEDGER]


class ParsedFiles(NamedTuple):
    """Parsed records and rejected files. Both start with the input columns except ``csv_text``."""

    #: ``record_no`` (1-based within the file) and the fields as untrimmed strings. Missing trailing
    #: fields are empty strings.
    records: DataFrame
    #: Files rejected because of their ``missing_columns``. They produce no records.
    refused: DataFrame


def with_csv_structure(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` names, ``missing_columns`` and raw ``records``."""
    text = col("csv_text")
    header_line = csv.first_record(text)
    required = lit([name.upper() for name in REQUIRED_FIELDS])
    return files.withColumns(
        {
            "header": when(header_line != "", csv.split_fields(header_line)).otherwise(
                array()
            ),
            "records": csv.split_records(substr(text, length(header_line) + 1)),
        }
    ).withColumn("missing_columns", array_join(array_except(required, "header"), ","))


def explode_raw_records(files: DataFrame, *file_columns: Column | str) -> DataFrame:
    """Return one row per ``record`` with its ``index`` in the file; both are null if it has none.

    ``file_columns`` are selected from :func:`with_csv_structure` and repeated on each record. The
    input is read once and materialized, so even a single file's records can be read in parallel.
    """
    structured = with_csv_structure(files).select(*file_columns, "records")
    records = posexplode_outer("records").alias("index", "record")
    return materialize_to_parquet(
        structured.select(*structured.columns[:-1], records), "records"
    )


def parse_files(files: DataFrame) -> ParsedFiles:
    """Parse the files that have all required columns, and report the rest as rejected."""
    file_columns = [name for name in files.columns if name != "csv_text"]
    column_indices = array(*map(_header_index, REQUIRED_FIELDS)).alias("places")
    raw_records = explode_raw_records(
        files, *file_columns, "missing_columns", column_indices
    )
    field_exprs = (
        f"coalesce(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(REQUIRED_FIELDS)
    )
    records = (
        raw_records.filter("missing_columns = '' AND record IS NOT NULL")
        .withColumn("record", csv.normalize_line_endings(col("record")))
        .withColumn("fields", csv.split_fields(col("record")))
        .selectExpr(*file_columns, "bigint(index + 1) AS record_no", *field_exprs)
    )
    rejected = raw_records.filter("missing_columns != '' AND coalesce(index, 0) = 0")
    return ParsedFiles(records, rejected.select(*file_columns, "missing_columns"))


def content_digest() -> Column:
    """Return the SHA-256 digest of ``csv_text``, used to compare file contents."""
    return unhex(sha2("csv_text", 256))


def _header_index(field: str) -> Column:
    """Return the 0-based index of a field's last occurrence in the header."""
    return expr(
        f"int(size(header) - array_position(reverse(header), '{field.upper()}'))"
    )
