"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum row count for broadcasting a narrow DataFrame (a few numeric columns).
BROADCAST_ROWS = 500_000

# Composite key that distinguishes documents even when ids are null or duplicated.
DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def sanitize_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def compute_doc_key() -> list[Column]:
    """Return the expressions that compute :data:`DOC_KEY_COLUMNS` for a document."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to narrow, materialized ``rows`` if within :data:`BROADCAST_ROWS`."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def select_documents(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the ``docs`` whose key appears in ``listed``.

    Texts are not shuffled if ``listed`` can be broadcast, and are shuffled once otherwise.
    """
    listed = broadcast_if_small(listed.select(*DOC_KEY_COLUMNS)).alias("listed")
    join_condition = (
        "docs.doc_id <=> listed.doc_id AND xxhash64(docs.text) = listed.text_hash"
    )
    return docs.alias("docs").join(listed, expr(join_condition), how)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few configuration rows, embedded as a literal in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def range_join(
    rows: DataFrame, point_col: str, ranges: DataFrame, cell: int
) -> DataFrame:
    """Join each row to the range ``[range_start, range_end)`` that contains its ``point_col``.

    Ranges must be disjoint and non-negative. Each is exploded into the bins of size ``cell`` that
    it overlaps, which makes this an equi-join. Rows with no matching range are dropped.
    """
    bins = expr(f"sequence(range_start div {cell}, (range_end - 1) div {cell})")
    binned_ranges = ranges.filter("range_end > range_start").withColumn(
        "_cell", explode(bins)
    )
    return (
        rows.withColumn("_cell", expr(f"{point_col} div {cell}"))
        .join(binned_ranges, "_cell")
        .filter(f"{point_col} >= range_start AND {point_col} < range_end")
        .drop("_cell")
    )
