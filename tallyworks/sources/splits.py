"""File split metadata for readers that depend on row order.

Spark reads a file in splits and assigns consecutive IDs to the rows of each split. Values that
depend on earlier splits are computed from one summary row per split, then joined back to the rows.
The collected summaries are no more numerous than the splits Spark already tracks to plan the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, monotonically_increasing_id

from tallyworks.session import create_small_dataframe

SPLIT_KEY = ["file", "start"]


def select_with_split_metadata(scan_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns from a file scan, plus each row's ``file``, split ``start`` and ``serial``."""
    return scan_df.select(
        *columns,
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("serial"),
    )


def list_scanned_files(scan_df: DataFrame) -> list[str]:
    """List a scan's input files in read order, including empty files.

    URIs are normalized to match the ``file`` column of :func:`select_with_split_metadata`.
    """
    return sorted(uri.replace(":///", ":/", 1) for uri in scan_df.inputFiles())


def summarize_splits(
    df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> list[Row]:
    """Collect one aggregated row per split, sorted by file path and start offset.

    ``by`` adds grouping and sort columns within each split. They must not contain nulls.
    """
    return sorted(df.groupBy(*SPLIT_KEY, *by).agg(*aggregates).collect())


def join_split_values(
    df: DataFrame, split_values: Sequence[tuple], columns_ddl: str
) -> DataFrame:
    """Join ``(file, start, *values)`` tuples to ``df``; ``columns_ddl`` is the values' schema."""
    schema = f"file string, start bigint, {columns_ddl}"
    return df.join(
        create_small_dataframe(df.sparkSession, split_values, schema), SPLIT_KEY
    )
