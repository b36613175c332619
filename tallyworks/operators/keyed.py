"""Key-based deduplication, joins and upserts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from tallyworks.session import materialize

_ID_RANGES = 32
_BROADCAST_BYTES = 32 << 20
_BYTES_PER_FIELD = 24


def first_per_key(rows: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key.

    Uses an aggregate rather than a ranking window, so partial aggregation reduces each key to one
    row per task before the shuffle.
    """
    return _select_per_key(rows, key, min_by, order_col)


def last_per_key(rows: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key."""
    return _select_per_key(rows, key, max_by, order_col)


def _select_per_key(
    rows: DataFrame, key: Sequence[str], agg_func: Callable, order_col: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(struct(*value_cols), order_col).alias("_row")
    )
    return deduplicated.select(*key, "_row.*").select(*rows.columns)


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join detail rows to a one-row-per-key aggregate using null-safe key equality.

    Spark splits a skewed key across tasks only if both sides of a join come directly from a
    shuffle. An aggregate is already partitioned by its key and would be joined without another
    shuffle, leaving the skewed key in one task. Also joining on a hash of the key reshuffles the
    small side, which enables skew join handling and lets the join sort on one integer, not strings.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(summary.dtypes)
    if mismatched := [name for name in key if left_types[name] != right_types[name]]:
        raise TypeError(
            f"The key columns {mismatched} must have the same type on both sides"
        )
    key_aliases = {name: f"_summary_{name}" for name in key}
    same_hash = xxhash64(*key) == xxhash64(*key_aliases.values())
    same_key = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    joined = rows.join(
        summary.withColumnsRenamed(key_aliases), same_hash & same_key, how
    )
    return joined.drop(*key_aliases.values())


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a typically small table and add a broadcast hint if its estimated size allows.

    Without the hint, Spark may shuffle the large side of a join before it knows the size of the
    small side. A table that is too large to broadcast is returned in full and uses a shuffle join.
    """
    materialized = materialize(rows)
    byte_lengths = (
        coalesce(octet_length(col(x).cast("string")), lit(0)) for x in rows.columns
    )
    (estimated_bytes,) = materialized.agg(
        F.sum(sum(length + _BYTES_PER_FIELD for length in byte_lengths))
    ).first()
    return (
        broadcast(materialized)
        if (estimated_bytes or 0) <= _BROADCAST_BYTES
        else materialized
    )


def prune_by_id_ranges(table: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Filter a table to a few ``id`` ranges that cover ``target_ids`` (a single integer column).

    The range predicates are pushed down to the Parquet scan. If the table is stored in id order, as
    numbered documents and lines are, only the row groups around the target ids are read.
    """
    ids = target_ids.toDF("id").dropna()
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    shift = (((max_id or 0) - (min_id or 0)) // _ID_RANGES).bit_length()
    ranges = (
        ids.groupBy(shiftright("id", shift)).agg(F.min("id"), F.max("id")).collect()
    )
    range_predicates = (col("id").between(start, end) for _, start, end in ranges)
    return table.filter(reduce(or_, range_predicates, lit(False)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``updates`` inserted, replacing existing rows with the same key."""
    unchanged = join_summary(target, updates.select(*key), key, "left_anti")
    return unchanged.unionByName(updates)
