"""Skew-resistant running sums, previous-value lookups and row numbering.

A window function processes each group in a single task, and a ledger's busiest account or party
can hold a third of all lines. These operators split the rows into evenly sized range partitions
(slices), process each slice independently, and then carry results across slice boundaries. Only
the first and last group of a slice can span slices, so the carry-over is at most two rows each.

Slice boundaries are sampled, so the partitioned rows are checkpointed to give every later step and
retried task the same boundaries. In all operators ``order_by`` must have no ties. Grouped
operators sort ascending with nulls first; negate a numeric column to sort descending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    rand,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyworks.operators.keyed import join_summary
from tallyworks.session import materialize

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_FULLY_SAMPLED_ROWS = 40
_MIN_SLICE_ROWS = 20_000


def running_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry of ``sums``.

    Summing ``lit(1)`` gives row numbers within a group. ``totals`` adds group totals: it maps each
    new column to the entry of ``sums`` that it totals. The summed values must not be null.
    """
    totals = totals or {}
    slice_window = Window.partitionBy(_SLICE_COLUMN, *group_by).orderBy(*order_by)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotal_cols = {name: f"_{name}_subtotal" for name in sums}
    partitioned = materialize(
        _repartition_by_slice(rows, [*group_by, *order_by]).select(
            "*",
            *(
                F.sum(value).over(running_frame).alias(name)
                for name, value in sums.items()
            ),
            *(
                F.sum(value).over(full_frame).alias(subtotal_cols[name])
                for name, value in sums.items()
            ),
        )
    )

    group_window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    prior_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover = _get_boundary_groups(
        partitioned, group_by, list(subtotal_cols.values())
    ).select(
        _SLICE_COLUMN,
        *group_by,
        *(
            F.sum(subtotal_cols[name]).over(prior_slices).alias(f"_{name}_carried")
            for name in sums
        ),
        *(
            F.sum(subtotal_cols[source]).over(all_slices).alias(name)
            for name, source in totals.items()
        ),
    )

    types = {field.name: field.dataType for field in partitioned.schema}
    return join_summary(
        partitioned, broadcast(carryover), [_SLICE_COLUMN, *group_by]
    ).select(
        *rows.columns,
        *(
            (col(name) + coalesce(f"_{name}_carried", lit(0)))
            .cast(types[name])
            .alias(name)
            for name in sums
        ),
        *(
            coalesce(name, subtotal_cols[source]).cast(types[source]).alias(name)
            for name, source in totals.items()
        ),
    )


def previous_values(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the previous non-null value within the group for each entry of ``values``."""
    slice_window = Window.partitionBy(_SLICE_COLUMN, *group_by).orderBy(*order_by)
    prior_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_cols = {name: f"_{name}_final" for name in values}
    partitioned = materialize(
        _repartition_by_slice(rows, [*group_by, *order_by]).select(
            "*",
            *(
                F.last(value, True).over(prior_rows).alias(name)
                for name, value in values.items()
            ),
            *(
                F.last(value, True).over(full_frame).alias(last_cols[name])
                for name, value in values.items()
            ),
        )
    )

    group_window = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)
    prior_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = _get_boundary_groups(
        partitioned, group_by, list(last_cols.values())
    ).select(
        _SLICE_COLUMN,
        *group_by,
        *(
            F.last(last_cols[name], True).over(prior_slices).alias(f"_{name}_carried")
            for name in values
        ),
    )
    return join_summary(
        partitioned, broadcast(carryover), [_SLICE_COLUMN, *group_by]
    ).select(
        *rows.columns,
        *(coalesce(name, f"_{name}_carried").alias(name) for name in values),
    )


class NumberedRows(NamedTuple):
    """The numbered rows and the last row number assigned."""

    rows: DataFrame
    last: int


def number_rows(
    rows: DataFrame,
    order_by: Order,
    name: str,
    after: int = 0,
    where: Column | None = None,
) -> NumberedRows:
    """Assign consecutive global row numbers, starting at ``after + 1``, with a single shuffle.

    Rows that don't match ``where`` stay in the result with a null row number.
    """
    is_skipped = lit(False) if where is None else ~where.eqNullSafe(True)
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .withColumns({_SLICE_COLUMN: spark_partition_id(), "_skipped": is_skipped})
        .sortWithinPartitions("_skipped", *order_by)
        .withColumn("_serial", monotonically_increasing_id())
    )
    is_numbered = ~col("_skipped")
    slice_stats = (
        partitioned.filter(is_numbered)
        .groupBy(_SLICE_COLUMN)
        .agg(F.min("_serial"), count("*"))
    )

    last_number, offsets = after, {}
    for slice_id, first_serial, row_count in sorted(slice_stats.collect()):
        offsets[slice_id] = last_number + 1 - first_serial
        last_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = when(
        is_numbered, expr(f"_serial + array({offsets_sql})[{_SLICE_COLUMN}]")
    )
    return NumberedRows(
        partitioned.select(row_number.alias(name), *rows.columns), last_number
    )


def split_into_ordered_batches(
    rows: DataFrame, column: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal batches, ordered by a non-null integer column."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    batches, remaining = [], rows
    for bound in sorted(
        {int(bound) for bound in rows.approxQuantile(column, probabilities, 0.01)}
    ):
        batches.append(remaining.filter(col(column) <= bound))
        remaining = rows.filter(col(column) > bound)
    return [*batches, remaining]


def _repartition_by_slice(rows: DataFrame, order_by: Order) -> DataFrame:
    """Assign each row a slice id by binary search over sampled range bounds, and repartition by it.

    With Spark's built-in range partitioning, a per-slice window would trigger a second shuffle.
    """
    columns = (col(key) if isinstance(key, str) else key for key in order_by)
    keyed = rows.withColumn(
        "_key", struct(*(c.alias(f"k{i}") for i, c in enumerate(columns)))
    )
    bounds = _sample_range_bounds(keyed.select("_key"))
    bounds_json = lit(f"[{','.join(bounds)}]")
    sorted_bounds = sort_array(
        from_json(bounds_json, ArrayType(keyed.schema["_key"].dataType))
    )
    sliced = keyed.withColumn(_SLICE_COLUMN, lit(0))
    slice_id = col(_SLICE_COLUMN)
    for step in (1 << power for power in reversed(range(len(bounds).bit_length()))):
        reaches_bound = get(sorted_bounds, slice_id + (step - 1)) <= col("_key")
        sliced = sliced.withColumn(
            _SLICE_COLUMN, slice_id + when(reaches_bound, step).otherwise(0)
        )
    return sliced.drop("_key").repartitionById(len(bounds) + 1, _SLICE_COLUMN)


def _sample_range_bounds(keys: DataFrame) -> list[str]:
    """Return JSON-encoded range bounds for evenly sized slices, at most one per shuffle partition.

    The row count isn't known in advance, so each task samples at a decreasing rate and weights each
    sampled row by the inverse of that rate. That leaves a few hundred keys per task to sort.
    """
    conf = keys.sparkSession.conf
    max_slices = int(conf.get("spark.sql.shuffle.partitions"))
    coalescing = conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    row_index = monotonically_increasing_id() % (1 << 33)
    weight = greatest(lit(1.0), row_index / _FULLY_SAMPLED_ROWS)
    key_window = Window.orderBy("_key")
    prior_weight = F.sum("weight").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_frame = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_size = greatest(
        F.sum("weight").over(full_frame) / max_slices, lit(_MIN_SLICE_ROWS * coalescing)
    )
    lower_bounds = (
        keys.withColumn("weight", weight)
        .filter(rand(0) * col("weight") < 1)
        .withColumn(_SLICE_COLUMN, floor(prior_weight / slice_size))
        .filter(col(_SLICE_COLUMN) > 0)
        .groupBy(_SLICE_COLUMN)
        .agg(to_json(F.min("_key")))
    )
    return [key for _, key in lower_bounds.collect()]


def _get_boundary_groups(
    df: DataFrame, group_by: Sequence[str], agg_cols: list[str]
) -> DataFrame:
    """Return each slice's first and last group with ``agg_cols``, constant per slice and group."""
    group = struct(*group_by, *agg_cols)
    boundaries = array_distinct(array(F.min(group), F.max(group)))
    return (
        df.groupBy(_SLICE_COLUMN)
        .agg(boundaries.alias("ends"))
        .select(_SLICE_COLUMN, inline("ends"))
    )
