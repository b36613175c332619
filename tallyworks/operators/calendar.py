"""Operators for monthly or yearly time series with gaps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)


def fill_calendar(
    series: DataFrame, key: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Fill gaps so each series has a row for every ``calendar`` period from its first one onward.

    ``calendar`` has one column of distinct periods or years, which ``series`` shares. The other
    non-key columns of ``series`` are amounts and are 0 in the added rows. Each row is exploded over
    the gap that follows it, so a series is never joined to periods before its start.
    """
    (period_col,) = calendar.columns
    amount_cols = [name for name in series.columns if name not in (*key, period_col)]
    period_window = Window.orderBy(period_col)
    unbounded_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_calendar = calendar.select(
        period_col,
        row_number().over(period_window).alias("_index"),
        count("*").over(unbounded_window).alias("_steps"),
    )
    next_index = lead("_index").over(Window.partitionBy(*key).orderBy("_index"))
    return (
        series.join(indexed_calendar, period_col)
        .withColumn("_span", sequence("_index", coalesce(next_index - 1, "_steps")))
        .select(*key, *amount_cols, posexplode("_span").alias("_gap", "_index"))
        .join(indexed_calendar, "_index")
        .select(
            *key,
            period_col,
            *(expr(f"IF(_gap = 0, {name}, 0) AS {name}") for name in amount_cols),
        )
    )


def stack_with_shifted(
    series: DataFrame, value_col: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Emit each row twice: unchanged, and with each column in ``offsets`` shifted by its offset.

    ``value_col`` becomes ``now`` in the original row and ``before`` in the shifted row; the other
    column is null. Grouping the result compares each period with the earlier one even if either is
    missing, as a full outer self-join would, but computes ``series`` only once.
    """
    exploded = series.withColumn("_later", explode(lit([False, True])))
    is_shifted = col("_later")
    shift_exprs = {
        name: expr(f"try_add({name}, IF(_later, {offset}, 0))")
        for name, offset in offsets.items()
    }
    value_exprs = {
        "now": when(~is_shifted, col(value_col)),
        "before": when(is_shifted, col(value_col)),
    }
    return (
        exploded.withColumns(shift_exprs | value_exprs)
        .drop("_later", value_col)
        .dropna(subset=list(offsets))
    )
