"""Aging reports for open items. Amounts are net, so payables are negative."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from tallyworks.functions.amounts import TOTAL, total
from tallyworks.functions.periods import period_of_date
from tallyworks.lines import dated_documents, dated_items
from tallyworks.model import Model
from tallyworks.operators.keyed import join_summary
from tallyworks.reports.lookups import with_party

AGE_LIMITS = (30, 60, 90)

# Fall back to the document date when an item has no due date.
_DUE_DATE_EXPR = "coalesce(duedt, dt)"

_ROLES = ["neither", "customer", "supplier", "both"]


class _AgingBucket(NamedTuple):
    """Days overdue from ``over`` (exclusive) to ``up_to`` (inclusive); None means unbounded."""

    name: str
    over: int | None
    up_to: int | None


def _build_aging_buckets(limits: Sequence[int]) -> list[_AgingBucket]:
    bounded_buckets = (
        _AgingBucket(f"{low + 1}_{high}", low, high)
        for low, high in pairwise((0, *limits))
    )
    return [
        _AgingBucket("not_due", None, 0),
        *bounded_buckets,
        _AgingBucket(f"over_{limits[-1]}", limits[-1], None),
    ]


def open_items_aging(
    model: Model, as_of: date, limits: Sequence[int] = AGE_LIMITS
) -> DataFrame:
    """Aggregate unreconciled items dated up to ``as_of`` by party and aging bucket on that date."""
    *bounded_buckets, oldest_bucket = _build_aging_buckets(limits)
    days_overdue = datediff(lit(as_of), expr(_DUE_DATE_EXPR))
    bucket_cases = (
        when(days_overdue <= bucket.up_to, bucket.name) for bucket in bounded_buckets
    )
    bucket_totals = (
        dated_items(model)
        .filter(~col("tallied").eqNullSafe(True) & (col("dt") <= as_of))
        .groupBy(
            "party_id", coalesce(*bucket_cases, lit(oldest_bucket.name)).alias("bucket")
        )
        .agg(count("*").alias("n_items"), total("net").alias("amount"))
    )
    parties = model.party.selectExpr(
        "id AS party_id", "name AS party_name", "customer", "supplier"
    )
    return bucket_totals.join(parties, "party_id", "left").select(
        "party_id", "bucket", "party_name", "customer", "supplier", "n_items", "amount"
    )


def aging_history(model: Model, limits: Sequence[int] = AGE_LIMITS) -> DataFrame:
    """Aggregate month-end open items by party role and aging bucket for each month with a document.

    A reconciled item stays open until the latest item date in its reconciliation group. To avoid a
    cross join of items and months, each item emits a delta in the months it enters and leaves each
    bucket. A running sum of those deltas, one row per month, then gives the open balance.
    """
    deltas = _bucket_changes(
        _aggregate_open_intervals(model), _build_aging_buckets(limits)
    )
    bucket_names = lit([bucket.name for bucket in _build_aging_buckets(limits)])
    period_spine = (
        dated_documents(model)
        .select(period_of_date("dt").alias("period_id"), lit(True).alias("reported"))
        .distinct()
        .withColumn("role", explode(lit(_ROLES)))
        .withColumn("bucket", explode(bucket_names))
    )
    running_window = Window.partitionBy("role", "bucket").orderBy("period_id")
    return (
        deltas.unionByName(period_spine, allowMissingColumns=True)
        .groupBy("period_id", "role", "bucket")
        .agg(
            F.sum(F.sum("n_items")).over(running_window).alias("n_items"),
            F.sum(total("amount")).over(running_window).cast(TOTAL).alias("amount"),
            bool_or("reported").alias("reported"),
        )
        .filter("reported AND n_items > 0")
        .drop("reported")
    )


def _aggregate_open_intervals(model: Model) -> DataFrame:
    """Count and sum items by party role, document date, due date and settlement date."""
    match_key = ["party_id", "tally_number"]
    items = dated_items(model)
    match_groups = items.filter("tallied AND tally_number IS NOT NULL").groupBy(
        *match_key
    )
    items_with_end_date = join_summary(
        items, match_groups.agg(F.max("dt").alias("tally_end")), match_key
    )
    role = lit(_ROLES)[expr("IF(party_customer, 1, 0) + IF(party_supplier, 2, 0)")]
    settlement_date = expr("IF(tallied, coalesce(tally_end, dt), NULL)")
    return (
        with_party(items_with_end_date, model.party)
        .groupBy(
            role.alias("role"),
            "dt",
            expr(_DUE_DATE_EXPR).alias("due"),
            settlement_date.alias("settled"),
        )
        .agg(count("*").alias("n_items"), total("net").alias("amount"))
    )


def _bucket_changes(intervals: DataFrame, buckets: Sequence[_AgingBucket]) -> DataFrame:
    def build_boundary_expr(days_overdue: int | None) -> str:
        return "date(NULL)" if days_overdue is None else f"due + {days_overdue + 1}"

    bucket_ranges = ", ".join(
        f"'{bucket.name}', greatest(dt, {build_boundary_expr(bucket.over)}),"
        f" least(settled, {build_boundary_expr(bucket.up_to)})"
        for bucket in buckets
    )
    return (
        intervals.selectExpr(
            "*", f"stack({len(buckets)}, {bucket_ranges}) AS (bucket, enters, leaves)"
        )
        .filter("leaves IS NULL OR enters < leaves")
        .selectExpr(
            "role",
            "bucket",
            "stack(2, enters, n_items, amount, leaves, -n_items, -amount)"
            " AS (day, n_items, amount)",
        )
        .filter("day IS NOT NULL")
        .select(
            period_of_date("day").alias("period_id"),
            "role",
            "bucket",
            "n_items",
            "amount",
        )
    )
