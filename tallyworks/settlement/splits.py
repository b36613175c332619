"""Propose tallies in which one open item equals the sum of several on the opposite side.

For a high-volume party, almost any amount is the sum of some subset of its items, so a general
subset-sum search would be too expensive and yield mostly false positives. Invoices are usually
settled in the order received, though, so the parts of a real split payment are consecutive. A
proposal is therefore a *single* item and a *run* of consecutive open items on the opposite side.

A run corresponds to a range of its side's running total. Given one boundary, an equi-join on that
total finds the other, so a run can have any length and span any period. Each item generates a
fixed number of boundaries to probe, which keeps each iteration linear for any party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    sequence,
    struct,
    xxhash64,
)

from tallyworks.functions.amounts import NET
from tallyworks.model import Model
from tallyworks.operators.keyed import first_per_key, join_summary, union_all
from tallyworks.operators.ordered import previous_values, running_sums
from tallyworks.session import materialize_to_parquet
from tallyworks.settlement.matching import OLDEST_FIRST, rank_open_items_by_amount

_SIDE_KEY = ["party_id", "is_debit"]
_PROBE_COLUMNS = [*_SIDE_KEY, "single", "amount"]


def match_split_payments(model: Model) -> DataFrame:
    """Return one row per part of each proposed tally. Each item is in at most one proposal.

    One-to-one matches are left to ``match_open_items``, and runs skip items that are too large to
    be part of any split. A run is a candidate for a single item if

    - it starts at the party's oldest open item, or at the running total of the earlier singles;
    - no other single lies between this one and one of the run's boundaries; or
    - it consists of two adjacent items, and no run or single of that amount is closer.

    Conflicts are resolved by preferring FIFO matches, then fewer parts, then fewer days spanned.
    Matched items are removed, and the search repeats until it finds no new matches.

    ``kind`` is ``collective`` when the single item comes last, as with one payment for several
    invoices, and ``instalments`` otherwise.
    """
    unpaired = rank_open_items_by_amount(model).filter("NOT has_partner")
    items = unpaired.select(*_SIDE_KEY, *OLDEST_FIRST, "amount")
    results = []
    while True:
        totals = materialize_to_parquet(_add_running_totals(items), "open-items")
        parts = totals.filter("can_be_part")
        proposals = _resolve_candidate_conflicts(
            _find_matching_runs(_build_probes(totals, parts), parts), parts
        )
        results.append(materialize_to_parquet(proposals, "split-proposals"))
        if results[-1].isEmpty():
            return union_all(results)
        matched_ids = results[-1].selectExpr(
            "explode(array(line_id, part_line_id)) AS id"
        )
        affected_parties = results[-1].select("party_id").distinct()
        affected_items = join_summary(totals, affected_parties, ["party_id"], "semi")
        items = affected_items.join(matched_ids, "id", "anti").select(*items.columns)


def _add_running_totals(items: DataFrame) -> DataFrame:
    """Add running counts and totals for each item's own side and the opposite side (``their_``).

    ``turn`` and ``through`` cover all items; ``place`` and ``so_far`` cover only eligible parts.
    """
    opposite_max = items.groupBy("party_id", expr("NOT is_debit AS is_debit")).agg(
        F.max("amount").alias("their_largest")
    )
    items = join_summary(items, opposite_max, _SIDE_KEY, "inner")
    items = items.withColumn("can_be_part", expr("amount < their_largest")).drop(
        "their_largest"
    )
    sum_exprs = {
        "turn": "1",
        "through": "amount",
        "place": "IF(can_be_part, 1, 0)",
        "so_far": "IF(can_be_part, amount, 0)",
    }
    side_exprs = {
        f"{side}_{name}": expr(f"IF({condition}, {value}, 0)")
        for name, value in sum_exprs.items()
        for side, condition in (("debit", "is_debit"), ("credit", "NOT is_debit"))
    }
    return running_sums(items, ["party_id"], OLDEST_FIRST, side_exprs).selectExpr(
        *items.columns,
        *(f"IF(is_debit, debit_{name}, credit_{name}) AS {name}" for name in sum_exprs),
        *(
            f"IF(is_debit, credit_{x}, debit_{x}) AS their_{x}"
            for x in ("turn", "so_far")
        ),
    )


def _build_probes(totals: DataFrame, parts: DataFrame) -> DataFrame:
    """Build the ranges to probe for each ``single``: ``amount`` from ``low`` on the run's side."""
    singles = totals.withColumns(
        {"is_debit": ~col("is_debit"), "single": struct("dt", "id")}
    )
    single_probes = singles.selectExpr(
        *_PROBE_COLUMNS,
        "posexplode(array(through - amount, 0, their_so_far, their_so_far - amount)) AS (n, low)",
    ).selectExpr(*_PROBE_COLUMNS, "low", "n = 0 AS in_turn")
    part_probes = (
        parts.selectExpr(
            *_SIDE_KEY,
            "so_far - amount AS start",
            "so_far AS end",
            "explode(array(their_turn, their_turn + 1)) AS turn",
        )
        .join(singles, [*_SIDE_KEY, "turn"])
        .selectExpr(*_PROBE_COLUMNS, "explode(array(start, end - amount)) AS low")
    )
    return union_all([single_probes, part_probes, _find_nearest_pairs(singles, parts)])


def _find_nearest_pairs(singles: DataFrame, parts: DataFrame) -> DataFrame:
    """Match each single to the nearest preceding adjacent pair of equal amount, and vice versa."""
    previous_parts = parts.selectExpr(
        *_SIDE_KEY, "place + 1 AS place", "so_far - amount AS low"
    )
    pairs = parts.join(previous_parts, [*_SIDE_KEY, "place"]).select(
        *_SIDE_KEY,
        *OLDEST_FIRST,
        "low",
        expr("so_far - low").try_cast(NET).alias("amount"),
    )
    timeline = previous_values(
        union_all([pairs, singles.select(*_PROBE_COLUMNS, *OLDEST_FIRST)]),
        group_by=[*_SIDE_KEY, "amount"],
        order_by=OLDEST_FIRST,
        values={"earlier_low": col("low"), "earlier_single": col("single")},
    )
    paired = timeline.withColumns(
        {x: coalesce(x, f"earlier_{x}") for x in ("low", "single")}
    )
    return paired.select(*_PROBE_COLUMNS, "low").dropna()


def _find_matching_runs(probes: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the probes that align with part boundaries, as runs from ``first`` to ``last``."""
    run_starts = parts.selectExpr(
        *_SIDE_KEY, "so_far - amount AS low", "place AS first", "dt AS first_dt"
    )
    run_ends = parts.selectExpr(
        *_SIDE_KEY, "so_far AS high", "place AS last", "struct(dt, id) AS final"
    )
    return (
        probes.withColumn("high", expr("low + amount"))
        .join(run_ends, [*_SIDE_KEY, "high"])
        .join(run_starts, [*_SIDE_KEY, "low"])
        .filter("first < last")
        .selectExpr(
            *[*_SIDE_KEY, "amount", "first", "last", "single.id AS line_id"],
            "in_turn IS NOT TRUE AS out_of_turn",
            "IF(single > final, 'collective', 'instalments') AS kind",
            "last - first + 1 AS parts",
            "datediff(greatest(final.dt, single.dt), least(first_dt, single.dt)) AS days_spanned",
        )
    )


def _resolve_candidate_conflicts(candidates: DataFrame, parts: DataFrame) -> DataFrame:
    """Return the parts of each candidate that ranks first for all of its items."""
    # Break ties by hash. Ordering by id would resolve a chain of conflicts one match per iteration.
    rank_columns = ["out_of_turn", "parts", "days_spanned", "kind", xxhash64("line_id")]
    ranked = candidates.withColumn("rank", struct(*rank_columns, "line_id", "first"))
    # Runs that share a single or a boundary always conflict. Deduplicating them first avoids
    # exploding long runs into their items many times.
    for dedup_key in ("line_id", "first", "last"):
        ranked = first_per_key(ranked, [*_SIDE_KEY, dedup_key], "rank")
    exploded = ranked.withColumn("place", explode(sequence("first", "last"))).join(
        parts.selectExpr(
            *_SIDE_KEY, "place", "id AS part_line_id", "amount AS part_amount"
        ),
        [*_SIDE_KEY, "place"],
    )
    exploded = materialize_to_parquet(exploded, "split-candidates")
    item_ranks = exploded.select(
        "rank", explode(array("line_id", "part_line_id")).alias("item")
    )
    best_ranks = item_ranks.groupBy("item").agg(F.min("rank").alias("best"))
    rejected = (
        join_summary(item_ranks, best_ranks, ["item"])
        .filter("rank != best")
        .select("rank.line_id")
    )
    return exploded.join(rejected, "line_id", "anti").select(
        *["line_id", "part_line_id", "party_id", "kind"],
        *["amount", "part_amount", "parts", "days_spanned"],
    )
