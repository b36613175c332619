"""Assign indivisible groups of documents to shards using best-fit decreasing bin packing.

Groups are processed from largest to smallest, and each goes to the fullest shard it fits in, or to
a new one. The algorithm is sequential, but depends only on the histogram of group sizes. Spark
therefore ranks the groups and counts them by size, the packing runs on that histogram, and the
resulting rank ranges for each shard are joined back. The result is identical to packing the groups
one at a time.

Groups of ``n`` distinct sizes hold at least ``n * n / 2`` bytes. The histogram therefore has at
most 15 million pairs of integers for 100 TB, and far fewer for any real corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, desc, length, lit, md5, unhex

from tallyworks.errors import ConfigError
from tallyworks.llm.frames import DOC_KEY_COLUMNS, compute_doc_key, range_join
from tallyworks.llm.ordered_set import OrderedSet
from tallyworks.operators.keyed import join_summary
from tallyworks.operators.ordered import number_rows
from tallyworks.session import materialize_to_parquet, create_small_dataframe

_RANKS_PER_CELL = 1024


class Packing(NamedTuple):
    """The shard count, and (start rank, end rank, shard) for each run of consecutive groups."""

    shards: int
    runs: list[tuple[int, int, int]]


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str = "text",
) -> DataFrame:
    """Assign each row to a shard, keeping rows with the same ``group`` together.

    Pass either a ``capacity`` in bytes, to fill as few shards as possible, or a number of
    ``shards``, to search for a capacity that just fits and so balance their sizes. A row's size
    is its text's UTF-8 byte length plus one. A group exceeding the capacity gets its own shard.

    Returns ``doc_id``, ``text_hash``, ``size``, ``text_crc32`` (for verifying a shard), a 0-based
    ``shard``, and ``slot``, the row's contiguous 0-based index in its shard, ordered by ``doc_id``.

    Edge cases: a null text has size 1 and checksum 0, and null group keys form one group. Ties are
    broken by hash for equally sized groups, and by shard number for equally full shards. Null ids
    sort first, and duplicate rows get consecutive slots. Other columns are ignored. With few or no
    groups, the last shards stay empty.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ConfigError(
            "Give either a positive capacity or a positive number of shards"
        )
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    group_key = (col(group) if isinstance(group, str) else group).cast("string")
    rows = docs.select(
        *compute_doc_key(),
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(md5(group_key)).alias("digest"),
    )
    rows = materialize_to_parquet(rows, "shard-rows")
    groups = materialize_to_parquet(
        rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "groups"
    )

    histogram = (
        groups.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    sizes = histogram["bytes"].to_numpy()
    counts = histogram["count"].to_numpy()
    packing = pack(sizes, counts, capacity or find_min_capacity(sizes, counts, shards))
    rank_ranges = create_small_dataframe(
        docs.sparkSession, packing.runs, "range_start long, range_end long, shard int"
    )

    ranked = number_rows(groups, [desc("bytes"), "digest"], "rank", after=-1).rows
    group_shards = range_join(ranked, "rank", rank_ranges, _RANKS_PER_CELL).select(
        "digest", "shard"
    )
    assigned = materialize_to_parquet(
        join_summary(rows, group_shards, ["digest"]).drop("digest"), "placed-rows"
    )
    numbered = number_rows(assigned, ["shard", *DOC_KEY_COLUMNS], "place").rows
    shard_offsets = numbered.groupBy("shard").agg(F.min("place").alias("first_place"))
    return join_summary(numbered, shard_offsets, ["shard"]).select(
        *assigned.columns, (col("place") - col("first_place")).alias("slot")
    )


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ids and texts as Parquet partitioned by shard, with files and rows in slot order.

    A large shard is written by several tasks.
    """
    doc_shards = assignment.groupBy(*DOC_KEY_COLUMNS).agg(F.min("shard").alias("shard"))
    (
        join_summary(
            docs.select(*compute_doc_key(), "text"),
            doc_shards,
            DOC_KEY_COLUMNS,
            "inner",
        )
        .repartitionByRange("shard", *DOC_KEY_COLUMNS)
        .sortWithinPartitions("shard", *DOC_KEY_COLUMNS)
        .write.partitionBy("shard")
        .parquet(output_dir)
    )


def pack(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> Packing:
    """Run best-fit decreasing on ``counts[i]`` groups of ``sizes[i]`` bytes, sizes descending.

    A shard that receives a group is also the best fit for the next group of that size, so it is
    assigned as many of them as fit in one step.
    """
    open_shards = OrderedSet()
    runs = []
    n_shards = 0
    rank = 0
    for size, n_remaining in zip(map(int, sizes), map(int, counts)):
        while n_remaining:
            free_bytes, shard = open_shards.pop_ceiling((size, 0)) or (
                capacity,
                n_shards,
            )
            n_shards = max(n_shards, shard + 1)
            n_assigned = min(n_remaining, max(free_bytes // size, 1))
            if free_bytes > n_assigned * size:
                open_shards.add((free_bytes - n_assigned * size, shard))
            start_rank = runs.pop()[0] if runs and runs[-1][2] == shard else rank
            rank = rank + n_assigned
            n_remaining = n_remaining - n_assigned
            runs.append((start_rank, rank, shard))
    return Packing(n_shards, runs)


def find_min_capacity(sizes: np.ndarray, counts: np.ndarray, shards: int) -> int:
    """Find a capacity at which the groups fit into ``shards``, but would not with one byte less.

    The search starts from the average shard size, excluding oversized groups and their shards.
    """
    remaining_bytes = int(sizes @ counts)
    remaining_shards = shards
    for size, count in zip(map(int, sizes), map(int, counts)):
        if size * remaining_shards <= remaining_bytes or count >= remaining_shards:
            break
        remaining_bytes = remaining_bytes - size * count
        remaining_shards = remaining_shards - count

    def fits(capacity: int) -> bool:
        return pack(sizes, counts, capacity).shards <= shards

    lower_bound = max(remaining_bytes - 1, 0) // remaining_shards
    step = 1
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, step * 2
    while step > 1:
        step //= 2
        lower_bound += 0 if fits(lower_bound + step) else step
    return lower_bound + 1
