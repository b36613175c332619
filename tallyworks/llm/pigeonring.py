"""Link all 64-bit fingerprints within a Hamming distance using the pigeonring principle.

The bits are arranged as a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits,
some segment starts a chain whose first ``k`` segments differ in at most ``k * d / m`` bits, for all
``k`` (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018). With
``m = 2d + 1`` the budget of the first two segments is zero, so they serve as a bucket key. Within a
bucket, longer chain prefixes filter the candidate pairs before the full distance check.

A bucket that is too large for one task is never truncated. Its members share the key, so they can
only differ in the remaining bits, which form a new ring that splits the bucket recursively. This
keeps the work linear in corpus size. It doesn't help with large clusters of near-duplicates, which
share most remaining bits too. Such a bucket is salted into tiles instead, each sized for one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    pmod,
    xxhash64,
)

from tallyworks.llm.frames import broadcast_if_small
from tallyworks.operators.keyed import union_all
from tallyworks.session import materialize_to_parquet

BUCKET_ROWS = 8192

_ALL_BITS = (1 << 64) - 1
_BUCKET_KEY = ["chain", "key"]
_PARENT_BUCKET_COLUMNS = ["ring", "ring_key", "ring_size"]
# A split is only worth its extra rows if at most this fraction of a bucket's comparisons remains.
_MAX_SPLIT_PAIR_RATIO = 0.25


class Chain(NamedTuple):
    """Constraints on differing bits for consecutive ring segments from a given start segment."""

    #: Mask of the bits that must match, including those fixed by parent buckets.
    equal: int
    #: (bit mask, maximum differing bits) for chain prefixes of increasing length.
    budgets: tuple[tuple[int, int], ...]


def build_ring_chains(fixed_mask: int, max_distance: int) -> list[Chain]:
    """Build one chain per segment of the ring formed by the bits outside ``fixed_mask``."""
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    n_segments = min(2 * max_distance + 1, len(free_bits))
    segments = [sum(free_bits[start::n_segments]) for start in range(n_segments)]
    chains = []
    for start in range(n_segments):
        prefixes = accumulate(segments[start:] + segments[:start])
        # Keep only the longest prefix per budget, since its constraint implies the shorter ones.
        by_budget = {
            k * max_distance // n_segments: mask for k, mask in enumerate(prefixes, 1)
        }
        budgets = tuple(
            (mask, budget)
            for budget, mask in by_budget.items()
            if 0 < budget < max_distance
        )
        chains.append(Chain(fixed_mask | by_budget[0], budgets))
    return chains


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within the distance.

    ``fingerprints`` is a materialized table with one ``fingerprint`` column of distinct longs. Each
    task reduces its pairs to a spanning forest, so the edge count scales with rows, not pairs.
    """
    # A bucket of more than 2 ** max_distance members has enough bits left to form another ring.
    bucket_rows = max(bucket_rows, 1 << max_distance)
    chains, entries = _assign_buckets(
        fingerprints.withColumn("ring", lit(0)), {0: 0}, max_distance
    )
    edge_dfs = []
    while True:
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = materialize_to_parquet(
            bucket_sizes.filter(col("count") > bucket_rows), "crowded-buckets"
        )
        fixed_masks = {
            i: chains[i].equal
            for (i,) in oversized.select("chain").distinct().collect()
        }
        if not fixed_masks:
            return union_all(
                [*edge_dfs, _link_in_buckets(entries, chains, max_distance)]
            )

        oversized = broadcast_if_small(oversized)
        members = entries.join(oversized, _BUCKET_KEY).select(
            *_BUCKET_KEY, "count", "fingerprint"
        )
        members = materialize_to_parquet(
            members.toDF(*_PARENT_BUCKET_COLUMNS, "fingerprint"), "crowds"
        )
        child_chains, child_entries = _assign_buckets(
            members, fixed_masks, max_distance
        )
        splittable = broadcast_if_small(
            materialize_to_parquet(
                _find_splittable_buckets(child_entries), "split-buckets"
            )
        )
        tiles = _tile_large_buckets(
            members.join(splittable, _PARENT_BUCKET_COLUMNS, "left_anti"), bucket_rows
        )
        leaf_entries = union_all(
            [entries.join(oversized, _BUCKET_KEY, "left_anti"), tiles]
        )
        edge_dfs.append(_link_in_buckets(leaf_entries, chains, max_distance))
        chains, entries = child_chains, child_entries.join(
            splittable, _PARENT_BUCKET_COLUMNS, "left_semi"
        )


def _assign_buckets(
    members: DataFrame, fixed_masks: Mapping[int, int], max_distance: int
) -> tuple[list[Chain], DataFrame]:
    """Explode each member into one row per chain of its ``ring``, given each ring's fixed bits."""
    chains = []
    masks = [[] for _ in range(max(fixed_masks) + 1)]
    for ring, fixed_mask in fixed_masks.items():
        for chain in build_ring_chains(fixed_mask, max_distance):
            signed_mask = chain.equal - (chain.equal >> 63 << 64)
            masks[ring].append({"chain": len(chains), "mask": signed_mask})
            chains.append(chain)
    masks_by_ring = from_json(
        lit(json.dumps(masks)), "array<array<struct<chain: int, mask: long>>>"
    )
    entries = members.select("*", inline(get(masks_by_ring, "ring")))
    return chains, entries.withColumn("key", expr("fingerprint & mask")).drop("mask")


def _find_splittable_buckets(child_entries: DataFrame) -> DataFrame:
    """Return the oversized buckets for which splitting leaves far fewer candidate pairs."""
    pair_ratio = F.sum((col("count") / col("ring_size")) ** 2)
    by_parent = (
        child_entries.groupBy(*_PARENT_BUCKET_COLUMNS, *_BUCKET_KEY)
        .count()
        .groupBy(*_PARENT_BUCKET_COLUMNS)
    )
    return by_parent.agg(pair_ratio.alias("left")).filter(
        col("left") <= _MAX_SPLIT_PAIR_RATIO
    )


def _tile_large_buckets(members: DataFrame, bucket_rows: int) -> DataFrame:
    """Hash-partition each oversized bucket into blocks and create one bucket per pair of blocks."""
    return (
        members.withColumn("blocks", ceil(2 * col("ring_size") / bucket_rows))
        .withColumn("own", pmod(xxhash64("fingerprint"), col("blocks")))
        .withColumn(
            "other", expr("explode(array_remove(sequence(0, blocks - 1), own))")
        )
        .selectExpr(
            "ring AS chain",
            "xxhash64(ring_key, least(own, other), greatest(own, other)) AS key",
            "fingerprint",
        )
    )


def _link_in_buckets(
    entries: DataFrame, chains: list[Chain], max_distance: int
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chain_id, keys, fingerprints in _rebatch_by_bucket(batches):
            bucket_sizes = np.searchsorted(keys, keys, "right") - np.searchsorted(
                keys, keys
            )
            fingerprints = fingerprints[np.argsort(bucket_sizes, kind="stable")]
            bits = fingerprints.view(np.uint64)
            roots = _find_component_roots(
                len(keys),
                _find_close_pairs(
                    bits, np.sort(bucket_sizes), chains[chain_id], max_distance
                ),
            )
            is_child = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"a": fingerprints[is_child], "b": fingerprints[roots[is_child]]}
            )

    return (
        entries.repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY, "fingerprint")
        .select(*_BUCKET_KEY, "fingerprint")
        .mapInArrow(link_partition, "a long, b long")
    )


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rebatch sorted entries so that each batch holds complete buckets of a single chain."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_bucket_start = np.argmax((buffer[:2] == buffer[:2, -1:]).all(axis=0))
        complete = buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
        for chunk in np.split(
            complete, np.flatnonzero(np.diff(complete[0])) + 1, axis=1
        ):
            if chunk.size:
                yield chunk[0, 0], chunk[1], chunk[2]
    if buffer.size:
        yield buffer[0, 0], buffer[1], buffer[2]


def _find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, chain: Chain, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs within each bucket, at index offset 1, then 2, and so on.

    Buckets are sorted by ``bucket_sizes``, so those larger than the current offset always form a
    suffix. A pair spanning two adjacent buckets only passes if it is also within ``max_distance``.
    """
    limits = [
        (np.uint64(mask), budget)
        for mask, budget in (*chain.budgets, (_ALL_BITS, max_distance))
    ]
    for offset in range(1, bucket_sizes[-1]):
        start = np.searchsorted(bucket_sizes, offset, "right")
        diff_bits = fingerprints[start:-offset] ^ fingerprints[start + offset :]
        candidates = None
        for prefix_mask, budget in limits:
            matches = np.flatnonzero(
                np.bitwise_count(diff_bits & prefix_mask) <= budget
            )
            diff_bits = diff_bits[matches]
            candidates = matches if candidates is None else candidates[matches]
        yield start + candidates, start + candidates + offset


def _find_component_roots(
    n_nodes: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, by union-find on ``pairs``."""
    roots = np.arange(n_nodes)
    for a, b in pairs:
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(compressed := roots[roots], roots):
                roots = compressed
    return roots
