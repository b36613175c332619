import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyworks.errors import ConfigError
from tallyworks.llm import jobs
from tallyworks.llm.ordered_set import OrderedSet
from tallyworks.llm.sharding import assign_shards, pack, find_min_capacity, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import sort_rows, rows


def best_fit_decreasing(sizes, capacity):
    """Return each group's shard in descending size order, using a brute-force best-fit search."""
    free_space, shard_ids = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (remaining, shard)
            for shard, remaining in enumerate(free_space)
            if remaining >= size
        ]
        if not candidates:
            free_space.append(capacity)
        shard_ids.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[shard_ids[-1]] -= size
    return shard_ids


def count_by_size(sizes):
    unique_sizes, counts = np.unique(np.array(sizes, np.int64), return_counts=True)
    return unique_sizes[::-1], counts[::-1]


def loads(assignments):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_ordered_set_matches_reference_list_and_stays_balanced():
    rng, tree, reference_keys = random.Random(0), OrderedSet(), list(range(0, 4000, 2))
    for key in reference_keys:
        tree.add(key)
    for _ in range(3000):
        bound = rng.uniform(0, 4100)
        expected = min((key for key in reference_keys if key >= bound), default=None)
        assert tree.pop_ceiling(bound) == expected
        reference_keys = [key for key in reference_keys if key != expected] + [
            bound / 2
        ]
        tree.add(bound / 2)
    assert tree.height <= 1.45 * math.log2(len(reference_keys) + 2)


@pytest.mark.parametrize("seed", range(20))
def test_pack_matches_reference_best_fit_decreasing(seed):
    rng = random.Random(seed)
    sizes = [
        rng.randint(1, rng.choice([5, 40, 120])) for _ in range(rng.randint(0, 300))
    ]
    packing = pack(*count_by_size(sizes), 100)
    shard_ids = [shard for start, end, shard in packing.runs for _ in range(start, end)]
    assert shard_ids == best_fit_decreasing(sizes, 100) and packing.shards == len(
        set(shard_ids)
    )
    assert (
        pack(*count_by_size(sizes), find_min_capacity(*count_by_size(sizes), 8)).shards
        <= 8
    )


def test_fixed_capacity_assignment_matches_best_fit_decreasing(spark):
    texts = ["x" * (n * 7 % 50) for n in range(120)]
    group_sizes = sorted(
        ((len(text) + 1) * n for text, n in Counter(texts).items()), reverse=True
    )
    expected = Counter()
    for size, shard in zip(group_sizes, best_fit_decreasing(group_sizes, 200)):
        expected[shard] += size
    assignments = assign_shards(documents(spark, texts), capacity=200).collect()
    assert loads(assignments) == expected
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        group_sizes
    )


def test_oversized_group_gets_own_shard_and_others_stay_balanced(spark):
    texts = ["copy" * 10] * 200 + [f"{n} " * (n % 20) for n in range(400)]
    sizes = loads(assign_shards(documents(spark, texts), shards=8).collect())
    assert sizes.pop(0) == 200 * 41
    assert len(sizes) == 7 and max(sizes.values()) < 1.02 * min(sizes.values())


def test_assigns_and_writes_all_edge_case_rows(spark, odd_docs, no_docs, tmp_path):
    assignments_df = assign_shards(odd_docs, shards=3, group="source")
    assert set(loads(assignments_df.collect())) == {0, 1, 2}
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert rows(assignments_df, "doc_id", "size", "text_crc32") == sort_rows(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    write_shards(odd_docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == rows(odd_docs, "doc_id", "text")
    assert rows(written_df, "doc_id", "shard") == rows(
        assignments_df, "doc_id", "shard"
    )
    assert assign_shards(no_docs, shards=8).count() == 0


@pytest.mark.parametrize("limits", [{}, {"capacity": 5, "shards": 2}, {"shards": 0}])
def test_requires_exactly_one_positive_limit(no_docs, limits):
    with pytest.raises(ConfigError):
        assign_shards(no_docs, **limits)


def test_job_produces_eight_balanced_shards(spark, corpus):
    sizes = loads(jobs.balanced_shards(spark, corpus).collect())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )
