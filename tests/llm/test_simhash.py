import random

import numpy as np
import pytest
import xxhash

from tallyworks.llm import jobs
from tallyworks.llm.pigeonring import BUCKET_ROWS, link_fingerprints, build_ring_chains
from tallyworks.llm.simhash import group_near_duplicates, remove_near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, sort_rows, rows, settings_of


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    bits = np.array(fingerprints, np.uint64)
    within_distance = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return np.argwhere(np.triu(within_distance, 1)).tolist()


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_every_ring_has_viable_chain_within_hamming_distance(distance):
    rng = random.Random(distance)
    for _ in range(300):
        diff_mask, fixed_mask = sum(1 << b for b in rng.sample(range(64), distance)), 0
        while 64 - fixed_mask.bit_count() > distance:
            viable_chains = [
                chain
                for chain in build_ring_chains(fixed_mask, distance)
                if not diff_mask & chain.equal
                and all(
                    (diff_mask & mask).bit_count() <= max_flips
                    for mask, max_flips in chain.budgets
                )
            ]
            fixed_mask = rng.choice(viable_chains).equal


@pytest.mark.parametrize("bucket_rows", [BUCKET_ROWS, 100])
def test_connected_components_match_all_pairs_comparison(spark, bucket_rows):
    rng = random.Random(1)
    # Skew one bucket with unrelated fingerprints and others with near-duplicates.
    key_mask = build_ring_chains(0, 4)[0].equal
    fingerprints = {
        rng.getrandbits(64) | key_mask * (n % 3 > 0) for n in range(450)
    } | {0, 2**64 - 1}
    for base, n_variants in [
        (rng.getrandbits(64), 600),
        *((fingerprint, 2) for fingerprint in sorted(fingerprints)),
    ]:
        for _ in range(n_variants):
            fingerprints.add(
                base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(3, 6)))
            )
    fingerprints = sorted(fingerprints)
    nodes = list(map(signed, fingerprints))
    fingerprints_df = make_df(spark, "fingerprint long", zip(nodes))
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        edges = rows(link_fingerprints(fingerprints_df, 4, bucket_rows))
    expected = [
        (nodes[i], nodes[j]) for i, j in find_near_duplicate_pairs(fingerprints)
    ]
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, expected
    )


def test_fingerprints_and_groups_edge_case_rows(odd_docs, no_docs):
    grouped_df = group_near_duplicates(odd_docs)
    component_ids = [1, 1, 1, 4, 5, 5, 6, 6, None, None, 1, 5, -8, 2**62]
    assert rows(grouped_df, "doc_id", "fingerprint", "component_id") == sort_rows(
        (doc_id, signed(simhash(text)), component_id)
        for (doc_id, text, _), component_id in zip(EDGE_CASE_ROWS, component_ids)
    )
    assert remove_near_duplicates(no_docs).count() == 0


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = remove_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert rows(deduplicated_df, "doc_id") == sort_rows(
        zip([None, None, -8, 1, 4, 5, 6, 6, 2**62])
    )


def test_removes_near_duplicate_and_keeps_unrelated_document(spark):
    text = generate_text(3000, 1)
    assert (simhash(text) ^ simhash(text + " Read on.")).bit_count() <= 4
    docs = documents(
        spark, [generate_text(3000, 2), text, text.replace("\n", "  ") + " READ on."]
    )
    assert rows(remove_near_duplicates(docs), "doc_id") == [(0,), (1,)]


def test_job_matches_brute_force(spark, corpus):
    texts = rows(jobs.read_table(spark, corpus, "documents"), "doc_id", "text")
    fingerprints = [simhash(text) for _, text in texts]
    components = find_connected_components(
        range(len(texts)), find_near_duplicate_pairs(fingerprints)
    )
    assert rows(jobs.near_duplicate_groups(spark, corpus)) == [
        (doc_id, f"{fingerprints[i]:016x}", texts[min(components[i])][0])
        for i, (doc_id, _) in enumerate(texts)
    ]
