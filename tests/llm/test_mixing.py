import re
from collections import Counter, defaultdict

import pytest

from tallyworks.llm import jobs
from tallyworks.llm.duckdb_sql import SOURCE_TARGETS_SQL
from tallyworks.llm.mixing import (
    sample_documents,
    plan_mix,
    schedule_blocks,
    compute_token_allocations,
    weights_by_name,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_df,
    rows,
    settings_of,
)

SOURCE_WEIGHTS = {"web": 1, "books": 2, "code": 5, "spam": 0, None: 2}


@pytest.fixture(scope="module")
def docs(spark):
    sources = (
        ["web"] * 140 + ["books"] * 30 + ["code"] * 10 + ["spam"] * 10 + [None] * 10
    )
    records = [
        (doc_id, "word " * (doc_id % 10 + 1), source)
        for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, "doc_id long, text string, source string", records)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, weights_by_name(SOURCE_WEIGHTS), block_tokens=8)


def test_schedule_matches_van_der_corput_sequence_ranked_per_source(spark):
    ranges = [("a", 0, 500), ("empty", 500, 500), (None, 500, 507), ("b", 507, 700)]
    points = [int(f"{i:010b}"[::-1], 2) for i in range(1024)]
    slot_sources = [
        source
        for point in points
        for source, start, end in ranges
        if start <= point < end
    ]
    expected = [
        (slot, source, slot_sources[:slot].count(source))
        for slot, source in enumerate(slot_sources)
    ]
    sources_df = make_df(
        spark, "source string, range_start long, range_end long", ranges
    )
    assert rows(schedule_blocks(sources_df)) == expected
    proportions = {source: (end - start) / 700 for source, start, end in ranges}
    assert (
        max(abs(block - slot * proportions[source]) for slot, source, block in expected)
        < 4
    )


def test_redistributes_capped_source_shortfall_by_weight(mix):
    # Of the 1,100-word budget, code and the null source are capped at 165 each. The remainder is
    # split 1:2 between web and books, until books reaches its cap of 495.
    targets = {"web": 275, "books": 495, "code": 165, "spam": 0, None: 165}
    assert dict(rows(mix.sources, "source", "target")) == targets
    allocations_df = compute_token_allocations(mix)
    assert dict(rows(allocations_df.groupBy("source").sum("taken"))) == targets
    assert allocations_df.where("taken > 3 * size").count() == 0
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(allocations_df)
    )


def test_blocks_are_filled_from_one_source_and_documents_are_contiguous(mix):
    blocks = defaultdict(list)
    tokens_by_doc_epoch = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "position").collect():
        assert piece.position == sum(
            prev_piece.tokens for prev_piece in blocks[piece.slot]
        )
        assert piece.first_token == sum(tokens_by_doc_epoch[piece.doc_id, piece.epoch])
        blocks[piece.slot].append(piece)
        tokens_by_doc_epoch[piece.doc_id, piece.epoch].append(piece.tokens)
    assert list(blocks) == list(range(len(blocks)))
    assert all(len({piece.source for piece in block}) == 1 for block in blocks.values())
    block_size_counts = Counter(
        sum(piece.tokens for piece in block) for block in blocks.values()
    )
    assert block_size_counts == {8: len(blocks) - 4, 275 % 8: 1, 495 % 8: 1, 165 % 8: 2}


def test_mix_depends_on_seed_but_not_partitioning(spark, docs, mix):
    with settings_of(spark, {"spark.sql.shuffle.partitions": "1"}):
        same_seed_mix, different_seed_mix = (
            plan_mix(
                docs.repartition(3),
                weights_by_name(SOURCE_WEIGHTS),
                block_tokens=8,
                seed=seed,
            )
            for seed in (0, 1)
        )
    assert (
        rows(same_seed_mix.pieces)
        == rows(mix.pieces)
        != rows(different_seed_mix.pieces)
    )


def test_document_sample_counts_match_token_allocations(docs, mix):
    expected = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in compute_token_allocations(mix).collect()
    }
    actual = Counter(row.doc_id for row in sample_documents(docs, mix).collect())
    assert actual == Counter(expected)


def test_mix_handles_edge_case_rows(odd_docs, no_docs):
    edge_case_mix = jobs.plan_standard_mix(odd_docs)
    allocations = compute_token_allocations(edge_case_mix).collect()
    assert (
        len(allocations) == len(EDGE_CASE_ROWS)
        and sum(row.taken - row.size for row in allocations) == 0
    )
    assert all(row.taken == 3 * row.size for row in allocations if row.source != "a")
    mixed_df = sample_documents(odd_docs, edge_case_mix)
    assert mixed_df.columns == odd_docs.columns
    sample_counts = Counter(
        row.doc_id for row in mixed_df.where("source IS DISTINCT FROM 'a'").collect()
    )
    assert sample_counts == {4: 3, 5: 6, 6: 3, None: 6, 7: 3, -8: 3}
    assert sample_documents(no_docs, jobs.plan_standard_mix(no_docs)).count() == 0


def test_job_matches_reference_sql_and_meets_source_targets(spark, corpus):
    mixed_df = jobs.source_mix(spark, corpus)
    targets_df = mixed_df.select("doc_id", "size", "source_size", "target")
    assert_matches_sql(targets_df, corpus, SOURCE_TARGETS_SQL)
    totals = mixed_df.groupBy("source", "target").sum("taken").collect()
    assert all(abs(allocated - target) <= 0.5 for _, target, allocated in totals)
