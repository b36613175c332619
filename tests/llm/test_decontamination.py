import random
import re

import numpy as np
import pytest

from tallyworks.llm import jobs
from tallyworks.llm.alignment import align, compute_score_upper_bounds
from tallyworks.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, generate_words
from tests.support import make_df, sort_rows, rows

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    generate_words(length, 100 + length) for length in (5, 12, 20, 30, 45)
]


def smith_waterman(item, text):
    best_score, row = 0, [0] * (len(text) + 1)
    for item_term in item:
        prev_row, row = row, [0]
        for i, text_term in enumerate(text):
            diagonal_score = prev_row[i] + (2 if item_term == text_term else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


def apply_random_edits(item, edit_rate, rng):
    """Return a copy of ``item`` with word substitutions, deletions and insertions at ``edit_rate``."""
    edited = list(item[:3])
    for word in item[3:]:
        edited += (
            rng.choice([["other"], [], [word, "more"]])
            if rng.random() < edit_rate
            else [word]
        )
    return edited


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, BENCHMARK_ITEMS)))


def test_align_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, text = (rng.integers(0, 4, rng.integers(0, size)) for size in (12, 30))
        score, start, end = align(item, text)
        assert (
            score == smith_waterman(item, text) == smith_waterman(item, text[start:end])
        )


def test_alignment_score_never_exceeds_upper_bound():
    rng = np.random.default_rng(1)
    for _ in range(500):
        vocabulary = rng.integers(0, 2**64, rng.integers(2, 20), np.uint64)
        item, *passages = (
            rng.choice(vocabulary, rng.integers(1, 25)) for _ in range(5)
        )
        bounds = compute_score_upper_bounds(
            item, np.concatenate(passages), np.array(list(map(len, passages)))
        )
        assert all(bounds >= [smith_waterman(item, passage) for passage in passages])


def test_upper_bound_penalises_unmatched_and_reordered_terms():
    passages = np.array([[1, 2, 3, 4], [9, 9, 9, 9], [1, 2, 9, 4], [4, 3, 2, 1]])
    assert list(
        compute_score_upper_bounds(passages[0], passages.ravel(), np.full(4, 4))
    ) == [8, 0, 5, 5]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=400)]
)
def test_find_leaks_matches_brute_force_alignment(spark, benchmark, search):
    rng = random.Random(2)
    texts = [
        generate_words(rng.randrange(60), n)
        + apply_random_edits(BENCHMARK_ITEMS[n % 5], n % 7 / 10, rng)
        + generate_words(n % 40, -n)
        for n in range(70)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (score := smith_waterman(item, text)) >= search.needed_score(len(item))
    ]
    docs = documents(spark, [", ".join(text).upper() for text in texts])
    assert 40 < len(expected) < 70
    assert (
        rows(find_leaks(docs, benchmark, search), "doc_id", "item_id", "score")
        == expected
    )


def test_finds_item_with_no_rare_ngrams(spark, benchmark):
    quotes = [BENCHMARK_ITEMS[4], *[BENCHMARK_ITEMS[4][20:]] * 149]
    texts = [
        " ".join(generate_words(10, seed) + quote)
        for seed, quote in enumerate(quotes, 1000)
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark)
    assert rows(leaks_df, "first_term", "end_term") == [(10, 35)] * 149 + [(10, 55)]


@pytest.mark.parametrize(("n_edited", "n_verbatim"), [(1000, 0), (1, 1000)])
def test_finds_edited_copy_regardless_of_leak_frequency(
    spark, benchmark, n_edited, n_verbatim
):
    # Synthetic near-duplicate: replace every seventh word of the item.
    edited = [
        "other" if i % 7 == 6 else word for i, word in enumerate(BENCHMARK_ITEMS[4])
    ]
    quotes = [edited] * n_edited + [BENCHMARK_ITEMS[4]] * n_verbatim
    texts = [
        (*generate_words(n % 5, 1), *quote, *generate_words(10, 2))
        for n, quote in enumerate(quotes)
    ]
    scores = {
        text: [smith_waterman(item, text) for item in BENCHMARK_ITEMS]
        for text in set(texts)
    }
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, score in enumerate(scores[text])
        if score >= LeakSearchConfig().needed_score(len(BENCHMARK_ITEMS[item_id]))
    ]
    leaks_df = find_leaks(documents(spark, map(" ".join, texts)), benchmark)
    assert len(expected) == len(texts)
    assert rows(leaks_df, "doc_id", "item_id", "score") == expected


def test_flags_edge_case_rows_based_on_their_own_text(spark, odd_docs, no_docs):
    long_text = EDGE_CASE_ROWS[-1][1]
    items = [
        (1, generate_text(60, 5)),
        (1, generate_text(60, 5)),
        (None, generate_text(50, 8)),
        (2, generate_text(70, 6)),
    ]
    items += [(3, long_text[-200:]), (4, None), (5, ""), (6, "One")]
    leaks_df = find_leaks(odd_docs, make_df(spark, BENCHMARK_SCHEMA, items))
    flagged_df = flag_contaminated(odd_docs, leaks_df)
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    assert rows(flagged_df.filter("contaminated"), "doc_id", "item_id", "n_items") == [
        (None, None, 1),
        (5, 1, 1),
        (5, 1, 1),
        (6, 2, 1),
        (7, 1, 1),
        (2**62, 3, 1),
    ]
    clean_df = remove_contaminated(odd_docs, leaks_df)
    assert clean_df.columns == odd_docs.columns
    assert rows(clean_df, "doc_id") == sort_rows(zip([None, None, -8, 1, 2, 3, 4, 6]))
    assert find_leaks(odd_docs, make_df(spark, BENCHMARK_SCHEMA, [])).count() == 0
    assert find_leaks(no_docs, make_df(spark, BENCHMARK_SCHEMA, items)).count() == 0


def test_job_flags_only_documents_containing_benchmark_items(spark, sample_tables):
    def normalise_text(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    data_dir = str(sample_tables / "sf0.01")
    items = [
        normalise_text(text)
        for (text,) in rows(jobs.read_table(spark, data_dir, "benchmark"), "text")
    ]
    texts = rows(jobs.read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (doc_id, any(map(normalise_text(text).__contains__, items)))
        for doc_id, text in texts
    ]
    assert (
        rows(jobs.benchmark_contamination(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
