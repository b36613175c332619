import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyworks.errors import ConfigError
from tallyworks.llm import jobs
from tallyworks.llm.token_counts import (
    BOUNDARY_RULES,
    count_by_field,
    count_by_paragraph,
    count_by_section,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import make_df, sort_rows, rows

SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def token_share_in_section(rule, token_span, section_start, section_end):
    token_start, token_end = token_span
    if rule == "proportional":
        return max(min(token_end, section_end) - max(token_start, section_start), 0) / (
            token_end - token_start
        )
    anchor_offsets = {
        "first_character": token_start,
        "last_character": token_end - 1,
        "middle_character": (token_start + token_end - 1) // 2,
    }
    return section_start <= anchor_offsets[rule] < section_end


@pytest.mark.parametrize("rule", BOUNDARY_RULES)
def test_section_counts_match_brute_force(spark, tokenizer, rule):
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    records = []
    expected = []
    for doc_id in range(25):
        text = f"international 😀日本 {generate_text(20, doc_id)} understanding"
        section_spans = [
            sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(6)
        ] + [(2, 5)]
        records.append((doc_id, text, [("part", *span) for span in section_spans]))
        token_spans = reference_tokenizer.encode(text).offsets
        for section_no, (start, end) in enumerate(section_spans):
            n_crossing = sum(
                0 < token_share_in_section("proportional", span, start, end) < 1
                for span in token_spans
            )
            n_tokens = sum(
                token_share_in_section(rule, span, start, end) for span in token_spans
            )
            expected.append(
                (
                    doc_id,
                    section_no,
                    n_crossing,
                    len(token_spans),
                    pytest.approx(n_tokens),
                )
            )
    counts_df = count_by_section(
        make_df(spark, SECTIONED_DOCUMENT_SCHEMA, records),
        col("parts"),
        tokenizer,
        rule,
    )
    assert (
        rows(counts_df, "doc_id", "section_no", "n_crossing", "doc_tokens", "n_tokens")
        == expected
    )


def test_token_spanning_two_fields_is_counted_once(spark, tokenizer):
    records = [(1, "inter", "national"), (2, None, "x")]
    input_df = make_df(spark, "doc_id long, a string, b string", records)
    counts_df = count_by_field(input_df, ["a", "b"], tokenizer, separator="")
    assert rows(counts_df, "doc_id", "section", "n_crossing", "n_tokens") == [
        (1, "a", 1, 0.0),
        (1, "b", 1, 1.0),
        (2, "a", 0, 0.0),
        (2, "b", 0, 1.0),
    ]


def test_clamps_null_and_invalid_section_bounds(spark, tokenizer):
    sections = [("all", None, None), ("beyond", -5, 99), ("backwards", 6, 2), None]
    records = [(1, "one two", sections), (2, "three", None), (3, None, sections[:1])]
    counts_df = count_by_section(
        make_df(spark, SECTIONED_DOCUMENT_SCHEMA, records), col("parts"), tokenizer
    )
    assert rows(counts_df, "doc_id", "section_no", "n_tokens") == [
        (1, 0, 2.0),
        (1, 1, 2.0),
        (1, 2, 0.0),
        (1, 3, 2.0),
        (3, 0, 0.0),
    ]


def test_edge_case_paragraph_counts_sum_to_document_totals(
    odd_docs, no_docs, tokenizer
):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    expected = Counter()
    actual = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        expected[doc_id] += len(reference_tokenizer.encode(text or ""))
    paragraph_counts = count_by_paragraph(odd_docs, tokenizer).collect()
    for row in paragraph_counts:
        actual[row.doc_id] += row.n_tokens
    assert actual == expected
    assert sum(row.section == "lead" for row in paragraph_counts) == len(EDGE_CASE_ROWS)
    assert count_by_paragraph(no_docs, tokenizer).count() == 0


def test_job_document_totals_match_reference_tokenizer(spark, corpus, tokenizer):
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    texts = rows(jobs.read_table(spark, corpus, "documents"), "doc_id", "text")
    totals_df = (
        jobs.paragraph_token_counts(spark, corpus).groupBy("doc_id").sum("n_tokens")
    )
    assert rows(totals_df) == sort_rows(
        (doc_id, len(reference_tokenizer.encode(text))) for doc_id, text in texts
    )


def test_rejects_unknown_boundary_rule(no_docs, tokenizer):
    with pytest.raises(ConfigError, match="boundary rule"):
        count_by_paragraph(no_docs, tokenizer, "nearest")
