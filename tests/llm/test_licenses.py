import random
import re

import pytest

from tallyworks.errors import ConfigError
from tallyworks.llm import jobs
from tallyworks.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tallyworks.llm.licenses import MatchConfig, find_notices, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_executed_plan, rows


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_containment(texts):
    """Return the best containment of at least 0.8 per (doc_id, license), checking every template."""
    max_containment = {}
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in texts):
        for template in STANDARD_TEMPLATES:
            template_shingles = shingles(template.text)
            key = (doc_id, template.license)
            if (
                containment := len(template_shingles & doc_shingles)
                / len(template_shingles)
            ) >= 0.8:
                max_containment[key] = max(containment, max_containment.get(key, 0))
    return max_containment


def test_lsh_search_matches_brute_force(spark):
    rng, texts = random.Random(3), []
    for seed, template in enumerate(STANDARD_TEMPLATES * 2):
        notice = template.text.split()
        if seed >= len(STANDARD_TEMPLATES):
            notice[rng.randrange(len(notice))] = "altered"
        prefix, suffix = (
            generate_text(rng.choice([0, rng.randrange(800)]), seed) for _ in range(2)
        )
        texts.append(
            f"{prefix} {rng.choice([' ', ' * ']).join(notice).upper()} {suffix}"
        )
    actual = find_notices(documents(spark, texts)).collect()
    expected = brute_force_containment(enumerate(texts))
    assert {(row.doc_id, row.license): row.containment for row in actual} == expected


def test_finds_notice_at_every_offset_around_passage_boundary(spark):
    template = LicenseTemplate("X", "X", "restricted", "one two three four five six")
    texts = [f"{'pad ' * offset}{template.text}" for offset in range(80)]
    notices_df = find_notices(documents(spark, texts), [template])
    assert rows(notices_df, "doc_id", "end_word") == [
        (offset, offset + 6) for offset in range(80)
    ]


def test_scattered_shingles_do_not_match(spark):
    text = f"Released under the {generate_text(900, 1)} under the MIT {generate_text(900, 2)} the MIT License"
    assert find_notices(documents(spark, [text])).count() == 0


def test_lsh_collision_probability_meets_min_recall():
    config = MatchConfig()
    collision_probability = (
        1 - (1 - config.min_similarity**config.rows_per_band) ** config.bands
    )
    assert collision_probability >= config.min_recall


def test_distinguishes_versions_and_reports_dual_licenses(spark):
    texts = [
        f"Licensed under the GNU General Public License, version {n}." for n in (2, 3)
    ]
    texts.append(
        "Released under the MIT License. Licensed under the Apache License 2.0"
    )
    scanned_df = scan_licenses(documents(spark, texts))
    assert rows(scanned_df, "doc_id", "license", "licenses") == [
        (0, "GPL-2.0", ["GPL-2.0"]),
        (1, "GPL-3.0", ["GPL-3.0"]),
        (2, "MIT", ["Apache-2.0", "MIT"]),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )


def test_returns_one_result_per_edge_case_row(spark, odd_docs, no_docs):
    with_notice_df = odd_docs.selectExpr(
        "* EXCEPT (text)", "concat(text, ' All rights reserved') AS text"
    )
    actual = rows(scan_licenses(with_notice_df), "license")
    assert actual == [(None,)] * 2 + [("All-Rights-Reserved",)] * (
        len(EDGE_CASE_ROWS) - 2
    )
    short_templates = [
        LicenseTemplate("X", "X", "restricted", "One"),
        LicenseTemplate("Y", "Y", "restricted", None),
    ]
    assert rows(scan_licenses(odd_docs, short_templates), "licenses") == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(no_docs).count() == 0


def test_rejects_templates_too_large_to_broadcast(no_docs):
    with pytest.raises(ConfigError):
        find_notices(
            no_docs, [LicenseTemplate("X", "X", "restricted", "word " * 300_000)]
        )


def test_job_reports_license_for_every_notice(spark, corpus):
    texts = rows(jobs.read_table(spark, corpus, "documents"), "doc_id", "text")
    expected = sorted(
        key
        for key, containment in brute_force_containment(texts).items()
        if containment == 1
    )
    actual_df = jobs.license_scan(spark, corpus).selectExpr(
        "doc_id", "explode(licenses)"
    )
    assert expected and rows(actual_df) == expected
