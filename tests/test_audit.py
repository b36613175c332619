import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tallyworks.audit.amounts import draw_audit_sample
from tallyworks.audit.duplicates import find_reversed_documents
from tallyworks.audit.party_names import cluster_duplicate_parties
from tallyworks.audit.unusual import score_document_anomalies
from tallyworks.sources.books import read_books
from tests.support import make_model, line, rows


def test_injected_anomalies_rank_highest_and_report_top_feature(spark):
    baseline = {"journal_id": "PUR", "period_id": 202403, "dt": date(2024, 3, 5)}
    documents = {id: baseline | {"dt": date(2024, 3, 4 + id % 5)} for id in range(200)}
    documents |= {
        1000: baseline,
        1001: baseline,
        1002: baseline | {"period_id": 202409},
    }
    documents |= {1003: baseline | {"dt": date(2024, 3, 10)}}
    documents |= {2000 + id: baseline | {"journal_id": "PAY"} for id in range(20)}
    history = []
    for id in documents:
        amount = 900_000 if id == 1000 else 50 + id % 200
        account = "620000" if id == 1001 or id >= 2000 else "604000"
        history += [line(id, account, amount), line(id, "440000", -amount)]

    headers = [{"id": id, **row} for id, row in documents.items()]
    ranked_df = score_document_anomalies(
        make_model(spark, document=headers, history=history)
    )
    top_df = ranked_df.filter("journal_id = 'PUR' AND journal_rank <= 4")
    assert rows(top_df, "document_id", "trait", "value") == [
        (1000, "amount", "from 316227"),
        (1001, "account", "debit 62"),
        (1002, "months_late", "6"),
        (1003, "weekday", "Sun"),
    ]
    assert set(rows(ranked_df.filter("journal_id = 'PAY'"), "score")) == {(0,)}


def test_ranks_every_document_in_edge_case_data(spark, odd_tables):
    model = read_books(spark, odd_tables)
    ranked_rows = score_document_anomalies(model).collect()
    assert sorted((row.document_id,) for row in ranked_rows) == rows(
        model.document, "id"
    )
    for journal in {row.journal_id for row in ranked_rows}:
        journal_rows = [row for row in ranked_rows if row.journal_id == journal]
        journal_rows.sort(key=lambda row: (-row.score, row.document_id))
        assert [row.journal_rank for row in journal_rows] == list(
            range(1, len(journal_rows) + 1)
        )
        assert journal_rows[-1].score >= 0


def extract_document_features(document, lines):
    """Return a document's set of values per feature. Values are only compared for equality."""
    debit, credit = (
        sum(row[side] or 0 for row in lines) for side in ("debit", "credit")
    )
    doc_date, period = document.dt, document.period_id
    months_late = None
    if doc_date and period is not None:
        months_late = (
            (period // 100 - doc_date.year) * 12 + period % 100 - doc_date.month
        )
    account_classes = {
        ((row.debit or 0) >= (row.credit or 0), row.account_id[:2]) for row in lines
    }
    scalar_features = [
        int(2 * math.log10(max(abs(debit), abs(credit), 1))),
        len(lines).bit_length(),
        debit == credit,
        doc_date and doc_date.weekday(),
        doc_date and (doc_date.day == 1, (doc_date + timedelta(1)).day == 1),
        months_late,
    ]
    return [account_classes or {None}, *({value} for value in scalar_features)]


def test_anomaly_scores_match_reference_implementation(spark, odd_tables):
    model = read_books(spark, odd_tables)
    lines = model.history.filter("account_id IS NOT NULL").collect()
    features_by_document = {
        document: extract_document_features(
            document, [row for row in lines if row.document_id == document.id]
        )
        for document in model.document.collect()
    }
    value_counts = defaultdict(Counter)
    for document, features in features_by_document.items():
        for feature_index, values in enumerate(features):
            value_counts[document.journal_id, feature_index].update(values)

    def calculate_excess_surprisal(counts, values):
        probabilities = {value: n / counts.total() for value, n in counts.items()}
        entropy = -sum(p * math.log(p) for p in probabilities.values())
        return max(0, *(-math.log(probabilities[value]) - entropy for value in values))

    expected = {
        document.id: sum(
            calculate_excess_surprisal(
                value_counts[document.journal_id, feature_index], values
            )
            for feature_index, values in enumerate(features)
        )
        for document, features in features_by_document.items()
    }
    actual = dict(rows(score_document_anomalies(model), "document_id", "score"))
    assert actual == pytest.approx(expected, abs=1e-6)


def test_reversal_matches_latest_exactly_offsetting_entry(spark):
    entries = {
        1: (0, {"61": 10, "49": -10}),
        2: (5, {"61": 10, "49": -10, "55": 0}),
        3: (5, {"61": -10, "49": 10}),
        4: (36, {"61": -10, "49": 10}),
        5: (37, {"61": -10, "49": 10}),
        6: (6, {"61": -10, "44": 10}),
        7: (6, {"61": -10}),
    }
    model = make_model(
        spark,
        document=[
            {"dt": date(2024, 1, 1) + timedelta(day_offset)}
            for day_offset, _ in entries.values()
        ],
        history=[
            line(id, *posting)
            for id, (_, net_amounts) in entries.items()
            for posting in net_amounts.items()
        ],
    )
    assert rows(find_reversed_documents(model)) == [(3, 1, 5, 10), (4, 2, 31, 10)]


def test_sampling_interval_includes_upper_boundary(spark):
    history = [line(1, "6", amount) for amount in (1, 1, 5, 1)]
    sample_df = draw_audit_sample(
        make_model(spark, document=[{"period_id": 202401}], history=history), points=4
    )
    assert rows(sample_df, "line_id", "hits") == [(1, 1), (3, 3)]


def test_clusters_names_transitively_within_edit_distance_one(spark):
    long_name = "Very long name " * 300
    names = {
        "a1": "Brasserie Nord",
        "a2": "BRASSERIE-NORT",
        "a3": "Brasserie Norte",
        "swapped": "Brasserie Nrod",
        "b1": "Mill 123",
        "b2": "mill123",
        "too short to differ": "Mill 124",
        "longer than a short one": "Mill 1234",
        "c1": "Éole 😀 Trade",
        "c2": "éole 😀 Trade",
        "d1": long_name + "x",
        "d2": long_name + "y",
        "blank": "- -",
        "also blank": "",
        "nameless": None,
    }
    parties_df = make_model(
        spark, party=[{"id": id, "name": name} for id, name in names.items()]
    ).party
    assert rows(cluster_duplicate_parties(parties_df), "party_id", "cluster_id") == [
        (id, f"{id[0]}1") for id in names if len(id) == 2
    ]


def test_detects_single_edit_at_any_position_in_long_name(spark):
    rng, names, expected = random.Random(2), {}, []
    for length in (99, 100, 101, 200, 250):
        for position in {0, 98, 99, 100, 101, 199, 200, length - 1, length} & set(
            range(length + 1)
        ):
            for edit_type, typo, n_replaced in (
                ("insert", "é", 0),
                ("replace", "é", 1),
                ("two", "éé", 1),
            ):
                name, id = (
                    "".join(rng.choices("abc", k=length)),
                    f"{length} {position} {edit_type}",
                )
                names |= {
                    id: name,
                    f"{id} again": name[:position]
                    + typo
                    + name[position + n_replaced :],
                }
                expected += (
                    [] if edit_type == "two" else [(id, id, 2), (f"{id} again", id, 2)]
                )
    parties_df = make_model(
        spark, party=[{"id": id, "name": name} for id, name in names.items()]
    ).party
    assert rows(cluster_duplicate_parties(parties_df)) == sorted(expected)
