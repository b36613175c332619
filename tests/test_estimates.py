"""Tests that compare sketch-based estimates with exact results on the same data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyworks.analytics import estimates
from tallyworks.sources.books import read_books
from tests.support import make_model, line, rows


@pytest.fixture(scope="module", params=["odd", "large"])
def model(request, spark, odd_tables):
    """Return an edge-case model, or one large enough for the sketches to become approximate."""
    if request.param == "odd":
        return read_books(spark, odd_tables)
    rng = random.Random(11)
    periods = [202301, 202306, 202312, 202401, 202406]
    history = [
        line(
            rng.randint(1, len(periods)),
            rng.choice([None, None, "400000", "604000"]),
            f"{rng.lognormvariate(5, 2):.2f}",
            party_id=str(int(rng.paretovariate(0.05))),
        )
        for _ in range(60_000)
    ]
    history.append(
        line(1, "alone", "9999999999999.99", credit=Decimal("-9999999999999.98"))
    )
    large_model = make_model(
        spark, document=[{"period_id": period} for period in periods], history=history
    )
    return large_model.replace(history=large_model.history.repartition(7).cache())


def test_active_party_estimates_are_within_five_percent(model):
    period_by_document = dict(rows(model.document, "id", "period_id"))
    party_activity = [
        (period_by_document[document], party)
        for document, account, party in rows(
            model.history, "document_id", "account_id", "party_id"
        )
        if account is None
        and party is not None
        and period_by_document.get(document) is not None
    ]
    actual = rows(estimates.estimate_active_parties(model))
    assert dict(row[:2] for row in actual) == Counter(
        period for period, _ in party_activity
    )
    for period, _, *estimated_counts in actual:
        for estimate, window_start in zip(
            estimated_counts, (period, period // 100 * 100, period - 99)
        ):
            exact_count = len(
                {
                    party
                    for month, party in party_activity
                    if window_start <= month <= period
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(model):
    amounts_by_account = defaultdict(list)
    for account, debit, credit in rows(model.history, "account_id", "debit", "credit"):
        if None not in (account, debit, credit) and debit != credit:
            amounts_by_account[account].append(abs(debit - credit))

    actual = rows(estimates.estimate_amount_quantiles(model.history))
    assert [account for account, *_ in actual] == sorted(amounts_by_account)
    for account, n_lines, *quantiles, max_amount in actual:
        sorted_amounts = sorted(amounts_by_account[account])
        assert (n_lines, max_amount) == (len(sorted_amounts), sorted_amounts[-1])
        rank_tolerance = 0.005 * n_lines + 1
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            assert amount in sorted_amounts
            assert (
                bisect_left(sorted_amounts, amount) + 1 - rank_tolerance
                <= probability * n_lines
            )
            assert (
                probability * n_lines
                <= bisect_right(sorted_amounts, amount) + rank_tolerance
            )


def test_finds_all_frequent_pairs_with_exact_counts(model):
    pairs = rows(model.history, "account_id", "party_id")
    counts = Counter(pair for pair in pairs if None not in pair)
    n_lines = counts.total()
    expected = sorted(
        (*pair, n, n_lines) for pair, n in counts.items() if n > 0.002 * n_lines
    )
    assert rows(estimates.find_frequent_pairs(model.history)) == expected
