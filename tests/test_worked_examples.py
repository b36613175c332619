"""Test jobs against hand-calculated results on synthetic data, focusing on boundary cases."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.jobs import JOBS
from tallyworks.model import SCHEMAS
from tallyworks.sources.books import BOOK_FILES
from tallyworks.sources.feeds import FIELDS, feed_schema
from tests.support import line, rows

# Document n is dated the n-th of January 2024, and document 32 has no date.
JANUARY_DOCUMENTS = [
    {"period_id": 202401, "dt": date(2024, 1, day)} for day in range(1, 32)
]
JANUARY_DOCUMENTS.append({"period_id": 202401})


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given book tables or feeds and collects its rows.

    Input rows are numbered from 1 within each table or feed.
    """

    def run_job(job, *columns, **tables):
        layouts = {table: (file, SCHEMAS[table]) for table, file in BOOK_FILES.items()}
        layouts |= {feed: (feed, feed_schema(feed)) for feed in FIELDS}
        for table, (file, schema) in layouts.items():
            data = [
                {schema.names[0]: n, **row}
                for n, row in enumerate(tables.get(table, []), 1)
            ]
            arrow_table = pa.Table.from_pylist(data, to_arrow_schema(schema))
            pq.write_table(arrow_table, tmp_path / f"{file}.parquet")
        return rows(JOBS[job](spark, str(tmp_path)), *columns)

    return run_job


def item(document_id, net, party_id="P", **fields):
    return line(document_id, None, net, party_id=party_id, **fields)


def tallied(document_id, net, number, **fields):
    return item(document_id, net, **{"tallied": True, "tally_number": number, **fields})


def make_period_rows(*period_ids):
    return [{"period_id": period_id} for period_id in period_ids]


class TestSettlement:
    def test_allocates_payments_fifo_without_zero_allocations(self, run):
        history = [item(2, 100), item(3, 50), item(1, -30), item(4, -70), item(5, -80)]
        history += [item(32, -9), item(1, 0), item(1, -9, "other")]
        assert run(
            "allocate_payments", document=JANUARY_DOCUMENTS, history=history
        ) == [
            (1, 3, "P", 30),
            (1, 4, "P", 70),
            (2, 5, "P", 50),
        ]

    def test_matches_equal_open_items_in_date_order(self, run):
        history = [
            item(9, 5),
            item(3, 5),
            item(1, -5),
            item(20, -5),
            item(21, -5),
            item(1, "5.01"),
        ]
        history += [item(1, 5, tally_number=1), item(1, 5, tallied=True)]
        assert run("match_open_items", document=JANUARY_DOCUMENTS, history=history) == [
            (1, 4, "P", 5, 11),
            (2, 3, "P", 5, -2),
        ]

    def test_payment_on_due_date_is_not_late(self, run):
        documents = [
            JANUARY_DOCUMENTS[0] | {"duedt": date(2024, 1, 11)},
            *JANUARY_DOCUMENTS[1:],
        ]
        history = [
            tallied(1, 5, 1),
            tallied(11, -5, 1),
            tallied(1, 5, 2),
            tallied(12, -5, 2),
        ]
        history += [tallied(1, 5, 3), tallied(32, -5, 3)]
        assert run("days_to_settle", document=documents, history=history) == [
            ("P", 2, 1, 10.5, 10.5, 11)
        ]

    def test_reports_tally_flags_inconsistent_with_amounts(self, run):
        groups = [
            (True, True, -5),
            (True, True, -4),
            (True, None, -5),
            (False, True, -6),
        ]
        history = []
        for number, (debit_flag, credit_flag, payment) in enumerate(
            [*groups, (False, False, -1)]
        ):
            history.append(tallied(1, 5, number, tallied=debit_flag))
            history.append(tallied(1, payment, number, tallied=credit_flag))
        assert run("tally_exceptions", history=history) == [
            ("P", 1, "not_zero", 2, 2, 1),
            ("P", 2, "not_marked", 2, 1, 0),
            ("P", 3, "mixed", 2, 1, -1),
        ]

    def test_shared_document_clusters_tallies_across_parties(self, run):
        history = [tallied(7, 1, 1), tallied(9, -1, 1), tallied(4, 1, 1, party_id="R")]
        history += [tallied(9, -1, 2, party_id="Q"), tallied(3, 1, 2, party_id="Q")]
        assert run("settlement_clusters", history=history) == [
            (3, 3, 3),
            (4, 4, 1),
            (7, 3, 3),
            (9, 3, 3),
        ]


class TestBalances:
    def test_balance_carries_forward_across_inactive_periods_and_year_end(self, run):
        documents = make_period_rows(202311, 202312, 202313, 202402, None)
        history = [line(2, "55", 10), line(4, "55", -3), line(5, "55", 9)]
        assert run("closing_balances", document=documents, history=history) == [
            ("55", 202312, 0, 10, 0, 10),
            ("55", 202313, 10, 0, 0, 10),
            ("55", 202402, 10, 0, 3, 7),
        ]

    def test_ledger_sorts_by_period_then_date_with_nulls_last(self, run):
        documents = [*JANUARY_DOCUMENTS, {"period_id": 202312, "dt": date(2024, 3, 1)}]
        history = [
            line(32, "55", 1),
            line(2, "55", 2),
            line(2, "55", -4),
            line(33, "55", 8),
        ]
        columns = ("line_no", "line_id", "running_balance")
        assert run("account_ledger", *columns, document=documents, history=history) == [
            (1, 4, 8),
            (2, 2, 10),
            (3, 3, 6),
            (4, 1, 7),
        ]

    def test_rollup_includes_unlisted_accounts_and_skips_missing_levels(self, run):
        chart = [{"id": account_id} for account_id in ("6", "604", "6040", "7")]
        history = [
            line(1, "6040", 1),
            line(1, "6049", 2),
            line(1, "6", -4),
            line(1, "56", 8),
        ]
        assert run(
            "chart_rollup", account=chart, document=JANUARY_DOCUMENTS, history=history
        ) == [
            ("6", 2024, None, 3, 1, 3, 4),
            ("604", 2024, "6", 2, 0, 3, 0),
            ("6040", 2024, "604", 1, 1, 1, 0),
        ]

    def test_flows_allocate_credits_pro_rata_even_in_unbalanced_documents(self, run):
        history = [
            line(1, "440", -100),
            line(1, "604", 30),
            line(1, "411", 10),
            line(2, "604", 5),
        ]
        history += [line(1, "550", 7), line(1, "551", -7)]
        assert run("account_flows", document=JANUARY_DOCUMENTS, history=history) == [
            (2024, "44", "41", 25.0, 1),
            (2024, "44", "60", 75.0, 1),
        ]

    def test_profit_loss_statement_compares_only_consecutive_years(self, run):
        history = [
            line(1, "7", -50),
            line(2, "7", -10),
            line(2, "6", 4),
            line(3, "7", -30),
        ]
        tables = {
            "document": make_period_rows(202101, 202312, 202401),
            "history": history,
        }
        actual = run(
            "profit_loss_statement", account=[{"id": "7", "name": "Income"}], **tables
        )
        assert [row for row in actual if row[0] > 2021 and row[1] in (0, 3)] == [
            (2023, 0, "", "", 4, 10, 6, 0),
            (2023, 3, "6", "", 4, 0, -4, 0),
            (2023, 3, "7", "Income", 0, 10, 10, 0),
            (2024, 0, "", "", 0, 30, 30, 6),
            (2024, 3, "7", "Income", 0, 30, 30, 10),
        ]

    def test_cube_distinguishes_null_category_from_subtotal(self, run):
        history = [line(1, "6", 1, party_id="P"), line(1, "7", -2, party_id="unlisted")]
        parties = [{"id": "P", "category": ""}]
        actual = run(
            "profit_loss_cube",
            party=parties,
            document=JANUARY_DOCUMENTS,
            history=history,
        )
        assert len(actual) == 12 and actual[-3:] == [
            (6, None, None, None, 1, 0, 2),
            (6, None, None, "", 1, 1, 0),
            (7, None, None, None, 2, 1, 2),
        ]


class TestParties:
    def test_aging_bucket_upper_bounds_are_inclusive(self, run):
        as_of_date = date(2024, 12, 31)
        ages = [-1, 0, 1, 30, 31, 60, 61, 90, 91]
        documents = [{"dt": as_of_date - timedelta(age)} for age in ages]
        documents.append({"dt": date(2020, 1, 1), "duedt": as_of_date})
        history = [item(n + 1, 2**n) for n in range(10)] + [item(3, 9999, tallied=True)]
        assert run(
            "open_items_aging", "bucket", "amount", document=documents, history=history
        ) == [
            ("1_30", 12),
            ("31_60", 48),
            ("61_90", 192),
            ("not_due", 514),
            ("over_90", 256),
        ]

    def test_invoice_ages_until_payment_month(self, run):
        days = [
            date(2024, 1, 31),
            date(2024, 2, 1),
            date(2024, 3, 1),
            date(2024, 4, 30),
        ]
        tables = {"document": [{"dt": day} for day in days]}
        tables["history"] = [tallied(1, 5, 1), tallied(4, -5, 1)]
        assert run("aging_history", "period_id", "bucket", "amount", **tables) == [
            (202401, "not_due", 5),
            (202402, "1_30", 5),
            (202403, "31_60", 5),
        ]

    def test_statement_uses_end_of_day_balances_and_earliest_peak_date(self, run):
        documents = [*JANUARY_DOCUMENTS, {"dt": date(2022, 5, 5)}]
        history = [item(33, 50), item(1, 900), item(1, -920), item(2, -40), item(3, 40)]
        assert run("party_statements", document=documents, history=history)[1] == (
            "P",
            2024,
            50,
            940,
            960,
            30,
            30,
            -10,
            date(2024, 1, 1),
        )

    def test_customer_ranking_breaks_ties_by_id_and_requires_positive_revenue(
        self, run
    ):
        sales = {"a": -25, "B": -25, "c": -50, "d": 0, "e": 9, None: -9}
        history = [line(1, "700", net, party_id=party) for party, net in sales.items()]
        assert run(
            "customer_concentration", document=JANUARY_DOCUMENTS, history=history
        ) == [
            (2024, "B", 25, 2, 0.25, 0.75),
            (2024, "a", 25, 3, 0.25, 1.0),
            (2024, "c", 50, 1, 0.5, 0.5),
        ]

    def test_returning_customer_stays_in_original_cohort(self, run):
        sales = [(1, "a"), (1, "b"), (2, "a"), (2, "c")]
        history = [
            line(document, "700", -10, party_id=party) for document, party in sales
        ]
        actual = run(
            "customer_cohorts",
            document=make_period_rows(202201, 202401),
            history=history,
        )
        assert [row[:3] for row in actual] == [
            (2022, 2022, 2),
            (2022, 2024, 1),
            (2024, 2024, 1),
        ]
        assert [row[-1] for row in actual] == [1.0, 0.5, 1.0]

    def test_supplier_is_marked_dropped_once_and_new_on_reactivation(self, run):
        parties = [
            {"id": "S", "supplier": True},
            {"id": "T", "supplier": True},
            {"id": "C"},
        ]
        purchases = [(1, "S", 5), (3, "S", 7), (2, "T", 0), (3, "T", 1), (3, "C", 9)]
        history = [
            line(document, "6", net, party_id=party)
            for document, party, net in purchases
        ]
        documents = make_period_rows(202101, 202301, 202401)
        assert run(
            "supplier_spend_change", party=parties, document=documents, history=history
        ) == [
            ("S", 2021, 5, 0, "new"),
            ("S", 2022, 0, 5, "dropped"),
            ("S", 2024, 7, 0, "new"),
            ("T", 2023, 0, 0, "new"),
            ("T", 2024, 1, 0, "kept"),
        ]


class TestKpis:
    def test_line_filters_include_boundary_values_and_exclude_nulls(self, run):
        categories = {"shop": "SHOP", "sister": "GROUP", "unknown": None}
        history = [line(1, "610", 100), line(1, "610", "99.99"), line(2, "610", 500)]
        history += [line(2, "700", -300, party_id=party) for party in categories]
        actual = run(
            "kpi_line_filters",
            journal=[{"id": "P", "category": "buying"}],
            party=[
                {"id": id, "category": x, "customer": True}
                for id, x in categories.items()
            ],
            document=[{"period_id": 202401, "journal_id": journal} for journal in "PS"],
            history=history,
        )
        assert {kpi.removeprefix("financial."): value for kpi, _, value in actual} == {
            "cost.overhead": 100,
            "revenue.sales": 300,
            "profit.gross": 900,
            "profit.net": Decimal("100.01"),
            "margin.net": Decimal("33.3367"),
        }

    def test_scorecard_distinguishes_zero_from_null(self, run):
        tables = {
            "document": make_period_rows(202401, 202403, None),
            "history": [line(1, "700", 0)],
        }
        columns = ("period_id", "revenue_sales", "margin_net", "liquidity")
        assert run("kpi_scorecard", *columns, **tables) == [
            (202401, 0, None, 1),
            (202403, None, None, 1),
        ]

    def test_prior_year_to_date_handles_end_month_without_postings(self, run):
        documents = make_period_rows(202301, 202304, 202401, 202403)
        history = [line(n + 1, "6", 2**n) for n in range(4)]
        costs = run("kpi_year_to_date", document=documents, history=history)[:4]
        assert [row[1:] for row in costs] == [
            (202301, 1, 1, 0, 1),
            (202304, 2, 3, 0, 3),
            (202401, 4, 4, 1, 6),
            (202403, 8, 12, 1, 14),
        ]

    def test_quick_ratio_accumulates_across_years_and_is_null_without_liabilities(
        self, run
    ):
        history = [line(1, "550", 2), line(1, "300", 9), line(2, "440", -3)]
        assert run(
            "quick_ratio",
            document=make_period_rows(202312, 202401, 202402),
            history=history,
        ) == [
            (202312, 2, 0, None),
            *((period, 2, 3, Decimal("0.6667")) for period in (202401, 202402)),
        ]

    def test_working_capital_days_prorates_partial_year(self, run):
        # Monthly sales are 1,200, and the first month's receivable is never paid.
        documents = make_period_rows(*range(202301, 202313), 202401)
        history = [line(1, "400", 1200), *(line(n, "700", -1200) for n in range(1, 14))]
        actual = run(
            "working_capital_days",
            "days_receivable",
            document=documents,
            history=history,
        )
        assert actual == [(Decimal("30.4167"),)] * 13


class TestAudits:
    def test_subledger_must_reconcile_to_the_cent_per_party(self, run):
        history = [
            line(1, "400", 5, party_id="P"),
            item(1, 5),
            line(1, "410", 9, party_id="P"),
        ]
        history += [
            line(1, "440", -5, party_id="Q"),
            item(1, "-5.01", "Q"),
            line(1, "400", 3),
        ]
        assert run(
            "subledger_reconciliation", document=JANUARY_DOCUMENTS, history=history
        ) == [
            (202401, None, 1, 0, 3, 0, 3),
            (202401, "Q", 1, 1, -5, Decimal("-5.01"), Decimal("0.01")),
        ]

    def test_document_numbering_resets_yearly_and_may_start_above_one(self, run):
        numbers = [(202401, 3), (202402, 4), (202413, 4), (202405, 8), (202501, 20)]
        documents = [
            {"period_id": period, "journal_id": "J", "number": n}
            for period, n in numbers
        ]
        assert run("document_number_gaps", document=documents) == [
            (2024, "J", 4, 4, "repeat", 2),
            (2024, "J", 5, 7, "gap", 3),
        ]

    def test_cutoff_treats_closing_period_as_separate_period_in_same_year(self, run):
        documents = [
            {"period_id": x, "dt": date(2023, 12, 31)} for x in (202312, 202313, 202401)
        ]
        history = [line(1, "6", 1), line(2, "6", 2), line(3, "6", 4), line(3, "7", -8)]
        assert run("cutoff_postings", document=documents, history=history) == [
            (202313, 202312, 1, 2, 0, False),
            (202401, 202312, 1, 4, 8, True),
        ]

    def test_flags_duplicate_invoices_within_seven_days(self, run):
        actual = run(
            "duplicate_invoices",
            journal=[{"id": "P", "category": "buying"}],
            document=[document | {"journal_id": "P"} for document in JANUARY_DOCUMENTS],
            history=[item(1, -5), item(8, -7), item(8, 2), item(16, -5), item(17, 5)],
        )
        assert actual == [(8, "P", 5, date(2024, 1, 8), 1, 7)]

    def test_outliers_exceed_twenty_times_lower_median_and_require_twenty_lines(
        self, run
    ):
        amounts = ["20.01", -20, *[1] * 10, *[3] * 8]
        history = [line(1, "6", amount) for amount in amounts]
        history += [line(1, "7", amount) for amount in [999, 0, *[1] * 18]]
        assert run("amount_outliers", history=history) == [
            (1, "6", Decimal("20.01"), 1, 20)
        ]

    def test_first_digit_distribution_ignores_leading_zeros(self, run):
        history = [
            line(1, "604", amount) for amount in ("0.05", "-0.50", 10, "999.99", 0)
        ]
        actual = run(
            "first_digit_test", "digit", "n", "mean_deviation", history=history
        )
        counts = [1, 0, 0, 0, 2, 0, 0, 0, 1]
        deviation = (
            sum(abs(n / 4 - math.log10(1 + 1 / d)) for d, n in enumerate(counts, 1)) / 9
        )
        assert actual == [
            (d, n, pytest.approx(deviation)) for d, n in enumerate(counts, 1)
        ]


def make_ledger_record(year="2022", month="1", number="1", amount="1"):
    fields = {"hyear": year, "hmonth": month, "hdocno": number, "hamount": amount}
    return fields | {"hdocdate": "2022-1-1", "hid": "6"}


class TestFeeds:
    def test_records_are_rounded_individually_and_posted_to_header_period(self, run):
        records = [
            make_ledger_record(month="13", amount="0.005"),
            make_ledger_record(amount="0.005"),
            make_ledger_record(amount="x"),
        ]
        records += [
            make_ledger_record("2021", "12", amount="-2.675"),
            make_ledger_record("2019"),
        ]
        chart = [{"aid": "6", "longheading1": name} for name in ("Costs", "Renamed")]
        assert run("feeds_to_trial_balance", feed_accounts=chart, feed_gl=records) == [
            (202112, "6", "6 - Costs", 0, Decimal("2.68"), 0, 0),
            (202212, "6", "6 - Costs", Decimal("0.02"), 0, 0, Decimal("2.68")),
        ]

    def test_year_exclusion_applies_only_to_parseable_years(self, run):
        records = [
            make_ledger_record(year)
            for year in ("2019", " +02019 ", "2019.0", "٢٠١٩", None)
        ]
        counts = run("import_counts", feed_gl=records)
        assert len(counts) == 5 and counts[:2] == [
            ("feed_accounts", 0, 0),
            ("feed_gl", 5, 2),
        ]

    def test_header_conflicts_compare_clamped_months_per_document(self, run):
        records = [make_ledger_record(month=month) for month in ("0", "1", "x", "14")]
        records.append(make_ledger_record(month="5", number="01"))
        assert run("header_conflicts", feed_gl=records) == [(4, 1, 202212, 202201, "6")]

    def test_duplicate_detection_compares_raw_text_and_treats_null_as_empty(self, run):
        records = [
            make_ledger_record(amount="5.0"),
            make_ledger_record(amount="5.00"),
            make_ledger_record(amount="5.0") | {"hrem": ""},
        ]
        assert run(
            "repeated_feed_records", feed_gl=records, feed_subledger=records[:1]
        ) == [("feed_gl", 1, 3, 2, "2022", "", "1", "5.0")]
