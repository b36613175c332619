"""Test that jobs on a stored model match the equivalent SQL and keep the model consistent."""

import shutil
from dataclasses import replace
from decimal import Decimal

import pytest

from tallyworks.config import STANDARD_SETTINGS
from tallyworks.errors import StoreError
from tallyworks.ingest.deliveries import LEDGER_FILES, import_ledger_files
from tallyworks.ingest.quarantine import QUARANTINE
from tallyworks.ingest.screening import KnownIds
from tallyworks.jobs import JOBS
from tallyworks.kpis.calculation import calculate_kpis
from tallyworks.plans.comparison import changed_entries
from tallyworks.plans.consolidation import consolidate, group_trial_balance
from tallyworks.plans.incremental import merge_parties
from tallyworks.plans.storage import LINE_SOURCES, open_model, save_model
from tallyworks.quality.model import check_key_constraints
from tallyworks.sources.csv_feeds import CsvFeed
from tallyworks.sources.feeds import GENERAL_LEDGER, PARTIES, feed_schema
from tallyworks.sources.layout import load_model
from tallyworks.sources.store import TableStore
from tests.small_firm import EXPORT_FEEDS
from tests.support import make_model, make_df, line, rows

# Restrict costs to rent and revenue to retail sales.
CUSTOM_SETTINGS = replace(
    STANDARD_SETTINGS,
    cost_filter="account_id IN (SELECT id FROM account WHERE name = 'Rent')",
    revenue_filter="""account_id LIKE '70%'
        AND dt IN (SELECT dt FROM v_history WHERE party_category = 'RETAIL')""",
)


@pytest.fixture(scope="module")
def filtered(spark, small_firm, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("filtered")))
    save_model(store, load_model(small_firm), CUSTOM_SETTINGS)
    return store


@pytest.fixture
def copy_of(spark, tmp_path):
    return lambda store: TableStore(
        spark, str(shutil.copytree(store.root, tmp_path / "copy"))
    )


def get_net_profit_by_period(store):
    net_profit_df = store.read("kpidata").filter("kpi_id = 'financial.profit.net'")
    return dict(rows(net_profit_df, "period_id", "value"))


def test_report_jobs_match_their_views_despite_stale_temp_views(spark, filtered):
    views = {
        x: rows(spark.table(x))
        for x, kind in open_model(filtered).items()
        if kind == "view"
    }
    assert len(views) == 9 and get_net_profit_by_period(filtered) == {
        202107: 900,
        202207: 1500,
    }
    for name, expected in views.items():
        for stale_view in ("account", "v_history"):
            spark.range(1).createOrReplaceTempView(stale_view)
        assert rows(JOBS[name](spark, filtered.root)) == expected


@pytest.mark.parametrize(
    "job",
    [
        "calculate_kpis",
        "kpi_line_filters",
        "kpi_scorecard",
        "kpi_breakdown",
        "v_history_cost",
    ],
)
def test_custom_settings_support_subqueries(spark, small_firm, job):
    for stale_view in ("account", "v_history"):
        spark.range(1).createOrReplaceTempView(stale_view)
    assert JOBS[job](spark, small_firm.root, settings=CUSTOM_SETTINGS).count() > 0


def test_custom_kpi_is_idempotent_and_uses_stored_sales(spark, small_firm, store):
    sales_override = {"financial.revenue.sales": {"account_filter": "true"}}
    settings = replace(STANDARD_SETTINGS, kpis=STANDARD_SETTINGS.kpis | sales_override)
    standard_rows = rows(
        JOBS["calculate_kpis"](spark, small_firm.root, store.root, settings)
    )

    query = "SELECT period_id, value / :n FROM kpidata WHERE kpi_id = 'financial.revenue.sales'"
    half_sales_kpi = {"name": "Half", "unit": "amount", "query": query, "n": 2}
    custom_kpi_settings = replace(settings, kpis={"half": half_sales_kpi})
    for _ in range(2):
        kpi_df = JOBS["custom_kpi"](
            spark, small_firm.root, store.root, custom_kpi_settings
        )
    assert rows(kpi_df) == [
        ("half", 202107, 500),
        ("half", 202207, 775),
        ("half", 202212, 0),
    ]
    store = TableStore(spark, store.root)
    assert (
        rows(store.read("kpidata"))[:-3] == standard_rows
        and store.read("kpi").count() == 15
    )


def test_calculate_kpis_rejects_target_with_different_books(
    spark, small_firm, odd_tables
):
    with pytest.raises(StoreError, match="books of its own"):
        JOBS["calculate_kpis"](spark, odd_tables, small_firm.root)


def test_merge_parties_updates_reports_and_dependent_kpis(spark, filtered, copy_of):
    store = copy_of(filtered)
    merge_parties(
        store,
        make_df(spark, feed_schema(PARTIES), [(9, "C1", "Sud", "C", "", "TRADE")]),
    )
    open_model(store)
    names_df = spark.sql(
        "SELECT DISTINCT party_name FROM v_history WHERE party_customer"
    )
    assert rows(names_df) == [("Both Ways",), ("Sud",)]
    assert (get_net_profit_by_period(store), store.release) == ({202107: -100}, 2)


def test_merge_parties_does_not_recalculate_independent_kpis(
    spark, small_firm, copy_of
):
    store = copy_of(small_firm)
    merge_parties(
        store, make_df(spark, feed_schema(PARTIES), [(9, "C1", "Sud", "C", "", "")])
    )
    assert store.tables["kpidata"] == small_firm.tables["kpidata"]


@pytest.mark.parametrize("job", ["import_account_history"])
def test_importing_new_books_recalculates_kpis(
    spark, small_firm, odd_tables, copy_of, job
):
    target_path = copy_of(small_firm).root
    JOBS[job](spark, odd_tables, target_path)
    store = TableStore(spark, target_path)
    assert store.release == 2 and get_net_profit_by_period(
        store
    ) != get_net_profit_by_period(small_firm)
    expected_df = calculate_kpis(load_model(store), STANDARD_SETTINGS)
    assert rows(store.read("kpidata")) == rows(expected_df)


def test_import_documents_drops_stale_history_and_kpis(
    spark, small_firm, odd_tables, copy_of
):
    target_path = copy_of(small_firm).root
    JOBS["import_documents"](spark, odd_tables, target_path)
    assert not TableStore(spark, target_path).tables.keys() & {"history", "kpidata"}


def test_ledger_import_reports_status_and_counts_per_file(
    spark, small_firm, store, tmp_path
):
    header, *records = EXPORT_FEEDS[GENERAL_LEDGER].splitlines()
    # The unparseable amount and the malformed files are synthetic test data.
    invalid_record = records[1].replace("1000.00", "much")
    file_contents = {
        "a": "\r".join([header, *records[:2]]),
        "b": "",
        "c": "HYEAR\n2021",
        "d": "\n".join([header, invalid_record, *records[2:4]]),
        "e": f"\n{header}\n{records[4]}",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    known_ids = KnownIds(small_firm.read("account"), small_firm.read("party"))
    report_df = import_ledger_files(
        store, CsvFeed(str(tmp_path / "in")), known_ids, [2019]
    )
    assert [row[1:] for row in rows(report_df)] == [
        ("read", 2, 1, 1, 0, 1, 1, 1000, 0),
        ("empty", 0, 0, 0, 0, 0, None, 0, 0),
        ("refused", 0, 0, 0, 0, 0, None, 0, 0),
        ("read", 3, 2, 0, 1, 1, 2, 100, 1000),
        ("refused", 0, 0, 0, 0, 0, None, 0, 0),
    ]
    assert rows(store.read(QUARANTINE).selectExpr("right(file, 1)", "reason")) == [
        ("d", "amount")
    ]
    assert (
        store.read(LEDGER_FILES).filter("missing_columns LIKE 'HMONTH, %'").count() == 1
    )


def test_consolidation_shares_only_accounts_between_firms(spark, small_firm, store):
    south_model = make_model(
        spark,
        account=[{"id": "700000", "name": "Turnover"}],
        party=[{"id": "C1"}],
        document=[{"period_id": 202207, "journal_id": "SAL"}],
        history=[line(1, "700000", -7, party_id="C1"), line(None, "700000", 9)],
    )
    firms = {"north": load_model(small_firm), "south": south_model}
    consolidate(store, firms, STANDARD_SETTINGS)
    assert rows(group_trial_balance(store, firms).filter("n_lines > 1")) == [
        (202207, "700000", "Turnover", 2, -1500, -7, -1507, -1000)
    ]
    assert rows(check_key_constraints(load_model(store)), "passed") == [(True,)] * 11
    lineage_df = (
        store.read("history")
        .join(store.read(LINE_SOURCES), "id")
        .filter("firm = 'south'")
    )
    assert rows(lineage_df, "original_id", "document_id", "party_id") == [
        (1, 10, "south/C1"),
        (2, None, None),
    ]


def test_changed_entries_matches_equal_lines_one_to_one_ignoring_ids(spark):
    def make_snapshot(numbers, lines):
        headers = [
            {"period_id": 202401, "journal_id": "J", "number": n} for n in numbers
        ]
        return make_model(
            spark, document=headers, history=[line(n, "6", net) for n, net in lines]
        )

    earlier = make_snapshot([1, 2, 3], [(1, 5), (2, 5), (2, 5), (2, 1), (3, -4)])
    later = make_snapshot([4, 2, 1], [(1, 8), (2, 5), (2, "1.5"), (3, 5)])
    assert [row[2:] for row in rows(changed_entries(earlier, later))] == [
        (2, "changed", 1, 2, Decimal("-4.5"), 0),
        (3, "removed", 0, 1, 0, -4),
        (4, "added", 1, 0, 8, 0),
    ]
