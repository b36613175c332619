"""Test the refresh end to end, using an export with hand-calculated expected results."""

import csv
import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyworks import session
from tallyworks.__main__ import main
from tallyworks.config import parse_config
from tallyworks.errors import FeedError, StoreError
from tallyworks.ingest.quarantine import QUARANTINE
from tallyworks.model import SCHEMAS, Model
from tallyworks.plans import refresh
from tallyworks.plans.storage import count_rows, open_model
from tallyworks.quality.model import (
    find_primary_key_violations,
    control_totals,
    find_dangling_ids,
    check_key_constraints,
)
from tallyworks.sources import csv_feeds
from tallyworks.sources.database import open_database
from tallyworks.sources.feeds import ACCOUNTS, FIELDS, GENERAL_LEDGER, SUBLEDGER
from tallyworks.sources.store import TableStore
from tests.small_firm import write_export
from tests.support import rows

# Synthetic invalid records for the tests.
INVALID_RECORDS = {
    ACCOUNTS: "6,0,Costs again,\n",
    GENERAL_LEDGER: "2022,7,SAL,1,2022-07-04,x,999999,,1,,\r2022,7,SAL,1,,x,700000,,1;5,,\n",
    SUBLEDGER: "2022,7,BNK,9,2022-07-04,x,,1,,\n",
}


@pytest.fixture
def query(spark, small_firm):
    open_model(small_firm)
    return lambda sql: rows(spark.sql(sql))


def assert_same_model(store, expected_store):
    for table in SCHEMAS:
        assert rows(store.read(table)) == rows(expected_store.read(table))


def test_all_tables_and_views_are_queryable_from_reopened_store(spark, small_firm):
    counts_df = count_rows(spark, open_model(TableStore(spark, small_firm.root)))
    assert dict(rows(counts_df, "name", "n_rows")) == {
        **{"journal": 3, "account": 11, "party": 4, "document": 9, "history": 18},
        **{"kpi": 14, "kpidata": 46, "v_kpi": 46, "v_balance": 13, "v_history": 18},
        **{"v_history_cost": 4, "v_history_revenue": 4, "v_history_profit_loss": 8},
        **{"v_history_party": 5, "v_history_customer": 3, "v_history_supplier": 2},
    }


def test_stored_model_satisfies_schema_and_key_constraints(small_firm):
    model = Model(small_firm.read)
    assert {table: model.table(table).schema for table in SCHEMAS} == SCHEMAS
    assert (
        rows(find_primary_key_violations(model)) == rows(find_dangling_ids(model)) == []
    )

    duplicate_kpi_df = model.kpi.replace("financial.liquidity", "financial.solvency")
    invalid_model = model.replace(
        kpi=duplicate_kpi_df, journal=model.journal.replace("MSC", None)
    )
    assert rows(
        check_key_constraints(invalid_model).filter("NOT passed").drop("kind", "passed")
    ) == [
        ("journal", "id", 3, 1, 2, 0, 1),
        ("kpi", "id", 14, 0, 13, 1, 2),
        ("kpidata", "kpi_id", 46, 0, 14, 1, 6),
    ]


def test_excluded_records_are_counted_but_neither_loaded_nor_rejected(small_firm):
    assert small_firm.notes["records_read"][GENERAL_LEDGER] == 14
    assert rows(small_firm.read(QUARANTINE)) == []


def test_records_are_counted_without_rereading_feeds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("read again")
    )
    store = refresh.run_from_config(spark, str(write_export(tmp_path, INVALID_RECORDS)))
    assert store.notes["records_read"] == dict(zip(FIELDS, (3, 12, 4, 16, 6)))


def test_documents_use_header_from_first_record(query):
    assert query(
        "SELECT id, period_id, journal_id, number, dt, description FROM document"
    ) == [
        (1, 202107, "SAL", 1, date(2021, 7, 5), "invoice"),
        (2, 202107, "PUR", 1, date(2021, 7, 9), "rent"),
        (3, 202207, "SAL", 1, date(2022, 7, 4), "first wins"),
        (4, 202207, "PUR", 1, date(2022, 7, 11), "goods"),
        (5, 202201, "MSC", 1, date(2021, 12, 31), "opening"),
        (6, 202212, "MSC", 1, date(2022, 12, 31), "closing"),
        (7, 202210, "BNK", 5, date(2022, 10, 3), "receipt"),
        (8, 202211, "BNK", 5, date(2022, 11, 2), "payment"),
        (9, 202211, "BNK", 6, date(2022, 11, 3), "misc"),
    ]


def test_party_lines_follow_general_ledger_and_reuse_its_documents(query):
    result = query(
        "SELECT id, document_id, party_id FROM history WHERE account_id IS NULL"
    )
    assert result == [
        (14, 1, "C1"),
        (15, 4, "B1"),
        (16, 7, "C1"),
        (17, 8, "S1"),
        (18, 9, "N1"),
    ]


def test_flags_are_case_sensitive(query):
    assert query("SELECT id FROM account WHERE header") == [("6",), ("60",), ("604",)]
    assert query("SELECT customer, supplier FROM party WHERE id = 'N1'") == [
        (False, False)
    ]
    assert query("SELECT credit, tallied, tally_number FROM history WHERE id = 10") == [
        (Decimal("700.01"), False, 12)
    ]


def test_history_view_formats_account_and_class_labels(query):
    assert (
        query(
            """SELECT account_label, account_class1_label, account_class2_label, account_class3
           FROM v_history WHERE account_id IN ('6', '610000', '740000') OR party_id = 'N1'"""
        )
        == [
            (None, "", "", None),
            ("6 - Costs", "6 - Costs", "6 - Costs", "6"),
            ("610000 - Rent", "6 - Costs", "", "610"),
            ("740000 - ", "7 - Income", "", "740"),
        ]
    )


def test_trial_balance_includes_turnover_and_prior_year(query):
    assert (
        query("""SELECT account_id, balance, debit_credit, credit1 FROM v_balance
           WHERE period_id = 202207 AND account_id IN ('610000', '700000')""")
        == [("700000", 1500, -1500, 1000)]
    )


def test_kpi_report_includes_name_and_date(query):
    assert (
        query("""SELECT dt, kpi_name, kpi_unit, value, value1 FROM v_kpi
           WHERE period_id = 202207 AND kpi_id = 'financial.margin.net'""")
        == [(date(2022, 7, 31), "Marge net ", "percentage", Decimal("56.6660"), 90)]
    )


def test_control_totals_cover_both_ledgers(small_firm):
    july_totals_df = control_totals(Model(small_firm.read)).filter("period_id = 202107")
    assert rows(july_totals_df) == [(202107, 2, 1, 2, 4, 1, 2100, 1100)]


def test_invalid_records_are_quarantined_and_not_loaded(spark, small_firm, tmp_path):
    store = refresh.run_from_config(spark, str(write_export(tmp_path, INVALID_RECORDS)))
    assert rows(store.read(QUARANTINE), "feed", "pos", "reason", "record.hamount") == [
        (ACCOUNTS, 12, "repeated_id", None),
        (GENERAL_LEDGER, 15, "account", "1"),
        (GENERAL_LEDGER, 16, "amount", "1;5"),
        (SUBLEDGER, 6, "party", "1"),
    ]
    assert_same_model(store, small_firm)

    with (tmp_path / f"{GENERAL_LEDGER}.csv").open() as file:
        years = [record["HYEAR"] for record in csv.DictReader(file)]
    loaded_count = store.read("history").filter("account_id IS NOT NULL").count()
    quarantined_count = (
        store.read(QUARANTINE).filter(f"feed = '{GENERAL_LEDGER}'").count()
    )
    assert len(years) == loaded_count + years.count("2019") + quarantined_count


def test_out_of_order_step_raises(spark, tmp_path):
    plan = refresh.plan_refresh(spark, parse_config(write_export(tmp_path).read_text()))
    for step in (plan.load_general_ledger, plan.load_subledger, plan.publish):
        with pytest.raises(StoreError, match="hasn't been done"):
            step()


def test_strict_refresh_publishes_only_valid_feeds(spark, small_firm, tmp_path):
    database = open_database(spark)
    config_path = write_export(tmp_path, strict=True, connection=database.url)
    store = refresh.run_from_config(spark, str(config_path))
    assert rows(database.read(spark, "v_balance")) == rows(spark.table("v_balance"))

    with pytest.raises(
        FeedError, match="2 on primary_keys, 2 on foreign_keys, 1 on field_types"
    ):
        refresh.run_from_config(
            spark, str(write_export(tmp_path, INVALID_RECORDS, strict=True))
        )
    assert TableStore(spark, store.root).release == 1
    assert_same_model(store, small_firm)
    findings_store = TableStore(spark, f"{store.root}/findings")
    assert rows(findings_store.read("field_types")) == [
        (GENERAL_LEDGER, "hamount", "1;5", 1)
    ]


def test_restart_resumes_from_failed_step(spark, small_firm, tmp_path, monkeypatch):
    def fail(*_):
        raise ConnectionError("cluster lost")

    config = parse_config(write_export(tmp_path).read_text())
    refresh.full_refresh(spark, replace(config, exclude_years=(2019, 2022)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "import_subledger", fail)
        refresh.full_refresh(spark, config)
    assert TableStore(spark, config.target).read("history").count() == 5

    monkeypatch.setattr(refresh, "import_general_ledger", fail)
    assert_same_model(refresh.full_refresh(spark, config), small_firm)


def test_restart_does_not_reparse_feeds(spark, small_firm, tmp_path, monkeypatch):
    config = parse_config(write_export(tmp_path, INVALID_RECORDS).read_text())
    refresh.plan_refresh(spark, config).load_masters()

    monkeypatch.setattr(
        csv_feeds, "land_delivery", lambda *_: pytest.fail("parsed again")
    )
    store = refresh.full_refresh(spark, config)
    assert_same_model(store, small_firm)
    assert rows(store.read(QUARANTINE), "feed", "pos", "reason", "record.hid") == [
        (ACCOUNTS, 12, "repeated_id", None),
        (GENERAL_LEDGER, 15, "account", "999999"),
        (GENERAL_LEDGER, 16, "amount", "700000"),
        (SUBLEDGER, 6, "party", ""),
    ]


def test_restart_recovers_from_missing_staged_file(
    spark, small_firm, tmp_path, monkeypatch
):
    config = parse_config(write_export(tmp_path).read_text())
    with monkeypatch.context() as patch:
        patch.setattr(session, "shared_folder", lambda _: str(tmp_path / "shared"))
        refresh.plan_refresh(spark, config).load_masters()
    next(tmp_path.glob(f"shared/{SUBLEDGER}-*/part-*")).unlink()
    assert_same_model(refresh.full_refresh(spark, config), small_firm)


def test_refresh_does_not_resume_after_export_changes(spark, tmp_path):
    config = parse_config(write_export(tmp_path).read_text())
    refresh.plan_refresh(spark, config).load_masters()
    write_export(tmp_path, {ACCOUNTS: "550000,0,Bank,ASSET\n"})
    assert refresh.full_refresh(spark, config).read("account").count() == 12


def test_cli_refreshes_and_queries_model(spark, tmp_path, capsys, caplog):
    buyers_sql = "SELECT DISTINCT party_name FROM v_history_customer"
    config_path = write_export(tmp_path, views={"buyers": buyers_sql})
    with caplog.at_level(logging.INFO, "tallyworks"):
        assert main(["refresh", str(config_path)]) == 0
    assert "KPI financial.margin.net: calculated" in caplog.text
    assert "Read 14 records from feed_gl" in caplog.text

    spark.catalog.dropTempView("buyers")
    assert main(["sql", str(tmp_path / "model"), "SELECT * FROM buyers"]) == 0
    assert 'Café "Nord", SA' in capsys.readouterr().out


def test_cli_lists_and_runs_jobs_on_stored_model(spark, small_firm, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "unbalanced_documents" in capsys.readouterr().out

    output = str(tmp_path / "result")
    assert (
        main(["run", "unbalanced_documents", small_firm.root, "--output", output]) == 0
    )
    assert rows(spark.read.parquet(output), "document_id", "difference") == [
        (5, 300),
        (6, 40),
    ]
    assert (
        main(["run", "unbalanced_documents", small_firm.root, "--target", output]) == 1
    )


def test_cli_returns_nonzero_and_writes_nothing_on_failure(spark, tmp_path):
    assert main(["refresh", str(tmp_path / "absent.yaml")]) == 1
    assert main(["refresh", str(write_export(tmp_path, v_history_cost={}))]) == 1
    assert not (tmp_path / "model").exists()
