"""Tests for firm consolidation: shuffle size and correctness across the full ID range."""

import pytest

from tallyworks.config import STANDARD_SETTINGS
from tallyworks.model import BOOK_TABLES
from tallyworks.plans.consolidation import consolidate, group_trial_balance
from tallyworks.plans.storage import LINE_SOURCES, save_books
from tallyworks.sources.layout import load_model
from tallyworks.sources.store import TableStore
from tests.support import make_model, line, rows, settings_of, get_shuffle_write_metrics


def test_consolidates_and_aggregates_stored_firms_without_shuffling_lines(
    spark, store, tmp_path, monkeypatch
):
    lines = [line(1, "6", 1)] * 500
    firm = make_model(
        spark, account=[{"id": "6"}], document=[{"period_id": 202401}], history=lines
    )
    firm_store = TableStore(spark, str(tmp_path / "firm"))
    save_books(firm_store, {table: firm.table(table) for table in BOOK_TABLES})
    firms = dict.fromkeys(["north", "south"], load_model(firm_store))
    plans = {}
    original_stage = store.stage

    def capture_plan_and_stage(name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_stage(name, df)

    monkeypatch.setattr(store, "stage", capture_plan_and_stage)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        consolidate(store, firms, STANDARD_SETTINGS)
        balance_df = group_trial_balance(store, firms)
        shuffle_records, _ = get_shuffle_write_metrics(balance_df)
    assert rows(balance_df) == [(202401, "6", None, 1000, 500, 500, 1000, 0)]
    assert shuffle_records < 50
    assert "FileScan" in plans["history"] and "Exchange" not in plans["history"]


@pytest.mark.parametrize(
    "low, high", [(-5, 40), (-(2**63), 9 - 2**63), (-(2**63), 2**63 - 1)]
)
def test_preserves_firm_and_document_lineage_for_any_id_range(
    spark, store, tmp_path, low, high
):
    firm = make_model(
        spark,
        account=[{"id": "6"}],
        document=[
            {"id": low, "period_id": 202301, "journal_id": "A"},
            {"id": high, "period_id": 202401, "journal_id": "B"},
        ],
        history=[
            line(high, "6", 1, id=low),
            line(None, "6", 2, id=low + 1),
            line(low + 1, "6", 4, id=low + 2),
            line(low, "6", 8, id=high),
        ],
    )
    firm_store = TableStore(spark, str(tmp_path / "firm"))
    save_books(firm_store, {table: firm.table(table) for table in BOOK_TABLES})
    firms = {"north": load_model(firm_store), "idle": make_model(spark), "south": firm}
    consolidate(store, firms, STANDARD_SETTINGS)

    journals_df = store.read("document").selectExpr("id AS document_id", "journal_id")
    lineage_df = store.read("history").join(store.read(LINE_SOURCES), "id")
    actual_df = lineage_df.join(journals_df, "document_id", "left")
    assert rows(
        actual_df.selectExpr("firm", "original_id", "journal_id", "isnull(document_id)")
    ) == [
        (name, original_id, journal and f"{name}/{journal}", not journal)
        for name in ("north", "south")
        for original_id, journal in [
            (low, "B"),
            (low + 1, None),
            (low + 2, None),
            (high, "A"),
        ]
    ]
    assert rows(group_trial_balance(store, firms)) == [
        (202301, "6", None, 2, 8, 0, 8, 16, 0),
        (202401, "6", None, 2, 1, 0, 1, 2, 16),
    ]
