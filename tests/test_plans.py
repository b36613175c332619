"""Test physical plans for table scans, joins and skew handling."""

import re

import pytest

from tallyworks.config import STANDARD_SETTINGS
from tallyworks.ingest import screening
from tallyworks.kpis import jobs as kpis
from tallyworks.kpis.calculation import calculate_kpis
from tallyworks.model import Model, conform
from tallyworks.operators import ordered
from tallyworks.plans.storage import open_model
from tallyworks.reports import jobs as reports
from tallyworks.reports.balances import trial_balance
from tallyworks.reports.detail import ledger_detail, with_optional_lookups
from tallyworks.sources.feeds import FIELDS, GENERAL_LEDGER
from tallyworks.sources.layout import load_model
from tests.support import get_executed_plan, settings_of

NUM_ROWS = 30_000

# Simulate large tables: scale the AQE thresholds down to the test data and disable auto-broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, odd_tables):
    def get_plan(job):
        with settings_of(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            return get_executed_plan(job(spark, odd_tables))

    return get_plan


def get_scanned_tables(plan):
    return sorted(re.findall(r"FileScan parquet .*/(\w+)\.parquet", plan))


def get_skew_joins(plan):
    return [line for line in plan.splitlines() if "skew=true" in line]


def test_kpis_scan_history_once_and_skip_lookup_tables(plan_of):
    plan = plan_of(kpis.v_kpi)
    assert get_scanned_tables(plan) == [
        "book_documents",
        "book_documents",
        "book_history",
    ]
    assert "StringStartsWith(account_id,40)" in plan


def test_profit_and_loss_scans_history_once_with_filter_pushdown(plan_of):
    plan = plan_of(reports.v_history_profit_loss)
    assert get_scanned_tables(plan).count("book_history") == 1
    assert "StringStartsWith(account_id,743)" in plan


def test_custom_view_prunes_unused_lookup_joins(plan_of):
    tables = get_scanned_tables(plan_of(reports.custom_view))
    assert tables == ["book_documents", "book_history", "book_journals"]


def test_subledger_does_not_scan_accounts(plan_of):
    assert "book_accounts" not in get_scanned_tables(
        plan_of(reports.v_history_customer)
    )


def test_trial_balance_prunes_unused_text_columns(plan_of):
    assert not re.search("description|comment|party_id", plan_of(reports.v_balance))


def get_scanned_store_tables(plan):
    return set(re.findall(r"FileScan parquet .*/data/(\w+)/", plan))


def test_stored_model_balances_and_kpis_skip_document_join(spark, small_firm):
    with settings_of(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        balance_plan = get_executed_plan(reports.v_balance(spark, small_firm.root))
    assert get_scanned_store_tables(balance_plan) == {"history", "account"}
    assert "Join" not in get_executed_plan(
        calculate_kpis(load_model(small_firm), STANDARD_SETTINGS)
    )


def test_year_filter_prunes_history_partitions(spark, small_firm):
    open_model(small_firm)
    plan = get_executed_plan(
        spark.sql("SELECT * FROM v_history_cost WHERE period_year = 2021")
    )
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and "debit" in line
    ]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*= 2021", scan) for scan in scans
    )


def test_running_sums_and_previous_values_each_shuffle_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ordered, "materialize", lambda df: plans.append(get_executed_plan(df)) or df
    )
    input_df = spark.range(0, 1000, numPartitions=3).selectExpr("id", "id % 2 AS key")
    ordered.running_sums(input_df, ["key"], ["id"], {"sum": input_df.id})
    ordered.previous_values(input_df, ["key"], ["id"], {"before": input_df.id})
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


@pytest.fixture
def lopsided(spark):
    """Build a skewed model in which one document and one party each have a third of the lines."""
    ids_df = spark.range(0, NUM_ROWS, numPartitions=8)
    lines_df = ids_df.selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id) AS document_id",
        "IF(id % 3 = 1, 0, id) AS party_id",
        "id % 500 AS account_id",
        "hash(id) AS debit",
    )
    lookup_df = ids_df.selectExpr("id", "id AS name", "id % 12 AS period_id")
    tables = {
        table: conform(lookup_df, table)
        for table in ("journal", "account", "party", "document")
    }
    return Model.of(tables | {"history": conform(lines_df, "history")})


def test_trial_balance_uses_skew_join_for_hot_document(spark, lopsided):
    with settings_of(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(trial_balance(lopsided))
    assert any("document_id" in join for join in get_skew_joins(plan))


def test_sql_reports_use_skew_join_for_hot_party(spark, lopsided):
    detail_df = ledger_detail(with_optional_lookups(lopsided))
    with settings_of(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(detail_df.select("party_name", "debit"))
    assert any("party_id" in join for join in get_skew_joins(plan))


def test_import_uses_skew_join_for_hot_document_key(spark):
    field_exprs = dict.fromkeys(FIELDS[GENERAL_LEDGER], "''")
    field_exprs |= {"hyear": "'2022'", "hdocno": "string(IF(id % 3 = 0, 0, id))"}
    records_df = spark.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        "xxhash64(id) AS pos",
        *(f"{sql} AS {name}" for name, sql in field_exprs.items()),
    )
    ids_df = spark.range(5).selectExpr("string(id)")
    with settings_of(spark, LARGE_SCALE_CONF):
        headers_df = screening.document_headers(records_df, [])
        known_ids = screening.KnownIds(ids_df, ids_df)
        screened_df = screening.screen_general_ledger(
            records_df, headers_df, known_ids, []
        )
        plan = get_executed_plan(screened_df.select("pos", "period_id"))
    assert any("hdocno" in join for join in get_skew_joins(plan))
