import pytest

from tallyworks.errors import ModelError
from tallyworks.ingest import jobs as ingest
from tallyworks.ingest.quarantine import QUARANTINE
from tallyworks.kpis import jobs as kpis
from tallyworks.lines import account_postings
from tallyworks.plans import incremental
from tallyworks.plans.storage import ACCOUNT_TOTALS, open_model
from tallyworks.sources.feeds import FIELDS, PARTIES, feed_schema
from tallyworks.sources.store import TableStore
from tests.support import make_model, make_df, line, rows


def test_merge_parties_deduplicates_repeated_and_overlapping_batches(spark, store):
    names = ["Mill", "Mill", "Old Mill", "Mill"]
    records = [(pos, "M", name, "C", "", "") for pos, name in enumerate(names)]
    for batch in (records[:3], records[1:], records[:3]):
        incremental.merge_parties(store, make_df(spark, feed_schema(PARTIES), batch))

    assert rows(incremental.read_merged_parties(store)) == [
        ("M", "Mill", True, False, "", 3, 2)
    ]
    assert store.release == 2


def test_merging_one_party_record_rewrites_one_bucket(spark, store):
    records = [(pos, f"P{pos % 40}", f"Name {pos}", "C", "", "") for pos in range(41)]
    incremental.merge_parties(store, make_df(spark, feed_schema(PARTIES), records[:40]))
    old_folders = set(store.tables["party"].folders)
    incremental.merge_parties(store, make_df(spark, feed_schema(PARTIES), records[40:]))
    assert (
        len(old_folders) == 4
        and len(old_folders - set(store.tables["party"].folders)) == 1
    )
    assert store.read("party").count() == 40


@pytest.fixture
def two_years(spark):
    return make_model(
        spark,
        document=[{"period_id": 202312}, {"period_id": 202401}],
        history=[line(1, "6", 1), line(2, "6", 2), line(2, "6", 4), line(2, "7", 8)],
    )


def test_merge_account_totals_is_idempotent(store, two_years):
    postings_df = account_postings(two_years)
    for predicate in ["id <= 2", "id >= 2"] * 2:
        incremental.merge_account_totals(store, postings_df.filter(predicate))
    assert rows(store.read(ACCOUNT_TOTALS)) == [
        (202312, "6", 1, 1, 0, "unchanged"),
        (202401, "6", 2, 6, 0, "updated"),
        (202401, "7", 1, 8, 0, "inserted"),
    ]


def test_replace_year_preserves_other_year_partitions(store, two_years):
    documents_df = two_years.document
    lines_df = two_years.history
    incremental.replace_ledger(store, documents_df, lines_df.filter("id <= 2"))
    dir_2023, original_dir_2024 = store.tables["history"].folders

    for _ in range(2):
        incremental.replace_year(store, documents_df, lines_df.filter("id > 2"), 2024)
        assert rows(store.read("history"), "id") == [(1,), (3,), (4,)]
    assert any(path.endswith(original_dir_2024) for path in store.unused_folders())
    with pytest.raises(ModelError, match="1 has moved"):
        incremental.replace_year(
            store, documents_df.replace(202312, 202402), lines_df, 2024
        )

    incremental.replace_year(store, documents_df, lines_df.limit(0), 2024)
    assert store.tables["history"].folders == [dir_2023]
    assert not any(
        dir_2023.startswith(path.split("/store/")[-1])
        for path in store.unused_folders()
    )


def test_separate_imports_build_full_model_and_preserve_quarantine(
    spark, odd_tables, store
):
    steps = [ingest.import_journals, ingest.import_accounts, ingest.import_parties]
    for step in [*steps, ingest.import_party_history, ingest.import_parties]:
        step(spark, odd_tables, store.root)
    kpis.calculate_kpis(spark, store.root, store.root)

    store = TableStore(spark, store.root)
    assert len(open_model(store)) == 16
    rejected = rows(store.read(QUARANTINE), "feed", "pos")
    assert {feed for feed, _ in rejected} == set(FIELDS)
    assert len(set(rejected)) == len(rejected)
