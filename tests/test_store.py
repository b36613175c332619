from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tallyworks.errors import ConfigError, ModelError, StoreError
from tallyworks.model import BOOK_TABLES
from tallyworks.plans.adoption import REJECTED_LINES, adopt_tables
from tallyworks.plans.storage import open_model
from tallyworks.session import shared_folder
from tallyworks.sources.database import open_database
from tallyworks.sources.store import TableStore
from tests.support import make_model, make_df, line, rows


def test_save_commits_tables_together_and_keeps_earlier_releases_readable(spark, store):
    store.save({"a": spark.range(2), "b": spark.range(1)}, notes={"kept": 1})
    store.save(replace={"a": spark.range(5, 6)}, append={"b": spark.range(1, 2)})

    reopened = TableStore(spark, store.root)
    assert (rows(reopened.read("a")), rows(reopened.read("b"))) == (
        [(5,)],
        [(0,), (1,)],
    )
    assert reopened.notes == {"kept": 1}
    assert rows(reopened.as_of(1).read("a")) == [(0,), (1,)]
    assert [rows(spark.read.parquet(path)) for path in store.unused_folders()] == [
        [(0,), (1,)]
    ]


def test_compact_rewrites_all_rows_into_one_folder(spark, store):
    for start in range(2):
        store.save(append={"a": spark.range(start, start + 1)})
    store.compact("a")
    assert (rows(store.read("a")), len(store.tables["a"].folders)) == ([(0,), (1,)], 1)


def test_failed_write_commits_nothing(spark, store):
    store.save({"a": spark.range(1)})
    failing_df = spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id")
    with pytest.raises(PySparkException, match="disk full"):
        store.save({"a": spark.range(9), "b": failing_df})

    reopened = TableStore(spark, store.root)
    assert rows(reopened.read("a")) == [(0,)]
    assert "b" not in reopened


def test_save_rejects_concurrent_writer(spark, store):
    stale_store = TableStore(spark, store.root)
    store.save({"a": spark.range(1)})
    with pytest.raises(StoreError, match="Another job"):
        stale_store.save({"a": spark.range(2)})


def test_append_rejects_schema_mismatch(spark, store):
    store.save({"a": spark.range(1)})
    with pytest.raises(StoreError, match="Can't append"):
        store.save(append={"a": spark.range(1).selectExpr("string(id)")})


def test_empty_store_raises_on_missing_table_or_model(store):
    with pytest.raises(StoreError, match="no table 'history'"):
        store.read("history")
    with pytest.raises(StoreError, match="no complete model"):
        open_model(store)


def make_fake_cluster_session(conf):
    checkpoint_dir = conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_does_not_fall_back_to_local_storage():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))
    with pytest.raises(ConfigError, match="JDBC URL"):
        open_database(make_fake_cluster_session({}))


@pytest.fixture
def handed_over(spark):
    model = make_model(
        spark,
        account=[{"id": "6"}],
        document=[{"journal_id": "unlisted"}],
        history=[
            line(1, "6", 1),
            line(None, None, 2),
            line(9, "7", 4),
            line(1, "6", 8, party_id=""),
        ],
    )
    return {table: model.table(table) for table in BOOK_TABLES}


def test_adopt_tables_quarantines_lines_with_invalid_foreign_keys(store, handed_over):
    int_id_df = handed_over["document"].withColumn(
        "id", handed_over["document"].id.cast("int")
    )
    report_df = adopt_tables(store, handed_over | {"document": int_id_df})
    assert rows(report_df.filter("table_name = 'history'")) == [
        ("history", 4, 2, 2, 3, 0)
    ]
    assert rows(store.read(REJECTED_LINES), "id", "reason") == [
        (3, "document"),
        (4, "party"),
    ]
    assert dict(store.read("document").dtypes)["id"] == "bigint"


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda df: df.drop("credit"), "lacks the column credit"),
        (lambda df: df.withColumn("debit", df.debit.cast("double")), "is double"),
        (lambda df: df.withColumn("debit", df.debit.cast("decimal(15,3)")), "15,3"),
        (lambda df: df.union(df), "null or repeated"),
    ],
)
def test_adopt_tables_rejects_invalid_tables_before_writing(
    store, handed_over, spoil, message
):
    with pytest.raises(ModelError, match=message):
        adopt_tables(store, handed_over | {"history": spoil(handed_over["history"])})
    assert (store.release, store.unused_folders()) == (0, [])


def test_jdbc_round_trip_preserves_values(spark):
    input_rows = [
        (1, "Größe 😀\n" * 9_000, Decimal("9999999999999.99"), date(2024, 2, 29), True),
        (2, "", Decimal("-0.01"), date(1999, 1, 1), False),
        (2**62, None, None, None, None),
    ]
    schema = "id bigint, text string, amount decimal(15,2), dt date, flag boolean"
    df = make_df(spark, schema, input_rows)
    database = open_database(spark)
    database.replace("trip", df.limit(1))
    database.replace("trip", df)
    assert rows(database.read(spark, "trip", split_on="id")) == input_rows


def test_jdbc_load_is_retried_when_rows_are_duplicated(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    load_attempts = []

    def duplicate_first_load(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if not load_attempts:
            original_jdbc(writer, url, table, "append", properties)
        load_attempts.append(table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_load)
    database = open_database(spark)
    database.replace("retried", spark.range(3))
    assert len(load_attempts) == 2
    assert rows(database.read(spark, "retried")) == [(0,), (1,), (2,)]
