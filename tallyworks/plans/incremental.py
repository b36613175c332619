"""Incremental updates to stored tables. All operations are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    max_by,
    when,
)

from tallyworks.errors import ModelError, StoreError
from tallyworks.functions.amounts import sum_debit_and_credit
from tallyworks.functions.periods import period_year
from tallyworks.ingest.masters import decode_master
from tallyworks.lines import join_documents
from tallyworks.model import SCHEMAS
from tallyworks.operators.keyed import prune_by_id_ranges, union_all, upsert
from tallyworks.operators.ordered import previous_values
from tallyworks.plans.storage import (
    ACCOUNT_TOTALS,
    COUNTED_LINES,
    publish_books,
    save_books,
)
from tallyworks.session import materialize, materialize_to_parquet
from tallyworks.sources.buckets import BucketUpdate
from tallyworks.sources.feeds import PARTIES
from tallyworks.sources.layout import apply_storage_layout
from tallyworks.sources.store import PART_COLUMN, TableStore


def merge_parties(store: TableStore, records: DataFrame) -> None:
    """Upsert party records into the model's ``party`` table, keeping the latest record per id.

    Each row stores its source record's position, and older records are ignored, so replayed or
    overlapping batches are safe. Only the buckets containing the batch's parties are rewritten.
    """
    content_sql = "struct(name, customer, supplier, category)"
    batch = decode_master(records, PARTIES)
    bucket_update = BucketUpdate(store, "party", batch.select("id"))
    existing = batch.selectExpr(
        *batch.columns[1:], "pos AS _last_pos", "0L AS _changes"
    ).limit(0)
    if "party" in store:
        existing = union_all([existing, bucket_update.stored()])

    stored_state = existing.selectExpr(
        "id", f"{content_sql} AS stored_content", "_last_pos", "_changes"
    )
    new_records = (
        batch.selectExpr("id", "pos", f"{content_sql} AS content")
        .join(stored_state, "id", "left")
        .filter("_last_pos IS NULL OR pos > _last_pos")
    )
    is_changed = expr("content != coalesce(earlier_content, stored_content)")
    updates = materialize(
        previous_values(
            new_records, ["id"], ["pos"], {"earlier_content": col("content")}
        )
        .groupBy("id")
        .agg(
            max_by("content", "pos").alias("content"),
            F.max("pos").alias("_last_pos"),
            (count_if(is_changed) + coalesce(F.max("_changes"), lit(0))).alias(
                "_changes"
            ),
        )
        .select("id", "content.*", "_last_pos", "_changes")
    )
    if "party" not in store or not updates.isEmpty():
        merged = bucket_update.stage(upsert(existing, updates, ["id"]))
        publish_books(store, {"party": merged}, bucket_update.notes)


def read_merged_parties(store: TableStore) -> DataFrame:
    """Read the merged parties with ``last_pos`` and ``changes``, the count of modifying records."""
    return store.read_parts("party").selectExpr(
        *SCHEMAS["party"].names,
        "_last_pos AS last_pos",
        "coalesce(_changes, 0) AS changes",
    )


def merge_account_totals(store: TableStore, postings: DataFrame) -> None:
    """Merge unprocessed ``postings`` into the totals per period and account.

    Processed line ids are published atomically with the totals, so each line is counted exactly
    once even if batches repeat or overlap. ``merge_action`` records the latest merge's effect.
    """
    columns = ["period_id", "account_id", "debit", "credit"]
    new_lines = postings.select("id", *columns)
    if COUNTED_LINES in store:
        new_lines = materialize_to_parquet(new_lines, "increment")
        new_lines = new_lines.join(
            prune_by_id_ranges(store.read(COUNTED_LINES), new_lines.select("id")),
            "id",
            "anti",
        )
    new_lines = materialize_to_parquet(new_lines, "uncounted")
    amounts = new_lines.selectExpr(*columns, "1L AS n_lines", "true AS is_new")
    if COUNTED_LINES in store:
        if new_lines.isEmpty():
            return
        amounts = amounts.union(
            store.read(ACCOUNT_TOTALS).selectExpr(*columns, "n_lines", "false")
        )
    merge_action = (
        when(bool_and("is_new"), "inserted")
        .when(bool_or("is_new"), "updated")
        .otherwise("unchanged")
    )
    totals = amounts.groupBy("period_id", "account_id").agg(
        F.sum("n_lines").alias("n_lines"),
        *sum_debit_and_credit(),
        merge_action.alias("merge_action"),
    )
    store.save({ACCOUNT_TOTALS: totals}, append={COUNTED_LINES: new_lines.select("id")})


def replace_ledger(store: TableStore, documents: DataFrame, history: DataFrame) -> None:
    """Overwrite the model's ledger with ``documents`` and their matching ``history`` lines."""
    save_books(store, _build_ledger_tables(documents, history))


def replace_year(
    store: TableStore, documents: DataFrame, history: DataFrame, year: int
) -> None:
    """Overwrite one year's partition of documents and lines, leaving other years' files untouched.

    Fails if a document or line is already stored under another year, as it would be double-counted.
    """
    tables = _build_ledger_tables(documents.filter(period_year() == year), history)
    staged = store.stage_all(apply_storage_layout(tables))
    for name in staged.keys() & store.tables.keys():
        if PART_COLUMN not in store.tables[name].columns:
            raise StoreError(
                f"{name} at {store.root} isn't stored by year; refresh the model"
            )
        other_years = store.tables[name].without_parts([year])
        retained, incoming = (
            store.preview({name: table}).read(name)
            for table in (other_years, staged[name])
        )
        if (
            conflict := prune_by_id_ranges(retained, incoming.select("id"))
            .join(incoming, "id", "semi")
            .first()
        ):
            raise ModelError(
                f"{name} {conflict.id} has moved to {year}; reload its former year first"
            )
        staged[name] = other_years.plus(staged[name])
    publish_books(store, staged)


def _build_ledger_tables(
    documents: DataFrame, history: DataFrame
) -> dict[str, DataFrame]:
    lines = join_documents(history, documents.select("id", "period_id"))
    return {"document": documents, "history": lines}
