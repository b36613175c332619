"""Consolidate the books of several firms into one model, without intercompany eliminations."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from tallyworks.config import Settings
from tallyworks.errors import ConfigError
from tallyworks.functions.amounts import total
from tallyworks.functions.periods import prior_year_value
from tallyworks.lines import account_postings
from tallyworks.model import BOOK_TABLES, Model, conform
from tallyworks.operators.keyed import last_per_key, union_all
from tallyworks.operators.ordered import number_rows
from tallyworks.plans.storage import LINE_SOURCES, save_model
from tallyworks.sources.layout import load_model
from tallyworks.sources.store import TableStore

# The columns that hold ids of journals and parties.
_FIRM_SCOPED_ID_COLUMNS = {
    "journal": "id",
    "party": "id",
    "document": "journal_id",
    "history": "party_id",
}

_MAX_ID = 2**63 - 1


def consolidate(
    store: TableStore, firms: Mapping[str, Model], settings: Settings
) -> None:
    """Store a consolidated model of all ``firms``, whose primary and foreign keys must be valid.

    Accounts are deduplicated by id, keeping the row from the last firm that has one. Journals and
    parties get ids of the form ``<firm>/<id>``. Documents and lines get new ids from 1, ordered by
    firm and then original id, possibly with gaps. ``line_sources`` records lineage, mapping each
    line to its ``firm`` and ``original_id``.
    """
    if invalid_names := [
        firm for firm in firms if not re.fullmatch(r"[A-Za-z]\w*", firm)
    ]:
        raise ConfigError(f"A firm's name must be a plain word: {invalid_names}")

    models = {
        firm: model.replace(history=_lines_with_periods(model))
        for firm, model in firms.items()
    }

    def union_firms(table: str) -> DataFrame:
        df = union_all(
            model.table(table).withColumns({"firm": lit(firm), "firm_no": lit(firm_no)})
            for firm_no, (firm, model) in enumerate(models.items())
        )
        if column := _FIRM_SCOPED_ID_COLUMNS.get(table):
            df = df.withColumn(column, concat("firm", lit("/"), column))
        return df

    document_blocks = _allocate_id_blocks(model.document for model in firms.values())
    line_blocks = _allocate_id_blocks(model.history for model in firms.values())
    documents = _reassign_ids(union_firms("document"), document_blocks)
    lines = _reassign_ids(union_firms("history"), line_blocks)
    if document_blocks:
        remapped_lines = lines.withColumn(
            "new_id", _remap_id("document_id", document_blocks)
        )
    else:
        id_mapping = documents.selectExpr(
            "firm_no", "original_id AS document_id", "id AS new_id"
        )
        remapped_lines = lines.join(id_mapping, ["firm_no", "document_id"], "left")
    history = remapped_lines.withColumn("document_id", col("new_id"))
    merged = Model.of(
        {
            "journal": conform(union_firms("journal"), "journal"),
            "account": conform(
                last_per_key(union_firms("account"), ["id"], "firm_no"), "account"
            ),
            "party": conform(union_firms("party"), "party"),
            "document": conform(documents, "document"),
            "history": conform(
                history, "history", "period_id", "isnotnull(new_id) AS documented"
            ),
        }
    )
    save_model(
        store,
        merged,
        settings,
        {LINE_SOURCES: lines.select("id", "firm", "original_id")},
    )


def _lines_with_periods(model: Model) -> DataFrame:
    """Return all lines with ``period_id``; it and ``document_id`` are null if no document matches."""
    if model.loose_lines:
        booked = model.booked_lines().drop("period_year")
        return union_all([booked, model.loose_lines().drop("document_id")])
    periods = model.document.selectExpr("id AS document_id", "period_id")
    lines = model.history.withColumnRenamed("document_id", "wanted")
    return lines.join(periods, expr("wanted = document_id"), "left").drop("wanted")


def _allocate_id_blocks(tables: Iterable[DataFrame]) -> list[tuple[int, int]] | None:
    """Allocate consecutive id blocks, returning each firm's minimum original id and first new id.

    Return None if the id ranges are too wide to fit in a 64-bit integer, as with hashed ids.
    """
    blocks, last_id = [], 0
    for df in tables:
        min_id, max_id = df.selectExpr(
            "coalesce(min(id), 1)", "coalesce(max(id), 0)"
        ).first()
        blocks.append((min_id, last_id + 1))
        last_id += max_id - min_id + 1
    return blocks if last_id < _MAX_ID else None


def _remap_id(column: str, blocks: list[tuple[int, int]]) -> Column:
    """Build an expression that offsets an id into its firm's block."""
    cases = (
        f"WHEN {firm_no} THEN {column} - ({min_id}L) + {block_start}L"
        for firm_no, (min_id, block_start) in enumerate(blocks)
    )
    return expr(f"CASE firm_no {' '.join(cases)} END")


def _reassign_ids(df: DataFrame, blocks: list[tuple[int, int]] | None) -> DataFrame:
    """Assign a new ``id``, keeping the old one as ``original_id``. Id blocks avoid a shuffle."""
    df = df.withColumnRenamed("id", "original_id")
    if blocks:
        return df.withColumn("id", _remap_id("original_id", blocks))
    return number_rows(df, ["firm_no", "original_id"], "id").rows


def group_trial_balance(store: TableStore, firms: Iterable[str]) -> DataFrame:
    """Return net movement per account and period: by firm, for the group, and for the prior year.

    :func:`consolidate` gives each firm a disjoint range of line ids, so collecting one row per firm
    is enough to attribute the lines.
    """
    model = load_model(store)
    sources = store.read(LINE_SOURCES)
    id_ranges = sources.groupBy("firm").agg(F.min("id"), F.max("id")).collect()
    firm_filters = {
        firm: col("id").between(min_id, max_id) for firm, min_id, max_id in id_ranges
    }
    firm_totals = (
        total("net", firm_filters.get(firm, lit(False))).alias(f"{firm}_net")
        for firm in firms
    )
    totals = (
        account_postings(model)
        .groupBy("period_id", "account_id")
        .agg(count("*").alias("n_lines"), *firm_totals, total("net").alias("group_net"))
        .withColumn("group_net1", prior_year_value("group_net", "account_id"))
    )
    account_names = model.account.selectExpr("id AS account_id", "name AS account_name")
    return totals.join(account_names, "account_id", "left").select(
        *totals.columns[:2], "account_name", *totals.columns[2:]
    )
