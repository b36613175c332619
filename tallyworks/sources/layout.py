"""Storage layout for documents and ledger lines, partitioned by accounting year.

The document's period is denormalized onto each line as a hidden column. Single-year reports then
scan only that year's partition, and reports that need only the document's period avoid a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tallyworks.functions.periods import period_year
from tallyworks.model import SCHEMAS, Model
from tallyworks.sources.store import PART_COLUMN, TableStore

_PERIOD, _DOCUMENTED = "_period_id", "_documented"


def apply_storage_layout(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add the storage columns to ``document`` and ``history``, leaving other tables unchanged.

    Lines are joined to ``document`` to get their period, unless they already have ``period_id``.
    In that case each is assumed to have a document, except where a ``documented`` column is false.
    """
    tables = dict(tables)
    if "history" in tables:
        lines_df = tables["history"]
        has_document = (
            col("documented") if "documented" in lines_df.columns else lit(True)
        )
        if "period_id" not in lines_df.columns:
            periods_df = tables["document"].selectExpr(
                "id AS document_id", "period_id", "1 AS found"
            )
            lines_df = lines_df.join(periods_df, "document_id", "left")
            has_document = isnotnull("found")
        tables["history"] = lines_df.select(
            *SCHEMAS["history"].names,
            col("period_id").alias(_PERIOD),
            has_document.alias(_DOCUMENTED),
            period_year().alias(PART_COLUMN),
        )
    if "document" in tables:
        tables["document"] = tables["document"].withColumn(PART_COLUMN, period_year())
    return tables


def load_model(store: TableStore) -> Model:
    """Return a model backed by the store's tables."""
    if "history" not in store or _PERIOD not in store.tables["history"].columns:
        return Model(store.read)

    def read_booked_lines() -> DataFrame:
        lines_df = (
            store.read_partitioned("history").filter(_DOCUMENTED).drop(_DOCUMENTED)
        )
        return lines_df.withColumnsRenamed(
            {_PERIOD: "period_id", PART_COLUMN: "period_year"}
        )

    def read_orphan_lines() -> DataFrame:
        return (
            store.read_parts("history")
            .filter(~col(_DOCUMENTED))
            .drop(_PERIOD, _DOCUMENTED)
        )

    return Model(store.read, read_booked_lines, read_orphan_lines)
