"""Diff two models of the same firm without relying on their independently assigned row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tallyworks.functions.amounts import total
from tallyworks.functions.periods import period_year
from tallyworks.lines import lines_with_document, join_documents
from tallyworks.model import Model
from tallyworks.operators.keyed import join_summary, broadcast_if_small, union_all

_ENTRY_KEY = ["period_year", "journal_id", "number"]
_CONTENT_COLUMNS = [
    "period_id",
    "dt",
    "description",
    "account_id",
    "party_id",
    "debit",
    "credit",
]
_CONTENT_COLUMNS += ["tallied", "tally_number"]

# Skew threshold: an entry with more lines than this across both models is split over several tasks.
_LONG_ENTRY = 10_000


def changed_entries(old: Model, new: Model) -> DataFrame:
    """Return one row per entry that was ``added``, ``removed`` or ``changed``.

    An entry consists of all lines whose documents share a year, journal and number. Lines that are
    identical apart from their ids are matched one to one; ``lines_added`` and ``lines_removed``
    count the unmatched lines. The debit and credit changes are the new totals minus the old.

    The diff uses a signed union and aggregation instead of a join. Regular entries are partitioned
    by entry key, so one shuffle serves both aggregations and the shared header adds little shuffle
    data. Oversized entries are distributed by line content, so partial aggregation reduces even a
    million duplicates of a line to one shuffled row.
    """

    def get_signed_lines(model: Model, sign: int) -> DataFrame:
        return lines_with_document(model).selectExpr(
            *_ENTRY_KEY, *_CONTENT_COLUMNS, f"{sign} AS sign"
        )

    lines = get_signed_lines(old, -1).union(get_signed_lines(new, 1))
    skewed_keys = _find_oversized_entries(old, new)
    regular_lines = join_summary(
        lines, skewed_keys, _ENTRY_KEY, "left_anti"
    ).repartition(*_ENTRY_KEY)
    return _changes(regular_lines).union(
        _changes(join_summary(lines, skewed_keys, _ENTRY_KEY, "left_semi"))
    )


def _find_oversized_entries(*models: Model) -> DataFrame:
    """Return the keys of entries with too many lines for a single task."""
    documents = union_all(
        join_documents(model.history.groupBy("document_id").count(), model.document)
        for model in models
    )
    entries = documents.withColumn("period_year", period_year()).groupBy(*_ENTRY_KEY)
    line_counts = entries.agg(F.sum("count").alias("n_lines"))
    return broadcast_if_small(
        line_counts.filter(col("n_lines") > _LONG_ENTRY).select(*_ENTRY_KEY)
    )


def _changes(lines: DataFrame) -> DataFrame:
    """Net out identical lines of opposite ``sign`` and aggregate the differences per entry."""
    change_type = (
        when(F.min("lowest") > 0, "added")
        .when(F.max("highest") < 0, "removed")
        .otherwise("changed")
    )
    return (
        lines.groupBy(*_ENTRY_KEY, *_CONTENT_COLUMNS)
        .agg(
            F.sum("sign").alias("surplus"),
            F.min("sign").alias("lowest"),
            F.max("sign").alias("highest"),
        )
        .groupBy(*_ENTRY_KEY)
        .agg(
            change_type.alias("change"),
            expr("sum(greatest(surplus, 0)) AS lines_added"),
            expr("sum(greatest(-surplus, 0)) AS lines_removed"),
            *(
                total(col("surplus") * col(c)).alias(f"{c}_change")
                for c in ("debit", "credit")
            ),
        )
        .filter("lines_added + lines_removed > 0")
    )
