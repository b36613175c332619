"""Import both ledgers as documents and lines, with gapless sequential ids in export order."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tallyworks.ingest.quarantine import QUARANTINE, build_quarantine_records
from tallyworks.ingest.screening import (
    DOCUMENT_KEY,
    VALID_HEADER_CONDITION,
    KnownIds,
    filter_valid_records,
    document_headers,
    screen_general_ledger,
    screen_subledger,
)
from tallyworks.model import conform
from tallyworks.operators.ordered import NumberedRows, number_rows
from tallyworks.sources.feeds import GENERAL_LEDGER, SUBLEDGER

_LINE_COLUMNS = ["pos", "document_id", "period_id", "party_id", "debit", "credit"]
_LINE_COLUMNS += ["tallied", "tally_number", "reason", "record"]


class LastIds(NamedTuple):
    """The highest ids assigned so far, used as offsets for the next ledger."""

    document: int
    line: int


class LedgerImport(NamedTuple):
    """The result of importing one ledger feed.

    ``lines`` has the columns of ``history`` plus each record's ``pos`` and ``period_id``.
    ``headers`` maps raw document keys to general-ledger documents for the sub-ledger join.
    """

    documents: DataFrame
    lines: DataFrame
    rejected: DataFrame
    headers: DataFrame
    last_ids: LastIds

    def tables(self) -> dict[str, DataFrame]:
        """Return the rows to store, keyed by table name. ``history`` includes ``period_id``."""
        history = conform(self.lines, "history", "period_id")
        return {
            "document": self.documents,
            "history": history,
            QUARANTINE: self.rejected,
        }


def assign_document_ids(
    records: DataFrame, exclude_years: Collection[int]
) -> NumberedRows:
    """Assign a sequential ``document_id`` to each general-ledger header, or null if invalid."""
    headers = document_headers(records, exclude_years)
    return number_rows(
        headers, ["header_pos"], "document_id", where=expr(VALID_HEADER_CONDITION)
    )


def headers_to_documents(headers: DataFrame) -> DataFrame:
    """Convert headers that have a ``document_id`` to rows of the ``document`` table."""
    valid_headers = headers.filter("document_id IS NOT NULL")
    return conform(valid_headers.withColumn("id", col("document_id")), "document")


def import_general_ledger(
    records: DataFrame,
    known_ids: KnownIds,
    exclude_years: Collection[int],
    carried: Sequence[str] = (),
) -> LedgerImport:
    """Split general-ledger records into documents and lines, each numbered from 1.

    A document is kept even if it is unbalanced or all its lines are rejected. The ``carried``
    columns are passed through to the lines and the rejected records.
    """
    numbered = assign_document_ids(records, exclude_years)
    headers = numbered.rows.select(
        *DOCUMENT_KEY, "header_pos", "document_id", "period_id", "dt"
    )
    screened = screen_general_ledger(records, headers, known_ids, exclude_years)
    lines = _assign_line_ids(
        screened.select(*_LINE_COLUMNS, "account_id", *carried), after=0
    )
    return LedgerImport(
        documents=headers_to_documents(numbered.rows),
        lines=filter_valid_records(lines.rows),
        rejected=build_quarantine_records(lines.rows, GENERAL_LEDGER, *carried),
        headers=headers,
        last_ids=LastIds(numbered.last, lines.last),
    )


def import_subledger(
    records: DataFrame,
    headers: DataFrame,
    after: LastIds,
    known_ids: KnownIds,
    exclude_years: Collection[int],
) -> LedgerImport:
    """Import customer and supplier lines, which have no account, continuing the ids in ``after``.

    Each record is joined to a general-ledger document on the document key. Every unmatched record
    creates its own document, even if several of them share a key.
    """
    screened = screen_subledger(records, headers, known_ids, exclude_years)
    header_cols = ["own_document", "journal_id", "number", "dt", "description"]
    header_exprs = (
        when(col("own_document"), col(name)).alias(name) for name in header_cols[1:]
    )
    lines = _assign_line_ids(
        screened.select(*_LINE_COLUMNS, "own_document", *header_exprs), after.line
    )

    valid_lines = filter_valid_records(lines.rows)
    unmatched_lines = valid_lines.filter("own_document").drop("document_id")
    new_documents = number_rows(unmatched_lines, ["pos"], "document_id", after.document)
    return LedgerImport(
        documents=headers_to_documents(new_documents.rows),
        lines=valid_lines.filter("NOT own_document")
        .unionByName(new_documents.rows)
        .drop(*header_cols[1:]),
        rejected=build_quarantine_records(lines.rows, SUBLEDGER),
        headers=headers,
        last_ids=LastIds(new_documents.last, lines.last),
    )


def _assign_line_ids(screened: DataFrame, after: int) -> NumberedRows:
    return number_rows(screened, ["pos"], "id", after, where=col("reason").isNull())
