"""Import journals, accounts and parties, keeping text verbatim and the first record per id."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyworks.ingest.quarantine import build_quarantine_records, raw_record
from tallyworks.model import conform
from tallyworks.operators.keyed import first_per_key, join_summary
from tallyworks.sources.feeds import ACCOUNTS, FIELDS, JOURNALS, PARTIES

MASTER_TABLES = {JOURNALS: "journal", ACCOUNTS: "account", PARTIES: "party"}

# Maps each model column to a SQL expression over the source fields. Flags are case-sensitive codes.
_COLUMN_MAPPINGS = {
    JOURNALS: {"id": "dbid", "name": "heading1", "category": "dbtype"},
    ACCOUNTS: {
        "id": "aid",
        "header": "aistitle IN ('true', 'True', '1')",
        "name": "longheading1",
        "category": "abalance",
    },
    PARTIES: {
        "id": "cid",
        "name": "cname1",
        "customer": "ccustype = 'C'",
        "supplier": "csuptype = 'S'",
        "category": "ccuscat",
    },
}


class MasterImport(NamedTuple):
    """An imported master data table and its rejected records."""

    table: DataFrame
    rejected: DataFrame


def decode_master(records: DataFrame, feed: str) -> DataFrame:
    """Map the fields of a master feed to the model's columns, keeping ``pos``."""
    return records.selectExpr(
        "pos", *(f"{sql} AS {name}" for name, sql in _COLUMN_MAPPINGS[feed].items())
    )


def import_master(records: DataFrame, feed: str) -> MasterImport:
    """Deduplicate a master feed by id, keeping the first record and rejecting the rest."""
    table = first_per_key(decode_master(records, feed), ["id"], "pos")

    id_field = FIELDS[feed][0]
    duplicate_ids = (
        records.groupBy(id_field)
        .agg(F.min("pos").alias("first_pos"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = (
        join_summary(records, duplicate_ids, [id_field], "inner")
        .filter("pos > first_pos")
        .withColumns({"reason": lit("repeated_id"), "record": raw_record(feed)})
    )
    return MasterImport(
        conform(table, MASTER_TABLES[feed]), build_quarantine_records(duplicates, feed)
    )
