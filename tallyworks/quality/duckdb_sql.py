"""DuckDB SQL equivalents of the data quality jobs."""

from tallyworks.ingest.duckdb_sql import CSV_RECORDS_CTES, RECORDS_CTES
from tallyworks.kpis.catalogue import STANDARD_KPIS
from tallyworks.kpis.duckdb_sql import KPI_VALUES_SQL
from tallyworks.sources.books import BOOK_FILES

RECORD_COUNTS_SQL = f"""
WITH {RECORDS_CTES}
SELECT 'feed_journals' AS feed, count(*) AS rows_read, 0::BIGINT AS rows_excluded FROM feed_journals
UNION ALL SELECT 'feed_accounts', count(*), 0 FROM feed_accounts
UNION ALL SELECT 'feed_parties', count(*), 0 FROM feed_parties
UNION ALL SELECT feed, count(pos), count(*) FILTER (own_year = 2019)
FROM (VALUES ('feed_gl'), ('feed_subledger')) ledgers(feed) LEFT JOIN records USING (feed)
GROUP BY feed
"""

DUPLICATE_IDS_SQL = """
WITH masters AS (
    SELECT 'feed_journals' AS feed, pos, dbid AS id, [heading1, dbtype] AS fields FROM feed_journals
    UNION ALL
    SELECT 'feed_accounts', pos, aid, [aistitle, longheading1, abalance] FROM feed_accounts
    UNION ALL
    SELECT 'feed_parties', pos, cid, [cname1, ccustype, csuptype, ccuscat] FROM feed_parties
)
SELECT feed, coalesce(id, '') AS id, count(*) AS n,
    count(DISTINCT [coalesce(field, '') FOR field IN fields]) AS versions, min(pos) AS first_pos
FROM masters GROUP BY 1, 2 HAVING count(*) > 1
"""

UNMATCHED_IDS_SQL = f"""
WITH {RECORDS_CTES},
kept AS (SELECT * FROM records WHERE own_year <> 2019),
unlisted AS (
    SELECT feed, 'hid' AS field, hid AS value FROM kept
    WHERE feed = 'feed_gl' AND hid NOT IN (SELECT coalesce(aid, '') FROM feed_accounts)
    UNION ALL SELECT feed, 'hcussup', hcussup FROM kept
    WHERE hcussup <> '' AND hcussup NOT IN (SELECT coalesce(cid, '') FROM feed_parties)
    UNION ALL SELECT feed, 'hid', hid FROM kept
    WHERE feed = 'feed_subledger' AND hid NOT IN (SELECT coalesce(cid, '') FROM feed_parties)
)
SELECT feed, field, value, count(*) AS n FROM unlisted GROUP BY ALL
"""

UNPARSABLE_VALUES_SQL = f"""
WITH {RECORDS_CTES},
kept AS (SELECT * FROM records WHERE own_year <> 2019),
opening AS (SELECT * FROM kept WHERE header_pos IS NULL OR (feed = 'feed_gl' AND pos = header_pos)),
bad AS (
    SELECT feed, 'hyear' AS field, hyear AS value FROM records WHERE own_year IS NULL
    UNION ALL SELECT feed, 'hamount', hamount FROM kept WHERE amount IS NULL
    UNION ALL SELECT feed, 'hmatchno', hmatchno FROM kept
    WHERE hmatchno <> '' AND tally_number IS NULL
    UNION ALL SELECT feed, 'hmonth', hmonth FROM opening WHERE own_month IS NULL
    UNION ALL SELECT feed, 'hdocno', hdocno FROM opening WHERE number IS NULL
    UNION ALL SELECT feed, 'hdocdate', hdocdate FROM opening WHERE own_dt IS NULL
)
SELECT feed, field, value, count(*) AS n FROM bad GROUP BY ALL
"""

HEADER_CONFLICTS_SQL = f"""
WITH {RECORDS_CTES}
SELECT r.pos, r.header_pos, r.own_period, h.own_period AS booked_period, r.hid AS account_id
FROM records r JOIN records h ON h.feed = r.feed AND h.pos = r.header_pos
WHERE r.feed = 'feed_gl' AND r.own_year <> 2019 AND r.own_period <> h.own_period
"""

DUPLICATE_RECORDS_SQL = f"""
WITH {RECORDS_CTES}
SELECT feed, first_pos, last_pos, copies, hyear, hdbk, hdocno, hamount
FROM (SELECT * EXCLUDE (pos), min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS copies
      FROM raw GROUP BY ALL)
WHERE copies > 1
"""

FILE_VALIDATION_SQL = f"""
WITH {CSV_RECORDS_CTES}
SELECT file_id, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len(lines[2:]) AS n_records,
    len([line FOR line IN lines[2:] IF len(line) < len(names)]) AS short_records,
    len([line FOR line IN lines[2:] IF len(line) > len(names)]) AS long_records,
    nullif(first_id, file_id) AS copy_of
FROM split_files
"""

DANGLING_IDS_SQL = """
SELECT reference, missing_id, count(*) AS n, min(id) AS first_line_id
FROM (
    SELECT 'document' AS reference, document_id::VARCHAR AS missing_id, id FROM book_history
    WHERE document_id NOT IN (SELECT id FROM book_documents)
    UNION ALL SELECT 'account', account_id, id FROM book_history
    WHERE account_id NOT IN (SELECT id FROM book_accounts)
    UNION ALL SELECT 'party', party_id, id FROM book_history
    WHERE party_id NOT IN (SELECT id FROM book_parties)
)
WHERE missing_id IS NOT NULL GROUP BY ALL
"""


def _build_key_check_sql(
    table: str, column: str, key_type: str, violation_expr: str
) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{key_type}' AS kind, count(*) AS n_rows,
    count(*) - count(v) AS null_rows, count(DISTINCT v) AS distinct_values,
    count(DISTINCT v) FILTER (bad) AS bad_values, count(*) FILTER (bad) AS bad_rows,
    count(*) FILTER (bad) = 0 AS passed
FROM (SELECT {column} AS v, {violation_expr} AS bad FROM {table})"""


_MODEL_TABLES = {
    **{table: f"FROM {source}" for table, source in BOOK_FILES.items()},
    "kpi": f"SELECT unnest({[kpi.id for kpi in STANDARD_KPIS]}) AS id",
    "kpidata": KPI_VALUES_SQL,
}
_PARENTS = {
    "document": "history",
    "account": "history",
    "party": "history",
    "kpi": "kpidata",
}
_KEY_CHECK_QUERIES = [
    _build_key_check_sql(
        table, "id", "primary_key", "id IS NULL OR count(*) OVER (PARTITION BY id) > 1"
    )
    for table in _MODEL_TABLES
] + [
    _build_key_check_sql(
        table, f"{parent}_id", "foreign_key", f"v NOTNULL AND v NOT IN {ids}"
    )
    for parent, table in _PARENTS.items()
    for ids in [f"(SELECT id FROM {parent})"]
]

KEY_CHECKS_SQL = f"""
WITH {", ".join(f"{table} AS ({sql})" for table, sql in _MODEL_TABLES.items())}
{" UNION ALL ".join(_KEY_CHECK_QUERIES)}
"""
