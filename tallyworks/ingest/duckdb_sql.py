"""DuckDB reference queries that compute the import jobs' expected output from the feed tables."""

from tallyworks.duckdb_sql import total
from tallyworks.sources.feeds import FIELDS, GENERAL_LEDGER


def parse_integer_sql(field: str) -> str:
    """Build SQL that parses the field as an integer, or returns null if it is invalid."""
    return f"if(regexp_full_match({field}, ' *[+-]?[0-9]+ *'), try_cast({field} AS INTEGER), NULL)"


def amount(field: str) -> str:
    """Build SQL that parses the field as a two-decimal amount, or returns null if it is invalid."""
    regex = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({field}, '{regex}'), try_cast({field} AS DECIMAL(15, 2)), NULL)"


RECORDS_CTES = f"""
raw AS (
    SELECT 'feed_gl' AS feed, pos, coalesce(COLUMNS(* EXCLUDE (pos)), '') FROM feed_gl
    UNION ALL BY NAME
    SELECT 'feed_subledger' AS feed, pos, coalesce(COLUMNS(* EXCLUDE (pos)), '') FROM feed_subledger
),
records AS (
    SELECT *,
        if({parse_integer_sql("hyear")} BETWEEN 1 AND 9999, {parse_integer_sql("hyear")}, NULL) AS own_year,
        {parse_integer_sql("hmonth")} AS own_month,
        own_year * 100 + CASE WHEN own_month < 1 THEN 1 WHEN own_month > 12 THEN 12
                              ELSE own_month END AS own_period,
        {parse_integer_sql("hdocno")} AS number,
        if(regexp_full_match(hdocdate, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
           AND hdocdate NOT LIKE '0000%', try_cast(hdocdate AS DATE), NULL) AS own_dt,
        {amount("hamount")} AS amount,
        {parse_integer_sql("hmatchno")} AS tally_number,
        min(pos) FILTER (feed = 'feed_gl') OVER (PARTITION BY hyear, hdbk, hdocno) AS header_pos
    FROM raw
)"""


def build_ledger_import_ctes(exclude_years: str = "2019") -> str:
    """Build the ``screened``, ``documents`` and ``lines`` CTEs for an import of both ledgers."""
    return f"""{RECORDS_CTES},
screened AS (
    SELECT r.*, h.own_period AS period_id, h.own_dt AS dt, r.hdbk AS journal_id,
        h.feed AS opening_feed, h.pos AS opening_pos, coalesce(h.hrem, h.hremint) AS description,
        if(r.feed = 'feed_gl', r.hid, NULL) AS account_id,
        if(r.feed = 'feed_gl', nullif(r.hcussup, ''), r.hid) AS party_id,
        CASE WHEN r.own_year IS NULL THEN 'year'
             WHEN h.own_month IS NULL OR h.number IS NULL OR h.own_dt IS NULL THEN 'header'
             WHEN r.amount IS NULL THEN 'amount'
             WHEN r.hmatchno <> '' AND r.tally_number IS NULL THEN 'tally'
             WHEN r.feed = 'feed_gl'
                  AND r.hid NOT IN (SELECT coalesce(aid, '') FROM feed_accounts) THEN 'account'
             WHEN r.hcussup IS DISTINCT FROM '' AND coalesce(r.hcussup, r.hid)
                  NOT IN (SELECT coalesce(cid, '') FROM feed_parties) THEN 'party' END AS reason
    FROM records r JOIN records h
      ON h.feed = if(r.header_pos IS NULL, r.feed, 'feed_gl')
     AND h.pos = coalesce(r.header_pos, r.pos)
    WHERE coalesce(r.own_year, 0) NOT IN ({exclude_years})
),
documents AS (
    SELECT row_number() OVER (ORDER BY feed, pos) AS id, opening_feed, opening_pos,
        period_id, journal_id, number, dt, NULL::DATE AS duedt, description
    FROM screened
    WHERE feed = opening_feed AND pos = opening_pos
      AND (reason IS NULL OR (feed = 'feed_gl' AND reason NOT IN ('year', 'header')))
),
lines AS (
    SELECT row_number() OVER (ORDER BY feed, pos) AS id, d.id AS document_id, s.*,
        greatest(amount, 0)::DECIMAL(15, 2) AS debit,
        greatest(-amount, 0)::DECIMAL(15, 2) AS credit,
        hstatus = 'T' AS tallied
    FROM screened s JOIN documents d USING (opening_feed, opening_pos)
    WHERE reason IS NULL
)"""


_FIELD = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
_QUOTED = r'(?s)^"((?:[^"]|"")*)"?(.*)'
_HEADER_NAMES = [name.upper() for name in FIELDS[GENERAL_LEDGER]]
_FIELD_BY_NAME_TEMPLATE = (
    "coalesce(fields[len(names) + 1 - list_position(list_reverse(names), '{name}')], '')"
    " AS {column}"
)

CSV_RECORDS_CTES = rf"""
split_files AS (
    SELECT file_id, file_name,
        min(file_id) OVER (PARTITION BY file_name, csv_text) AS first_id,
        if(regexp_matches(csv_text, '^[\r\n]'), [[]], []) || [
            [if(field LIKE '"%', replace(regexp_extract(field, '{_QUOTED}', 1), '""', '"')
                                 || regexp_extract(field, '{_QUOTED}', 2), field)
             FOR field IN regexp_extract_all(',' || line, ',({_FIELD})', 1)]
            FOR line IN regexp_extract_all(regexp_replace(csv_text, '\r\n?', chr(10), 'g'),
                                           '{_FIELD}(?:,{_FIELD})*')
            IF line <> ''] AS lines,
        coalesce(lines[1], []) AS names,
        [name FOR name IN {_HEADER_NAMES} IF NOT list_contains(names, name)] AS missing
    FROM feed_files
),
csv_records AS (
    SELECT file_id, record_no,
        {", ".join(_FIELD_BY_NAME_TEMPLATE.format(name=name, column=name.lower()) for name in _HEADER_NAMES)}
    FROM (SELECT file_id, names, unnest(lines[2:]) AS fields,
              generate_subscripts(lines[2:], 1) AS record_no
          FROM split_files WHERE len(missing) = 0)
)"""

CSV_FEED_SQL = f"WITH {CSV_RECORDS_CTES} SELECT * FROM csv_records"

JOURNALS_SQL = """
SELECT DISTINCT ON (id)
    coalesce(dbid, '') AS id, coalesce(heading1, '') AS name, coalesce(dbtype, '') AS category
FROM feed_journals ORDER BY pos
"""

ACCOUNTS_SQL = """
SELECT DISTINCT ON (id)
    coalesce(aid, '') AS id, coalesce(aistitle, '') IN ('true', 'True', '1') AS header,
    NULL::SMALLINT AS level, coalesce(longheading1, '') AS name, coalesce(abalance, '') AS category
FROM feed_accounts ORDER BY pos
"""

PARTIES_SQL = """
SELECT DISTINCT ON (id)
    coalesce(cid, '') AS id, coalesce(cname1, '') AS name, coalesce(ccustype, '') = 'C' AS customer,
    coalesce(csuptype, '') = 'S' AS supplier, coalesce(ccuscat, '') AS category
FROM feed_parties ORDER BY pos
"""

DOCUMENTS_SQL = f"""
WITH {build_ledger_import_ctes()}
SELECT * EXCLUDE (opening_feed, opening_pos) FROM documents WHERE opening_feed = 'feed_gl'
"""

ACCOUNT_HISTORY_SQL = f"""
WITH {build_ledger_import_ctes()}
SELECT id, pos, document_id, period_id, account_id, party_id, debit, credit, tallied, tally_number
FROM lines WHERE feed = 'feed_gl'
"""

PARTY_HISTORY_SQL = f"""
WITH {build_ledger_import_ctes()}
SELECT id, pos, document_id, header_pos IS NULL AS own_document, period_id, journal_id, number, dt,
    description, party_id, debit, credit, tallied, tally_number
FROM lines WHERE feed = 'feed_subledger'
"""

REJECTED_RECORDS_SQL = f"""
WITH {build_ledger_import_ctes()} SELECT feed, pos, reason FROM screened WHERE reason IS NOT NULL
"""

FEED_TRIAL_BALANCE_SQL = f"""
WITH {build_ledger_import_ctes()},
totals AS (
    SELECT period_id, account_id, {total("debit")} AS debit, {total("credit")} AS credit
    FROM lines WHERE feed = 'feed_gl' GROUP BY period_id, account_id
)
SELECT t.period_id, t.account_id, t.account_id || ' - ' || a.name AS account_label,
    t.debit, t.credit, coalesce(e.debit, 0) AS debit1, coalesce(e.credit, 0) AS credit1
FROM totals t JOIN ({ACCOUNTS_SQL}) a ON a.id = t.account_id
LEFT JOIN totals e ON e.account_id = t.account_id AND e.period_id = t.period_id - 100
"""
