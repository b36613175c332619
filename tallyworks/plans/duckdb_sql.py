"""DuckDB SQL equivalents of the results returned by the storage and update jobs."""

from tallyworks.duckdb_sql import POSTINGS_CTE, total
from tallyworks.ingest.duckdb_sql import ACCOUNTS_SQL, build_ledger_import_ctes
from tallyworks.kpis.duckdb_sql import KPI_REPORT_SQL, KPI_VALUES_SQL
from tallyworks.quality import duckdb_sql as quality
from tallyworks.reports import duckdb_sql as reports
from tallyworks.sources.books import BOOK_FILES

_AMOUNT_TOTALS_SQL = f"{total('debit')} AS debit, {total('credit')} AS credit"

_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS findings, coalesce(sum(n), 0)::BIGINT AS records"
    f" FROM ({sql})"
    for name, sql in (
        ("primary_keys", quality.DUPLICATE_IDS_SQL),
        ("foreign_keys", quality.UNMATCHED_IDS_SQL),
        ("field_types", quality.UNPARSABLE_VALUES_SQL),
    )
)

QUALITY_GATE_RESULTS_SQL = (
    f"SELECT *, sum(findings) OVER () = 0 AS published FROM ({_CHECKS_SQL})"
)

_VALID_REFERENCES_SQL = """(document_id IS NULL OR document_id IN (SELECT id FROM book_documents))
    AND (account_id IS NULL OR account_id IN (SELECT id FROM book_accounts))
    AND (party_id IS NULL OR party_id IN (SELECT id FROM book_parties))"""

MODEL_INTAKE_SQL = f"""
SELECT 'history' AS table_name, count(*) AS rows_read, count(*) FILTER (sound) AS rows_stored,
    count(*) FILTER (NOT sound) AS rows_rejected,
    {total("debit", "sound")} AS debit, {total("credit", "sound")} AS credit
FROM (SELECT *, {_VALID_REFERENCES_SQL} AS sound FROM book_history)
""" + "".join(
    f"UNION ALL SELECT '{table}', count(*), count(*), 0, NULL, NULL FROM {BOOK_FILES[table]}\n"
    for table in ("journal", "account", "party", "document")
)

_QUERIES_BY_KIND = {
    "table": {
        **{table: f"FROM {source}" for table, source in BOOK_FILES.items()},
        "kpi": "FROM range(14)",
        "kpidata": KPI_VALUES_SQL,
    },
    "view": {
        "v_history": reports.LEDGER_DETAIL_SQL,
        "v_history_cost": reports.COST_DETAIL_SQL,
        "v_history_revenue": reports.REVENUE_DETAIL_SQL,
        "v_history_profit_loss": (
            f"{reports.COST_DETAIL_SQL} UNION ALL {reports.REVENUE_DETAIL_SQL}"
        ),
        "v_history_party": reports.PARTY_DETAIL_SQL,
        "v_history_customer": reports.CUSTOMER_DETAIL_SQL,
        "v_history_supplier": reports.SUPPLIER_DETAIL_SQL,
        "v_balance": reports.TRIAL_BALANCE_SQL,
        "v_kpi": KPI_REPORT_SQL,
    },
}

MODEL_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS name, '{kind}' AS kind, count(*) AS n_rows FROM ({sql})"
    for kind, queries in _QUERIES_BY_KIND.items()
    for name, sql in queries.items()
)

DATABASE_TOTALS_SQL = f"""
SELECT period_id, count(*) AS n_lines, {_AMOUNT_TOTALS_SQL}
FROM book_history LEFT JOIN book_documents d ON d.id = document_id GROUP BY period_id
"""

CURRENT_PARTIES_SQL = """
WITH records AS (
    SELECT coalesce(cid, '') AS id, coalesce(cname1, '') AS name,
        coalesce(ccustype, '') = 'C' AS customer, coalesce(csuptype, '') = 'S' AS supplier,
        coalesce(ccuscat, '') AS category, pos AS last_pos
    FROM feed_parties
),
compared AS (
    SELECT *, (name, customer, supplier, category)
        <> lag((name, customer, supplier, category)) OVER in_order AS changed
    FROM records WINDOW in_order AS (PARTITION BY id ORDER BY last_pos)
)
SELECT * EXCLUDE (changed), count(*) FILTER (changed) OVER (PARTITION BY id) AS changes
FROM compared QUALIFY last_pos = max(last_pos) OVER (PARTITION BY id)
"""

MERGED_TOTALS_SQL = f"""
WITH {POSTINGS_CTE}
SELECT period_id, account_id, count(*) AS n_lines, {_AMOUNT_TOTALS_SQL},
    CASE count(*) FILTER (dt <= DATE '2024-06-15')
        WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM postings WHERE account_id IS NOT NULL GROUP BY period_id, account_id
"""

RELOADED_TOTALS_SQL = f"""
WITH {POSTINGS_CTE}
SELECT period_id, count(*) AS n_lines, count(DISTINCT document_id) AS documents, {_AMOUNT_TOTALS_SQL}
FROM postings WHERE period_year = 2024 OR dt <= DATE '2024-06-30' GROUP BY period_id
"""


def _report_total(column: str | None) -> str:
    return f"({f'coalesce(sum({column}), 0)' if column else 'NULL'})::DECIMAL(28, 4)"


_PRIOR_YEAR_COLUMNS = {"v_balance": "debit_credit1", "v_kpi": "value1"}

REPORT_TOTALS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS report, period_quarter, count(*) AS n_rows,
    {_report_total("value" if name == "v_kpi" else "debit_credit")} AS amount,
    {_report_total(_PRIOR_YEAR_COLUMNS.get(name))} AS amount1
FROM ({sql}) GROUP BY period_quarter"""
    for name, sql in _QUERIES_BY_KIND["view"].items()
)

LOOKUP_RECONCILIATION_SQL = f"""
WITH sided AS (
    SELECT *, account_category = 'outgoing' AS is_cost,
        account_category = 'earning' AND party_category IS DISTINCT FROM 'GROUP' AS is_revenue,
        party_id IN (SELECT party_id FROM book_history WHERE account_id LIKE '60%') AS sells_goods
    FROM ({reports.LEDGER_DETAIL_SQL})
)
SELECT period_id, count(*) FILTER (is_cost) AS cost_lines,
    count(*) FILTER (is_revenue) AS revenue_lines,
    {total("debit_credit", "is_cost")} AS amount_cost,
    {total("credit_debit", "is_revenue")} AS amount_revenue,
    sum(credit_debit)::DECIMAL(15, 4) AS profit_net,
    (sum(debit_credit) FILTER (is_cost AND sells_goods))::DECIMAL(15, 4) AS cost_sales
FROM sided WHERE is_cost OR is_revenue GROUP BY period_id
"""

GROUP_TRIAL_BALANCE_SQL = f"""
WITH {build_ledger_import_ctes()}, {POSTINGS_CTE},
totals AS (
    SELECT period_id, account_id, count(*) AS n_lines, {total("net", "firm = 'feed'")} AS feed_net,
        {total("net", "firm = 'book'")} AS book_net, {total("net")} AS group_net
    FROM (SELECT 'feed' AS firm, period_id, account_id, debit - credit AS net FROM lines
          UNION ALL SELECT 'book', period_id, account_id, net FROM postings WHERE {_VALID_REFERENCES_SQL})
    WHERE account_id IS NOT NULL GROUP BY period_id, account_id
)
SELECT t.period_id, t.account_id, if(b.id IS NULL, f.name, b.name) AS account_name,
    t.* EXCLUDE (period_id, account_id), coalesce(e.group_net, 0) AS group_net1
FROM totals t LEFT JOIN book_accounts b ON b.id = t.account_id
LEFT JOIN ({ACCOUNTS_SQL}) f ON f.id = t.account_id
LEFT JOIN totals e ON e.account_id = t.account_id AND e.period_id = t.period_id - 100
"""
