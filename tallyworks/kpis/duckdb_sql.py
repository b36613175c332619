"""DuckDB SQL equivalents of the KPI jobs, run against the book tables."""

from tallyworks.duckdb_sql import POSTINGS_CTE, ratio_sql, total
from tallyworks.kpis.catalogue import STANDARD_KPIS
from tallyworks.reports.duckdb_sql import LEDGER_DETAIL_SQL, PERIOD

_CATALOGUE = ", ".join(
    f"({index}, '{kpi.id}', $${kpi.name}$$, '{kpi.unit}')"
    for index, kpi in enumerate(STANDARD_KPIS)
)

# One row per sum in the standard settings: name, sign of debit minus credit, and account regex.
SUM_RULES = """(VALUES
    ('cost.total', 1, '^6'), ('cost.sales', 1, '^60'), ('cost.overhead', 1, '^61'),
    ('cost.staff', 1, '^62'), ('profit.gross', -1, '^(60|70)'), ('profit.net', -1, '^[67]'),
    ('profit.addedvalue', -1, '^(60|61|70|74)'), ('revenue.total', -1, '^7'),
    ('revenue.sales', -1, '^70'), ('revenue.other', -1, '^74'),
    ('assets', -1, '^40'), ('liabilities', 1, '^44')
) rules(name, direction, accounts)"""


def build_kpi_values_sql(history: str, documents: str) -> str:
    """Build the query for all standard KPIs over the given line and document tables."""
    return f"""
WITH sums AS (
    SELECT name, d.period_id, sum(direction * (debit - credit)) AS value
    FROM {history} h JOIN {documents} d ON d.id = h.document_id
    JOIN {SUM_RULES} ON regexp_matches(account_id, accounts)
    GROUP BY ALL
),
periods AS (
    SELECT period_id,
        max(value) FILTER (name = 'assets') AS assets,
        max(value) FILTER (name = 'liabilities') AS liabilities,
        max(value) FILTER (name = 'profit.gross') AS gross,
        max(value) FILTER (name = 'profit.net') AS net,
        max(value) FILTER (name = 'revenue.sales') AS sales
    FROM (SELECT DISTINCT period_id FROM {documents}) LEFT JOIN sums USING (period_id) GROUP BY ALL
),
series AS (
    SELECT name, period_id, value::DECIMAL(30, 4) AS value FROM sums
    UNION ALL SELECT 'solvency', period_id, {ratio_sql("assets", "liabilities")} FROM periods
    UNION ALL SELECT 'liquidity', period_id, 1 FROM periods
    UNION ALL SELECT 'margin.gross', period_id, {ratio_sql("100 * gross", "sales")} FROM periods
    UNION ALL SELECT 'margin.net', period_id, {ratio_sql("100 * net", "sales")} FROM periods
)
SELECT row_number() OVER (ORDER BY place, period_id NULLS LAST) AS id, kpi_id, period_id,
    value::DECIMAL(15, 4) AS value
FROM series JOIN (VALUES {_CATALOGUE}) catalogue(place, kpi_id) ON kpi_id = 'financial.' || name
"""


def build_prior_year_sql(values_sql: str) -> str:
    """Build a query that adds each KPI's prior-year value as ``value1``."""
    return f"""
WITH stored AS ({values_sql})
SELECT k.kpi_id, k.period_id, k.value, coalesce(e.value, 0) AS value1
FROM stored k LEFT JOIN stored e ON e.kpi_id = k.kpi_id AND e.period_id = k.period_id - 100
"""


KPI_VALUES_SQL = build_kpi_values_sql("book_history", "book_documents")

KPI_REPORT_SQL = f"""
SELECT {PERIOD},
    CASE WHEN period_year BETWEEN 1 AND 9999
         THEN try(last_day(make_date(period_year, period_month, 1))) END AS dt,
    kpi_id, kpi_name, kpi_unit, value, value1
FROM ({build_prior_year_sql(KPI_VALUES_SQL)})
JOIN (VALUES {_CATALOGUE}) catalogue(place, kpi_id, kpi_name, kpi_unit) USING (kpi_id)
"""

KPI_SCORECARD_SQL = f"""
SELECT period_id,
    {", ".join(f"any_value(value) FILTER (kpi_id = '{kpi.id}') AS {kpi.column}"
               for kpi in STANDARD_KPIS)}
FROM ({KPI_VALUES_SQL}) WHERE period_id IS NOT NULL GROUP BY period_id
"""

THIRD_PARTY_KPIS_SQL = f"""
WITH detail AS ({LEDGER_DETAIL_SQL}),
costs AS (SELECT * FROM detail WHERE account_class1 = '6' AND journal_category = 'buying'),
revenues AS (SELECT * FROM detail WHERE account_class1 = '7' AND party_category <> 'GROUP'),
sums AS (
    SELECT name, period_id, sum(amount) AS value FROM (
        SELECT 'cost.overhead' AS name, period_id, debit_credit AS amount FROM costs
        WHERE account_class2 = '61' AND debit_credit >= 100
        UNION ALL SELECT 'revenue.sales', period_id, credit_debit FROM revenues
        WHERE account_class2 = '70' AND party_customer
        UNION ALL SELECT 'profit.net', period_id, credit_debit FROM costs
        UNION ALL SELECT 'profit.net', period_id, credit_debit FROM revenues
        UNION ALL SELECT 'profit.gross', period_id, credit_debit FROM detail
        WHERE account_class2 IN ('60', '70')
    ) GROUP BY ALL
)
SELECT 'financial.' || name AS kpi_id, period_id, value::DECIMAL(15, 4) AS value FROM sums
UNION ALL SELECT 'financial.margin.net', period_id,
    if(period_id IS NULL, NULL, {ratio_sql("100 * net", "sales")})
FROM (SELECT period_id, max(value) FILTER (name = 'profit.net') AS net,
          max(value) FILTER (name = 'revenue.sales') AS sales
      FROM sums GROUP BY period_id)
"""

SALES_PER_PARTY_SQL = f"""
SELECT 'financial.revenue.perparty' AS kpi_id, period_id,
    {ratio_sql("sum(credit - debit)", "count(DISTINCT party_id)")} AS value
FROM book_history JOIN book_documents d ON d.id = document_id
WHERE account_id LIKE '70%' AND period_id IS NOT NULL GROUP BY period_id
"""

_CUMULATIVE_PERIOD_JOIN = """
(SELECT DISTINCT period_id FROM book_documents WHERE period_id IS NOT NULL) c
LEFT JOIN postings p ON p.period_id <= c.period_id"""

_PRIOR_YTD_CONDITION = (
    "p.period_year = c.period_id // 100 - 1 AND p.period_id <= c.period_id - 100"
)

KPI_YEAR_TO_DATE_SQL = f"WITH {POSTINGS_CTE}" + " UNION ALL ".join(
    f"""
SELECT 'financial.{name}' AS kpi_id, c.period_id,
    {total(amount, "p.period_id = c.period_id")} AS value,
    {total(amount, "p.period_year = c.period_id // 100")} AS year_to_date,
    {total(amount, _PRIOR_YTD_CONDITION)} AS year_to_date1,
    {total(amount, "p.period_id > c.period_id - 100")} AS trailing_year
FROM {_CUMULATIVE_PERIOD_JOIN} GROUP BY c.period_id
"""
    for name, amount in (
        ("cost.total", "if(account_id[1] = '6', net, 0)"),
        ("revenue.total", "if(account_id[1] = '7', -net, 0)"),
        ("profit.net", "if(account_id[1] IN ('6', '7'), -net, 0)"),
    )
)

QUICK_RATIO_SQL = f"""
WITH {POSTINGS_CTE}
SELECT *, {ratio_sql("quick_assets", "current_liabilities")} AS quick_ratio FROM (
    SELECT c.period_id,
        {total("net", "account_id[:2] IN ('40', '51', '55', '57')")} AS quick_assets,
        {total("-net", "account_id[:2] IN ('43', '44', '45')")} AS current_liabilities
    FROM {_CUMULATIVE_PERIOD_JOIN} GROUP BY c.period_id
)
"""

KPI_BREAKDOWN_SQL = f"""
WITH {POSTINGS_CTE},
parts AS (
    SELECT 'financial.' || name AS kpi_id, period_id, account_id, {total("direction * net")} AS part
    FROM postings JOIN {SUM_RULES} ON regexp_matches(account_id, accounts)
    WHERE name NOT IN ('assets', 'liabilities') GROUP BY ALL
)
SELECT kpi_id, period_id, account_id, coalesce(a.part, 0) AS amount, coalesce(b.part, 0) AS amount1,
    (amount - amount1)::DECIMAL(26, 2) AS change
FROM parts a FULL JOIN (SELECT * REPLACE (period_id + 100 AS period_id) FROM parts) b
    USING (kpi_id, period_id, account_id)
WHERE period_id IN (SELECT period_id FROM book_documents)
"""

_TRAILING_YEAR_CONDITION = "p.period_id > c.period_id - 100"

WORKING_CAPITAL_DAYS_SQL = f"""
WITH {POSTINGS_CTE}
SELECT * EXCLUDE (month, months),
    {ratio_sql("365 * months * receivables", "12 * sales")} AS days_receivable,
    {ratio_sql("365 * months * payables", "12 * purchases")} AS days_payable
FROM (
    SELECT c.period_id,
        c.period_id // 100 * 12 + least(greatest(c.period_id % 100, 1), 12) AS month,
        least(month - min(month) OVER () + 1, 12) AS months,
        {total("net", "account_id[:2] = '40'")} AS receivables,
        {total("-net", f"account_id[:2] = '70' AND {_TRAILING_YEAR_CONDITION}")} AS sales,
        {total("-net", "account_id[:2] = '44'")} AS payables,
        {total("net", f"account_id[:2] IN ('60', '61') AND {_TRAILING_YEAR_CONDITION}")} AS purchases
    FROM {_CUMULATIVE_PERIOD_JOIN} GROUP BY c.period_id
)
"""
