"""DuckDB SQL equivalents of the report jobs, written against the book tables."""

from tallyworks.duckdb_sql import DATED_ITEMS_CTE, POSTINGS_CTE, total

PERIOD = """period_id // 100 AS period_year, period_id % 100 AS period_month,
    period_year * 10 + period_month // 4 + 1 AS period_quarter, period_id"""

_ACCOUNT_CLASS_TEMPLATE = """account_id[:{n}] AS account_class{n},
    coalesce((SELECT name FROM book_accounts c WHERE c.id = account_id[:{n}]), '')
        AS account_class{n}_name,
    coalesce((SELECT c.id || ' - ' || name FROM book_accounts c WHERE c.id = account_id[:{n}]), '')
        AS account_class{n}_label"""

_USED_ACCOUNTS_CTE = f"""
used_accounts AS (
    SELECT account_id, name AS account_name, id || ' - ' || name AS account_label,
        category AS account_category, {", ".join(_ACCOUNT_CLASS_TEMPLATE.format(n=n) for n in (1, 2, 3))}
    FROM (SELECT DISTINCT account_id FROM book_history) LEFT JOIN book_accounts ON id = account_id
)"""

LEDGER_DETAIL_SQL = f"""
WITH {_USED_ACCOUNTS_CTE}
SELECT {PERIOD}, journal_id, number, journal.category AS journal_category,
    journal.name AS journal_name, dt, description, used_accounts.*,
    party_id, party.name AS party_name, party.id || ' - ' || party.name AS party_label,
    party.category AS party_category, customer AS party_customer, supplier AS party_supplier,
    debit, credit, credit - debit AS credit_debit, debit - credit AS debit_credit,
    debit + credit AS balance, tallied, tally_number
FROM book_history line
JOIN book_documents document ON document.id = document_id
JOIN used_accounts ON used_accounts.account_id IS NOT DISTINCT FROM line.account_id
LEFT JOIN book_journals journal ON journal.id = journal_id
LEFT JOIN book_parties party ON party.id = party_id
"""

_COST_SELECT_SQL = f"""SELECT *, debit_credit AS amount_cost, 0::DECIMAL(16, 2) AS amount_revenue
FROM ({LEDGER_DETAIL_SQL})"""

COST_DETAIL_SQL = f"{_COST_SELECT_SQL} WHERE account_id LIKE '6%'"

REVENUE_DETAIL_SQL = f"""
SELECT *, 0::DECIMAL(16, 2) AS amount_cost, credit_debit AS amount_revenue
FROM ({LEDGER_DETAIL_SQL}) WHERE account_id LIKE '7%'
"""

PROFIT_LOSS_DETAIL_SQL = f"""
{_COST_SELECT_SQL} WHERE account_id LIKE '6%' OR account_id LIKE '743%' UNION ALL {REVENUE_DETAIL_SQL}
"""

PARTY_DETAIL_SQL = f"""
SELECT * FROM ({LEDGER_DETAIL_SQL}) WHERE account_id IS NULL AND party_id IS NOT NULL
"""

CUSTOMER_DETAIL_SQL = f"{PARTY_DETAIL_SQL} AND party_customer"

SUPPLIER_DETAIL_SQL = f"{PARTY_DETAIL_SQL} AND party_supplier"

_MEASURES = ("debit", "credit", "debit_credit", "credit_debit", "balance")

TRIAL_BALANCE_SQL = f"""
WITH totals AS (
    SELECT COLUMNS('^period_|^account_'),
        {", ".join(f"sum({name})::DECIMAL(26, 2) AS {name}" for name in _MEASURES)}
    FROM ({LEDGER_DETAIL_SQL}) WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT this.*, {", ".join(f"coalesce(earlier.{name}, 0) AS {name}1" for name in _MEASURES)}
FROM totals this LEFT JOIN totals earlier
  ON earlier.account_id = this.account_id AND earlier.period_id = this.period_id - 100
"""

JOURNAL_QUARTERS_SQL = f"""
SELECT period_quarter, journal_id, any_value(journal_name) AS journal_name, count(*) AS n_lines,
    count(DISTINCT account_id) AS accounts,
    sum(debit)::DECIMAL(26, 2) AS debit, sum(credit)::DECIMAL(26, 2) AS credit
FROM ({LEDGER_DETAIL_SQL}) WHERE account_id IS NOT NULL GROUP BY period_quarter, journal_id
"""

CLOSING_BALANCES_SQL = f"""
WITH {POSTINGS_CTE}
SELECT account_id, c.period_id,
    {total("net", "p.period_id < c.period_id")} AS opening,
    {total("debit", "p.period_id = c.period_id")} AS debit,
    {total("credit", "p.period_id = c.period_id")} AS credit,
    {total("net")} AS closing
FROM (SELECT DISTINCT period_id FROM book_documents) c JOIN postings p ON p.period_id <= c.period_id
WHERE account_id IS NOT NULL GROUP BY account_id, c.period_id
"""

ACCOUNT_LEDGER_SQL = f"""
WITH {POSTINGS_CTE}
SELECT id AS line_id, account_id, period_id, dt, document_id, row_number() OVER book AS line_no,
    net, (sum(net) OVER book)::DECIMAL(26, 2) AS running_balance
FROM postings WHERE account_id IS NOT NULL
WINDOW book AS (PARTITION BY account_id ORDER BY period_id, dt NULLS LAST, id)
"""

CHART_ROLLUP_SQL = f"""
WITH {POSTINGS_CTE}
SELECT a.id AS account_id, period_year,
    (SELECT arg_max(b.id, length(b.id)) FROM book_accounts b
     WHERE b.id <> a.id AND starts_with(a.id, b.id)) AS parent_id,
    count(*) AS n_lines, count(*) FILTER (p.account_id = a.id) AS own_lines,
    {total("debit")} AS debit, {total("credit")} AS credit
FROM book_accounts a JOIN postings p ON starts_with(p.account_id, a.id) GROUP BY a.id, period_year
"""

ACCOUNT_FLOWS_SQL = f"""
WITH {POSTINGS_CTE},
classes AS (
    SELECT document_id, period_year, account_id[:2] AS class_id, sum(net)::DOUBLE AS net
    FROM postings WHERE account_id IS NOT NULL GROUP BY ALL
),
receivers AS (
    SELECT *, net / sum(net) OVER (PARTITION BY document_id) AS part FROM classes WHERE net > 0
)
SELECT g.period_year, g.class_id AS from_class, r.class_id AS to_class,
    sum(-g.net * r.part) AS amount, count(*) AS documents
FROM classes g JOIN receivers r USING (document_id) WHERE g.net < 0 GROUP BY ALL
"""

COST_AND_REVENUE = f"""{total("net", "account_id LIKE '6%'")} AS amount_cost,
    {total("-net", "account_id LIKE '7%'")} AS amount_revenue"""

PROFIT_LOSS_STATEMENT_SQL = f"""
WITH {POSTINGS_CTE},
classes AS (
    SELECT period_year, class_level, left(account_id, class_level) AS class_id, {COST_AND_REVENUE},
        {total("-net")} AS profit
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS class_level FROM postings)
    WHERE account_id[1] IN ('6', '7') GROUP BY ALL
)
SELECT c.period_year, c.class_level, c.class_id, coalesce(name, '') AS class_name,
    c.amount_cost, c.amount_revenue, c.profit, coalesce(e.profit, 0) AS profit1
FROM classes c LEFT JOIN book_accounts ON id = c.class_id AND c.class_level > 0
LEFT JOIN classes e ON e.class_level = c.class_level AND e.class_id = c.class_id
                   AND e.period_year = c.period_year - 1
"""

PROFIT_LOSS_CUBE_SQL = f"""
WITH {POSTINGS_CTE}
SELECT grouping(period_year, j.category, p.category)::INTEGER AS totalled, period_year,
    j.category AS journal_category, p.category AS party_category, count(*) AS n_lines,
    {COST_AND_REVENUE}
FROM postings LEFT JOIN book_journals j ON j.id = journal_id
LEFT JOIN book_parties p ON p.id = party_id
WHERE account_id[1] IN ('6', '7')
GROUP BY CUBE (period_year, j.category, p.category) HAVING count(*) > 0
"""

BALANCE_SHEET_SQL = f"""
WITH {POSTINGS_CTE},
classes AS (
    SELECT y.period_year, if(account_id[1] IN ('6', '7'), 'result', account_id[:2]) AS class_id,
        {total("net")} AS closing, {total("net", "p.period_year < y.period_year")} AS closing1
    FROM (SELECT DISTINCT period_id // 100 AS period_year FROM book_documents) y
    JOIN postings p ON p.period_year <= y.period_year
    WHERE account_id[1] BETWEEN '1' AND '7' GROUP BY ALL
)
SELECT period_year, class_id, coalesce(name, '') AS class_name, closing, closing1
FROM classes LEFT JOIN book_accounts ON id = class_id
"""

OPEN_ITEMS_AGING_SQL = f"""
WITH {DATED_ITEMS_CTE}
SELECT party_id,
    CASE WHEN overdue > 90 THEN 'over_90' WHEN overdue > 60 THEN '61_90'
         WHEN overdue > 30 THEN '31_60' WHEN overdue > 0 THEN '1_30' ELSE 'not_due' END AS bucket,
    name AS party_name, customer, supplier, count(*) AS n_items, {total("net")} AS amount
FROM (SELECT *, DATE '2024-12-31' - coalesce(duedt, dt) AS overdue FROM items)
LEFT JOIN book_parties p ON p.id = party_id
WHERE tallied IS NOT TRUE AND dt <= DATE '2024-12-31' GROUP BY ALL
"""

PARTY_STATEMENTS_SQL = f"""
WITH {DATED_ITEMS_CTE}
SELECT party_id, year(dt)::INTEGER AS statement_year,
    (last(balance ORDER BY dt) - sum(net))::DECIMAL(26, 2) AS opening,
    {total("debit")} AS debit, {total("credit")} AS credit, last(balance ORDER BY dt) AS closing,
    max(balance) AS highest, min(balance) AS lowest,
    first(dt ORDER BY balance DESC, dt) AS highest_dt
FROM (SELECT *, (sum(net) OVER (PARTITION BY party_id ORDER BY dt))::DECIMAL(26, 2) AS balance
      FROM items)
GROUP BY 1, 2
"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH {POSTINGS_CTE},
customers AS (
    SELECT period_year, party_id, {total("-net")} AS revenue FROM postings
    WHERE account_id LIKE '70%' AND party_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
)
SELECT *, row_number() OVER ranking AS revenue_rank, revenue / sum(revenue) OVER whole AS share,
    sum(revenue) OVER ranking / sum(revenue) OVER whole AS cumulative_share
FROM customers
WINDOW whole AS (PARTITION BY period_year),
    ranking AS (PARTITION BY period_year ORDER BY revenue DESC, party_id)
"""

SUPPLIER_SPEND_CHANGE_SQL = f"""
WITH {POSTINGS_CTE},
active AS (
    SELECT party_id, period_year, {total("net")} AS spend FROM postings
    WHERE account_id LIKE '6%' AND party_id IN (SELECT id FROM book_parties WHERE supplier)
    GROUP BY ALL
)
SELECT party_id, period_year, coalesce(a.spend, 0) AS spend, coalesce(b.spend, 0) AS spend1,
    CASE WHEN b.spend IS NULL THEN 'new' WHEN a.spend IS NULL THEN 'dropped'
         ELSE 'kept' END AS status
FROM active a FULL JOIN (SELECT * REPLACE (period_year + 1 AS period_year) FROM active) b
    USING (party_id, period_year)
WHERE period_year <= (SELECT max(period_year) FROM active)
"""

CASH_FLOW_STATEMENT_SQL = f"""
WITH {POSTINGS_CTE},
cash_documents AS (
    SELECT document_id, period_year, sum(net) AS imbalance
    FROM postings WHERE account_id IS NOT NULL
    GROUP BY ALL HAVING sum(net) FILTER (account_id[:2] IN ('55', '57')) <> 0
),
flows AS (
    SELECT period_year,
        CASE WHEN regexp_matches(account_id[:2], '^(2|51)') THEN 'investing'
             WHEN regexp_matches(account_id[:2], '^(1|42|43)') THEN 'financing'
             ELSE 'operating' END AS activity,
        account_id[:2] AS class_id, -sum(net) AS flow
    FROM postings SEMI JOIN cash_documents USING (document_id)
    WHERE account_id[:2] NOT IN ('55', '57') GROUP BY 1, 2, 3, document_id
    UNION ALL SELECT period_year, 'unexplained', '', imbalance FROM cash_documents
)
SELECT period_year, activity, class_id, {total("flow", "flow > 0")} AS receipts,
    {total("-flow", "flow < 0")} AS payments, {total("flow")} AS net_flow
FROM flows WHERE flow <> 0 GROUP BY ALL
"""

AGING_HISTORY_SQL = f"""
WITH {DATED_ITEMS_CTE},
spans AS (
    SELECT *, coalesce(duedt, dt) AS due,
        CASE WHEN tallied IS NOT TRUE THEN DATE 'infinity' WHEN tally_number IS NULL THEN dt
             ELSE max(dt) OVER (PARTITION BY party_id, tally_number, tallied) END AS settled
    FROM items
)
SELECT (year(month_end) * 100 + month(month_end))::INTEGER AS period_id,
    CASE WHEN customer AND supplier THEN 'both' WHEN customer THEN 'customer'
         WHEN supplier THEN 'supplier' ELSE 'neither' END AS role,
    CASE WHEN month_end - due > 90 THEN 'over_90' WHEN month_end - due > 60 THEN '61_90'
         WHEN month_end - due > 30 THEN '31_60' WHEN month_end - due > 0 THEN '1_30'
         ELSE 'not_due' END AS bucket,
    count(*) AS n_items, {total("net")} AS amount
FROM (SELECT DISTINCT last_day(dt) AS month_end FROM book_documents)
JOIN spans ON dt <= month_end AND month_end < settled
LEFT JOIN book_parties p ON p.id = party_id GROUP BY 1, 2, 3
"""

CUSTOMER_COHORTS_SQL = f"""
WITH yearly AS ({CUSTOMER_CONCENTRATION_SQL}),
cohorts AS (SELECT party_id, min(period_year) AS cohort_year FROM yearly GROUP BY party_id)
SELECT cohort_year, period_year, count(*) AS customers, {total("revenue")} AS revenue,
    count(*) / (SELECT count(*) FROM cohorts o WHERE o.cohort_year = c.cohort_year) AS retention
FROM yearly JOIN cohorts c USING (party_id) GROUP BY cohort_year, period_year
"""
