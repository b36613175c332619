"""DuckDB reference queries for the audit jobs, run against the book tables."""

from string import ascii_lowercase, ascii_uppercase

from tallyworks.duckdb_sql import (
    DATED_ITEMS_CTE,
    POSTINGS_CTE,
    connected_components_sql,
    total,
)
from tallyworks.reports.duckdb_sql import COST_AND_REVENUE

_LINE_AMOUNTS_CTE = """
sizes AS (
    SELECT id AS line_id, account_id, abs(debit - credit) AS amount
    FROM book_history WHERE account_id IS NOT NULL AND debit <> credit
)"""

UNBALANCED_DOCUMENTS_SQL = f"""
SELECT document_id, period_id, journal_id, number, count(*) AS n_lines,
    {total("h.debit")} AS debit, {total("h.credit")} AS credit,
    {total("coalesce(h.debit, 0) - coalesce(h.credit, 0)")} AS difference
FROM book_history h JOIN book_documents d ON d.id = document_id
WHERE account_id IS NOT NULL GROUP BY ALL HAVING difference <> 0
"""

SUBLEDGER_DIFFERENCES_SQL = f"""
WITH {POSTINGS_CTE}
SELECT period_id, party_id, count(account_id) AS gl_lines,
    count(*) - count(account_id) AS subledger_lines,
    {total("net", "account_id IS NOT NULL")} AS gl_net,
    {total("net", "account_id IS NULL")} AS subledger_net,
    {total("if(account_id IS NULL, -net, net)")} AS difference
FROM postings WHERE account_id IS NULL OR account_id[:3] IN ('400', '440')
GROUP BY ALL HAVING difference <> 0
"""

DOCUMENT_NUMBER_GAPS_SQL = """
WITH used AS (
    SELECT period_id // 100 AS period_year, journal_id, number, count(*) AS uses,
        lag(number) OVER (PARTITION BY period_id // 100, journal_id ORDER BY number) AS previous
    FROM book_documents
    WHERE period_id IS NOT NULL AND journal_id IS NOT NULL AND number IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT period_year, journal_id, previous + 1 AS from_number, number - 1 AS to_number,
    'gap' AS finding, number::BIGINT - previous - 1 AS n
FROM used WHERE number > previous + 1
UNION ALL SELECT period_year, journal_id, number, number, 'repeat', uses FROM used WHERE uses > 1
"""

CUTOFF_POSTINGS_SQL = f"""
WITH {POSTINGS_CTE}
SELECT period_id, dated_period, count(DISTINCT document_id) AS documents, {COST_AND_REVENUE},
    period_id // 100 <> dated_period // 100 AS crosses_year
FROM (SELECT *, (year(dt) * 100 + month(dt))::INTEGER AS dated_period FROM postings)
WHERE account_id[1] IN ('6', '7') AND dated_period <> period_id GROUP BY period_id, dated_period
"""

DUPLICATE_INVOICES_SQL = f"""
WITH {DATED_ITEMS_CTE},
bills AS (
    SELECT document_id, party_id, {total("-net")} AS amount, dt FROM items
    WHERE journal_id IN (SELECT id FROM book_journals WHERE category = 'buying')
    GROUP BY ALL HAVING amount > 0
)
SELECT *, lag(document_id) OVER alike AS earlier_document_id,
    (dt - lag(dt) OVER alike)::INTEGER AS days_apart
FROM bills WINDOW alike AS (PARTITION BY party_id, amount ORDER BY dt, document_id)
QUALIFY days_apart <= 7
"""

REVERSED_DOCUMENTS_SQL = f"""
WITH nets AS (
    SELECT document_id, dt, account_id, sum(debit - credit) AS net
    FROM book_history JOIN book_documents d ON d.id = document_id
    WHERE account_id IS NOT NULL AND dt IS NOT NULL GROUP BY ALL HAVING net <> 0
),
effects AS (
    SELECT document_id, dt, {total("net", "net > 0")} AS amount,
        list((account_id, net) ORDER BY account_id) AS effect,
        list((account_id, -net) ORDER BY account_id) AS opposite
    FROM nets GROUP BY ALL
)
SELECT DISTINCT ON (r.document_id)
    r.document_id, o.document_id AS original_id, (r.dt - o.dt)::INTEGER AS days_apart, r.amount
FROM effects r JOIN effects o ON o.effect = r.opposite AND r.dt - o.dt BETWEEN 1 AND 31
ORDER BY o.dt DESC, o.document_id DESC
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH {_LINE_AMOUNTS_CTE}
SELECT * FROM sizes JOIN (
    SELECT account_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_size,
        count(*) AS account_lines
    FROM sizes GROUP BY account_id
) USING (account_id)
WHERE account_lines >= 20 AND amount > 20 * median_size
"""

FIRST_DIGITS_SQL = f"""
WITH {_LINE_AMOUNTS_CTE},
shares AS (
    SELECT account_id[:2] AS account_class2, digit,
        count(*) FILTER (regexp_extract(amount::VARCHAR, '[1-9]') = digit::VARCHAR) AS n,
        n / count(*) AS share, log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10))::INTEGER AS digit FROM sizes) GROUP BY 1, 2
)
SELECT *, avg(abs(share - expected)) OVER (PARTITION BY account_class2) AS mean_deviation
FROM shares
"""

AUDIT_SAMPLE_SQL = f"""
WITH {POSTINGS_CTE},
stretches AS (
    SELECT *, sum(net) OVER (PARTITION BY period_year ORDER BY id) AS finish,
        sum(net) OVER (PARTITION BY period_year) AS whole
    FROM postings WHERE account_id LIKE '6%' AND net > 0
)
SELECT id AS line_id, period_year, account_id, net AS amount, count(*)::INTEGER AS hits
FROM (SELECT *, whole * (2 * unnest(range(1, 101)) - 1) AS point FROM stretches)
WHERE point > 200 * (finish - net) AND point <= 200 * finish GROUP BY ALL
"""

# Names are compared as lists of characters, because DuckDB's edit distance counts bytes.
_SIMILAR_NAME_PAIRS_SQL = rf"""
WITH named AS (
    SELECT id, regexp_extract_all(translate(name, '{ascii_uppercase}', '{ascii_lowercase}'),
                                  '[a-z0-9]|[^\x00-\x7F]') AS plain
    FROM book_parties
),
shortened AS (
    SELECT id, cut, plain[:cut - 1] || plain[cut + 1:] AS rest
    FROM (SELECT *, generate_subscripts(plain, 1) AS cut FROM named WHERE len(plain) >= 8)
)
SELECT x.id AS a, y.id AS b FROM named x JOIN named y USING (plain)
WHERE x.id < y.id AND len(plain) > 0
UNION SELECT x.id, y.id FROM shortened x JOIN shortened y USING (cut, rest) WHERE x.id < y.id
UNION SELECT x.id, y.id FROM shortened x JOIN named y ON plain = rest WHERE len(plain) >= 8
"""

DUPLICATE_PARTY_CLUSTERS_SQL = connected_components_sql(
    _SIMILAR_NAME_PAIRS_SQL, "party_id"
)
