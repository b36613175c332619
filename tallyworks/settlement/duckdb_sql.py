"""DuckDB SQL equivalents of the settlement jobs, written against the book tables."""

from tallyworks.duckdb_sql import DATED_ITEMS_CTE, connected_components_sql, total

DAYS_TO_SETTLE_SQL = """
SELECT party_id, count(*) AS settlements, count(*) FILTER (late) AS late_settlements,
    avg(span) AS mean_days, median(span) AS median_days, max(span)::INTEGER AS max_days
FROM (
    SELECT party_id, max(dt) - min(dt) AS span, max(dt) > min(duedt) AS late
    FROM book_history JOIN book_documents d ON d.id = document_id
    WHERE account_id IS NULL AND tallied AND party_id IS NOT NULL AND tally_number IS NOT NULL
      AND dt IS NOT NULL
    GROUP BY party_id, tally_number HAVING count(*) > 1
)
GROUP BY party_id
"""

TALLY_EXCEPTIONS_SQL = f"""
SELECT party_id, tally_number,
    CASE WHEN marked_items = n_items AND residual <> 0 THEN 'not_zero'
         WHEN marked_items < n_items AND residual = 0 THEN 'not_marked'
         WHEN marked_items BETWEEN 1 AND n_items - 1 THEN 'mixed' END AS problem,
    n_items, marked_items, residual
FROM (
    SELECT party_id, tally_number, count(*) AS n_items, count(*) FILTER (tallied) AS marked_items,
        {total("debit - credit")} AS residual
    FROM book_history
    WHERE account_id IS NULL AND party_id IS NOT NULL AND debit - credit IS NOT NULL
      AND tally_number IS NOT NULL
    GROUP BY ALL
)
WHERE problem IS NOT NULL
"""

_TALLY_EDGES_SQL = """
SELECT document_id AS a, min(document_id) OVER (PARTITION BY party_id, tally_number) AS b
FROM book_history
WHERE account_id IS NULL AND document_id IS NOT NULL AND party_id IS NOT NULL
  AND tally_number IS NOT NULL
"""

SETTLEMENT_CLUSTERS_SQL = connected_components_sql(_TALLY_EDGES_SQL, "document_id")

OPEN_ITEM_PAIRS_SQL = f"""
WITH {DATED_ITEMS_CTE},
queued AS (
    SELECT *, row_number() OVER (PARTITION BY party_id, net ORDER BY dt, id) AS turn
    FROM items WHERE tally_number IS NULL AND tallied IS NOT TRUE
)
SELECT d.id AS debit_line_id, c.id AS credit_line_id, d.party_id, d.net AS amount,
    (c.dt - d.dt)::INTEGER AS days_apart
FROM queued d JOIN queued c ON c.party_id = d.party_id AND c.net = -d.net AND c.turn = d.turn
WHERE d.net > 0
"""

PAYMENT_ALLOCATIONS_SQL = f"""
WITH {DATED_ITEMS_CTE},
stretches AS (
    SELECT *, finish - abs(net) AS start FROM (
        SELECT *, sum(abs(net)) OVER (PARTITION BY party_id, sign(net) ORDER BY dt, id) AS finish
        FROM items
    )
)
SELECT d.id AS debit_line_id, c.id AS credit_line_id, d.party_id,
    (least(d.finish, c.finish) - greatest(d.start, c.start))::DECIMAL(16, 2) AS amount
FROM stretches d JOIN stretches c
  ON c.party_id = d.party_id AND c.start < d.finish AND d.start < c.finish
WHERE d.net > 0 AND c.net < 0
"""
