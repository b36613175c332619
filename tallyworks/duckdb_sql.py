"""CTEs and SQL helpers shared by the jobs' DuckDB reference queries.

Each package reimplements its jobs in its ``duckdb_sql`` module, in SQL written for simplicity
rather than scale. The tests compare each job's output with its reference query.
"""

POSTINGS_CTE = """
postings AS (
    SELECT h.*, d.* EXCLUDE (id), h.debit - h.credit AS net, d.period_id // 100 AS period_year
    FROM book_history h JOIN book_documents d ON d.id = h.document_id
    WHERE h.debit IS NOT NULL AND h.credit IS NOT NULL AND d.period_id IS NOT NULL
)"""

DATED_ITEMS_CTE = """
items AS (
    SELECT h.*, d.* EXCLUDE (id), h.debit - h.credit AS net
    FROM book_history h JOIN book_documents d ON d.id = h.document_id
    WHERE h.account_id IS NULL AND h.party_id IS NOT NULL
      AND h.debit IS NOT NULL AND h.credit IS NOT NULL AND d.dt IS NOT NULL
)"""


def total(amount: str, where: str = "true") -> str:
    """Build SQL that sums an amount, defaulting to 0 if no rows match."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(26, 2)"


def ratio_sql(numerator: str, divisor: str) -> str:
    """Build SQL for a ratio rounded to four decimal places, half away from zero.

    Uses integer arithmetic because DuckDB's ``/`` operator divides in floating point.
    """
    num, den = (
        f"(({expr}) * 10000)::HUGEINT" for expr in (numerator, f"nullif({divisor}, 0)")
    )
    magnitude = f"(20000 * abs({num}) + abs({den})) // (2 * abs({den}))"
    return f"((sign({num}) * sign({den}) * ({magnitude}))::DECIMAL(19, 0) * 0.0001)::DECIMAL(15, 4)"


def connected_components_sql(edges_sql: str, node_column: str) -> str:
    """Build SQL that finds connected components by minimum label propagation.

    ``edges_sql`` must return the columns ``a`` and ``b``.
    """
    return f"""
WITH RECURSIVE links AS ({edges_sql}),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT b, min(changed.label)
    FROM labels changed JOIN edges ON a = changed.node JOIN recurring.labels known ON known.node = b
    WHERE changed.label < known.label GROUP BY b
)
SELECT node AS {node_column}, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size
FROM labels
"""
