"""Reference implementations of the quality checks in DuckDB SQL, over views of the extracts."""

from collections.abc import Iterable

from tillhouse.sales.sql import PRICES_CTE, to_silver_sql

FACT_TABLES = ("clickstream", "transaction_log")

UNIQUE_HITS = """count(DISTINCT (hitid_high, hitid_low))
    FILTER (hitid_high IS NOT NULL AND hitid_low IS NOT NULL)"""
UNIQUE_VISITORS = """count(DISTINCT (visid_high, visid_low))
    FILTER (visid_high IS NOT NULL AND visid_low IS NOT NULL)"""


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def column_types_sql(table: str) -> str:
    return f"""
SELECT column_name, CASE column_type
    WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS kind
FROM (DESCRIBE {table})
"""


def column_changes(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name,
    CASE WHEN o.kind IS NULL THEN 'added' WHEN n.kind IS NULL THEN 'removed'
        WHEN o.kind <> n.kind THEN 'type_changed' ELSE 'unchanged' END AS status,
    o.kind AS old_type, n.kind AS new_type
FROM ({column_types_sql(table)}) o FULL JOIN ({column_types_sql(table + "_stage")}) n USING (column_name)
"""


def category_values_sql(table: str) -> str:
    return f"""
SELECT unnest(['campaign', 'currency', 'os', 'pagename']) AS column_name,
    unnest([campaign, currency, os, pagename]) AS text_value
FROM (SELECT DISTINCT * FROM {table})
"""


def daily_reconciliation(table: str = "clickstream") -> str:
    return f"""
SELECT utc_date, metric, observed, expected, expected - observed AS difference
FROM (
    SELECT utc_date, 'hits' AS metric, {UNIQUE_HITS} AS observed FROM {table} GROUP BY utc_date
    UNION ALL
    SELECT utc_date, 'visitors', {UNIQUE_VISITORS} FROM {table} GROUP BY utc_date
) LEFT JOIN control_totals USING (utc_date, metric)
"""


def _refetch_comparison_sql(
    table: str, stored_columns: str = "*", staged_columns: str = "*"
) -> str:
    return f"""
WITH stored AS (SELECT {stored_columns} FROM {table} SEMI JOIN {table}_stage USING (utc_date)),
staged AS (SELECT {staged_columns} FROM {table}_stage SEMI JOIN {table} USING (utc_date)),
sides AS (
    SELECT utc_date, 'both' AS side FROM (FROM stored INTERSECT FROM staged)
    UNION ALL SELECT utc_date, 'stored' FROM (FROM stored EXCEPT FROM staged)
    UNION ALL SELECT utc_date, 'staged' FROM (FROM staged EXCEPT FROM stored)
)
SELECT '{table}' AS table_name, utc_date, count(*) FILTER (side = 'both') AS in_both,
    count(*) FILTER (side = 'stored') AS only_stored,
    count(*) FILTER (side = 'staged') AS only_staged, bool_and(side = 'both') AS identical
FROM sides GROUP BY utc_date
"""


def _calendar_counts_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, calendar.utc_date, count({table}.utc_date) AS row_count
FROM (
    SELECT unnest(generate_series(min(utc_date), max(utc_date), INTERVAL 1 DAY))::DATE AS utc_date
    FROM {table}
) calendar LEFT JOIN {table} ON {table}.utc_date = calendar.utc_date
GROUP BY calendar.utc_date
"""


def _orphan_references_sql(
    table: str, column: str, value_expr: str, dimension: str, key: str
) -> str:
    return f"""
SELECT '{table}.{column}' AS source_column, missing_value, count(*) AS occurrences,
    min(utc_date) AS first_date, max(utc_date) AS last_date
FROM (SELECT {value_expr} AS missing_value, utc_date FROM {table})
WHERE missing_value IS NOT NULL AND NOT EXISTS (FROM {dimension} WHERE {key} = missing_value)
GROUP BY missing_value
"""


SCHEMA_DRIFT_CHECK = union_all(map(column_changes, (*FACT_TABLES, "users", "products")))

DEDUPLICATED_CLICKSTREAM = "SELECT DISTINCT * FROM clickstream"

VISITOR_RECONCILIATION = f"""
SELECT utc_date, observed AS unique_visitors, expected AS api_visitors,
    difference AS visitor_difference
FROM ({daily_reconciliation()}) WHERE metric = 'visitors'
"""

HIT_RECONCILIATION = f"""
SELECT utc_date, observed AS unique_hits, expected AS api_hits, difference AS hit_difference
FROM ({daily_reconciliation()}) WHERE metric = 'hits'
"""

DUPLICATE_ORDER_IDS = """
SELECT order_id, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
    count(DISTINCT t) > 1 AS conflicting, min(utc_date) AS first_date, max(utc_date) AS last_date
FROM transaction_log t GROUP BY order_id HAVING count(*) > 1
"""

REFETCH_COMPARISON = union_all(
    [
        _refetch_comparison_sql(
            "clickstream", "* EXCLUDE (referrer)", "* EXCLUDE (consent)"
        ),
        _refetch_comparison_sql("transaction_log"),
    ]
)

CLICKSTREAM_TIME_INCONSISTENCIES = """
SELECT utc_date, count(*) AS row_count,
    count(*) FILTER (hit_time_gmt IS NULL OR cust_hit_time_gmt IS NULL
        OR visit_start_time_gmt IS NULL OR first_hit_time_gmt IS NULL) AS missing_time,
    count(*) FILTER (first_hit_time_gmt > visit_start_time_gmt) AS first_after_start,
    count(*) FILTER (visit_start_time_gmt > hit_time_gmt) AS start_after_hit,
    count(*) FILTER (abs(cust_hit_time_gmt::HUGEINT - hit_time_gmt) > 3600) AS clock_off,
    count(*) FILTER (hit_time_gmt < epoch(utc_date)) AS filed_late,
    count(*) FILTER (hit_time_gmt >= epoch(utc_date + 1)) AS filed_early
FROM (SELECT DISTINCT * FROM clickstream) GROUP BY utc_date
"""

MISSING_DAY_RANGES = f"""
SELECT table_name, min(utc_date) AS first_day, max(utc_date) AS last_day,
    count(*)::INT AS missing_days
FROM (
    SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY utc_date) AS rows_so_far
    FROM ({union_all(map(_calendar_counts_sql, FACT_TABLES))})
)
WHERE row_count = 0 GROUP BY table_name, rows_so_far
"""

DAILY_VOLUME_ANOMALIES = f"""
WITH days AS ({union_all(map(_calendar_counts_sql, FACT_TABLES))})
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count > 2 * baseline THEN 'high'
    WHEN 2 * row_count < baseline THEN 'low' ELSE 'normal' END AS status
FROM (
    SELECT d.*, if(count(e.row_count) = 28, median(e.row_count), NULL) AS baseline
    FROM days d LEFT JOIN days e
        ON e.table_name = d.table_name AND d.utc_date - e.utc_date BETWEEN 1 AND 28
    GROUP BY ALL
)
"""

FILING_DELAY_PROFILE = f"""
WITH events AS (
    SELECT 'clickstream' AS table_name, utc_date, hit_time_gmt AS happened FROM clickstream
    UNION ALL
    SELECT 'transaction_log', utc_date, epoch("timestamp") FROM {to_silver_sql("transaction_log")}
),
delays AS (
    SELECT table_name, utc_date - DATE '1970-01-01' - floor(happened / 86400) AS delay FROM events
),
counted AS (
    SELECT table_name, delay::BIGINT AS days_late, count(*) AS row_count, count(delay) AS timed
    FROM delays GROUP BY ALL
)
SELECT table_name, days_late, row_count,
    if(days_late IS NULL, NULL, sum(timed) OVER (PARTITION BY table_name ORDER BY days_late))
        / sum(timed) OVER (PARTITION BY table_name) AS share_filed
FROM counted
"""

CATEGORY_DRIFT_CHECK = f"""
SELECT *, stored_rows / nullif(sum(stored_rows) OVER (PARTITION BY column_name), 0) AS stored_share,
    staged_rows / nullif(sum(staged_rows) OVER (PARTITION BY column_name), 0) AS staged_share,
    CASE WHEN stored_rows = 0 THEN 'new' WHEN staged_rows = 0 THEN 'gone' ELSE 'kept' END AS status
FROM (
    SELECT column_name, text_value, count(*) FILTER (NOT staged) AS stored_rows,
        count(*) FILTER (staged) AS staged_rows
    FROM (
        SELECT *, false AS staged FROM ({category_values_sql("clickstream")})
        UNION ALL SELECT *, true FROM ({category_values_sql("clickstream_stage")})
    )
    GROUP BY ALL
)
"""

ORPHAN_REFERENCES = union_all(
    [
        _orphan_references_sql(
            "transaction_log", "items", "unnest(items)", "products", "product_id"
        ),
        _orphan_references_sql(
            "clickstream", "product_id", "product_id", "products", "product_id"
        ),
        _orphan_references_sql("transaction_log", "email", "email", "users", "email"),
        _orphan_references_sql("clickstream", "email", "email", "users", "email"),
    ]
)

ORDER_TOTAL_AUDIT = f"""
WITH {PRICES_CTE},
units AS (
    SELECT *, unnest(items) AS product_id
    FROM (SELECT DISTINCT * FROM transaction_log WHERE transaction_type = 'purchase')
),
totals AS (
    SELECT units.* EXCLUDE (product_id),
        if(bool_or(price IS NULL), NULL, sum(price)) AS list_total
    FROM units ASOF LEFT JOIN prices USING (product_id, utc_date) GROUP BY ALL
)
SELECT order_id, utc_date, total_purchase_usd, list_total,
    CASE WHEN list_total IS NULL THEN 'no_price'
        WHEN total_purchase_usd IS NULL OR isnan(total_purchase_usd) THEN 'no_amount'
        WHEN total_purchase_usd < list_total - 0.005 THEN 'under'
        WHEN total_purchase_usd > list_total + 0.005 THEN 'over' END AS finding
FROM totals WHERE finding IS NOT NULL
"""

WEB_ORDER_RECONCILIATION = """
WITH web AS (
    SELECT order_id, min(utc_date) AS seen FROM clickstream
    WHERE event_name = 'purchase' AND order_id IS NOT NULL GROUP BY ALL
),
books AS (
    SELECT order_id, min(utc_date) AS booked FROM transaction_log
    WHERE transaction_type = 'purchase' AND order_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(booked, seen) AS order_date,
    count(*) FILTER (booked IS NOT NULL AND seen IS NOT NULL) AS in_both,
    count(*) FILTER (booked IS NULL) AS only_web, count(*) FILTER (seen IS NULL) AS only_booked
FROM web FULL JOIN books USING (order_id) GROUP BY ALL
"""
