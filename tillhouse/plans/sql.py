"""DuckDB reference queries for the expected batch job outputs, over views of the extracts."""

from string import ascii_lowercase, ascii_uppercase

from tillhouse.quality.sql import (
    category_values_sql,
    column_changes,
    column_types_sql,
    daily_reconciliation,
    union_all,
)
from tillhouse.sales.sql import (
    USABLE_AMOUNT,
    latest_products_sql,
    monthly_net_units,
    sales_reports,
    to_silver_sql,
)
from tillhouse.web.sql import HITS, VISIT_KEY, VISITOR_KEY

_WATERMARK = "(SELECT max(utc_date) FROM transaction_log)"
_VERSION_KEYS = {"users": "user_id, updated_at", "products": "product_id, utc_date"}


def _rows_to_promote_sql(table: str) -> str:
    predicate = (
        "true"
        if table in _VERSION_KEYS
        else f"coalesce(utc_date >= {_WATERMARK}, true)"
    )
    return f"(SELECT DISTINCT * FROM {table}_stage WHERE {predicate})"


def _table_after_load_sql(table: str) -> str:
    join_key = _VERSION_KEYS.get(table, "utc_date")
    incoming_sql = _rows_to_promote_sql(table)
    return f"(SELECT * FROM {table} ANTI JOIN {incoming_sql} USING ({join_key}) UNION ALL BY NAME FROM {incoming_sql})"


def _aggregate_per_column_sql(table: str, aggregate: str) -> str:
    """Return SQL that unpivots a ``COLUMNS`` aggregate into ``(column_name, amount)`` rows."""
    return f"""(
    UNPIVOT (SELECT {aggregate} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE amount
)"""


def _null_counts_sql(table: str) -> str:
    return _aggregate_per_column_sql(table, "count(*) - count(COLUMNS(*))")


def _missing_counts_sql(table: str, float_column: str) -> str:
    nan_to_null = f"if(isnan({float_column}), NULL, {float_column}) AS {float_column}"
    return _null_counts_sql(f"(SELECT * REPLACE ({nan_to_null}) FROM {table})")


def _duplicate_row_count_sql(table: str) -> str:
    return f"(SELECT count(*) - count(DISTINCT t) FROM {table} t)"


def _duplicate_key_count_sql(relation: str, key: str) -> str:
    return f"(SELECT count(*) FROM (SELECT 1 FROM {relation} GROUP BY {key} HAVING count(*) > 1))"


def _latest_users_sql(table: str) -> str:
    return f"""(
    FROM {table} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1
)"""


def _fetch_counts_sql(table: str) -> str:
    capped_max_date = (
        "if(max(utc_date) > '2023-04-14', DATE '2023-04-14', max(utc_date))"
    )
    first_day = (
        f"(SELECT {capped_max_date} FROM {table})"
        if table in _VERSION_KEYS
        else _WATERMARK
    )
    return f"""
SELECT '{table}' AS table_name, utc_date, count(*) AS row_count FROM {table}_stage
WHERE coalesce(utc_date >= {_WATERMARK}, true) AND utc_date < '2023-04-16' GROUP BY utc_date
"""


def _scd2_periods_sql(
    relation: str, key: str, time_column: str, attributes: str
) -> str:
    return f"""
SELECT *, lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    FROM (SELECT DISTINCT {key}, {time_column} AS valid_from, {attributes} FROM {relation})
    QUALIFY struct_pack({attributes}) IS DISTINCT FROM
        lag(struct_pack({attributes})) OVER (PARTITION BY {key} ORDER BY valid_from)
)
"""


def _product_report_sql(*tables: str) -> str:
    return f"""
SELECT * EXCLUDE (product_id) FROM ({sales_reports(*tables)}) WHERE product_id = 'product0'
"""


MEDALLION_DAILY_RUN = _product_report_sql(
    _table_after_load_sql("transaction_log"), _table_after_load_sql("products")
)

MEDALLION_RUN_RESTART = union_all(
    f"SELECT '{name}' AS table_name, utc_date, count(*) AS row_count FROM {relation} GROUP BY utc_date"
    for name, relation in {
        "bronze_transactions": _table_after_load_sql("transaction_log"),
        "bronze_clickstream": _table_after_load_sql("clickstream"),
        "silver_transactions": _table_after_load_sql("transaction_log"),
    }.items()
)

BRONZE_LAYER_UPDATE = union_all(f"""
SELECT '{table}' AS table_name, {_WATERMARK} AS watermark,
    (SELECT count(*) FROM {table}) AS rows_before,
    (SELECT count(*) FROM {table}_stage) AS rows_staged,
    (SELECT count(*) FROM {_rows_to_promote_sql(table)}) AS rows_taken,
    count(*) AS rows_after, max(utc_date) AS last_date
FROM {_table_after_load_sql(table)}
""" for table in ("clickstream", "transaction_log", "users", "products"))

BRONZE_RANGE_BACKFILL = union_all(
    f"""
SELECT '{table}' AS table_name, DATE '{first_day}' AS first_day, DATE '{last_day}' AS last_day,
    count(*) AS source_rows, count(DISTINCT t) AS loaded_rows,
    count(DISTINCT utc_date) AS loaded_days
FROM {table} t WHERE utc_date BETWEEN '{first_day}' AND '{last_day}'
"""
    for table in ("transaction_log", "clickstream")
    for first_day, last_day in [
        ("2020-03-01", "2020-12-31"),
        ("2021-01-01", "2021-12-31"),
        ("2022-01-01", "2022-12-31"),
        ("2023-01-01", "2023-02-28"),
    ]
)

DAILY_SOURCE_FETCH = union_all(
    map(_fetch_counts_sql, ("clickstream", "transaction_log", *_VERSION_KEYS))
)

CLICKSTREAM_BRONZE_PROMOTION = f"""
SELECT * EXCLUDE (utc_date), utc_date FROM {_table_after_load_sql("clickstream")}
"""

CLICKSTREAM_GATED_PROMOTION = f"""
SELECT utc_date, distinct_rows, observed AS unique_hits, expected,
    CASE WHEN expected IS NULL THEN 'unchecked' WHEN observed * 10 < expected * 9 THEN 'held'
        ELSE 'passed' END AS verdict,
    if(verdict = 'held', 0, distinct_rows) AS bronze_rows
FROM ({daily_reconciliation("clickstream_stage")})
JOIN (SELECT utc_date, count(DISTINCT t) AS distinct_rows FROM clickstream_stage t GROUP BY ALL)
    USING (utc_date)
WHERE metric = 'hits'
"""

LATEST_TRANSACTION_DATE = f"SELECT {_WATERMARK} AS last_date"

INCREMENTAL_SLICE = f"FROM {_rows_to_promote_sql('transaction_log')}"

TRANSACTIONS_INCREMENTAL_LOAD = f"FROM {_table_after_load_sql('transaction_log')}"

_IN_LOOKBACK = f"utc_date BETWEEN {_WATERMARK} - 7 AND {_WATERMARK} - 1"

TRANSACTIONS_LOOKBACK_LOAD = f"""
WITH offered AS (SELECT DISTINCT * FROM transaction_log_stage WHERE {_IN_LOOKBACK})
FROM {_table_after_load_sql("transaction_log")}
WHERE NOT coalesce({_IN_LOOKBACK} AND order_id IN (SELECT order_id FROM offered), false)
UNION ALL FROM offered WHERE order_id IS NOT NULL
UNION ALL (FROM offered WHERE order_id IS NULL EXCEPT FROM transaction_log)
"""

BRONZE_SCHEMA_EVOLUTION = f"""
WITH bronze AS (
    FROM clickstream ANTI JOIN clickstream_stage USING (utc_date)
    UNION ALL BY NAME FROM clickstream_stage
),
cells AS (
    SELECT *, if(utc_date IN (SELECT utc_date FROM clickstream_stage), 2, 1) AS load_number
    FROM (SELECT utc_date, COLUMNS(* EXCLUDE (utc_date))::VARCHAR FROM bronze)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (utc_date))))
)
SELECT utc_date, column_name,
    if('bigint' IN (old_type, new_type), 'bigint', coalesce(new_type, old_type)) AS data_type,
    load_number, if(load_number = 1, old_type, new_type) IS NOT NULL AS delivered,
    count(*) AS row_count, count(cell) AS filled_rows, count(DISTINCT cell) AS distinct_values
FROM cells JOIN ({column_changes("clickstream")}) USING (column_name) GROUP BY ALL
"""

_NORMALIZED_EMAIL = (
    f"translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
)

CUSTOMER_ERASURE = f"""
WITH accounts AS (
    SELECT *, first_value(account_status) OVER (PARTITION BY user_id ORDER BY updated_at DESC)
        IS NOT DISTINCT FROM 'closed' AS closed
    FROM users
),
erased AS (
    SELECT {_NORMALIZED_EMAIL} AS plain, 'erased-' || min(user_id) AS pseudonym
    FROM accounts WHERE plain <> '' GROUP BY ALL HAVING bool_and(closed)
),
activity AS (
    SELECT unnest(['bronze_transactions', 'silver_transactions']) AS table_name, email
    FROM transaction_log
    UNION ALL SELECT 'bronze_clickstream', email FROM clickstream
)
SELECT table_name, email, count(*) AS row_count FROM (
    SELECT table_name, coalesce(pseudonym, email) AS email
    FROM activity LEFT JOIN erased ON plain = {_NORMALIZED_EMAIL}
    UNION ALL SELECT 'bronze_users', email FROM accounts WHERE NOT closed
) GROUP BY ALL
"""

SALES_FACT_BUILD = f"""
WITH orders AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number, (
        SELECT user_id FROM users u WHERE u.email = o.email AND u.updated_at::DATE <= o.utc_date
        ORDER BY updated_at DESC, user_id DESC LIMIT 1
    ) AS user_id
    FROM (SELECT DISTINCT * FROM transaction_log WHERE transaction_type IN ('purchase', 'return')) o
),
lines AS (
    SELECT number, order_id, transaction_type, utc_date, user_id, product_id,
        {USABLE_AMOUNT} AS amount, count(*) AS units
    FROM orders, unnest(items) AS item(product_id) WHERE product_id IS NOT NULL GROUP BY ALL
),
listings AS (
    SELECT DISTINCT product_id, utc_date, category,
        if(isfinite(price) AND price >= 0, price, NULL) AS list_price
    FROM products
),
weighted AS (
    SELECT *, units * if(min(coalesce(list_price, 0)) OVER (PARTITION BY number) > 0, list_price, 1)
        AS weight
    FROM lines ASOF LEFT JOIN listings USING (product_id, utc_date)
)
SELECT order_id, transaction_type, utc_date, user_id, product_id, category, units, list_price,
    amount * weight / sum(weight) OVER (PARTITION BY number) AS amount_usd
FROM weighted
"""

SILVER_TRANSACTIONS_BUILD = f"""
SELECT *, '2023-04-16' AS last_modified FROM {to_silver_sql("transaction_log")}
"""

SILVER_TRANSACTIONS_APPEND = f"""
WITH added AS (
    SELECT DISTINCT * FROM transaction_log_stage ANTI JOIN transaction_log USING (order_id)
    WHERE order_id IS NOT NULL
)
SELECT *, '2023-03-15' AS last_modified FROM {to_silver_sql("transaction_log")}
UNION ALL SELECT *, '2023-04-16' FROM {to_silver_sql("added")}
"""

SILVER_TRANSACTIONS_MERGE = f"""
WITH stored AS {to_silver_sql("transaction_log")},
staged AS (SELECT DISTINCT * FROM {to_silver_sql("transaction_log_stage")}),
changed AS (
    (FROM staged EXCEPT FROM stored)
    UNION (FROM stored SEMI JOIN staged USING (order_id) EXCEPT FROM staged)
)
SELECT *, '2023-03-15' AS last_modified FROM stored ANTI JOIN changed USING (order_id)
UNION ALL SELECT *, '2023-04-16' FROM staged SEMI JOIN changed USING (order_id)
"""

SILVER_TRANSACTIONS_REPAIR = f"""
WITH silver AS {to_silver_sql("transaction_log")},
bronze AS {to_silver_sql(_table_after_load_sql("transaction_log"))},
days AS (
    SELECT utc_date FROM (FROM bronze EXCEPT ALL FROM silver)
    UNION SELECT utc_date FROM (FROM silver EXCEPT ALL FROM bronze)
)
SELECT utc_date, (SELECT count(*) FROM bronze WHERE utc_date = days.utc_date) AS bronze_rows,
    (SELECT count(*) FROM silver WHERE utc_date = days.utc_date) AS silver_rows,
    (SELECT count(*) FROM bronze WHERE utc_date = days.utc_date) AS rewritten_rows
FROM days
"""

USERS_UPSERT = f"""
SELECT w.*, CASE WHEN s.user_id IS NULL THEN 'inserted' WHEN w IS DISTINCT FROM s THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM {_latest_users_sql(_table_after_load_sql("users"))} w
LEFT JOIN {_latest_users_sql("users")} s ON s.user_id = w.user_id
"""

CURRENT_USERS = f"FROM {_latest_users_sql('users')}"

PRODUCTS_UPSERT = f"""
SELECT w.*, s.price AS previous_price,
    CASE WHEN s.product_id IS NULL THEN 'inserted'
        WHEN (w.price, w.category) IS DISTINCT FROM (s.price, s.category) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM ({latest_products_sql(_table_after_load_sql("products"))}) w
LEFT JOIN ({latest_products_sql()}) s ON s.product_id = w.product_id
"""

PRODUCT_PRICE_HISTORY = _scd2_periods_sql(
    _table_after_load_sql("products"), "product_id", "utc_date", "price"
)

USERS_HISTORY_MERGE = _scd2_periods_sql(
    _table_after_load_sql("users"),
    "user_id",
    "updated_at",
    "email, region, tier, account_status",
)

MOM_SALES_REPORT = _product_report_sql()

MOM_SALES_REPORT_ALL_PRODUCTS = sales_reports()

SALES_REPORT_CSV_EXPORT = MOM_SALES_REPORT

GOLD_REPORT_RESTATEMENT = f"""
SELECT product_id, transaction_year, transaction_month,
    b.total_items_sold AS items_before, a.total_items_sold AS items_after
FROM ({monthly_net_units()}) b FULL JOIN ({monthly_net_units(_table_after_load_sql("transaction_log"))}) a
    USING (product_id, transaction_year, transaction_month)
WHERE items_before IS DISTINCT FROM items_after
"""

CLICKSTREAM_STAGE_QA = f"""
WITH days AS ({daily_reconciliation("clickstream_stage")}),
checks(check_name, findings) AS (
    SELECT 'schema', count(*) FROM ({column_changes("clickstream")}) WHERE status <> 'unchanged'
    UNION ALL SELECT 'null_values', sum(amount)::BIGINT FROM {_null_counts_sql("clickstream_stage")}
    UNION ALL SELECT 'duplicate_rows', {_duplicate_row_count_sql("clickstream_stage")}
    UNION ALL
    SELECT 'visitor_days', count(*) FROM days WHERE metric = 'visitors' AND difference <> 0
    UNION ALL SELECT 'hit_days', count(*) FROM days WHERE metric = 'hits' AND difference <> 0
    UNION ALL SELECT 'unchecked_days', count(DISTINCT utc_date) FROM days WHERE expected IS NULL
)
SELECT *, findings = 0 AS passed FROM checks
"""

CLICKSTREAM_QUALITY_PROFILE = union_all(
    [
        """
SELECT 'rows' AS check_name, NULL::VARCHAR AS column_name, NULL::VARCHAR AS text_value,
    count(*) AS amount
FROM clickstream
""",
        f"SELECT 'duplicate_rows', NULL, NULL, {_duplicate_row_count_sql('clickstream')}",
        f"SELECT 'nulls', column_name, NULL, amount FROM {_null_counts_sql('clickstream')}",
        f"SELECT 'type', column_name, kind, NULL FROM ({column_types_sql('clickstream')})",
        f"SELECT 'category', *, count(*) FROM ({category_values_sql('clickstream')}) GROUP BY ALL",
        *(
            f"SELECT '{agg_func}', '{prefix}_time_gmt', NULL, {agg_func}({prefix}_time_gmt) FROM clickstream"
            for agg_func in ("min", "max")
            for prefix in ("cust_hit", "first_hit", "hit", "visit_start")
        ),
    ]
)

TRANSACTIONS_QUALITY_PROFILE = f"""
SELECT 'nulls' AS check_name, column_name, amount AS findings FROM {_null_counts_sql("transaction_log")}
UNION ALL SELECT 'missing', * FROM {_missing_counts_sql("transaction_log", "total_purchase_usd")}
UNION ALL SELECT 'duplicate_keys', 'order_id', {_duplicate_key_count_sql("transaction_log", "order_id")}
UNION ALL SELECT 'negative', 'total_purchase_usd', count(*) FILTER (total_purchase_usd < 0)
FROM transaction_log
"""

DIMENSION_QUALITY_PROFILE = f"""
WITH user_versions AS (SELECT DISTINCT * FROM users),
product_versions AS (SELECT DISTINCT * FROM products),
holders AS (SELECT DISTINCT email, user_id FROM users WHERE email IS NOT NULL)
SELECT 'users' AS table_name, 'missing' AS check_name, column_name, amount AS findings
FROM {_null_counts_sql("users")}
UNION ALL SELECT 'users', 'duplicate_rows', NULL, {_duplicate_row_count_sql("users")}
UNION ALL SELECT 'users', 'several_versions', 'user_id',
    {_duplicate_key_count_sql("user_versions", "user_id")}
UNION ALL SELECT 'users', 'shared', 'email', {_duplicate_key_count_sql("holders", "email")}
UNION ALL SELECT 'products', 'missing', * FROM {_missing_counts_sql("products", "price")}
UNION ALL SELECT 'products', 'duplicate_rows', NULL, {_duplicate_row_count_sql("products")}
UNION ALL SELECT 'products', 'several_versions', 'product_id',
    {_duplicate_key_count_sql("product_versions", "product_id")}
UNION ALL SELECT 'products', 'negative', 'price', count(*) FILTER (price < 0) FROM products
"""

TRANSACTIONS_QUARANTINE = """
SELECT *, concat_ws(',',
    if(coalesce(order_id, '') = '', 'no_order_id', NULL),
    if(transaction_type IN ('purchase', 'return'), NULL, 'bad_type'),
    if(len(items) > 0 AND list_count(items) = len(items), NULL, 'bad_items'),
    if(items IS NULL OR total_item_quantity = len(items), NULL, 'bad_quantity'),
    if(isfinite(total_purchase_usd) AND total_purchase_usd >= 0, NULL, 'bad_amount')
) AS reasons
FROM transaction_log WHERE reasons <> ''
"""

CLICKSTREAM_DEDUP_BY_HIT_ID = f"""
SELECT hitid_high, hitid_low, utc_date, hit_time_gmt, {VISITOR_KEY}, pagename,
    count(*) OVER (PARTITION BY hitid_high, hitid_low) AS copies
FROM clickstream WHERE hitid_high IS NOT NULL AND hitid_low IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hitid_high, hitid_low ORDER BY utc_date, hit_time_gmt, {VISITOR_KEY}, pagename
) = 1
"""

VISIT_SUMMARY = f"""
WITH {HITS}
SELECT {VISIT_KEY}, count(*) AS hits,
    TRY_CAST(max(hit_time_gmt)::HUGEINT - min(hit_time_gmt) AS BIGINT) AS duration_seconds,
    list(pagename ORDER BY hit_time_gmt, pagename)[1] AS entry_page,
    list(pagename ORDER BY hit_time_gmt, pagename)[-1] AS exit_page,
    (list(campaign ORDER BY hit_time_gmt, pagename, campaign) FILTER (campaign IS NOT NULL))[1]
        AS campaign,
    count(DISTINCT order_id) FILTER (event_name = 'purchase') AS order_count,
    min(utc_date) AS utc_date
FROM hits WHERE visit_start_time_gmt IS NOT NULL GROUP BY ALL
"""
