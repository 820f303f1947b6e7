"""Reference DuckDB SQL for the sales queries, run against views of the extracts.

The tests compare query results with these statements, which favour readability over speed.
"""

IN_REPORT_WINDOW = "utc_date BETWEEN DATE '2020-03-01' AND DATE '2023-03-31'"
MONTH_START = "date_trunc('month', utc_date)::DATE"
USABLE_AMOUNT = "if(isfinite(total_purchase_usd) AND total_purchase_usd >= 0, total_purchase_usd, NULL)"


def to_silver_sql(transactions: str) -> str:
    trimmed_ts = "trim(transaction_timestamp, ' ')"
    return rf"""(
SELECT order_id, email, transaction_type, items, total_item_quantity, total_purchase_usd,
    CASE WHEN regexp_matches({trimmed_ts}, '^\d{{4}}-\d\d-\d\d.*:.*(Z|[+-][\d:]+)$')
            THEN timezone('UTC', TRY_CAST({trimmed_ts} AS TIMESTAMPTZ))
        WHEN regexp_matches({trimmed_ts}, '^\d{{4}}-\d\d-\d\d') THEN TRY_CAST({trimmed_ts} AS TIMESTAMP)
    END AS "timestamp",
    utc_date
FROM {transactions}
)"""


def netting_ctes(transactions: str = "transaction_log") -> str:
    """Return the CTEs that net the report window's ``units`` into signed ``entries``."""
    return f"""
units AS (
    SELECT product_id, email, utc_date, transaction_type, order_id
    FROM {transactions}, unnest(items) AS item(product_id)
    WHERE {IN_REPORT_WINDOW} AND product_id IS NOT NULL
),
purchases AS (
    SELECT product_id, email, utc_date, count(*) AS units
    FROM units WHERE transaction_type = 'purchase' GROUP BY ALL
),
refunds AS (
    SELECT product_id, email, utc_date, count(*) AS units
    FROM units WHERE transaction_type = 'return' GROUP BY ALL
),
candidates AS (
    SELECT r.product_id, r.email, r.utc_date AS return_date, p.utc_date AS purchase_date,
        r.units AS returned_units, coalesce(p.units, 0) AS purchased_units
    FROM refunds r LEFT JOIN purchases p
        ON p.product_id = r.product_id AND p.email = r.email AND p.utc_date <= r.utc_date
),
matches AS (
    SELECT product_id, email, return_date, returned_units, max(purchase_date) AS purchase_date
    FROM candidates GROUP BY ALL
),
kept AS (FROM purchases ANTI JOIN refunds USING (product_id, email)),
entries AS (
    SELECT product_id, email, utc_date, utc_date AS transaction_date,
        units AS kept_units, 0 AS matched_returns, 0 AS unmatched_returns
    FROM kept
    UNION ALL
    SELECT product_id, email, return_date, coalesce(purchase_date, return_date),
        0, (purchase_date IS NOT NULL)::INT, (purchase_date IS NULL)::INT
    FROM matches
)"""


def monthly_net_units(transactions: str = "transaction_log") -> str:
    return f"""
WITH {netting_ctes(transactions)}
SELECT product_id, year(transaction_date)::INT AS transaction_year,
    month(transaction_date)::INT AS transaction_month,
    sum(kept_units - unmatched_returns)::BIGINT AS total_items_sold
FROM entries GROUP BY ALL
"""


def latest_products_sql(products: str = "products") -> str:
    return f"""
FROM {products} QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY utc_date DESC) = 1
"""


def _round_two_decimals_sql(expr: str) -> str:
    """Return SQL that rounds a double's shortest decimal form to two places, ties away from zero."""
    rounded = (
        f"round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE"
    )
    return f"coalesce({rounded}, {expr})"


def sales_reports(
    transactions: str = "transaction_log", products: str = "products"
) -> str:
    return f"""
WITH valued AS (
    SELECT m.*, {_round_two_decimals_sql("total_items_sold * price")} AS total_sale
    FROM ({monthly_net_units(transactions)}) m
    LEFT JOIN ({latest_products_sql(products)}) USING (product_id)
),
compared AS (
    SELECT *, (total_sale - lag(total_sale) OVER months)
        / nullif((total_sale + lag(total_sale) OVER months) / 2, 0) AS change
    FROM valued
    WINDOW months AS (PARTITION BY product_id ORDER BY transaction_year, transaction_month)
)
SELECT * EXCLUDE (change),
    if(isnan(change), 'NaN', ({_round_two_decimals_sql("change")} * 100)::VARCHAR) AS percentage_difference
FROM compared
"""


ORDERS_CTE = """
orders AS (
    SELECT DISTINCT * FROM transaction_log WHERE transaction_type IN ('purchase', 'return')
)"""

UNITS_CTE = f"""{ORDERS_CTE},
units AS (
    SELECT product_id, email, utc_date, {MONTH_START} AS month_start,
        transaction_type = 'purchase' AS bought
    FROM orders, unnest(items) AS item(product_id) WHERE product_id IS NOT NULL
)"""

PRICES_CTE = """
prices AS (
    SELECT DISTINCT product_id, utc_date, if(isfinite(price) AND price >= 0, price, NULL) AS price
    FROM products
)"""

_BASKETS_CTE = f"""{ORDERS_CTE},
members AS MATERIALIZED (
    SELECT DISTINCT basket, product_id
    FROM (SELECT row_number() OVER () AS basket, * FROM orders), unnest(items) AS item(product_id)
    WHERE transaction_type = 'purchase' AND product_id IS NOT NULL
),
basket_count AS (SELECT count(DISTINCT basket) FROM members)"""

_ENTRY_TOTALS = """
    sum(kept_units)::BIGINT AS kept_units, sum(matched_returns)::BIGINT AS matched_returns,
    sum(unmatched_returns)::BIGINT AS unmatched_returns,
    sum(kept_units - unmatched_returns)::BIGINT AS item_count"""

PRODUCT_PRICE_LOOKUP = f"""
WITH names AS (
    SELECT product_name, 'product' || (place - 1) AS product_id
    FROM unnest([
        'tumbler', 'Sweater', 'Beanie', 'Mug', 'Quarter-zip',
        'Power-bank', 'Pen', 'Sticker', 'Keychain', 'Coaster'
    ]) WITH ORDINALITY AS listed(product_name, place)
)
SELECT product_name, product_id, price, utc_date AS price_date
FROM names LEFT JOIN ({latest_products_sql()}) USING (product_id)
"""

TRANSACTION_UNITS = f"""
SELECT order_id, email, transaction_type, unnest(items) AS item, utc_date,
    year(utc_date)::INT AS transaction_year, month(utc_date)::INT AS transaction_month
FROM transaction_log WHERE {IN_REPORT_WINDOW}
"""

RETURN_PURCHASE_CANDIDATES = f"""
WITH {netting_ctes()}
SELECT * EXCLUDE (product_id) FROM candidates WHERE product_id = 'product0'
"""

RETURNS_ASOF_PURCHASE = f"""
WITH {netting_ctes()}
SELECT *, (return_date - purchase_date)::INT AS days_to_return FROM matches
"""

PURCHASES_WITHOUT_RETURN = f"""
WITH {netting_ctes()}
SELECT product_id, email, utc_date AS purchase_date, units FROM kept
"""

CUSTOMER_SALES_ENTRIES = f"""
WITH {netting_ctes()},
orders AS (
    SELECT product_id, email, utc_date, order_id,
        count(*) FILTER (transaction_type = 'purchase') AS bought,
        count(*) FILTER (transaction_type = 'return') AS returned_units
    FROM units GROUP BY ALL
),
days AS (
    SELECT product_id, email, utc_date, transaction_date, {_ENTRY_TOTALS} FROM entries GROUP BY ALL
),
traced AS (
    SELECT o.*, transaction_date, if(kept_units > 0, bought, 0) AS kept, matched_returns,
        unmatched_returns, (row_number() OVER (
            PARTITION BY o.product_id, o.email, o.utc_date
            ORDER BY returned_units = 0, order_id NULLS FIRST
        ) = 1)::INT AS carries
    FROM orders o JOIN days d ON o.product_id = d.product_id AND o.utc_date = d.utc_date
        AND o.email IS NOT DISTINCT FROM d.email
)
SELECT product_id, email, utc_date, order_id, transaction_date, kept AS kept_units, returned_units,
    carries * matched_returns AS matched_returns, carries * unmatched_returns AS unmatched_returns,
    kept - carries * unmatched_returns AS item_count
FROM traced WHERE kept + returned_units > 0
"""

DAILY_NET_SALES = f"""
WITH {netting_ctes()}
SELECT product_id, transaction_date, {_ENTRY_TOTALS} FROM entries GROUP BY ALL
"""

UNIT_LEVEL_RETURN_MATCHING = f"""
WITH {UNITS_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY utc_date, bought DESC) AS turn FROM units
),
stacked AS (
    SELECT *, sum(if(bought, 1, -1)) OVER (PARTITION BY product_id, email ORDER BY turn)
        + (NOT bought)::INT AS height
    FROM numbered
),
paired AS (
    SELECT *, email IS NOT NULL
        AND if(bought, lead(turn) OVER shelf, lag(turn) OVER shelf) IS NOT NULL AS has_partner
    FROM stacked WINDOW shelf AS (PARTITION BY product_id, email, height ORDER BY turn)
)
SELECT product_id, month_start, count(*) FILTER (bought) AS purchased_units,
    count(*) FILTER (bought AND has_partner) AS cancelled_units,
    count(*) FILTER (NOT bought AND NOT has_partner) AS unmatched_returns,
    purchased_units - cancelled_units - unmatched_returns AS net_units
FROM paired GROUP BY product_id, month_start
"""

PRODUCT_RETURN_RATES = f"""
WITH {UNITS_CTE},
waits AS (
    SELECT product_id, bought, utc_date - (
        SELECT max(p.utc_date) FROM units p
        WHERE NOT u.bought AND p.bought
            AND p.product_id = u.product_id AND p.email = u.email AND p.utc_date <= u.utc_date
    ) AS wait
    FROM units u
)
SELECT product_id, count(*) FILTER (bought) AS purchased_units,
    count(*) FILTER (NOT bought) AS returned_units,
    returned_units / nullif(purchased_units, 0) AS return_rate,
    count(wait) AS matched_units, median(wait)::DOUBLE AS median_wait_days
FROM waits GROUP BY product_id
"""

MONTHLY_SALES_AT_HISTORIC_PRICE = f"""
WITH {UNITS_CTE}, {PRICES_CTE}
SELECT product_id, month_start, count(*) FILTER (bought) AS purchased_units,
    count(*) FILTER (NOT bought) AS returned_units,
    count(*) FILTER (price IS NULL) AS unpriced_units,
    coalesce(sum(price) FILTER (bought), 0) AS purchased_usd,
    coalesce(sum(price) FILTER (NOT bought), 0) AS returned_usd
FROM units ASOF LEFT JOIN prices USING (product_id, utc_date) GROUP BY ALL
"""

NET_UNITS_BRIDGE = f"""
WITH {netting_ctes()},
moved AS (
    SELECT product_id, {MONTH_START} AS month_start,
        count(*) FILTER (transaction_type = 'purchase') AS purchased_units,
        count(*) FILTER (transaction_type = 'return') AS returned_units
    FROM units WHERE transaction_type IN ('purchase', 'return') GROUP BY ALL
),
reported AS (
    SELECT product_id, date_trunc('month', transaction_date)::DATE AS month_start,
        sum(kept_units)::BIGINT AS counted, sum(unmatched_returns)::BIGINT AS unmatched
    FROM entries GROUP BY ALL
)
SELECT product_id, month_start, purchased_units,
    purchased_units - coalesce(counted, 0) AS withdrawn_units,
    coalesce(unmatched, 0) AS unmatched_returns,
    coalesce(counted - unmatched, 0) AS reported_units, returned_units
FROM moved LEFT JOIN reported USING (product_id, month_start)
"""

MONTHLY_REVENUE_BRIDGE = f"""
WITH {UNITS_CTE}, {PRICES_CTE},
sold AS (
    SELECT product_id, month_start, count(*) AS units, count(*) - count(price) AS unpriced,
        avg(price) AS price, sum(price) AS usd
    FROM units ASOF LEFT JOIN prices USING (product_id, utc_date) WHERE bought GROUP BY ALL
),
before AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM sold)
SELECT month_start, coalesce(sum(b.usd), 0) AS previous_usd,
    coalesce(sum((s.units - b.units) * coalesce(b.price, s.price)), 0) AS volume_usd,
    coalesce(sum((s.price - b.price) * (s.units - s.unpriced)), 0) AS price_usd,
    coalesce(sum(s.usd) FILTER (b.units IS NULL), 0) AS new_products_usd,
    coalesce(sum(-b.usd) FILTER (s.units IS NULL), 0) AS lost_products_usd,
    coalesce(sum((b.unpriced - s.unpriced) * coalesce(b.price, s.price)), 0) AS unpriced_usd,
    coalesce(sum(s.usd), 0) AS revenue_usd, coalesce(sum(s.unpriced), 0)::BIGINT AS unpriced_units
FROM sold s FULL JOIN before b USING (product_id, month_start)
WHERE month_start <= (SELECT max(utc_date) FROM transaction_log) GROUP BY ALL
"""

SALES_CALENDAR_TRENDS = f"""
WITH {UNITS_CTE},
monthly AS (
    SELECT product_id, month_start, sum(if(bought, 1, -1))::BIGINT AS net
    FROM units WHERE {IN_REPORT_WINDOW} GROUP BY ALL
),
grid AS (
    SELECT DISTINCT product_id,
        unnest(range(DATE '2020-03-01', DATE '2023-04-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly
),
filled AS (
    SELECT product_id, month_start, coalesce(net, 0) AS net_units
    FROM grid LEFT JOIN monthly USING (product_id, month_start)
)
SELECT *, lag(net_units) OVER months AS previous_month_units,
    lag(net_units, 12) OVER months AS previous_year_units,
    (sum(net_units) OVER (PARTITION BY product_id, year(month_start) ORDER BY month_start))::BIGINT
        AS year_to_date_units,
    if(month_start >= '2020-05-01', avg(net_units) OVER (months ROWS 2 PRECEDING), NULL)
        AS three_month_mean
FROM filled WINDOW months AS (PARTITION BY product_id ORDER BY month_start)
"""

SALES_CATEGORY_ROLLUP = f"""
WITH {UNITS_CTE},
described AS (
    SELECT year(units.utc_date)::INT AS transaction_year, category, product_id, email, bought
    FROM units LEFT JOIN ({latest_products_sql()}) USING (product_id)
)
SELECT CASE grouping(transaction_year, category, product_id)
        WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'year' ELSE 'total'
    END AS rollup_level,
    transaction_year, category, product_id, count(*) FILTER (bought) AS purchased_units,
    count(*) FILTER (NOT bought) AS returned_units, count(DISTINCT email) FILTER (bought) AS buyers
FROM described GROUP BY ROLLUP (transaction_year, category, product_id) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_MONTH = f"""
WITH {UNITS_CTE},
ranked AS (
    SELECT month_start,
        (row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, product_id))::INT
            AS sales_rank,
        product_id, count(*) AS units,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS unit_share
    FROM units WHERE bought GROUP BY month_start, product_id
)
SELECT r.*, earlier.sales_rank AS previous_rank
FROM ranked r LEFT JOIN ranked earlier
    ON earlier.product_id = r.product_id AND earlier.month_start + INTERVAL 1 MONTH = r.month_start
WHERE r.sales_rank <= 10
"""

PRICE_ELASTICITY = f"""
WITH {UNITS_CTE}, {PRICES_CTE},
points AS (
    SELECT product_id, ln(avg(price)) AS x,
        ln(count(*) / sum(count(*)) OVER (PARTITION BY month_start)) AS y
    FROM units ASOF LEFT JOIN prices USING (product_id, utc_date)
    WHERE bought AND price > 0 GROUP BY product_id, month_start
)
SELECT product_id, count(*) AS month_count, regr_slope(y, x) AS elasticity,
    regr_intercept(y, x) AS intercept
FROM points GROUP BY ALL HAVING count(*) >= 6 AND max(x) - min(x) > 0.01
"""

MONTHLY_SALES_BY_REGION = f"""
WITH {ORDERS_CTE},
placed AS (
    SELECT {MONTH_START} AS month_start, transaction_type = 'purchase' AS bought,
        {USABLE_AMOUNT} AS amount,
        (
            SELECT region FROM users u
            WHERE u.email = o.email AND timezone('UTC', u.updated_at)::DATE <= o.utc_date
            ORDER BY u.updated_at DESC, u.user_id DESC LIMIT 1
        ) AS region
    FROM orders o
)
SELECT month_start, region, count(*) FILTER (bought) AS purchase_count,
    count(*) FILTER (NOT bought) AS return_count,
    coalesce(sum(amount) FILTER (bought), 0) AS purchased_usd,
    coalesce(sum(amount) FILTER (NOT bought), 0) AS returned_usd
FROM placed GROUP BY ALL
"""

PURCHASE_SUMMARIES = f"""
WITH {ORDERS_CTE}
SELECT email, ((SELECT max(utc_date) FROM transaction_log) - max(utc_date))::INT AS recency_days,
    count(*) AS purchase_count, coalesce(sum({USABLE_AMOUNT}), 0) AS spend_usd
FROM orders WHERE transaction_type = 'purchase' AND email IS NOT NULL GROUP BY email
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INT
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_usd) - 1) // count(*) OVER ())::INT AS spend_score
FROM (SELECT * REPLACE ({_round_two_decimals_sql("spend_usd")} AS spend_usd) FROM ({PURCHASE_SUMMARIES}))
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH activity AS (
    SELECT DISTINCT email, {MONTH_START} AS month_start,
        min({MONTH_START}) OVER (PARTITION BY email) AS cohort_month
    FROM transaction_log WHERE transaction_type = 'purchase' AND email IS NOT NULL
),
ages AS (
    SELECT *, datediff('month', cohort_month, month_start) AS age,
        unnest(generate_series(
            0, datediff('month', cohort_month, (SELECT max(month_start) FROM activity))
        ))::INT AS months_since
    FROM activity
)
SELECT cohort_month, months_since, count(DISTINCT email) AS cohort_size,
    count(*) FILTER (age = months_since) AS active_customers,
    active_customers / cohort_size AS retention
FROM ages GROUP BY cohort_month, months_since
"""

# DuckDB's built-in edit distance counts bytes, so single-character edits are matched explicitly.
MISTYPED_EMAIL_MATCHES = """
WITH spelled AS (
    SELECT email, bool_or(registered) AS registered,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS s
    FROM (
        SELECT email, false AS registered FROM transaction_log UNION SELECT email, true FROM users
    )
    WHERE trim(email, ' ') <> '' GROUP BY email
),
patterns AS (
    SELECT email, registered, s, left(s, kept) AS head, substr(s, kept + 1 + gap) AS tail
    FROM spelled, unnest(generate_series(0, length(s))) AS a(kept), unnest([0, 1]) AS b(gap)
)
SELECT DISTINCT o.email AS order_email, u.email AS user_email, (o.s <> u.s)::INT AS distance
FROM patterns o JOIN patterns u USING (head, tail) WHERE u.registered AND NOT o.registered
"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
    (FROM basket_count) * count(*) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 5
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKETS_CTE},
held AS (
    SELECT DISTINCT basket, []::VARCHAR[] AS products FROM members
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM held JOIN members USING (basket)
    WHERE coalesce(product_id > products[-1], true)
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
        >= greatest(10, (FROM basket_count) / 5000)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
    count(*) AS baskets, count(*) / (FROM basket_count) AS support
FROM held WHERE len(products) > 0 GROUP BY products
"""
