"""Reference DuckDB SQL for the clickstream queries, run against views of the extracts."""

from tillhouse.quality.sql import UNIQUE_HITS, UNIQUE_VISITORS
from tillhouse.sales.sql import MONTH_START, UNITS_CTE, USABLE_AMOUNT

VISITOR_KEY = "visid_high, visid_low"
VISIT_KEY = f"{VISITOR_KEY}, visit_start_time_gmt"
HAS_VISITOR = "visid_high IS NOT NULL AND visid_low IS NOT NULL"

HITS = f"""
hits AS (SELECT DISTINCT * FROM clickstream WHERE {HAS_VISITOR} AND hit_time_gmt IS NOT NULL)"""

SESSIONS = f"""
WITH {HITS},
pauses AS (
    SELECT *,
        coalesce(hit_time_gmt::HUGEINT - lag(hit_time_gmt) OVER visitor > 1800, true) AS starts
    FROM hits WINDOW visitor AS (PARTITION BY {VISITOR_KEY} ORDER BY hit_time_gmt)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {VISITOR_KEY} ORDER BY hit_time_gmt)
        AS session_number
    FROM pauses
)
SELECT {VISITOR_KEY}, session_number, min(hit_time_gmt) AS start_time_gmt,
    max(hit_time_gmt) AS end_time_gmt, count(*) AS hits,
    count(DISTINCT visit_start_time_gmt) AS source_visits,
    count(*) FILTER (event_name = 'purchase') > 0 AS purchased
FROM numbered GROUP BY ALL
"""

VISITOR_SESSIONS = f"SELECT * EXCLUDE (purchased) FROM ({SESSIONS})"


def _build_funnel_step_sql(event: str, previous_step: str) -> str:
    return f"""
    SELECT {VISIT_KEY}, min(hit_time_gmt) AS reached FROM hits JOIN {previous_step} p USING ({VISIT_KEY})
    WHERE event_name = '{event}' AND hit_time_gmt >= p.reached GROUP BY ALL
"""


PURCHASE_FUNNEL = f"""
WITH {HITS},
arrival AS (
    SELECT {VISIT_KEY}, min(utc_date) AS first_day, min(hit_time_gmt) AS reached
    FROM hits WHERE visit_start_time_gmt IS NOT NULL GROUP BY ALL
),
product AS ({_build_funnel_step_sql("product_view", "arrival")}),
cart AS ({_build_funnel_step_sql("cart_add", "product")}),
checkout AS ({_build_funnel_step_sql("checkout", "cart")}),
purchase AS ({_build_funnel_step_sql("purchase", "checkout")})
SELECT first_day AS utc_date, count(*) AS visits, count(product.reached) AS viewed,
    count(cart.reached) AS carted, count(checkout.reached) AS checked_out,
    count(purchase.reached) AS purchased
FROM arrival LEFT JOIN product USING ({VISIT_KEY}) LEFT JOIN cart USING ({VISIT_KEY})
    LEFT JOIN checkout USING ({VISIT_KEY}) LEFT JOIN purchase USING ({VISIT_KEY})
GROUP BY ALL
"""

AUTOMATED_VISITOR_DAYS = f"""
WITH {HITS},
runs AS (
    SELECT *, count(*) OVER (
        PARTITION BY {VISITOR_KEY}, utc_date ORDER BY hit_time_gmt::HUGEINT
        RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
    ) AS in_minute
    FROM hits
)
SELECT {VISITOR_KEY}, utc_date, count(*) AS hits, max(in_minute) AS peak_minute_hits,
    count(DISTINCT pagename) AS distinct_pages
FROM runs GROUP BY ALL HAVING count(*) >= 200 OR max(in_minute) >= 12
"""

PAGE_TRANSITIONS = f"""
WITH {HITS},
steps AS (
    SELECT pagename AS from_page, lead(pagename) OVER visit AS to_page,
        lead(hit_time_gmt) OVER visit - hit_time_gmt::HUGEINT AS seconds
    FROM hits WHERE visit_start_time_gmt IS NOT NULL AND pagename IS NOT NULL
    WINDOW visit AS (PARTITION BY {VISIT_KEY} ORDER BY hit_time_gmt, pagename)
)
SELECT from_page, to_page, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share,
    avg(seconds) AS mean_seconds
FROM steps GROUP BY from_page, to_page
"""

TRAFFIC_CUBE = f"""
SELECT grouping(month_start, campaign, os, currency)::INT AS grouping_code,
    month_start, campaign, os, currency,
    {UNIQUE_HITS} AS unique_hits, {UNIQUE_VISITORS} AS unique_visitors
FROM (SELECT *, {MONTH_START} AS month_start FROM clickstream)
GROUP BY CUBE (month_start, campaign, os, currency) HAVING count(*) > 0
"""

ROLLING_ACTIVE_VISITORS = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(utc_date), max(utc_date), INTERVAL 1 DAY))::DATE AS utc_date
    FROM clickstream
),
activity AS (
    SELECT DISTINCT ({VISITOR_KEY}) AS visitor, utc_date AS active_on,
        min(utc_date) OVER (PARTITION BY {VISITOR_KEY}) AS first_day
    FROM clickstream WHERE {HAS_VISITOR}
)
SELECT utc_date, count(DISTINCT visitor) FILTER (active_on = utc_date) AS visitors_1d,
    count(DISTINCT visitor) FILTER (active_on > utc_date - 7) AS visitors_7d,
    count(DISTINCT visitor) AS visitors_28d,
    count(DISTINCT visitor) FILTER (first_day = utc_date) AS new_visitors
FROM calendar LEFT JOIN activity ON active_on BETWEEN utc_date - 27 AND utc_date GROUP BY ALL
"""

VISITOR_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT ({VISITOR_KEY}) AS visitor, email FROM clickstream
    WHERE {HAS_VISITOR} AND email <> ''
),
neighbours AS (
    SELECT DISTINCT a.email, b.email AS neighbour FROM links a JOIN links b USING (visitor)
),
reach AS (
    SELECT DISTINCT email, email AS origin FROM links
    UNION
    SELECT neighbour, origin FROM reach JOIN neighbours USING (email) WHERE origin < neighbour
),
members AS (SELECT email, min(origin) AS group_email FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_email, count(DISTINCT email) AS group_emails,
        count(DISTINCT visitor) AS group_visitors
    FROM members JOIN links USING (email) GROUP BY ALL
)
FROM members JOIN sizes USING (group_email)
"""

CAMPAIGN_LAST_TOUCH_SALES = f"""
WITH {HITS},
web_orders AS (
    FROM hits WHERE event_name = 'purchase' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY hit_time_gmt, {VISITOR_KEY}) = 1
),
credited AS (
    SELECT (
        SELECT h.campaign FROM hits h
        WHERE h.visid_high = o.visid_high AND h.visid_low = o.visid_low AND h.campaign <> ''
            AND o.hit_time_gmt::HUGEINT - h.hit_time_gmt BETWEEN 0 AND 604800
        ORDER BY h.hit_time_gmt DESC, h.campaign LIMIT 1
    ) AS campaign, (
        SELECT max({USABLE_AMOUNT}) FROM transaction_log t
        WHERE t.order_id = o.order_id AND t.transaction_type = 'purchase'
    ) AS amount
    FROM web_orders o
)
SELECT campaign, count(*) AS order_count, count(amount) AS priced_orders,
    coalesce(sum(amount), 0) AS sales_usd
FROM credited GROUP BY ALL
"""

PRODUCT_VIEW_TO_SALE = f"""
WITH {UNITS_CTE},
signs AS (
    SELECT product_id, month_start, event_name FROM (
        SELECT DISTINCT product_id, {MONTH_START} AS month_start, event_name, {VISITOR_KEY}
        FROM clickstream
        WHERE {HAS_VISITOR} AND product_id IS NOT NULL
            AND event_name IN ('product_view', 'cart_add')
    )
    UNION ALL SELECT product_id, month_start, 'unit' FROM units WHERE bought
)
SELECT product_id, month_start, count(*) FILTER (event_name = 'product_view') AS viewers,
    count(*) FILTER (event_name = 'cart_add') AS carters,
    count(*) FILTER (event_name = 'unit') AS purchased_units,
    purchased_units / nullif(viewers, 0) AS units_per_viewer
FROM signs GROUP BY product_id, month_start
"""

ABANDONED_CARTS = f"""
WITH visits AS (
    SELECT {VISIT_KEY}, max(email) AS email FROM clickstream GROUP BY ALL
    HAVING count(DISTINCT nullif(email, '')) = 1 AND count(*) FILTER (event_name = 'purchase') = 0
),
carts AS (
    SELECT {VISIT_KEY}, product_id, visits.email, max(utc_date) AS cart_date
    FROM clickstream JOIN visits USING ({VISIT_KEY})
    WHERE event_name = 'cart_add' AND product_id IS NOT NULL GROUP BY ALL
)
FROM carts c WHERE NOT EXISTS (
    FROM transaction_log t
    WHERE t.transaction_type = 'purchase' AND t.email = c.email
        AND list_contains(t.items, c.product_id) AND t.utc_date - c.cart_date BETWEEN 0 AND 7
)
"""
