"""Reference SQL for the streaming jobs: equivalent batch queries over all data received so far."""

from tillhouse.plans.sql import CURRENT_USERS, SILVER_TRANSACTIONS_BUILD
from tillhouse.quality.sql import (
    DEDUPLICATED_CLICKSTREAM,
    UNIQUE_HITS,
    UNIQUE_VISITORS,
    daily_reconciliation,
)
from tillhouse.sales.sql import monthly_net_units
from tillhouse.web.sql import SESSIONS

STREAM_CLICKSTREAM_TO_BRONZE = DEDUPLICATED_CLICKSTREAM

STREAM_TRANSACTIONS_TO_SILVER = SILVER_TRANSACTIONS_BUILD

STREAM_USERS_UPSERT = CURRENT_USERS

STREAM_MONTHLY_NET_SALES = monthly_net_units()

STREAM_ORDER_CONFIRMATION_MATCH = """
SELECT c.order_id, c.utc_date AS confirmed_date, min(t.utc_date) AS booked_date,
    count(t.utc_date) > 0 AS booked
FROM clickstream c LEFT JOIN transaction_log t
    ON t.order_id = c.order_id AND t.transaction_type = 'purchase'
        AND t.utc_date - c.utc_date BETWEEN -1 AND 3
WHERE c.event_name = 'purchase' AND c.order_id IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_RECONCILIATION = daily_reconciliation()

STREAM_HOURLY_PAGE_TRAFFIC = f"""
SELECT hit_time_gmt - (hit_time_gmt % 3600 + 3600) % 3600 AS hour_start_gmt, pagename,
    {UNIQUE_HITS} AS unique_hits, {UNIQUE_VISITORS} AS unique_visitors
FROM clickstream WHERE hit_time_gmt IS NOT NULL GROUP BY ALL
"""

STREAM_VISITOR_SESSIONS = (
    f"SELECT * EXCLUDE (session_number, source_visits) FROM ({SESSIONS})"
)
