"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from orderlens.plans.quality_sql import CLEAN_ORDERS, QUALITY_SUMMARY
from orderlens.plans.sales_sql import TOP_CUSTOMERS, WHOLE_REVENUE
from orderlens.plans.shared_sql import (
    AUDIT_COUNTS,
    CLEAN,
    FAULT,
    IS_USABLE,
    REVENUE,
    SCORE_AND_STATUS,
    count_where,
    flagged,
    total,
)

_MESSAGES = """messages AS (
    SELECT DISTINCT * REPLACE (
        order_date::DATE AS order_date,
        if(isnan(unit_price) OR abs(unit_price) >= 1e10, NULL, unit_price) AS unit_price,
        if(isnan(discount) OR abs(discount) >= 10, NULL, discount) AS discount),
        sent_at::DATE AS sent_date
    FROM order_feed)"""

STREAM_CLEAN_ORDERS = CLEAN_ORDERS

STREAM_MONTHLY_REVENUE = f"""
WITH {CLEAN}
SELECT month, region, count(*) AS clean_rows, {WHOLE_REVENUE} AS revenue
FROM clean WHERE month IS NOT NULL GROUP BY month, region
"""

STREAM_TOP_CUSTOMERS = (
    f"SELECT * EXCLUDE share_label FROM ({TOP_CUSTOMERS}) ORDER BY rank"
)

STREAM_QUALITY_SUMMARY = f"SELECT * EXCLUDE clean_estimate FROM ({QUALITY_SUMMARY})"

STREAM_QUALITY_WINDOWS = f"""
WITH {_MESSAGES}
SELECT *, {SCORE_AND_STATUS}
FROM (SELECT sent_date, channel, {AUDIT_COUNTS}
      FROM {flagged("messages", within="sent_date, channel", first="message_id")} GROUP BY ALL)
"""

STREAM_INGEST_ORDERS = f"""
WITH {_MESSAGES}
SELECT message_id, coalesce({FAULT}, 'accepted') AS outcome, order_id, order_date, customer_id,
    if(outcome = 'accepted', {REVENUE}, NULL) AS revenue
FROM messages
"""

STREAM_LATE_ORDERS = f"""
WITH {_MESSAGES}
SELECT order_date, {count_where("lag_days <= 7")} AS on_time_orders,
    {count_where("lag_days > 7")} AS late_orders,
    {total("if(lag_days <= 7, revenue, 0)")} AS on_time_revenue,
    {total("if(lag_days > 7, revenue, 0)")} AS late_revenue, max(lag_days)::INT AS max_lag_days
FROM (SELECT order_date, sent_date - order_date AS lag_days, {REVENUE} AS revenue
      FROM messages WHERE order_date IS NOT NULL AND {IS_USABLE})
GROUP BY order_date
"""

STREAM_DOUBLE_BILLING_ALERTS = f"""
WITH {_MESSAGES}
SELECT message_id, order_id, customer_id, lag(message_id) OVER bill AS previous_message_id,
    date_sub('second', lag(sent_at) OVER bill, sent_at) AS seconds_apart,
    product IS NOT DISTINCT FROM lag(product) OVER bill AS same_product
FROM messages WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
WINDOW bill AS (PARTITION BY order_id, customer_id ORDER BY sent_at, message_id)
QUALIFY sent_at <= lag(sent_at) OVER bill + INTERVAL 24 HOURS
"""
