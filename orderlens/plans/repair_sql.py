"""DuckDB reference queries for the repair jobs."""

import string

from orderlens.plans.shared_sql import (
    AUDIT_COUNTS,
    CLEAN,
    KEY,
    MONTH,
    SCORE,
    flagged,
    rounded_ratio,
    total,
)
from orderlens.schema import STATUSES

_BUYERS = """buyers AS (
    SELECT order_id, count(DISTINCT customer_id) AS candidates,
        if(candidates = 1, min(customer_id), NULL) AS buyer
    FROM crm_orders GROUP BY order_id)"""

_MIDDLE_PAIR = "prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]"
_MEDIANS = f"""medians AS (
    SELECT product, len(prices) AS basis_rows,
        {rounded_ratio(_MIDDLE_PAIR, "2", places=2)}::DECIMAL(12, 2) AS median_price
    FROM (SELECT product, list(unit_price::DECIMAL(30, 2) ORDER BY unit_price) AS prices
          FROM raw_orders WHERE unit_price > 0 GROUP BY product))"""


def _fold_ascii_sql(text: str) -> str:
    return f"translate(trim({text}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _region_lookup_cte(orders: str) -> str:
    return f"""located AS (
    SELECT row_id, record_id,
        (SELECT arg_max(region, length(postal_prefix)) FROM postal_zones
         WHERE starts_with(trim(postal_code, ' '), postal_prefix)) AS zone
    FROM (SELECT row_id, record_id, postal_code
          FROM {orders} AS o LEFT JOIN crm_accounts AS a
              ON a.customer_id = o.customer_id AND valid_from <= order_date
          WHERE o.region IS NULL
          QUALIFY row_number() OVER (
              PARTITION BY row_id ORDER BY valid_from DESC, record_id DESC) = 1))"""


REPAIR_CUSTOMERS = f"""
WITH {_BUYERS}
SELECT row_id, order_id, coalesce(buyers.candidates, 0) AS candidates, buyer AS customer_id,
    CASE WHEN buyers.candidates = 1 THEN 'filled' WHEN buyers.candidates > 1 THEN 'ambiguous'
        ELSE 'not_found' END AS outcome
FROM raw_orders LEFT JOIN buyers USING (order_id) WHERE raw_orders.customer_id IS NULL
"""

IMPUTE_PRICES = f"""
WITH {_MEDIANS}
SELECT row_id, product, coalesce(basis_rows, 0) AS basis_rows,
    median_price::DOUBLE AS imputed_price,
    (quantity * median_price * (1 - discount))::DOUBLE AS revenue
FROM raw_orders LEFT JOIN medians USING (product) WHERE unit_price IS NULL
"""

REPAIR_REGIONS = f"""
WITH {_region_lookup_cte("raw_orders")}
SELECT row_id, record_id, zone AS region,
    CASE WHEN record_id IS NULL THEN 'no_account' WHEN zone IS NULL THEN 'no_zone'
        ELSE 'filled' END AS outcome
FROM located
"""

REPAIR_AND_RESCORE = f"""
WITH {_BUYERS}, {_MEDIANS},
priced AS (
    SELECT raw_orders.* REPLACE (
        coalesce(customer_id, buyer) AS customer_id,
        coalesce(unit_price, median_price) AS unit_price)
    FROM raw_orders LEFT JOIN buyers USING (order_id) LEFT JOIN medians USING (product)),
{_region_lookup_cte("priced")},
repaired AS (
    SELECT priced.* REPLACE (coalesce(region, zone) AS region)
    FROM priced LEFT JOIN located USING (row_id))
SELECT *, {SCORE} FROM (
    SELECT 'before' AS stage, {AUDIT_COUNTS} FROM {flagged("raw_orders")}
    UNION ALL SELECT 'after', {AUDIT_COUNTS} FROM {flagged("repaired")})
"""

CORRECT_PRICES = """
SELECT row_id, product, unit_price::DOUBLE AS unit_price,
    CASE WHEN unit_price <= 0 THEN 'non_positive'
        WHEN unit_price < 0.9 * list_price - 0.005 THEN 'below_list'
        WHEN unit_price > 1.1 * list_price + 0.005 THEN 'above_list' END AS finding,
    list_price::DOUBLE AS corrected_price,
    (quantity * (list_price - unit_price) * (1 - discount))::DOUBLE AS revenue_change
FROM raw_orders JOIN price_list USING (product) WHERE finding IS NOT NULL
"""

_MATCHED_RETURNS = f"""returned AS (
    SELECT * FROM raw_orders WHERE quantity < 0
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_id) = 1),
matched AS (
    SELECT r.row_id, -r.quantity AS returned_units, s.row_id AS sale_row_id,
        (r.order_date - s.order_date)::INT AS days_after, -r.quantity > s.quantity AS exceeds_sale,
        -r.quantity * s.unit_price * (1 - s.discount) AS refund, r.order_date
    FROM returned AS r LEFT JOIN clean AS s
        ON s.customer_id = r.customer_id AND s.product = r.product AND s.order_date <= r.order_date
    QUALIFY row_number() OVER (
        PARTITION BY r.row_id ORDER BY s.order_date DESC, s.row_id DESC) = 1)"""

MATCH_RETURNS = f"""
WITH {CLEAN}, {_MATCHED_RETURNS}
SELECT * EXCLUDE order_date REPLACE (refund::DOUBLE AS refund) FROM matched
"""

REVENUE_AFTER_RETURNS = f"""
WITH {CLEAN}, {_MATCHED_RETURNS},
capped AS (
    SELECT m.*, least(returned_units, greatest(0, s.quantity + returned_units - sum(returned_units)
            OVER (PARTITION BY sale_row_id ORDER BY m.order_date, m.row_id)))::BIGINT
        * s.unit_price * (1 - s.discount) AS granted
    FROM matched AS m LEFT JOIN clean AS s ON s.row_id = sale_row_id)
SELECT {MONTH} AS month, {total()}::DOUBLE AS revenue, count(row_id) AS "returns",
    count(row_id) - count(sale_row_id) AS unmatched_returns, {total("granted")}::DOUBLE AS refunds,
    {total("refund - granted")}::DOUBLE AS excess_refunds,
    ({total()} - {total("granted")})::DOUBLE AS net_revenue
FROM (SELECT order_date, revenue FROM clean UNION ALL BY NAME FROM capped)
WHERE order_date IS NOT NULL GROUP BY ALL
"""

REVIEW_ZERO_QUANTITIES = f"""
WITH {CLEAN},
zeros AS (
    SELECT * FROM raw_orders WHERE quantity = 0
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_id) = 1)
SELECT z.row_id, order_id, customer_id, z.product,
    CASE WHEN p.product = z.product THEN 'entered_again'
        WHEN z.unit_price = 0 OR z.discount = 1 THEN 'free_of_charge'
        WHEN p.row_id IS NOT NULL THEN 'with_a_purchase' END AS evidence,
    p.row_id AS evidence_row_id,
    CASE WHEN evidence = 'entered_again' THEN 'error' WHEN evidence IS NULL THEN 'unknown'
        ELSE 'giveaway' END AS verdict
FROM zeros AS z LEFT JOIN clean AS p USING (order_id, customer_id, order_date)
QUALIFY row_number() OVER (
    PARTITION BY z.row_id ORDER BY (p.product = z.product) IS NOT TRUE, p.row_id) = 1
"""

_TIDY = r"trim(regexp_replace(variant, '[\x20\x09-\x0D\x{A0}]+', ' ', 'g'), ' ')"
SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT column_name, variant, count(row_id) AS records, bool_or(row_id IS NULL) AS listed
    FROM (SELECT column_name, variant, row_id
          FROM raw_orders UNPIVOT (variant FOR column_name IN (customer_id, region, status))
          UNION ALL SELECT 'customer_id', customer_id, NULL FROM crm_accounts
          UNION ALL SELECT 'region', region, NULL FROM postal_zones
          UNION ALL SELECT 'status', unnest({list(STATUSES)}), NULL)
    GROUP BY ALL)
SELECT column_name, variant, records, first_value(variant) OVER (
        PARTITION BY column_name, lower({_TIDY})
        ORDER BY NOT listed, variant <> {_TIDY}, records DESC, variant) AS usual_spelling
FROM spellings QUALIFY variant <> usual_spelling AND NOT listed
"""

MERGE_CUSTOMER_ACCOUNTS = f"""
WITH RECURSIVE {CLEAN},
contacts AS (
    SELECT customer_id, {_fold_ascii_sql("email")} AS contact FROM crm_accounts WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM crm_accounts WHERE length(digits) >= 8),
links AS (
    SELECT customer_id AS one, min(customer_id) OVER (PARTITION BY contact) AS other FROM contacts),
edges AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM crm_accounts
    UNION SELECT other, origin FROM reached JOIN edges ON one = customer_id WHERE other > origin)
SELECT customer_id, firm_id, count(*) OVER firm AS accounts,
    coalesce(sum(earned) OVER firm, 0)::DOUBLE AS firm_revenue
FROM (SELECT customer_id, min(origin) AS firm_id FROM reached GROUP BY customer_id)
LEFT JOIN (SELECT customer_id, {total()} AS earned FROM clean GROUP BY ALL) USING (customer_id)
WINDOW firm AS (PARTITION BY firm_id)
"""
