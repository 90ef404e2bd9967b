"""DuckDB reference queries for the data quality jobs."""

from orderlens.plans.shared_sql import (
    AUDIT_COUNTS,
    CLEAN,
    ESTIMATE,
    EXPORT_COLUMNS,
    FLAGGED,
    IS_USABLE,
    JUDGED,
    KEY,
    MONTH,
    REVENUE,
    SCORE,
    SCORE_AND_STATUS,
    count_where,
    flagged,
    percent,
    total,
)
from orderlens.quality.rules import ACTIONS, IMPACTS
from orderlens.schema import ORDER_COLUMNS, ORDER_TYPES, TEXT


def _to_cents(column: str, limit: str, data_type: str) -> str:
    cents = f"abs(try_cast({column}::VARCHAR AS DECIMAL(35, 22))) * 100"
    should_round_up = (
        f"{cents} % 1 > 0.5 OR ({cents} % 1 = 0.5 AND floor({cents}) % 2 = 1)"
    )
    rounded = f"(floor({cents}) + ({should_round_up})::INT) * 0.01"
    return f"CASE WHEN {rounded} < {limit} THEN (sign({column}) * {rounded})::{data_type} END"


ENRICHED_ORDERS = f"""
SELECT message_id AS row_id, {EXPORT_COLUMNS}
FROM (SELECT DISTINCT * REPLACE (
          order_date::DATE AS order_date,
          {_to_cents("unit_price", "10000000000", "DECIMAL(12, 2)")} AS unit_price,
          {_to_cents("discount", "10", "DECIMAL(3, 2)")} AS discount)
      FROM order_feed)
"""

ROW_FLAGS = (
    f"WITH {FLAGGED} SELECT row_id, is_missing, is_invalid, is_duplicate FROM flagged"
)

QUALITY_SUMMARY = f"""
WITH {FLAGGED}
SELECT *, {ESTIMATE} AS clean_estimate, {SCORE_AND_STATUS} FROM (SELECT {AUDIT_COUNTS} FROM flagged)
"""


def _check_sql(
    rule: str, violations: str, severity: str, status: str, extra_cols: str = ""
) -> str:
    return f"""
    SELECT '{rule}' AS rule, violations, {percent("violations", "records")} AS pct,
        '{severity}' AS severity, {status} AS status, {extra_cols} $${ACTIONS[rule]}$$ AS action
    FROM (SELECT {violations} AS violations, count(*) AS records FROM raw_orders)
    """


MISSING_PROFILE = "UNION ALL".join(
    _check_sql(
        name,
        count_where(f"{name} IS NULL"),
        "HIGH",
        "if(violations > 0, 'FAIL', 'PASS')",
        f"$${IMPACTS[name]}$$ AS impact,",
    )
    for name in ("customer_id", "unit_price", "region")
)

RULE_VIOLATIONS = "UNION ALL".join(
    [
        _check_sql(
            "non_positive_quantity", count_where("quantity <= 0"), "HIGH", "'FAIL'"
        ),
        _check_sql("zero_quantity", count_where("quantity = 0"), "MEDIUM", "'WARN'"),
        _check_sql(
            "negative_unit_price", count_where("unit_price < 0"), "HIGH", "'FAIL'"
        ),
    ]
)

DUPLICATE_REPORT = "UNION ALL".join(
    _check_sql(
        rule,
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM raw_orders))",
        "MEDIUM",
        "if(violations > 0, 'WARN', 'PASS')",
    )
    for rule, key in (("duplicate_rows", KEY), ("duplicate_order_ids", "order_id"))
)

_NUMBER_COLUMNS = ("row_id", "quantity", "unit_price", "discount")
_TEXT_COLUMNS = tuple(name for name in ORDER_COLUMNS if ORDER_TYPES[name] == TEXT)
_CELLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} IS NULL AS is_null,
        {name if name in _NUMBER_COLUMNS else "NULL"}::DECIMAL(22, 2) AS number,
        {name if name in _TEXT_COLUMNS else "NULL"}::VARCHAR AS text FROM raw_orders"""
    for name in ("row_id", *ORDER_COLUMNS)
)

EVALUATE_RULES = f"""
WITH cells AS ({_CELLS}),
counted AS (
    SELECT rule_name, count(*) AS hits
    FROM quality_rules JOIN cells USING (column_name)
    WHERE CASE comparison
        WHEN 'is_null' THEN is_null
        WHEN 'lt' THEN number < threshold
        WHEN 'le' THEN number <= threshold
        WHEN 'eq' THEN number = threshold
        WHEN 'gt' THEN number > threshold
        WHEN 'longer_than' THEN length(text) > threshold
        WHEN 'not_in' THEN NOT list_contains(allowed_values, text) END
    GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN
        (comparison = 'is_null' AND column_name IN {("row_id", *ORDER_COLUMNS)})
        OR (comparison IN ('lt', 'le', 'eq', 'gt') AND column_name IN {_NUMBER_COLUMNS}
            AND threshold IS NOT NULL)
        OR (comparison = 'longer_than' AND column_name IN {_TEXT_COLUMNS} AND threshold IS NOT NULL)
        OR (comparison = 'not_in' AND column_name IN {_TEXT_COLUMNS} AND allowed_values IS NOT NULL)
        THEN coalesce(hits, 0) END AS violations
    FROM quality_rules LEFT JOIN counted USING (rule_name))
SELECT rule_name, violations, {percent("violations", "SELECT count(*) FROM raw_orders")} AS pct,
    severity,
    CASE WHEN violations IS NULL THEN 'ERROR' WHEN severity = 'HIGH' THEN 'FAIL'
        WHEN severity = 'MEDIUM' THEN 'WARN' ELSE 'PASS' END AS status,
    impact, advice
FROM judged
"""

RUN_SUMMARY = f"""
WITH {FLAGGED}, {CLEAN}
SELECT total_records AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows, {SCORE}
FROM (SELECT {AUDIT_COUNTS} FROM flagged)
"""

AUDIT_WAREHOUSE_ORDERS = f"""
WITH records AS (
    SELECT year(o_orderdate)::INT AS order_year, l_orderkey AS order_id, c_name AS customer_id,
        p_name AS product, r_name AS region,
        if(isnan(l_quantity), NULL, l_quantity) AS quantity,
        if(isnan(p_retailprice), NULL, p_retailprice) AS unit_price
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    LEFT JOIN part ON l_partkey = p_partkey)
SELECT *, {SCORE_AND_STATUS}
FROM (SELECT order_year, {AUDIT_COUNTS} FROM {flagged("records", first="order_id")} GROUP BY ALL)
"""

CLEAN_ORDERS = f"WITH {CLEAN} SELECT row_id, {EXPORT_COLUMNS} FROM clean"

SCORE_RECONCILIATION = f"""
WITH {FLAGGED}, {CLEAN}
SELECT *, records * (1 - is_missing::INT - is_invalid::INT - is_duplicate::INT) AS estimate,
    if(is_clean, records, 0) - estimate AS gap
FROM (SELECT is_missing, is_invalid, is_duplicate, clean.row_id IS NOT NULL AS is_clean,
          count(*) AS records
      FROM flagged LEFT JOIN clean ON flagged.row_id = clean.row_id GROUP BY ALL)
"""

QUALITY_BY_SEGMENT = f"""
WITH {FLAGGED},
members AS (
    SELECT 'month' AS dimension, {MONTH} AS member, * FROM flagged
    UNION ALL SELECT 'region', region, * FROM flagged
    UNION ALL SELECT 'product', product, * FROM flagged
    UNION ALL SELECT 'customer', customer_id, * FROM flagged)
SELECT *, {SCORE_AND_STATUS}
FROM (SELECT dimension, member, {AUDIT_COUNTS} FROM members GROUP BY ALL)
"""

FAULT_SPIKES = f"""
WITH daily AS (
    SELECT order_date, count(*) AS records, {count_where("is_invalid")} AS invalid,
        {count_where("customer_id IS NULL")} AS missing_customer_id,
        {count_where("unit_price IS NULL")} AS missing_unit_price,
        {count_where("region IS NULL")} AS missing_region
    FROM {flagged("raw_orders")} GROUP BY order_date),
faults AS (FROM daily UNPIVOT (faulty_rows FOR fault IN (COLUMNS('invalid|missing')))),
compared AS (
    SELECT d.order_date, fault, d.records, d.faulty_rows,
        sum(e.records) AS usual_rows, sum(e.faulty_rows) AS usual_hits,
        (d.faulty_rows + usual_hits) / (d.records + usual_rows) AS pooled
    FROM faults AS d JOIN faults AS e USING (fault)
    WHERE d.order_date - e.order_date BETWEEN 1 AND 28
    GROUP BY d.order_date, fault, d.records, d.faulty_rows)
SELECT order_date, fault, records, faulty_rows, {percent("faulty_rows", "records")} AS pct,
    {percent("usual_hits", "usual_rows")} AS usual_pct,
    (faulty_rows / records - usual_hits / usual_rows)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / records + 1 / usual_rows)), 0) AS z_score
FROM compared WHERE z_score > 4
"""

CLEANING_REVENUE_IMPACT = f"""
WITH {JUDGED}
SELECT {MONTH} AS month, coalesce(reason, 'clean') AS outcome, count(*) AS records,
    {count_where(f"{REVENUE} IS NULL")} AS unvalued_rows, {total(REVENUE)}::DOUBLE AS revenue
FROM judged GROUP BY ALL
"""

COLUMN_PROFILE = "UNION ALL".join(f"""
    (WITH top AS (
        SELECT {name}::VARCHAR AS top_value, count(*) AS top_rows FROM raw_orders
        WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY top_rows DESC, {name} LIMIT 1)
    SELECT '{name}' AS column_name, {count_where(f"{name} IS NULL")} AS null_rows,
        {count_where(f"trim({name}::VARCHAR, ' ') = ''")} AS blank_rows,
        count(DISTINCT {name}) AS distinct_values,
        min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
        (SELECT top_value FROM top) AS top_value,
        coalesce((SELECT top_rows FROM top), 0) AS top_rows
    FROM raw_orders)
    """ for name in ORDER_COLUMNS)

UNKNOWN_REFERENCES = "UNION ALL".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS unknown_value, count(*) AS records,
        min(row_id) AS first_row_id, {total(REVENUE)}::DOUBLE AS revenue
    FROM raw_orders ANTI JOIN {ref_table} USING ({name}) WHERE {name} IS NOT NULL GROUP BY {name}
    """
    for name, ref_table in (
        ("customer_id", "crm_accounts"),
        ("product", "price_list"),
        ("region", "postal_zones"),
    )
)

DOUBLE_BILLING_CASES = f"""
WITH {CLEAN}
SELECT order_id, count(*) AS clean_rows, count(DISTINCT customer_id) AS customers,
    count(DISTINCT product) AS products, min(row_id) AS first_row_id,
    min(order_date) AS first_date, max(order_date) AS last_date, {total()}::DOUBLE AS revenue,
    {total("if(place > 1, revenue, 0)")}::DOUBLE AS extra_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY row_id) AS place FROM clean)
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

DUPLICATE_CONFLICTS = f"""
SELECT min(row_id) AS kept_row_id, count(*) AS records,
    count(DISTINCT [order_date]) > 1 AS date_differs,
    count(DISTINCT [region]) > 1 AS region_differs,
    count(DISTINCT [discount]) > 1 AS discount_differs,
    count(DISTINCT [status]) > 1 AS status_differs,
    first({REVENUE} ORDER BY row_id)::DOUBLE AS kept_revenue,
    min({REVENUE})::DOUBLE AS min_revenue, max({REVENUE})::DOUBLE AS max_revenue
FROM raw_orders WHERE {IS_USABLE} GROUP BY {KEY}
HAVING date_differs OR region_differs OR discount_differs OR status_differs
"""

RESUBMITTED_ORDERS = f"""
WITH {CLEAN}
SELECT later.row_id, later.order_id, customer_id, earlier.row_id AS previous_row_id,
    (later.order_date - earlier.order_date)::INT AS days_apart, later.revenue::DOUBLE AS revenue
FROM clean AS later JOIN clean AS earlier USING (customer_id, product, quantity, unit_price)
WHERE later.order_id <> earlier.order_id AND later.order_date - earlier.order_date BETWEEN 0 AND 3
    AND (earlier.order_date < later.order_date OR earlier.row_id < later.row_id)
QUALIFY row_number() OVER (
    PARTITION BY later.row_id ORDER BY earlier.order_date DESC, earlier.row_id DESC) = 1
"""

DUPLICATE_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT row_id AS one, min(row_id) OVER (PARTITION BY order_id) AS other
    FROM raw_orders WHERE order_id IS NOT NULL
    UNION ALL
    SELECT row_id, lag(row_id) OVER purchase FROM raw_orders
    WHERE customer_id IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL
        AND unit_price IS NOT NULL
    WINDOW purchase AS (PARTITION BY customer_id, product, quantity, unit_price
                        ORDER BY order_date, row_id)
    QUALIFY order_date - lag(order_date) OVER purchase <= 3),
edges AS (
    SELECT one, other FROM links WHERE one <> other
    UNION SELECT other, one FROM links WHERE one <> other),
reached(row_id, origin) AS (
    SELECT one, one FROM edges GROUP BY one HAVING one < min(other)
    UNION SELECT other, origin FROM reached JOIN edges ON one = row_id WHERE other > origin),
members AS (SELECT row_id, min(origin) AS cluster_id FROM reached GROUP BY row_id)
SELECT row_id, cluster_id, cluster_rows, order_ids
FROM members JOIN (
    SELECT cluster_id, count(*) AS cluster_rows, count(DISTINCT order_id) AS order_ids
    FROM members JOIN raw_orders USING (row_id) GROUP BY cluster_id) USING (cluster_id)
"""

PRICE_OUTLIERS = f"""
WITH RECURSIVE {CLEAN},
passes(row_id, product, cents, pass, removed, others_removed) AS (
    SELECT row_id, product, (unit_price * 100)::HUGEINT, 0, false, true
    FROM clean WHERE product IS NOT NULL
    UNION ALL
    SELECT *, bool_or(outlier) OVER (PARTITION BY product)
    FROM (SELECT row_id, product, cents, pass + 1,
              (n * cents - s) * (n * cents - s) > 9 * (n * q - s * s) AS outlier
          FROM (SELECT *, count(*) OVER same AS n, sum(cents) OVER same AS s,
                    sum(cents * cents) OVER same AS q
                FROM passes WHERE others_removed AND NOT removed
                WINDOW same AS (PARTITION BY product)))),
outliers AS (SELECT * FROM passes WHERE removed)
SELECT row_id, product, cents / 100 AS unit_price, pass AS removed_in, typical_price
FROM outliers JOIN (
    SELECT product, avg(unit_price) AS typical_price
    FROM clean ANTI JOIN outliers USING (row_id) GROUP BY product) USING (product)
"""

RECONCILE_CRM_ORDERS = f"""
WITH {CLEAN},
theirs AS (SELECT order_id, list_distinct(list(customer_id)) AS named FROM crm_orders GROUP BY ALL),
ours AS (
    SELECT order_id, list_distinct(list(customer_id)) AS buyers, {total()} AS earned,
        {total("if(len(named) > 0 AND NOT list_contains(named, customer_id), revenue, 0)")}
            AS disputed
    FROM clean LEFT JOIN theirs USING (order_id) GROUP BY ALL)
SELECT order_id,
    CASE WHEN order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
            THEN 'not_received'
        WHEN buyers IS NULL THEN 'cleaned_away'
        WHEN coalesce(len(named), 0) = 0 THEN 'unconfirmed'
        WHEN list_sort(buyers) = list_sort(named) THEN 'agreed'
        WHEN NOT list_has_any(buyers, named) THEN 'conflict' ELSE 'partial' END AS outcome,
    coalesce(len(buyers), 0) AS order_customers, coalesce(len(named), 0) AS crm_customers,
    coalesce(earned, 0)::DOUBLE AS revenue, coalesce(disputed, 0)::DOUBLE AS disputed_revenue
FROM ours FULL JOIN theirs USING (order_id) WHERE order_id IS NOT NULL
"""

_DRIFTING_CELLS = " UNION ALL ".join(
    f"""SELECT date_trunc('month', order_date) AS first_day, '{name}' AS column_name,
        {name}::VARCHAR AS shown,
        {name if name in _NUMBER_COLUMNS else "NULL"}::DECIMAL(22, 2) AS number
    FROM raw_orders WHERE order_date IS NOT NULL"""
    for name in (
        "customer_id",
        "product",
        "region",
        "status",
        "quantity",
        "unit_price",
        "discount",
    )
)

DISTRIBUTION_DRIFT = f"""
WITH cells AS ({_DRIFTING_CELLS}),
counts AS (
    SELECT months.first_day, column_name, shown, number,
        count(shown) FILTER (cells.first_day = months.first_day) AS now,
        count(shown) FILTER (cells.first_day < months.first_day) AS earlier
    FROM (SELECT DISTINCT first_day FROM cells) AS months
    JOIN cells ON cells.first_day IN (months.first_day, months.first_day - INTERVAL 1 MONTH)
    GROUP BY ALL),
gaps AS (
    SELECT *, sum(now) OVER series AS month_rows, sum(earlier) OVER series AS previous_rows,
        abs(if(number IS NULL, now, sum(now) OVER below) * previous_rows
            - if(number IS NULL, earlier, sum(earlier) OVER below) * month_rows) AS gap
    FROM counts
    WINDOW series AS (PARTITION BY first_day, column_name),
        below AS (PARTITION BY first_day, column_name ORDER BY number))
SELECT strftime(first_day, '%Y-%m') AS month, column_name, month_rows::BIGINT AS month_rows,
    previous_rows::BIGINT AS previous_rows,
    if(count(number) = 0, sum(gap) / 2, max(gap)) / nullif(month_rows * previous_rows, 0)
        AS distance,
    first(shown ORDER BY gap DESC, number, shown)
        FILTER (shown IS NOT NULL AND month_rows * previous_rows > 0) AS top_value
FROM gaps GROUP BY first_day, column_name, gaps.month_rows, gaps.previous_rows
"""
