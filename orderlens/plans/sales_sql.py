"""DuckDB reference queries for the sales jobs."""

from orderlens.plans.shared_sql import CLEAN, percent, rounded_ratio, total

WHOLE_REVENUE = rounded_ratio(total())
AVERAGE_ORDER = rounded_ratio("sum(revenue)", "count(revenue)")
SHARE = percent(total(), "SELECT sum(revenue) FROM clean")

CLEAN_SUMMARY = f"""
WITH {CLEAN}
SELECT count(*) AS clean_rows, {WHOLE_REVENUE} AS total_revenue, {AVERAGE_ORDER} AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers, min(order_date) AS first_date,
    max(order_date) AS last_date, min(order_date) || ' → ' || max(order_date) AS date_range
FROM clean
"""

SALES_KPIS = f"""
WITH {CLEAN}
SELECT *, format('${{:,}}', total_revenue::BIGINT) AS revenue_label,
    format('{{:,}}', total_orders) AS orders_label,
    format('${{:,}}', avg_order_value::BIGINT) AS avg_order_label
FROM (SELECT {WHOLE_REVENUE} AS total_revenue, count(*) AS total_orders,
          {AVERAGE_ORDER} AS avg_order_value,
          (SELECT region FROM clean GROUP BY region ORDER BY {total()} DESC, region LIMIT 1)
              AS top_region
      FROM clean)
"""

MONTHLY_REVENUE = f"""
WITH {CLEAN}
SELECT month, {WHOLE_REVENUE} AS revenue FROM clean WHERE month IS NOT NULL
GROUP BY month ORDER BY month
"""

TOP_CUSTOMERS = f"""
WITH {CLEAN}
SELECT *, printf('%.1f%%', share_pct) AS share_label
FROM (SELECT row_number() OVER (ORDER BY {total("clean.revenue")} DESC, customer_id) AS rank,
          customer_id AS customer, {WHOLE_REVENUE} AS revenue, {SHARE} AS share_pct
      FROM clean GROUP BY customer_id)
WHERE rank <= 10 ORDER BY rank
"""

REGION_PERFORMANCE = f"""
WITH {CLEAN}
SELECT region, {WHOLE_REVENUE} AS revenue, count(order_id) AS orders, {AVERAGE_ORDER} AS avg_order,
    {SHARE} AS share_pct
FROM clean GROUP BY region ORDER BY {total("clean.revenue")} DESC, region
"""

PRODUCT_PERFORMANCE = f"""
WITH {CLEAN}
SELECT product, {WHOLE_REVENUE} AS revenue, sum(quantity)::BIGINT AS units, {SHARE} AS share_pct
FROM clean WHERE product IS NOT NULL
GROUP BY product ORDER BY {total("clean.revenue")} DESC, product
"""

CUSTOMER_REVENUE = f"""
WITH {CLEAN}
SELECT customer_id, row_number() OVER best_first AS rank, clean_rows,
    {rounded_ratio("earned")} AS revenue,
    100 * sum(earned) OVER best_first / nullif(sum(earned) OVER (), 0) AS cumulative_pct
FROM (SELECT customer_id, count(*) AS clean_rows, {total()} AS earned FROM clean GROUP BY ALL)
WINDOW best_first AS (ORDER BY earned DESC, customer_id)
"""

REGIONAL_TOP_CUSTOMERS = f"""
WITH {CLEAN}
SELECT region, month,
    row_number() OVER (PARTITION BY region, month ORDER BY earned DESC, customer_id) AS rank,
    customer_id, {rounded_ratio("earned")} AS revenue,
    {percent("earned", "sum(earned) OVER (PARTITION BY region, month)")} AS share_pct
FROM (SELECT region, month, customer_id, {total()} AS earned
      FROM clean WHERE month IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
"""

CUSTOMER_COHORTS = f"""
WITH {CLEAN},
joined AS (
    SELECT customer_id, min(month) AS cohort_month, min(order_date) AS first_date,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM clean WHERE month IS NOT NULL GROUP BY customer_id)
SELECT cohort_month, date_diff('month', first_date, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, {total()}::DOUBLE AS revenue
FROM clean JOIN joined USING (customer_id) WHERE month IS NOT NULL GROUP BY ALL
"""

REVENUE_CUBE = f"""
WITH {CLEAN}
SELECT month, region, product, count(*) AS clean_rows, {total("quantity")}::BIGINT AS units,
    {total()}::DOUBLE AS revenue, count(DISTINCT customer_id) AS unique_customers
FROM clean GROUP BY CUBE (month, region, product)
HAVING (grouping(month) = 1 OR month IS NOT NULL) AND (grouping(product) = 1 OR product IS NOT NULL)
"""

REVENUE_BY_STATUS = f"""
WITH {CLEAN}
SELECT month,
    {total("if(kind = 'completed', revenue, 0)")}::DOUBLE AS completed,
    {total("if(kind = 'pending', revenue, 0)")}::DOUBLE AS pending,
    {total("if(kind = 'cancelled', revenue, 0)")}::DOUBLE AS cancelled,
    {total("if(kind IN ('completed', 'pending', 'cancelled'), 0, revenue)")}::DOUBLE
        AS other_status,
    {total()}::DOUBLE AS revenue, 100 * cancelled / nullif(sum(revenue), 0) AS cancelled_pct
FROM (SELECT *, if(strlen(status) = length(status), lower(trim(status, ' ')), NULL) AS kind
      FROM clean)
WHERE month IS NOT NULL GROUP BY month
"""

PRICE_REALIZATION = f"""
WITH {CLEAN}
SELECT product, {total("quantity")}::BIGINT AS units,
    {total("quantity * list_price")}::DOUBLE AS list_value,
    {total("quantity * unit_price")}::DOUBLE AS gross_value,
    {total("quantity * unit_price * discount")}::DOUBLE AS discount_value,
    {total()}::DOUBLE AS revenue, 100 * {total()} / nullif(list_value, 0) AS realized_pct
FROM price_list LEFT JOIN (SELECT * FROM clean WHERE discount IS NOT NULL) USING (product)
GROUP BY product
"""

MONTHLY_GROWTH = f"""
WITH {CLEAN},
calendar AS (
    SELECT region, unnest(generate_series(
        date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS first_day
    FROM clean GROUP BY region),
months AS (
    SELECT calendar.region, first_day, {total()} AS earned
    FROM calendar LEFT JOIN clean
        ON clean.region = calendar.region AND date_trunc('month', order_date) = first_day
    GROUP BY ALL)
SELECT region, strftime(first_day, '%Y-%m') AS month, earned::DOUBLE AS revenue,
    sum(earned) OVER (PARTITION BY region, year(first_day) ORDER BY first_day)::DOUBLE
        AS ytd_revenue,
    100 * (earned - lag(earned) OVER timeline) / nullif(lag(earned) OVER timeline, 0)
        AS month_growth_pct,
    100 * (earned - lag(earned, 12) OVER timeline) / nullif(lag(earned, 12) OVER timeline, 0)
        AS year_growth_pct
FROM months WINDOW timeline AS (PARTITION BY region ORDER BY first_day)
"""

ROLLING_PRODUCT_REVENUE = f"""
WITH {CLEAN},
repeated AS (
    SELECT product, customer_id, revenue, days_ago, order_date + days_ago::INT AS counted_on
    FROM (SELECT *, unnest(range(28)) AS days_ago FROM clean)
    WHERE product IS NOT NULL AND order_date IS NOT NULL)
SELECT product, counted_on AS order_date,
    {total("if(days_ago = 0, revenue, 0)")}::DOUBLE AS revenue, {total()}::DOUBLE AS revenue_28d,
    count(DISTINCT customer_id) AS customers_28d
FROM repeated GROUP BY product, counted_on HAVING min(days_ago) = 0
"""
