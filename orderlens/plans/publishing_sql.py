"""DuckDB reference queries for the publishing jobs."""

from orderlens.plans import quality_sql, sales_sql
from orderlens.plans.sales_sql import AVERAGE_ORDER, SHARE, WHOLE_REVENUE
from orderlens.plans.shared_sql import (
    AUDIT_COUNTS,
    CLEAN,
    ESTIMATE,
    EXPORT_COLUMNS,
    FLAGGED,
    JUDGED,
    ORDER_COLUMNS,
    REVENUE,
    count_where,
    percent,
    total,
)

PUBLISH_REPORT = f"""
WITH {CLEAN}
SELECT 'raw' AS section, 'raw_data' AS table_name, count(*) AS row_count,
    {total(REVENUE)}::DOUBLE AS revenue FROM raw_orders
UNION ALL SELECT 'quality', 'quality_summary', 1, NULL
UNION ALL SELECT 'quality', 'missing_profile', 3, NULL
UNION ALL SELECT 'quality', 'rule_violations', 3, NULL
UNION ALL SELECT 'quality', 'duplicate_report', 2, NULL
UNION ALL SELECT 'quality', 'clean_summary', 1, NULL
UNION ALL SELECT 'sales', 'sales_kpis', 1, NULL
UNION ALL SELECT 'sales', 'monthly_revenue', count(DISTINCT month), NULL FROM clean
UNION ALL SELECT 'sales', 'top_customers', least(count(DISTINCT customer_id), 10), NULL FROM clean
UNION ALL SELECT 'sales', 'region_performance', count(DISTINCT region), NULL FROM clean
UNION ALL SELECT 'sales', 'product_performance', count(DISTINCT product), NULL FROM clean
UNION ALL SELECT 'clean', 'clean_data', count(*), {total()}::DOUBLE FROM clean
"""

QUALITY_REPORT = f"""
WITH {FLAGGED}, {CLEAN},
counts AS (
    SELECT {AUDIT_COUNTS}, {ESTIMATE} AS clean_estimate,
        {count_where("customer_id IS NULL")} AS missing_customer_id,
        {count_where("unit_price IS NULL")} AS missing_unit_price,
        {count_where("region IS NULL")} AS missing_region,
        {count_where("quantity <= 0")} AS non_positive_quantity,
        {count_where("quantity = 0")} AS zero_quantity,
        {count_where("unit_price < 0")} AS negative_unit_price,
        count(*) - count(DISTINCT [order_id]) AS duplicate_order_ids,
        (SELECT count(*) FROM clean) AS clean_rows
    FROM flagged)
SELECT metric, records, {percent("records", "SELECT count(*) FROM raw_orders")} AS pct
FROM counts UNPIVOT (records FOR metric IN (COLUMNS(*)))
"""


def _breakdown_sql(
    name: str, member: str, order: str = f"{total('clean.revenue')} DESC"
) -> str:
    return f"""
    SELECT '{name}' AS breakdown, {member} AS member,
        row_number() OVER (ORDER BY {order}, {member}) AS rank, count(*) AS clean_rows,
        {total("quantity")}::BIGINT AS units, {WHOLE_REVENUE} AS revenue,
        {AVERAGE_ORDER} AS avg_order, {SHARE} AS share_pct
    FROM clean WHERE {member} IS NOT NULL"""


REVENUE_REPORT = f"""
WITH {CLEAN}
{_breakdown_sql("total", "'all'")}
UNION ALL {_breakdown_sql("month", "month", order="month")} GROUP BY month
UNION ALL {_breakdown_sql("region", "region")} GROUP BY region
UNION ALL {_breakdown_sql("product", "product")} GROUP BY product
UNION ALL {_breakdown_sql("customer", "customer_id")} GROUP BY customer_id QUALIFY rank <= 10
"""

EXPORT_RAW = f"SELECT {EXPORT_COLUMNS} FROM raw_orders"

EXPORT_CLEAN = f"WITH {CLEAN} SELECT {EXPORT_COLUMNS} FROM clean"

QUARANTINE_ORDERS = f"""
WITH {JUDGED}
SELECT row_id, {ORDER_COLUMNS}, reason, kept_row_id FROM judged WHERE reason IS NOT NULL
"""


def _summary_metrics_sql(query: str, *columns: str) -> str:
    double_casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in columns)
    return f"""
    SELECT figure, 'all' AS member, amount FROM (SELECT {double_casts} FROM ({query}))
    UNPIVOT INCLUDE NULLS (amount FOR figure IN ({", ".join(columns)}))"""


_AUDIT_FIGURES = (
    "total_records missing_rows invalid_rows duplicate_rows quality_score".split()
)
_CLEAN_FIGURES = "clean_rows total_revenue avg_order_value unique_customers".split()

PUBLISH_FEED_REPORT = f"""
WITH raw_orders AS (
    SELECT * EXCLUDE (revenue, month)
        REPLACE (unit_price::DECIMAL(12, 2) AS unit_price, discount::DECIMAL(3, 2) AS discount)
    FROM ({quality_sql.ENRICHED_ORDERS}))
{_summary_metrics_sql(quality_sql.QUALITY_SUMMARY, *_AUDIT_FIGURES)}
UNION ALL {_summary_metrics_sql(sales_sql.CLEAN_SUMMARY, *_CLEAN_FIGURES)}
UNION ALL SELECT 'monthly_revenue', month, revenue FROM ({sales_sql.MONTHLY_REVENUE})
UNION ALL SELECT 'top_customers', customer, revenue FROM ({sales_sql.TOP_CUSTOMERS})
UNION ALL SELECT 'region_performance', region, revenue FROM ({sales_sql.REGION_PERFORMANCE})
UNION ALL SELECT 'product_performance', product, revenue FROM ({sales_sql.PRODUCT_PERFORMANCE})
"""

EXPORT_STAR_SCHEMA = f"""
WITH {CLEAN},
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) - 1 AS valid_to
    FROM (FROM crm_accounts WHERE valid_from IS NOT NULL
          QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id, valid_from)))
SELECT row_id, order_date, strftime(order_date, '%Y-Q') || quarter(order_date) AS quarter,
    clean.customer_id, record_id, account_name, valid_from, valid_to, product,
    list_price::DOUBLE AS list_price, region, quantity, revenue::DOUBLE AS revenue
FROM clean LEFT JOIN price_list USING (product)
LEFT JOIN versions ON versions.customer_id = clean.customer_id
    AND order_date BETWEEN valid_from AND coalesce(valid_to, order_date)
"""
