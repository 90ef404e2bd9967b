"""DuckDB reference queries for the loading jobs, assuming one run into an empty directory."""

from orderlens.plans.shared_sql import (
    AUDIT_COUNTS,
    CLEAN,
    EXPORT_COLUMNS,
    IS_USABLE,
    KEY,
    ORDER_COLUMNS,
    SCORE_AND_STATUS,
    clean_orders_sql,
    count_where,
    flagged,
    total,
)
from orderlens.schema import ORDER_TYPES

_FIELDS = list(ORDER_TYPES)
_RECORD = "^" + ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * len(_FIELDS)) + "$"
_UNQUOTED = ", ".join(
    f"""nullif(if(fields.{name} LIKE '"%', replace(fields.{name}[2:-2], '""', '"'), fields.{name}),
        '') AS {name}"""
    for name in _FIELDS
)
_AMOUNT = r"-?[0-9]+(\.[0-9][0-9]?)?"

_LINES = f"""split AS (
    SELECT line_id, file_name, well_shaped, {_UNQUOTED}
    FROM (SELECT *, regexp_matches(line_text, '{_RECORD}') AS well_shaped,
              regexp_extract(line_text, '{_RECORD}', {_FIELDS}) AS fields
          FROM order_file_lines
          WHERE line_text <> '' AND NOT regexp_matches(line_text, '^order_id,', 'i'))),
checked AS (
    SELECT * REPLACE (
            try_cast(order_date AS DATE) AS order_date, try_cast(quantity AS BIGINT) AS quantity,
            try_cast(unit_price AS DECIMAL(12, 2)) AS unit_price,
            try_cast(discount AS DECIMAL(3, 2)) AS discount),
        (order_date IS NULL OR (order_date SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
            AND year(try_cast(order_date AS DATE)) > 0))
        AND (quantity IS NULL OR (quantity SIMILAR TO '-?[0-9]+'
            AND try_cast(quantity AS BIGINT) IS NOT NULL))
        AND (nullif(unit_price, 'NaN') IS NULL OR (unit_price SIMILAR TO '{_AMOUNT}'
            AND try_cast(unit_price AS DECIMAL(12, 2)) IS NOT NULL))
        AND (nullif(discount, 'NaN') IS NULL OR (discount SIMILAR TO '{_AMOUNT}'
            AND try_cast(discount AS DECIMAL(3, 2)) IS NOT NULL)) AS readable
    FROM split),
lines AS (
    SELECT *, 'loaded' AS outcome FROM checked WHERE well_shaped AND readable
    UNION ALL BY NAME
    SELECT line_id, file_name, if(well_shaped, 'bad_value', 'bad_shape') AS outcome
    FROM checked WHERE (well_shaped AND readable) IS NOT TRUE)"""

INGEST_ORDER_FILES = (
    f"WITH {_LINES} SELECT line_id, file_name, outcome, {ORDER_COLUMNS} FROM lines"
)

FILE_QUALITY_GATE = f"""
WITH {_LINES},
records AS (SELECT * FROM lines WHERE outcome = 'loaded'),
audited AS (
    SELECT file_name, {AUDIT_COUNTS}
    FROM {flagged("records", within="file_name", first="line_id")} GROUP BY file_name),
unreadable AS (
    SELECT file_name, {count_where("outcome <> 'loaded'")} AS unreadable_lines
    FROM lines GROUP BY file_name)
SELECT *, {SCORE_AND_STATUS}
FROM (SELECT file_name, coalesce(COLUMNS(* EXCLUDE file_name), 0)
      FROM (SELECT DISTINCT file_name FROM order_file_lines)
      LEFT JOIN unreadable USING (file_name) LEFT JOIN audited USING (file_name))
"""

LOAD_CLEAN_ORDERS = f"""
SELECT row_id, {EXPORT_COLUMNS}, count(*) OVER (PARTITION BY {KEY}) AS times_seen
FROM raw_orders WHERE {IS_USABLE} QUALIFY row_id = min(row_id) OVER (PARTITION BY {KEY})
"""

_CORRECTED = f"""applied AS (
    SELECT * FROM order_corrections WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY issued_at DESC, correction_id DESC) = 1),
corrected AS (
    SELECT * FROM raw_orders ANTI JOIN applied USING (row_id)
    UNION ALL BY NAME SELECT * FROM applied WHERE change_type = 'upsert'),
corrected_clean AS {clean_orders_sql("corrected")}"""

MERGE_CORRECTIONS = f"""
WITH {_CORRECTED} SELECT row_id, {ORDER_COLUMNS}, correction_id FROM corrected
"""

CLEAN_EXPORT_CHANGES = f"""
WITH {CLEAN}, {_CORRECTED}
SELECT coalesce(o.row_id, n.row_id) AS row_id,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed'
        ELSE 'updated' END AS change_kind,
    o.month AS old_month, n.month AS new_month,
    o.revenue::DOUBLE AS old_revenue, n.revenue::DOUBLE AS new_revenue
FROM clean AS o FULL JOIN corrected_clean AS n ON o.row_id = n.row_id
WHERE {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in _FIELDS)}
"""

RESTATE_MONTHLY_REVENUE = f"""
WITH {CLEAN}, {_CORRECTED}
SELECT month, region, {count_where("NOT is_new")} AS old_rows, {count_where("is_new")} AS new_rows,
    {total("if(is_new, 0, revenue)")}::DOUBLE AS old_revenue,
    {total("if(is_new, revenue, 0)")}::DOUBLE AS new_revenue,
    {total("if(is_new, revenue, -revenue)")}::DOUBLE AS revenue_change
FROM (SELECT month, region, revenue, false AS is_new FROM clean
      UNION ALL SELECT month, region, revenue, true FROM corrected_clean)
WHERE month IS NOT NULL GROUP BY month, region
"""
