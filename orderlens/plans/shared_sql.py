"""DuckDB SQL fragments shared by the reference queries in the ``*_sql`` modules.

The queries define each job's expected output as directly as possible, ignoring scalability, so
they provide an independent check on the Spark code.
"""

KEY = "order_id, customer_id, product, quantity, unit_price"
REVENUE = "quantity * unit_price * (1 - discount)"
MONTH = "strftime(order_date, '%Y-%m')"
IS_MISSING = "(customer_id IS NULL OR unit_price IS NULL OR region IS NULL)"
IS_INVALID = "coalesce(quantity <= 0 OR unit_price < 0, false)"
IS_USABLE = "(customer_id IS NOT NULL AND region IS NOT NULL AND quantity > 0 AND unit_price > 0)"
FAULT = f"""CASE WHEN {IS_MISSING} THEN 'missing_value'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN unit_price <= 0 THEN 'bad_price' END"""

ORDER_COLUMNS = """order_id, order_date, customer_id, product, region, quantity,
    unit_price::DOUBLE AS unit_price, discount::DOUBLE AS discount, status"""
EXPORT_COLUMNS = f"{ORDER_COLUMNS}, ({REVENUE})::DOUBLE AS revenue, {MONTH} AS month"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def total(amount: str = "revenue") -> str:
    """Return SQL for a sum that defaults to 0 on empty or all-null input."""
    return f"coalesce(sum({amount}), 0)"


def rounded_ratio(dividend: str, divisor: str = "1", places: int = 0) -> str:
    """Return SQL for a ratio rounded half-even using integer arithmetic.

    Operands may have up to four decimal places.
    """
    numerator = f"(({dividend}) * {10 ** (4 + places)})::HUGEINT"
    denominator = f"nullif((({divisor}) * 10000)::HUGEINT, 0)"
    quotient = f"(abs({numerator}) // abs({denominator}))"
    round_up = f"(2 * (abs({numerator}) % abs({denominator})) + {quotient} % 2 > abs({denominator}))::INT"
    return f"((sign({numerator}) * sign({denominator}) * ({quotient} + {round_up}))::DOUBLE / {10**places})"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half-even to one decimal place."""
    return rounded_ratio(f"100 * ({numerator})", denominator, places=1)


def clean_orders_sql(table: str) -> str:
    """Return a subquery that filters and deduplicates orders and adds revenue and month."""
    return f"""(
        SELECT *, {REVENUE} AS revenue, {MONTH} AS month FROM {table} WHERE {IS_USABLE}
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_id) = 1)"""


def flagged(table: str, within: str = "", first: str = "row_id") -> str:
    """Return a subquery adding the three audit flags, detecting duplicates per ``within`` group."""
    dedup_key = f"{within}, {KEY}" if within else KEY
    return f"""(
        SELECT *, {IS_MISSING} AS is_missing, {IS_INVALID} AS is_invalid,
            row_number() OVER (PARTITION BY {dedup_key} ORDER BY {first}) > 1 AS is_duplicate
        FROM {table})"""


CLEAN = f"clean AS {clean_orders_sql('raw_orders')}"
FLAGGED = f"flagged AS {flagged('raw_orders')}"
JUDGED = f"""judged AS (
    SELECT *, if(fault IS NULL AND row_id > first_row_id, first_row_id, NULL) AS kept_row_id,
        coalesce(fault, CASE WHEN row_id > first_row_id THEN 'duplicate' END) AS reason
    FROM (SELECT *, min(row_id) OVER (PARTITION BY {KEY}, fault) AS first_row_id
          FROM (SELECT *, {FAULT} AS fault FROM raw_orders)))"""

AUDIT_COUNTS = f"""count(*) AS total_records, {count_where("is_missing")} AS missing_rows,
    {count_where("is_invalid")} AS invalid_rows, {count_where("is_duplicate")} AS duplicate_rows"""
ESTIMATE = "total_records - missing_rows - invalid_rows - duplicate_rows"
SCORE = f"{percent(ESTIMATE, 'total_records')} AS quality_score"
SCORE_AND_STATUS = (
    f"{SCORE}, CASE WHEN quality_score >= 80 THEN 'PASS' ELSE 'FAIL' END AS status"
)
