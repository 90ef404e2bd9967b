"""Input table schemas and the column groups used by the data quality checks."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Use decimals for monetary values so that sums do not depend on partitioning.
PRICE = DecimalType(12, 2)
DISCOUNT = DecimalType(3, 2)
REVENUE = DecimalType(38, 4)
PERCENT = DecimalType(38, 1)

# Valid order statuses.
STATUSES = ("Cancelled", "Completed", "Pending")
# An order is incomplete if any of these values is missing.
REQUIRED_COLUMNS = ("customer_id", "unit_price", "region")
# Both must be greater than zero in a clean order.
POSITIVE_COLUMNS = ("quantity", "unit_price")
# Identifies a purchase regardless of its order ID.
PURCHASE_KEY = ("customer_id", "product", "quantity", "unit_price")
# Deduplication key: rows that match on these columns are the same transaction.
TRANSACTION_KEY = ("order_id", *PURCHASE_KEY)


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ORDER_TYPES = {
    "order_id": TEXT,
    "order_date": DATE,
    "customer_id": TEXT,
    "product": TEXT,
    "region": TEXT,
    "quantity": LONG,
    "unit_price": PRICE,
    "discount": DISCOUNT,
    "status": TEXT,
}
ORDER_COLUMNS = tuple(ORDER_TYPES)

FEED_TYPES = {
    "message_id": LONG,
    "sent_at": TIMESTAMP,
    "channel": TEXT,
    **ORDER_TYPES,
    "order_date": TIMESTAMP,
    "unit_price": DOUBLE,
    "discount": DOUBLE,
}

# row_id is the unique, non-null arrival position. It defines "first" throughout the project.
RAW_ORDERS = schema_of(row_id=LONG, **ORDER_TYPES)
EXPORTED_ORDERS = schema_of(**ORDER_TYPES, revenue=REVENUE, month=TEXT)

TABLES = {
    "raw_orders": RAW_ORDERS,
    "desk_orders": RAW_ORDERS,
    "order_feed": schema_of(**FEED_TYPES),
    "order_file_lines": schema_of(line_id=LONG, file_name=TEXT, line_text=TEXT),
    "order_corrections": schema_of(
        correction_id=LONG,
        row_id=LONG,
        issued_at=TIMESTAMP,
        change_type=TEXT,
        **ORDER_TYPES
    ),
    "crm_orders": schema_of(order_id=TEXT, customer_id=TEXT),
    "crm_accounts": schema_of(
        record_id=LONG,
        customer_id=TEXT,
        valid_from=DATE,
        account_name=TEXT,
        email=TEXT,
        phone=TEXT,
        postal_code=TEXT,
    ),
    "billing_reviews": schema_of(
        review_id=LONG, row_id=LONG, reviewed_at=TIMESTAMP, double_billed=INT
    ),
    "price_list": schema_of(product=TEXT, list_price=PRICE),
    "postal_zones": schema_of(postal_prefix=TEXT, region=TEXT),
    "quality_rules": schema_of(
        rule_name=TEXT,
        column_name=TEXT,
        comparison=TEXT,
        threshold=PRICE,
        allowed_values=ArrayType(TEXT),
        severity=TEXT,
        impact=TEXT,
        advice=TEXT,
    ),
    # Normalised warehouse tables, limited to the columns that the audit reads.
    "lineitem": schema_of(l_orderkey=LONG, l_partkey=LONG, l_quantity=DOUBLE),
    "orders": schema_of(o_orderkey=LONG, o_custkey=LONG, o_orderdate=TIMESTAMP),
    "customer": schema_of(c_custkey=LONG, c_name=TEXT, c_nationkey=INT),
    "nation": schema_of(n_nationkey=INT, n_regionkey=INT),
    "region": schema_of(r_regionkey=INT, r_name=TEXT),
    "part": schema_of(p_partkey=LONG, p_name=TEXT, p_retailprice=DOUBLE),
}
