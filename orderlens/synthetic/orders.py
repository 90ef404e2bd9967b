"""Valid synthetic orders. Each value is a deterministic function of the seed and row number."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.draws import (
    DEFAULT_SEED,
    draw,
    random_choice,
    random_date,
    random_integer,
)
from orderlens.functions.money import round_half_even
from orderlens.functions.text import format_id
from orderlens.operators.ranking import with_rank
from orderlens.schema import DISCOUNT, PRICE, RAW_ORDERS, STATUSES, TABLES

# The values that generated orders are sampled from.
REGIONS = ("Central", "East", "North", "South", "West")
FIRST_DAY, LAST_DAY = "2024-01-01", "2024-12-31"
NUM_CUSTOMERS = 50
MAX_QUANTITY = 10
MAX_DISCOUNT = 0.3
# List prices for the demo catalogue.
DEMO_PRICES = {
    "Headset": 199,
    "Keyboard": 149,
    "Laptop": 999,
    "Monitor": 399,
    "Mouse": 79,
    "Phone": 699,
    "Tablet": 499,
    "Webcam": 129,
}
# Order numbers are sampled with replacement from a range that grows with the table, so the rate of
# duplicate order IDs is independent of table size.
FIRST_ORDER_NUMBER = 1000
ORDER_NUMBERS_PER_ROW = 18

_MAX_ROWS_PER_TASK = 5_000_000


def demo_price_list(spark: SparkSession) -> DataFrame:
    """Return a small price list for generating orders without an input table."""
    prices = [(product, Decimal(price)) for product, price in DEMO_PRICES.items()]
    return spark.createDataFrame(prices, TABLES["price_list"])


def generate_orders(
    price_list: DataFrame,
    n: int = 500,
    seed: int = DEFAULT_SEED,
    start_date: str = FIRST_DAY,
    end_date: str = LAST_DAY,
) -> DataFrame:
    """Generate ``n`` priced orders for products in ``price_list``, sampling columns uniformly."""
    spark = price_list.sparkSession
    catalogue = with_rank(price_list, ["product"], "item")
    num_products = catalogue.count()
    if n > 0 and num_products == 0:
        raise ValueError("Orders cannot be generated from an empty price list")

    def uniform(column: str) -> Column:
        return draw("id", seed, column)

    max_order_number = FIRST_ORDER_NUMBER + ORDER_NUMBERS_PER_ROW * n - 1
    order_number = random_integer(
        FIRST_ORDER_NUMBER, max_order_number, uniform("order_id")
    )
    customer_number = random_integer(1, NUM_CUSTOMERS, uniform("customer_id"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, n // _MAX_ROWS_PER_TASK + 1
    )
    orders = spark.range(n, numPartitions=num_partitions).withColumns(
        {
            "row_id": F.col("id"),
            "order_id": format_id("ORD-", order_number),
            "order_date": random_date(start_date, end_date, uniform("order_date")),
            "customer_id": format_id("Customer_", customer_number, width=3),
            "item": random_integer(1, num_products, uniform("product")),
            "region": random_choice(REGIONS, uniform("region")),
            "quantity": random_integer(1, MAX_QUANTITY, uniform("quantity")),
            "discount": round_half_even(uniform("discount") * MAX_DISCOUNT, 2).cast(
                DISCOUNT
            ),
            "status": random_choice(STATUSES, uniform("status")),
        }
    )
    priced_orders = orders.join(catalogue, "item").withColumn(
        "unit_price", _jittered_price(seed)
    )
    return priced_orders.select(*RAW_ORDERS.names)


def price_orders(
    orders: DataFrame,
    price_list: DataFrame,
    jitter: float = 0.1,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Add ``list_price`` and a ``new_price`` that differs from it by up to the fraction ``jitter``.

    Both are null for a product missing from ``price_list``. With ``strict``, the job instead fails
    with an error naming the product.
    """
    joined = orders.join(price_list, "product", "left").select(
        *orders.columns, "list_price"
    )
    if strict:
        price_error = F.raise_error(
            F.format_string("No list price for product '%s'", "product")
        )
        joined = joined.withColumn("list_price", F.coalesce("list_price", price_error))
    return joined.withColumn("new_price", _jittered_price(seed, jitter))


def _jittered_price(seed: int, jitter: float = 0.1) -> Column:
    factor = 1 + jitter * (2 * draw("row_id", seed, "price") - 1)
    return round_half_even(F.col("list_price") * factor, PRICE.scale).cast(PRICE)
