"""Classify and resolve invalid values: incorrect prices, returns and zero-quantity orders."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import net_revenue, sum_columns
from orderlens.operators.asof import as_of_join
from orderlens.operators.dedup import keep_first
from orderlens.operators.joins import KeyBloomFilter, lookup
from orderlens.quality.cleaning import clean_orders
from orderlens.sources.conform import with_month
from orderlens.workspace import materialize

PRICE_TOLERANCE = Decimal("0.1")

_HALF_CENT = Decimal("0.005")
_SALE_COLUMNS = (
    "sale_row_id",
    "sale_order_date",
    "sale_quantity",
    "sale_unit_price",
    "sale_discount",
)


def classify_price_error(tolerance: Decimal = PRICE_TOLERANCE) -> Column:
    """Validate ``unit_price`` against ``list_price`` and return the error type, or null if none.

    Half a cent is allowed beyond the tolerance, because prices are rounded to cents.
    """
    price = F.col("unit_price")
    list_price = F.col("list_price")
    return (
        F.when(price <= 0, "non_positive")
        .when(price < list_price * (1 - tolerance) - _HALF_CENT, "below_list")
        .when(price > list_price * (1 + tolerance) + _HALF_CENT, "above_list")
    )


def correct_prices(
    raw: DataFrame, price_list: DataFrame, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Return orders with non-positive or out-of-tolerance prices and the impact of repricing."""
    price = F.col("unit_price")
    list_price = F.col("list_price")
    repriced = raw.join(price_list, "product").select(
        "row_id",
        "product",
        price,
        classify_price_error(tolerance).alias("finding"),
        list_price.alias("corrected_price"),
        net_revenue(unit_price=list_price - price).alias("revenue_change"),
    )
    return repriced.filter(F.isnotnull("finding"))


def match_returns(raw: DataFrame) -> DataFrame:
    """Match each return to the customer's latest clean sale of the product as of the return date.

    A return is a transaction with a negative quantity. It is refunded at the matched sale's price
    and discount. The return's order columns are preserved.
    """
    returned_units = F.try_subtract(F.lit(0), "quantity")
    return _join_returns_to_sales(raw).select(
        *raw.columns,
        returned_units.alias("returned_units"),
        "sale_row_id",
        F.datediff("order_date", "sale_order_date").alias("days_after"),
        (F.col("quantity") + F.col("sale_quantity") < 0).alias("exceeds_sale"),
        net_revenue(returned_units, "sale_unit_price", "sale_discount").alias("refund"),
    )


def revenue_after_returns(raw: DataFrame) -> DataFrame:
    """Compute each month's clean revenue net of refunds for returns dated in that month.

    Total refunded units per sale are capped at the quantity sold, with the earliest returns
    refunded first. Amounts above the cap are reported as ``excess_refunds`` and do not affect
    ``net_revenue``. A return with no matching sale is counted as unmatched and is not refunded.
    """
    monthly_returns = (
        with_month(_join_returns_to_sales(raw))
        .groupBy("month", *_SALE_COLUMNS)
        .agg(
            F.count("*").alias("returns"),
            F.count_if(F.isnull("sale_row_id")).alias("unmatched_returns"),
            F.sum(-F.col("quantity").cast("decimal(20,0)")).alias("units"),
        )
    )
    cumulative_units = F.sum("units").over(
        Window.partitionBy("sale_row_id").orderBy("month")
    )
    excess_units = F.least(
        "units", F.greatest(cumulative_units - F.col("sale_quantity"), F.lit(0))
    )
    units = {"refunds": F.col("units") - excess_units, "excess_refunds": excess_units}
    returns = monthly_returns.withColumns(
        {
            name: net_revenue(n, "sale_unit_price", "sale_discount")
            for name, n in units.items()
        }
    )
    return (
        returns.unionByName(
            clean_orders(raw).select("month", "revenue"), allowMissingColumns=True
        )
        .groupBy("month")
        .agg(*sum_columns(["revenue", "returns", "unmatched_returns", *units]))
        .filter(F.isnotnull("month"))
        .withColumn("net_revenue", F.col("revenue") - F.col("refunds"))
        .orderBy("month")
    )


def review_zero_quantities(raw: DataFrame) -> DataFrame:
    """Classify zero-quantity transactions as giveaways or errors based on their invoice.

    An invoice is the set of rows sharing an order ID, customer and date. The first matching
    ``evidence`` rule determines the ``verdict``:

    - ``entered_again``: the invoice has a clean row for the same product (``error``).
    - ``free_of_charge``: the price is zero or the discount is 100% (``giveaway``).
    - ``with_a_purchase``: the invoice has a clean row for another product (``giveaway``).

    Other rows are marked ``unknown`` for manual review. The customer's other purchases are not
    evidence. ``evidence_row_id`` identifies the first matching clean row, if there is one.
    """
    invoice_key = ["order_id", "customer_id", "order_date"]
    zero_qty_rows = materialize(keep_first(raw.filter(F.col("quantity") == 0)))
    sales = materialize(
        clean_orders(KeyBloomFilter(zero_qty_rows, invoice_key[:2]).narrow(raw))
    )
    for name, keys in {
        "same_product": [*invoice_key, "product"],
        "any_product": invoice_key,
    }.items():
        zero_qty_rows = lookup(
            zero_qty_rows, sales.groupBy(*keys).agg(F.min("row_id").alias(name)), keys
        )

    evidence = (
        F.when(F.isnotnull("same_product"), "entered_again")
        .when((F.col("unit_price") == 0) | (F.col("discount") == 1), "free_of_charge")
        .when(F.isnotnull("any_product"), "with_a_purchase")
    )
    verdict = F.when(evidence.isNull(), "unknown").when(
        F.isnotnull("same_product"), "error"
    )
    return zero_qty_rows.select(
        "row_id",
        "order_id",
        "customer_id",
        "product",
        evidence.alias("evidence"),
        F.coalesce("same_product", "any_product").alias("evidence_row_id"),
        verdict.otherwise("giveaway").alias("verdict"),
    )


def _join_returns_to_sales(raw: DataFrame) -> DataFrame:
    join_keys = ["customer_id", "product"]
    returns = materialize(keep_first(raw.filter(F.col("quantity") < 0)))
    sales = clean_orders(KeyBloomFilter(returns, join_keys).narrow(raw)).select(
        *join_keys,
        "order_date",
        *[F.col(name.removeprefix("sale_")).alias(name) for name in _SALE_COLUMNS],
    )
    return as_of_join(returns, sales, join_keys, "order_date", tie_break="sale_row_id")
