"""Impute missing customers, prices and regions from other records. Non-null values never change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import alias_columns
from orderlens.functions.money import net_revenue, round_half_even
from orderlens.functions.predicates import is_missing
from orderlens.operators.asof import as_of_join
from orderlens.operators.joins import lookup
from orderlens.quality.cleaning import keep_positive
from orderlens.schema import REQUIRED_COLUMNS
from orderlens.workspace import materialize


@dataclass(frozen=True)
class RepairResult:
    """One order per input row, imputed where possible, and one log row per imputed value."""

    orders: DataFrame
    log: DataFrame


def repair_customers(raw: DataFrame, crm_orders: DataFrame) -> DataFrame:
    """Look up orders with no customer in the CRM, filling those that match exactly one customer."""
    match_count = F.zeroifnull("candidates")
    outcome = (
        F.when(match_count == 0, "not_found")
        .when(match_count == 1, "filled")
        .otherwise("ambiguous")
    )
    return lookup(
        raw.filter(F.isnull("customer_id")),
        _get_crm_customers_by_order(crm_orders),
        ["order_id"],
    ).select(
        "row_id",
        "order_id",
        match_count.alias("candidates"),
        F.col("found_customer_id").alias("customer_id"),
        outcome.alias("outcome"),
    )


def impute_prices(raw: DataFrame) -> DataFrame:
    """Return the product's median price and the resulting revenue for each order with no price."""
    return lookup(
        raw.filter(F.isnull("unit_price")), median_prices(raw), ["product"]
    ).select(
        "row_id",
        "product",
        F.zeroifnull("basis_rows").alias("basis_rows"),
        F.col("median_price").alias("imputed_price"),
        net_revenue(unit_price="median_price").alias("revenue"),
    )


def repair_regions(
    raw: DataFrame, crm_accounts: DataFrame, postal_zones: DataFrame
) -> DataFrame:
    """Derive each missing region from the customer's address as of the order date."""
    outcome = (
        F.when(F.isnull("record_id"), "no_account")
        .when(F.isnull("found_region"), "no_zone")
        .otherwise("filled")
    )
    return _lookup_regions(
        raw.filter(F.isnull("region")), crm_accounts, postal_zones
    ).select(
        "row_id",
        "record_id",
        F.col("found_region").alias("region"),
        outcome.alias("outcome"),
    )


def repair_orders(
    raw: DataFrame,
    crm_orders: DataFrame,
    crm_accounts: DataFrame,
    postal_zones: DataFrame,
) -> RepairResult:
    """Fill missing customers, then prices and regions. The region lookup depends on the customer.

    Only incomplete rows go through the lookups; all others pass straight from scan to output.
    """
    null_flags = {f"lacked_{name}": F.isnull(name) for name in REQUIRED_COLUMNS}
    repaired = raw.filter(is_missing()).withColumns(null_flags)
    repaired = lookup(
        repaired,
        _get_crm_customers_by_order(crm_orders).drop("candidates"),
        ["order_id"],
    )
    repaired = repaired.withColumn(
        "customer_id", F.coalesce("customer_id", "found_customer_id")
    )
    repaired = lookup(materialize(repaired), median_prices(raw), ["product"])
    repaired = repaired.withColumn(
        "unit_price", F.coalesce("unit_price", "median_price")
    )
    repaired = _lookup_regions(repaired, crm_accounts, postal_zones)
    repaired = repaired.withColumn("region", F.coalesce("region", "found_region"))

    filled_values = {
        name: F.when(F.col(f"lacked_{name}"), F.col(name).cast("string"))
        for name in REQUIRED_COLUMNS
    }
    log = repaired.unpivot(
        "row_id", alias_columns(filled_values), "column_name", "filled_value"
    )
    return RepairResult(
        orders=raw.filter(~is_missing()).union(repaired.select(*raw.columns)),
        log=log.filter(F.isnotnull("filled_value")),
    )


def median_prices(orders: DataFrame) -> DataFrame:
    """Compute each product's exact ``median_price`` over its ``basis_rows`` positive-price rows.

    The median is computed from a histogram, whose size depends on the product's number of distinct
    prices rather than its order count.
    """
    price_type = orders.schema["unit_price"].dataType
    histogram = (
        keep_positive(orders, ["unit_price"]).groupBy("product", "unit_price").count()
    )
    product_window = Window.partitionBy("product")
    cumulative_counts = histogram.withColumns(
        {
            "rows_up_to": F.sum("count").over(product_window.orderBy("unit_price")),
            "basis_rows": F.sum("count").over(product_window),
        }
    )
    midpoint_offset = 2 * F.col("rows_up_to") - F.col("basis_rows")
    lower = F.min(F.when(midpoint_offset >= 0, F.col("unit_price")))
    upper = F.min(F.when(midpoint_offset > 0, F.col("unit_price")))
    median = round_half_even((lower + upper) / 2, price_type.scale).cast(price_type)
    return cumulative_counts.groupBy("product", "basis_rows").agg(
        median.alias("median_price")
    )


def with_postal_region(
    df: DataFrame, postal_zones: DataFrame, output_column: str
) -> DataFrame:
    """Add the region as ``output_column``, using a longest-prefix match on ``postal_code``.

    There are few distinct prefix lengths, so this runs one equi-join per length, longest first.
    """
    prefix_lengths = postal_zones.select(
        F.collect_set(F.length("postal_prefix"))
    ).first()[0]
    zones = postal_zones.select("postal_prefix", F.col("region").alias("_zone"))
    df = df.withColumn(output_column, F.lit(None).cast("string"))
    for length in sorted(prefix_lengths, reverse=True):
        df = (
            df.withColumn(
                "postal_prefix", F.substring(F.trim("postal_code"), 1, length)
            )
            .join(zones, "postal_prefix", "left")
            .withColumn(output_column, F.coalesce(output_column, "_zone"))
            .drop("postal_prefix", "_zone")
        )
    return df


def _get_crm_customers_by_order(crm_orders: DataFrame) -> DataFrame:
    """Return the distinct customer count per order ID, and the customer ID if it is unique."""
    min_id = F.min("customer_id")
    max_id = F.max("customer_id")
    return crm_orders.groupBy("order_id").agg(
        F.count_distinct("customer_id").alias("candidates"),
        F.when(min_id == max_id, min_id).alias("found_customer_id"),
    )


def _lookup_regions(
    orders: DataFrame, crm_accounts: DataFrame, postal_zones: DataFrame
) -> DataFrame:
    addresses = crm_accounts.select(
        "customer_id",
        F.col("valid_from").alias("order_date"),
        "record_id",
        "postal_code",
    )
    joined = as_of_join(
        orders, addresses, ["customer_id"], "order_date", tie_break="record_id"
    )
    return with_postal_region(joined, postal_zones, "found_region")
