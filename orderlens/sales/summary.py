"""Sales summaries: KPIs and revenue by month, customer, region and product.

All tables are built from clean orders. Each row counts as an order, regardless of status or order
ID. Amounts are rounded to whole units only after sorting and computing shares. Ties are broken by
ascending key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import ColumnOrName, alias_columns, build_struct
from orderlens.functions.labels import (
    count_label,
    date_range_label,
    money_label,
    percent_label,
)
from orderlens.functions.money import (
    divide_half_even,
    percent,
    round_half_even,
    total,
    sum_columns,
)
from orderlens.operators.ranking import top_ranked

TOP_CUSTOMERS = 10


def total_revenue() -> Column:
    """Return an aggregate expression for the unrounded sum of ``revenue``."""
    return total("revenue").alias("revenue")


def average_order_value() -> Column:
    """Return an aggregate expression for the mean of non-null revenue, in whole units."""
    return divide_half_even(F.sum("revenue"), F.count("revenue"))


def rounded_revenue() -> Column:
    """Return ``revenue`` rounded for reporting."""
    return round_half_even("revenue").alias("revenue")


def best_first(key: str) -> list[Column]:
    """Return sort expressions for revenue descending, then ``key`` ascending."""
    return [F.desc("revenue"), F.asc(key)]


def sort_by_revenue(groups: DataFrame, key: str) -> DataFrame:
    """Sort groups by revenue, highest first."""
    return groups.orderBy(*best_first(key))


def with_revenue_share(
    groups: DataFrame, everything: DataFrame | None = None
) -> DataFrame:
    """Add ``share_pct``, each group's percent of revenue in ``everything`` (default ``groups``)."""
    # Reference every column to prevent pruning, so the subquery plan matches and reuses the shuffle.
    totals_struct = build_struct(
        revenue=total("revenue"), unpruned=F.max(F.xxhash64("*"))
    )
    grand_total = (
        (groups if everything is None else everything).select(totals_struct).scalar()
    )
    return (
        groups.withColumn("_whole", grand_total["revenue"])
        .withColumn("share_pct", percent("revenue", "_whole"))
        .drop("_whole")
    )


def sales_totals(clean: DataFrame, *keys: str) -> DataFrame:
    """Compute per-group counts, sums and date bounds that can be rolled up to any coarser grain."""
    return clean.groupBy(*keys).agg(
        total_revenue(),
        F.count("*").alias("clean_rows"),
        F.count("order_id").alias("orders"),
        F.count("revenue").alias("valued_rows"),
        F.sum("quantity").alias("units"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def summaries_of_customers(customers: DataFrame) -> dict[str, DataFrame]:
    """Build summary tables, keyed by name, from ``sales_totals`` per customer."""
    return {
        "clean_summary": _summary(customers),
        "top_customers": _top_customers_with_labels(customers),
    }


def summaries_of_cells(cells: DataFrame) -> dict[str, DataFrame]:
    """Build summary tables, keyed by name, from ``sales_totals`` per month, region and product."""
    regions = _roll_up(cells, "region")
    return {
        "sales_kpis": _compute_kpis(regions),
        "monthly_revenue": _monthly_trend(_roll_up(cells, "month")),
        "region_performance": _region_table(regions),
        "product_performance": _product_table(_roll_up(cells, "product")),
    }


def clean_summary(clean: DataFrame) -> DataFrame:
    """Return one row with row count, revenue, average order, distinct customers and date range."""
    return _summary(sales_totals(clean, "customer_id"))


def sales_kpis(clean: DataFrame) -> DataFrame:
    """Return one row with revenue, order count, average order, top region and display labels."""
    return _compute_kpis(sales_totals(clean, "region"))


def top_group(clean: DataFrame, by: str = "region") -> DataFrame:
    """Return one row with the highest-revenue non-null ``by`` value, or null if there is none."""
    groups = clean.filter(F.isnotnull(by)).groupBy(by).agg(total_revenue())
    return groups.agg(_top_key_by_revenue(by).alias(by))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Return revenue for each month with orders, sorted chronologically."""
    return _monthly_trend(clean.groupBy("month").agg(total_revenue()))


def revenue_per_customer(clean: DataFrame) -> DataFrame:
    """Return each customer's unrounded revenue."""
    return clean.groupBy("customer_id").agg(total_revenue())


def top_customers(clean: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``k`` customers by revenue, with their share of total revenue."""
    return _top_customers_with_labels(revenue_per_customer(clean), k)


def get_top_customers(
    customers: DataFrame, k: int = TOP_CUSTOMERS, everything: DataFrame | None = None
) -> DataFrame:
    """Rank the top ``k`` rows of per-customer revenue, with shares from ``with_revenue_share``."""
    shares = with_revenue_share(customers.select("customer_id", "revenue"), everything)
    return top_ranked(shares, best_first("customer_id"), k).select(
        "rank", F.col("customer_id").alias("customer"), rounded_revenue(), "share_pct"
    )


def region_performance(clean: DataFrame) -> DataFrame:
    """Return regions by descending revenue, with non-null order ID count, average order and share."""
    return _region_table(sales_totals(clean, "region"))


def product_performance(clean: DataFrame) -> DataFrame:
    """Return products by descending revenue, with units and share. Nulls count toward the total."""
    return _product_table(sales_totals(clean, "product"))


def _roll_up(groups: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    return groups.groupBy(*keys).agg(
        *sum_columns(["revenue", "clean_rows", "orders", "valued_rows", "units"]),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *alias_columns(extra_aggs),
    )


def _summary(customers: DataFrame) -> DataFrame:
    return _roll_up(customers, unique_customers=F.count("customer_id")).select(
        "clean_rows",
        round_half_even("revenue").alias("total_revenue"),
        _mean_revenue().alias("avg_order_value"),
        "unique_customers",
        "first_date",
        "last_date",
        date_range_label("first_date", "last_date").alias("date_range"),
    )


def _compute_kpis(regions: DataFrame) -> DataFrame:
    kpis = _roll_up(regions, top_region=_top_key_by_revenue("region")).select(
        round_half_even("revenue").alias("total_revenue"),
        F.col("clean_rows").alias("total_orders"),
        _mean_revenue().alias("avg_order_value"),
        "top_region",
    )
    return kpis.withColumns(
        {
            "revenue_label": money_label("total_revenue"),
            "orders_label": count_label("total_orders"),
            "avg_order_label": money_label("avg_order_value"),
        }
    )


def _monthly_trend(months: DataFrame) -> DataFrame:
    return (
        months.filter(F.isnotnull("month"))
        .select("month", rounded_revenue())
        .orderBy("month")
    )


def _top_customers_with_labels(
    customers: DataFrame, k: int = TOP_CUSTOMERS
) -> DataFrame:
    return get_top_customers(customers, k).withColumn(
        "share_label", percent_label("share_pct")
    )


def _region_table(regions: DataFrame) -> DataFrame:
    return _revenue_ranking(
        regions, "region", "orders", _mean_revenue().alias("avg_order")
    )


def _product_table(products: DataFrame) -> DataFrame:
    return _revenue_ranking(products, "product", "units")


def _revenue_ranking(groups: DataFrame, key: str, *measures: ColumnOrName) -> DataFrame:
    # A filter on the key alone would be pushed below the shuffle, so the total could not reuse it.
    shares = with_revenue_share(groups.select(key, "revenue", *measures)).dropna(
        subset=[key, "revenue"]
    )
    return sort_by_revenue(shares, key).withColumn("revenue", rounded_revenue())


def _mean_revenue() -> Column:
    return divide_half_even("revenue", "valued_rows")


def _top_key_by_revenue(key: str) -> Column:
    return F.min_by(key, F.struct(-F.col("revenue"), key))
