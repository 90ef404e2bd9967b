"""Customer revenue analysis: concentration, top customers by region and cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import month_label
from orderlens.functions.money import percent, total, unrounded_percent
from orderlens.operators.ranking import with_running_totals
from orderlens.sales.summary import (
    TOP_CUSTOMERS,
    best_first,
    total_revenue,
    rounded_revenue,
)
from orderlens.sales.trends import filter_dated_orders
from orderlens.workspace import materialize


def customer_revenue(clean: DataFrame) -> DataFrame:
    """Rank customers by revenue and compute the cumulative percentage of total revenue."""
    customers = materialize(
        clean.groupBy("customer_id").agg(
            F.count("*").alias("clean_rows"), total_revenue()
        )
    )
    ranked = with_running_totals(
        customers,
        best_first("customer_id"),
        {"rank": F.lit(1), "so_far": F.col("revenue")},
    )
    grand_total = customers.select(total("revenue")).scalar()
    cumulative_pct = unrounded_percent("so_far", grand_total).alias("cumulative_pct")
    return ranked.select(
        "customer_id", "rank", "clean_rows", rounded_revenue(), cumulative_pct
    )


def regional_top_customers(clean: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top ``k`` customers per region and month, with their share of its revenue.

    Spark applies the rank limit before the shuffle, so no single task receives all of a region's
    customers. A windowed total would prevent that optimization, so totals are joined afterwards.
    """
    market_keys = ["region", "month"]
    customers = materialize(
        filter_dated_orders(clean)
        .groupBy(*market_keys, "customer_id")
        .agg(total_revenue())
    )
    market_totals = customers.groupBy(*market_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )

    rank = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy(*best_first("customer_id"))
    )
    top_customers = customers.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_customers.join(market_totals, market_keys).select(
        *market_keys,
        F.col("rank").cast("long"),
        "customer_id",
        rounded_revenue(),
        percent("revenue", "market_revenue").alias("share_pct"),
    )


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Aggregate active customers and revenue by first purchase month and months elapsed."""
    activity = (
        filter_dated_orders(clean)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("active_in"))
        .agg(total_revenue())
        .withColumn(
            "joined_in", F.min("active_in").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = activity.groupBy("joined_in", "active_in").agg(
        F.count("*").alias("active_customers"), total_revenue()
    )
    cohort_window = Window.partitionBy("joined_in").orderBy("active_in")
    return cohorts.select(
        month_label("joined_in").alias("cohort_month"),
        F.months_between("active_in", "joined_in").cast("int").alias("months_since"),
        F.first("active_customers").over(cohort_window).alias("cohort_size"),
        "active_customers",
        "revenue",
    )
