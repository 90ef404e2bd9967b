"""Revenue trends. All windows run over daily or monthly aggregates, never individual orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import build_struct
from orderlens.functions.labels import month_label
from orderlens.functions.money import unrounded_percent
from orderlens.sales.summary import total_revenue


def filter_dated_orders(clean: DataFrame) -> DataFrame:
    """Return orders with a non-null ``order_date``."""
    return clean.filter(F.isnotnull("order_date"))


def monthly_growth(clean: DataFrame) -> DataFrame:
    """Compute monthly and YTD revenue per region, with month-over-month and year-over-year growth.

    Gaps between a region's first and last month with orders are filled with zero revenue.
    """
    region_window = Window.partitionBy("region").orderBy("start")
    month_start = F.col("start")
    revenue = F.col("revenue")
    monthly_sales = (
        filter_dated_orders(clean)
        .groupBy("region", F.trunc("order_date", "month").alias("start"))
        .agg(total_revenue())
    )

    # Fill gaps by exploding each month with orders into itself and the empty months that follow.
    months_covered = F.months_between(
        F.lead(month_start).over(region_window), month_start
    ).cast("int")
    offsets = F.sequence(F.lit(0), F.coalesce("months_covered", F.lit(1)) - 1)
    months = (
        monthly_sales.withColumn("months_covered", months_covered)
        .withColumn("offset", F.explode(offsets))
        .select(
            "region",
            F.add_months(month_start, "offset").alias("start"),
            F.when(F.col("offset") == 0, revenue).otherwise(0).alias("revenue"),
        )
    )

    def compute_growth_pct(lag_months: int) -> Column:
        prior_revenue = F.lag(revenue, lag_months).over(region_window)
        return unrounded_percent(revenue - prior_revenue, prior_revenue)

    ytd_window = Window.partitionBy("region", F.year(month_start)).orderBy(month_start)
    return months.select(
        "region",
        month_label(month_start).alias("month"),
        revenue,
        F.sum(revenue).over(ytd_window).alias("ytd_revenue"),
        compute_growth_pct(1).alias("month_growth_pct"),
        compute_growth_pct(12).alias("year_growth_pct"),
    )


def rolling_product_revenue(clean: DataFrame, days: int = 28) -> DataFrame:
    """Compute daily product revenue, plus rolling revenue and distinct buyers over ``days`` days.

    Each purchase emits a +1 event on its date and a -1 event when it leaves the window or the
    customer buys the product again, whichever comes first. The running sum of these events is the
    exact buyer count, which avoids collecting customer sets or exploding orders across the window.
    """
    order_date = F.col("order_date")
    purchases = (
        filter_dated_orders(clean)
        .filter(F.isnotnull("product"))
        .groupBy("product", "customer_id", order_date)
        .agg(total_revenue())
    )
    next_purchase = F.lead(order_date).over(
        Window.partitionBy("product", "customer_id").orderBy(order_date)
    )
    events = F.array(
        build_struct(order_date=order_date, buyers=F.lit(1), revenue="revenue"),
        build_struct(order_date="ends", buyers=F.lit(-1), revenue=F.lit(None)),
    )
    daily = (
        purchases.withColumn(
            "ends", F.least(F.date_add(order_date, days), next_purchase)
        )
        .select("product", F.inline(events))
        .groupBy("product", order_date)
        .agg(F.sum("buyers").alias("buyers"), F.sum("revenue").alias("revenue"))
    )

    cumulative_window = Window.partitionBy("product").orderBy(F.unix_date(order_date))
    rolling_window = cumulative_window.rangeBetween(1 - days, 0)
    return daily.select(
        "product",
        order_date,
        "revenue",
        F.sum("revenue").over(rolling_window).alias(f"revenue_{days}d"),
        F.sum("buyers").over(cumulative_window).alias(f"customers_{days}d"),
    ).filter(F.isnotnull("revenue"))
