"""Jobs that aggregate revenue from clean orders."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.draws import DEFAULT_SEED
from orderlens.plans.job import job, read_clean, read_raw
from orderlens.sales import breakdowns, customers, estimates, summary, trends
from orderlens.sales.summary import TOP_CUSTOMERS
from orderlens.sources.datasets import write_dataset
from orderlens.sources.tables import read_table
from orderlens.workspace import output_folder


@job
def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise clean orders: row count, revenue, average order value, customers and date range."""
    return summary.clean_summary(read_clean(spark, data_dir))


@job
def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count, average order value and top region with display labels."""
    return summary.sales_kpis(read_clean(spark, data_dir))


@job
def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clean revenue by calendar month."""
    return summary.monthly_revenue(read_clean(spark, data_dir))


@job
def top_customers(
    spark: SparkSession, data_dir: str, k: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top k customers by revenue and their share of the total."""
    return summary.top_customers(read_clean(spark, data_dir), k)


@job
def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count, average order value and revenue share by region."""
    return summary.region_performance(read_clean(spark, data_dir))


@job
def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units sold and revenue share by product."""
    return summary.product_performance(read_clean(spark, data_dir))


@job
def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and measure revenue concentration."""
    return customers.customer_revenue(read_clean(spark, data_dir))


@job
def regional_top_customers(
    spark: SparkSession, data_dir: str, k: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top k customers by revenue for each region and month."""
    return customers.regional_top_customers(read_clean(spark, data_dir), k)


@job
def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts defined by first purchase month."""
    return customers.customer_cohorts(read_clean(spark, data_dir))


@job
def revenue_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of revenue, units and customers by month, region and product."""
    cube_df = breakdowns.revenue_cube(read_clean(spark, data_dir))
    return write_dataset(cube_df, f"{output_folder(spark, output_dir)}/revenue_cube")


@job
def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by order status: completed, pending or cancelled."""
    return breakdowns.revenue_by_status(read_clean(spark, data_dir))


@job
def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's list-price revenue lost to lower unit prices and discounts."""
    price_list_df = read_table(spark, data_dir, "price_list")
    return breakdowns.price_realization(read_clean(spark, data_dir), price_list_df)


@job
def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth and year-to-date revenue by region."""
    return trends.monthly_growth(read_clean(spark, data_dir))


@job
def rolling_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per product, with rolling four-week revenue and customer counts."""
    return trends.rolling_product_revenue(read_clean(spark, data_dir))


@job
def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per region and month, then roll them up to estimate distinct customers."""
    sketches_df = estimates.customer_sketches(read_clean(spark, data_dir))
    stored_df = write_dataset(
        sketches_df, f"{output_folder(spark, output_dir)}/customer_sketches"
    )
    return estimates.approx_unique_customers(stored_df)


@job
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per region, since the mean alone does not show the spread."""
    return estimates.approx_order_value_quantiles(read_clean(spark, data_dir))


@job
def approx_monthly_revenue(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate monthly revenue and its margin of error from a sample of transactions."""
    return estimates.approx_monthly_revenue(read_raw(spark, data_dir), rate, seed)
