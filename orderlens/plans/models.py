"""Jobs that train and apply models on the orders."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import anomalies, cancellation, double_billing, forecast, segments
from orderlens.plans.job import job, read_clean, read_raw
from orderlens.sources.datasets import write_dataset
from orderlens.sources.tables import read_table
from orderlens.workspace import output_folder


@job
def double_billing_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Score duplicate order IDs by their likelihood of double billing, and save the model."""
    reviews = read_table(spark, data_dir, "billing_reviews")
    path = f"{output_folder(spark, output_dir)}/double_billing_model"
    return double_billing.double_billing_model(
        read_raw(spark, data_dir), reviews, path, cutoff
    )


@job
def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2024-07-01",
) -> DataFrame:
    """Predict cancellations and the expected revenue from pending orders, and save the model."""
    path = f"{output_folder(spark, output_dir)}/cancellation_model"
    return cancellation.cancellation_risk(read_clean(spark, data_dir), path, cutoff)


@job
def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01", horizon: int = 28
) -> DataFrame:
    """Forecast each region's daily revenue from a cutoff date, alongside the actuals."""
    return forecast.revenue_forecast(read_clean(spark, data_dir), cutoff, horizon)


@job
def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue; save centroids."""
    result = segments.segment_customers(read_clean(spark, data_dir))
    write_dataset(
        result.segments, f"{output_folder(spark, output_dir)}/customer_segments"
    )
    return result.customers


@job
def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders that pass every rule by how anomalous they are for their customer and product."""
    price_list = read_table(spark, data_dir, "price_list")
    rules_df = read_table(spark, data_dir, "quality_rules")
    clean_df = read_clean(spark, data_dir, repeats_only=True)
    valid_df = anomalies.drop_known_faults(clean_df, price_list, rules_df)
    return anomalies.order_anomaly_scores(valid_df, price_list)
