"""Incremental streaming jobs that process new data since their last run and then stop.

Reuse ``output_dir`` to resume. The classes in ``orderlens.streaming`` can also run continuously.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.job import job
from orderlens.sources.tables import stream_table
from orderlens.streaming.feed import DoubleBillingAlertsJob, IngestJob, LateOrdersJob
from orderlens.streaming.quality import QualitySummaryJob, QualityWindowsJob
from orderlens.streaming.sales import CleanOrdersJob, MonthlyRevenueJob, TopCustomersJob
from orderlens.workspace import output_folder


@job
def stream_clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean orders table from the raw order stream."""
    stream_job = CleanOrdersJob(
        spark, f"{output_folder(spark, output_dir)}/live_clean_orders"
    )
    return stream_job.catch_up(stream_table(spark, data_dir, "raw_orders"))


@job
def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update clean revenue by month and region from the raw order stream."""
    stream_job = MonthlyRevenueJob(
        spark, f"{output_folder(spark, output_dir)}/live_monthly_revenue"
    )
    return stream_job.catch_up(stream_table(spark, data_dir, "raw_orders"))


@job
def stream_top_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the top ten customers by revenue from the raw order stream."""
    stream_job = TopCustomersJob(
        spark, f"{output_folder(spark, output_dir)}/live_top_customers"
    )
    return stream_job.catch_up(stream_table(spark, data_dir, "raw_orders"))


@job
def stream_quality_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running quality score over all raw orders received so far."""
    stream_job = QualitySummaryJob(
        spark, f"{output_folder(spark, output_dir)}/live_quality_summary"
    )
    return stream_job.catch_up(stream_table(spark, data_dir, "raw_orders"))


@job
def stream_quality_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute quality scores per channel in daily windows and track the failing windows."""
    stream_job = QualityWindowsJob(
        spark, f"{output_folder(spark, output_dir)}/live_quality_windows"
    )
    return stream_job.catch_up(stream_table(spark, data_dir, "order_feed"))


@job
def stream_ingest_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each valid feed message exactly once and quarantine invalid messages."""
    stream_job = IngestJob(spark, f"{output_folder(spark, output_dir)}/live_ingest")
    return stream_job.catch_up(stream_table(spark, data_dir, "order_feed"))


@job
def stream_late_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the feed's daily revenue and how much of it was reported over a week late."""
    stream_job = LateOrdersJob(
        spark, f"{output_folder(spark, output_dir)}/live_late_orders"
    )
    return stream_job.catch_up(stream_table(spark, data_dir, "order_feed"))


@job
def stream_double_billing_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a customer's order ID is sent again within 24 hours."""
    stream_job = DoubleBillingAlertsJob(
        spark, f"{output_folder(spark, output_dir)}/live_billing_alerts"
    )
    return stream_job.catch_up(stream_table(spark, data_dir, "order_feed"))
