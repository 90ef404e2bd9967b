"""Jobs that publish exports and reports from raw orders."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.draws import DEFAULT_SEED
from orderlens.plans.job import job, read_clean, read_raw
from orderlens.publishing import exports, reports, runs, star_schema
from orderlens.quality.audit import PASS_SCORE
from orderlens.sources.tables import read_table, table_path
from orderlens.workspace import output_folder

_log = logging.getLogger(__name__)


@job
def publish_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Audit, clean and summarise the orders, and publish all twelve tables together."""
    input_path = table_path(data_dir, "raw_orders")
    path = f"{output_folder(spark, output_dir)}/report"
    return reports.publish_report_from(spark, input_path, path, file_format)


@job
def publish_feed_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the full report for the loosely typed feed and return its summary metrics."""
    feed = spark.read.parquet(table_path(data_dir, "order_feed"))
    path = f"{output_folder(spark, output_dir)}/feed_report"
    return _log_run_summary(
        runs.publish_records(feed, path, file_format, row_id="message_id")
    )


@job
def generate_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int | None = None,
    seed: int = DEFAULT_SEED,
    file_format: str = "parquet",
) -> DataFrame:
    """Generate ``n`` dirty synthetic orders (default: the raw row count) and publish the report."""
    price_list = read_table(spark, data_dir, "price_list")
    count = read_raw(spark, data_dir).count() if n is None else n
    path = f"{output_folder(spark, output_dir)}/generated_report"
    return _log_run_summary(
        runs.generate_and_publish(price_list, path, count, seed, file_format)
    )


@job
def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = PASS_SCORE,
    strict: bool = False,
) -> DataFrame:
    """Write all audit counts. A score below ``threshold`` warns, or raises if ``strict``."""
    path = f"{output_folder(spark, output_dir)}/quality_report"
    report = reports.write_quality_report(read_raw(spark, data_dir), path, threshold)
    if report.passed:
        _log.info(
            "The quality score of %s reaches the threshold of %s",
            report.score,
            threshold,
        )
    else:
        message = (
            f"The quality score of {report.score} misses the threshold of {threshold}"
        )
        if strict:
            raise reports.LowQualityError(message)
        _log.warning(message)
    return report.table


@job
def revenue_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the revenue report: overall and by month, region, product and top customer."""
    path = f"{output_folder(spark, output_dir)}/revenue_report"
    return reports.write_revenue_report(read_raw(spark, data_dir), path)


@job
def export_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all orders, including invalid ones, with revenue and month columns."""
    path = f"{output_folder(spark, output_dir)}/raw_export"
    return exports.export_raw(read_raw(spark, data_dir), path)


@job
def export_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebalance: bool = False,
) -> DataFrame:
    """Export the clean orders for BI tools, as Parquet partitioned by month and as CSV."""
    path = f"{output_folder(spark, output_dir)}/clean_export"
    clean_df = read_clean(spark, data_dir)
    parquet_df = exports.export_clean(clean_df, f"{path}/parquet", rebalance=rebalance)
    return exports.export_clean(parquet_df, f"{path}/csv", "csv")


@job
def export_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean orders as facts with calendar, product, region and customer dimensions."""
    path = f"{output_folder(spark, output_dir)}/star_schema"
    star_schema.export_star_schema(
        read_clean(spark, data_dir, repeats_only=True),
        read_table(spark, data_dir, "crm_accounts"),
        read_table(spark, data_dir, "price_list"),
        path,
    )
    date_cols = ["order_date", "quarter"]
    customer_cols = [
        "customer_id",
        "record_id",
        "account_name",
        "valid_from",
        "valid_to",
    ]
    sale_cols = ["product", "list_price", "region", "quantity", "revenue"]
    return star_schema.read_sales(spark, path).select(
        "row_id", *date_cols, *customer_cols, *sale_cols
    )


@job
def quarantine_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order rejected by cleaning with its reason, so none is dropped silently."""
    path = f"{output_folder(spark, output_dir)}/quarantined_orders"
    return exports.export_quarantine(read_raw(spark, data_dir), path)


def _log_run_summary(run: runs.RunResult) -> DataFrame:
    _log.info(
        "%d raw rows, %d clean, score %s",
        run.raw_rows,
        run.clean_rows,
        run.quality_score,
    )
    return run.figures
