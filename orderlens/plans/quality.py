"""Data quality jobs that audit, clean and profile orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.job import job, read_clean, read_raw
from orderlens.quality import (
    audit,
    diagnostics,
    drift,
    duplicates,
    estimates,
    outliers,
    reconciliation,
    stored_rules,
)
from orderlens.quality.audit import PASS_SCORE
from orderlens.schema import REQUIRED_COLUMNS, TRANSACTION_KEY
from orderlens.sources.conform import conform_orders, enrich
from orderlens.sources.tables import read_table, table_path
from orderlens.sources.warehouse import read_warehouse_orders


@job
def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the feed to the order schema, deduplicate by message ID and add revenue and month."""
    feed_df = spark.read.parquet(table_path(data_dir, "order_feed"))
    return enrich(
        conform_orders(feed_df, row_id="message_id").dropDuplicates(["row_id"])
    )


@job
def row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value, invalid and duplicate flags for each raw order."""
    flagged_df = audit.row_flags(read_raw(spark, data_dir))
    return flagged_df.select("row_id", "is_missing", "is_invalid", "is_duplicate")


@job
def quality_summary(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    keys: Sequence[str] = TRANSACTION_KEY,
    threshold: float = PASS_SCORE,
) -> DataFrame:
    """Compute the quality score of the raw orders and check it against the pass threshold."""
    return audit.quality_summary(read_raw(spark, data_dir), required, keys, threshold)


@job
def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, impact and recommended action for each required column."""
    return audit.missing_profile(read_raw(spark, data_dir))


@job
def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each quantity and price rule."""
    return audit.rule_violations(read_raw(spark, data_dir))


@job
def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate transactions and duplicate order IDs."""
    return audit.duplicate_report(read_raw(spark, data_dir))


@job
def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders against the rules table, so rules can change without a release."""
    rules_df = read_table(spark, data_dir, "quality_rules")
    return stored_rules.evaluate_stored_rules(read_raw(spark, data_dir), rules_df)


@job
def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count, clean row count and quality score for a run."""
    return audit.run_summary(read_raw(spark, data_dir))


@job
def audit_warehouse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality scores by order year for the line items of a normalised warehouse."""
    year = F.year("order_date").alias("order_year")
    return audit.with_score(
        audit.audit_counts(read_warehouse_orders(spark, data_dir), by=[year])
    )


@job
def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates and orders with missing required values or non-positive quantity or price."""
    return read_clean(spark, data_dir)


@job
def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flag overlaps that make the quality score differ from the clean-row rate."""
    return diagnostics.score_reconciliation(read_raw(spark, data_dir))


@job
def quality_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality scores by month, region, product and customer to locate bad data."""
    return diagnostics.quality_by_segment(read_raw(spark, data_dir))


@job
def fault_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an error rate spiked above its baseline, to trace upstream incidents."""
    return diagnostics.fault_spikes(read_raw(spark, data_dir))


@job
def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift per column, which row-level rules miss."""
    return drift.distribution_drift(read_raw(spark, data_dir))


@job
def cleaning_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly raw revenue with clean revenue by rejection reason."""
    return diagnostics.cleaning_revenue_impact(read_raw(spark, data_dir))


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all nine order columns, including those without a validation rule."""
    return diagnostics.column_profile(read_raw(spark, data_dir))


@job
def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers, products and regions in orders that are missing from reference tables."""
    reference_tables = {
        "customer_id": read_table(spark, data_dir, "crm_accounts"),
        "product": read_table(spark, data_dir, "price_list"),
        "region": read_table(spark, data_dir, "postal_zones"),
    }
    return diagnostics.unknown_references(read_raw(spark, data_dir), reference_tables)


@job
def reconcile_crm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's customers with the CRM and report disputed revenue."""
    crm_orders_df = read_table(spark, data_dir, "crm_orders")
    return reconciliation.reconcile_crm_orders(read_raw(spark, data_dir), crm_orders_df)


@job
def double_billing_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order IDs still billed more than once after cleaning, with the affected revenue."""
    return duplicates.double_billing_cases(read_raw(spark, data_dir))


@job
def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transactions with conflicting date, region, discount or status values."""
    return duplicates.duplicate_conflicts(read_raw(spark, data_dir))


@job
def resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases resubmitted under a new order ID within three days."""
    return duplicates.resubmitted_orders(read_raw(spark, data_dir))


@job
def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rows linked by order ID or resubmission into connected components for review."""
    return duplicates.duplicate_clusters(read_raw(spark, data_dir))


@job
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price outliers that pass validation, including those masked by larger outliers."""
    return outliers.price_outliers(read_clean(spark, data_dir))


@job
def approx_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quality score to within about one point without shuffling order rows."""
    return estimates.approx_quality_score(read_raw(spark, data_dir))


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sketches to find placeholder order IDs and heavy-hitter customers or products."""
    return estimates.approx_frequent_values(read_raw(spark, data_dir))
