"""Jobs that remediate the data quality issues found by the audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.job import job, read_clean, read_raw
from orderlens.quality.audit import audit_counts, with_score
from orderlens.repair import accounts, invalid, missing, spelling
from orderlens.schema import ORDER_COLUMNS, STATUSES
from orderlens.sources.datasets import write_dataset
from orderlens.sources.tables import read_table
from orderlens.workspace import materialize, output_folder, scratch_scope


@job
def repair_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing customer IDs from the CRM and write unresolved rows to a review list."""
    crm_orders_df = read_table(spark, data_dir, "crm_orders")
    outcomes_df = materialize(
        missing.repair_customers(read_raw(spark, data_dir), crm_orders_df)
    )
    unresolved_df = outcomes_df.filter(F.col("outcome") != "filled")
    write_dataset(
        unresolved_df, f"{output_folder(spark, output_dir)}/customer_review_list"
    )
    return outcomes_df


@job
def impute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing unit prices with the product's median price."""
    return missing.impute_prices(read_raw(spark, data_dir))


@job
def repair_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing regions from the customer's address as of the order date."""
    return missing.repair_regions(
        read_raw(spark, data_dir),
        read_table(spark, data_dir, "crm_accounts"),
        read_table(spark, data_dir, "postal_zones"),
    )


@job
def repair_and_rescore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing values, write the repaired orders and log, and return before/after scores."""
    output_path = output_folder(spark, output_dir)
    raw_df = read_raw(spark, data_dir)
    repair_result = missing.repair_orders(
        raw_df,
        read_table(spark, data_dir, "crm_orders"),
        read_table(spark, data_dir, "crm_accounts"),
        read_table(spark, data_dir, "postal_zones"),
    )
    repaired_df = write_dataset(repair_result.orders, f"{output_path}/repaired_orders")
    write_dataset(repair_result.log, f"{output_path}/repair_log")

    before_df = audit_counts(raw_df).select(F.lit("before").alias("stage"), "*")
    after_df = audit_counts(repaired_df).select(F.lit("after").alias("stage"), "*")
    return with_score(before_df.union(after_df)).drop("status")


@job
def correct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices over 10% above or below list price and the revenue impact of correcting them."""
    price_list_df = read_table(spark, data_dir, "price_list")
    return invalid.correct_prices(read_raw(spark, data_dir), price_list_df)


@job
def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat negative quantities as returns and match each to its most likely original sale."""
    return invalid.match_returns(read_raw(spark, data_dir)).drop(*ORDER_COLUMNS)


@job
def revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly clean revenue net of refunds, which cleaning alone does not deduct."""
    return invalid.revenue_after_returns(read_raw(spark, data_dir))


@job
def review_zero_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify zero-quantity rows as giveaway, error or unknown based on the order's line items."""
    return invalid.review_zero_quantities(read_raw(spark, data_dir))


@job
def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and whitespace variants of customers, regions and statuses to canonical values."""
    return spelling.find_spelling_variants(
        read_raw(spark, data_dir), _read_reference_tables(spark, data_dir)
    )


@job
def standardize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt product names to their canonical names in the price list."""
    price_list_df = read_table(spark, data_dir, "price_list")
    return spelling.standardize_products(read_raw(spark, data_dir), price_list_df)


@job
def standardize_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize product, customer, region and status spellings and write the orders."""
    price_list_df = read_table(spark, data_dir, "price_list")
    reference_tables = _read_reference_tables(spark, data_dir)
    with scratch_scope(spark):
        df = spelling.standardize_orders(
            read_raw(spark, data_dir), price_list_df, reference_tables
        )
        return write_dataset(
            df, f"{output_folder(spark, output_dir)}/standardized_orders"
        )


@job
def screen_desk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize manually entered service desk orders and flag duplicates of existing orders."""
    return spelling.screen_manual_orders(
        read_table(spark, data_dir, "desk_orders"),
        read_raw(spark, data_dir),
        read_table(spark, data_dir, "price_list"),
        _read_reference_tables(spark, data_dir),
    )


@job
def merge_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts that belong to the same firm and aggregate revenue per firm."""
    crm_accounts_df = read_table(spark, data_dir, "crm_accounts")
    return accounts.merge_customer_accounts(
        crm_accounts_df, read_clean(spark, data_dir)
    )


def _read_reference_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "customer_id": read_table(spark, data_dir, "crm_accounts"),
        "region": read_table(spark, data_dir, "postal_zones"),
        "status": spark.range(1).select(
            F.explode(F.lit(list(STATUSES))).alias("status")
        ),
    }
