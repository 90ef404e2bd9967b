"""Star schema of the clean orders for BI tools: one fact table and four dimensions.

Surrogate keys are derived deterministically from natural keys, so facts need no lookup to get
them and they are stable across exports.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import key_hash
from orderlens.functions.labels import month_label
from orderlens.operators.asof import as_of_join
from orderlens.operators.joins import lookup
from orderlens.publishing.status import publishing, require_complete
from orderlens.session import run_concurrently
from orderlens.sources.datasets import write_dataset
from orderlens.sources.tables import with_null_row
from orderlens.workspace import materialize

FACTS = "sales"
# Maps each dimension to its surrogate key column.
DIMENSIONS = {
    "calendar": "date_key",
    "products": "product_key",
    "regions": "region_key",
    "customers": "customer_key",
}
UNDATED_KEY = 0

_MEASURES = ("status", "quantity", "unit_price", "discount", "revenue")


class ReferentialIntegrityError(RuntimeError):
    """Raised when a dimension has a duplicate key or lacks a key referenced by a fact."""


def export_star_schema(
    clean: DataFrame, crm_accounts: DataFrame, price_list: DataFrame, folder: str
) -> None:
    """Overwrite the five tables in ``folder`` and check each sale matches one row per dimension.

    A sale references the customer account version valid on its order date (SCD Type 2). Null dates,
    customers without a valid version and unlisted or null products get their own dimension rows.
    """
    spark = clean.sparkSession
    with publishing(spark, folder):
        orders = materialize(clean)
        versions = materialize(_build_account_versions(crm_accounts))
        effective_date = F.col("valid_from").alias("order_date")
        history = versions.select("customer_id", effective_date, "record_id")
        keys = _keys()
        # Compute the compact keys first so the name columns can be pruned before the shuffle.
        sales = orders.select("*", keys["products"], keys["regions"])
        sales = as_of_join(
            sales, history, ["customer_id"], "order_date", tie_break="record_id"
        )
        sales = sales.select("*", keys["calendar"], keys["customers"])

        unversioned = _unversioned_customers(orders, versions)
        products = price_list.unionByName(
            orders.select("product"), allowMissingColumns=True
        )
        dimension_dfs = {
            "calendar": _calendar(orders),
            "products": products.groupBy("product").agg(
                F.max("list_price").alias("list_price")
            ),
            "regions": orders.select("region").distinct(),
            "customers": versions.unionByName(unversioned, allowMissingColumns=True),
        }
        tables = {
            name: df.select(keys[name], "*") for name, df in dimension_dfs.items()
        }
        tables[FACTS] = sales.select(
            "row_id", "order_id", *DIMENSIONS.values(), *_MEASURES
        )

        writes = {
            name: partial(write_dataset, tables[name], f"{folder}/{name}")
            for name in tables
        }
        written_tables = run_concurrently(spark, writes)
        run_concurrently(
            spark,
            {
                name: partial(_validate_dimension_keys, written_tables, name)
                for name in DIMENSIONS
            },
        )


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table of a completed export, joined to all its dimensions."""
    require_complete(spark, folder)
    tables = {
        name: spark.read.parquet(f"{folder}/{name}") for name in (FACTS, *DIMENSIONS)
    }
    # Only the customer dimension grows with the data, and its join key may be heavily skewed.
    sales = lookup(
        tables.pop(FACTS), tables.pop("customers"), [DIMENSIONS["customers"]]
    )
    for name, dimension in tables.items():
        sales = sales.join(dimension, DIMENSIONS[name])
    return sales


def _keys() -> dict[str, Column]:
    date_key = (
        F.year("order_date") * 10_000
        + F.month("order_date") * 100
        + F.day("order_date")
    )
    keys = {
        "calendar": F.coalesce(date_key, F.lit(UNDATED_KEY)),
        "products": key_hash(["product"]),
        "regions": key_hash(["region"]),
        # Customer cardinality can be high enough to cause collisions in a 64-bit hash.
        "customers": F.md5(F.to_json(F.struct("customer_id", "record_id"))),
    }
    return {name: key.alias(DIMENSIONS[name]) for name, key in keys.items()}


def _build_account_versions(crm_accounts: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from the latest record per customer and ``valid_from``.

    Each version is valid until the day before the next one starts.
    """
    versions = (
        crm_accounts.filter(F.isnotnull("valid_from"))
        .groupBy("customer_id", "valid_from")
        .agg(F.max(F.struct("record_id", "account_name")).alias("entry"))
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    valid_to = F.date_sub(next_start, 1).alias("valid_to")
    return versions.select("customer_id", "entry.*", "valid_from", valid_to)


def _unversioned_customers(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Return customers with a sale that has a null date or predates all their account versions."""
    first_sale = F.when(F.every(F.isnotnull("order_date")), F.min("order_date"))
    customers = orders.groupBy("customer_id").agg(first_sale.alias("first_sale"))
    version_starts = versions.select(
        F.col("customer_id").alias("account"), "valid_from"
    )
    join_cond = [
        F.col("customer_id") == F.col("account"),
        F.col("valid_from") <= F.col("first_sale"),
    ]
    return customers.join(version_starts, join_cond, "anti").select("customer_id")


def _calendar(orders: DataFrame) -> DataFrame:
    date_range = orders.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    dates = date_range.select(
        F.explode(F.sequence("first", "last")).alias("order_date")
    )
    return with_null_row(dates).select(
        "order_date",
        month_label().alias("month"),
        F.date_format("order_date", "yyyy-'Q'Q").alias("quarter"),
        F.year("order_date").alias("year"),
    )


def _validate_dimension_keys(tables: dict[str, DataFrame], dimension: str) -> None:
    key = DIMENSIONS[dimension]
    fact_keys = tables[FACTS].select(key, F.lit(0).alias("rows"))
    by_key = fact_keys.union(tables[dimension].select(key, F.lit(1))).groupBy(key)
    if (
        violation := by_key.agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") != 1)
        .first()
    ):
        raise ReferentialIntegrityError(
            f"{dimension} has {violation.rows} rows for {key} {violation[key]}"
        )
