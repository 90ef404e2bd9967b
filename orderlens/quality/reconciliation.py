"""Reconciliation of reported orders against CRM records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import alias_columns
from orderlens.functions.money import total
from orderlens.functions.predicates import is_usable
from orderlens.quality.cleaning import clean_orders

_SIDES = ("in_clean", "in_crm", "in_rejected")


def reconcile_crm_orders(raw: DataFrame, crm_orders: DataFrame) -> DataFrame:
    """Compare customers between the clean orders and the CRM for each order ID in either source.

    ``outcome`` is the first that applies: ``not_received``, ``cleaned_away``, ``unconfirmed``
    (no customer in the CRM), ``agreed``, ``conflict`` (no customer in common) or ``partial``. For
    the last two, ``disputed_revenue`` is the revenue of customers the CRM does not list for the ID.

    The sources are unioned and aggregated rather than joined, so a placeholder ID with many
    customers on both sides causes neither a join explosion nor a skewed task.
    """
    order_customer_key = ["order_id", "customer_id"]
    in_clean, in_crm, in_rejected = map(F.col, _SIDES)
    combined = clean_orders(raw).select(
        *order_customer_key, "revenue", F.lit("in_clean").alias("side")
    )
    for side, source_df in (
        ("in_crm", crm_orders),
        ("in_rejected", raw.filter(~is_usable())),
    ):
        tagged = source_df.select(*order_customer_key, F.lit(side).alias("side"))
        combined = combined.unionByName(tagged, allowMissingColumns=True)

    side_flags = {side: F.bool_or(F.col("side") == side) for side in _SIDES}
    order_customers = combined.groupBy(*order_customer_key).agg(
        *alias_columns(side_flags), F.sum("revenue").alias("revenue")
    )
    orders = (
        order_customers.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.bool_or(in_clean | in_crm).alias("is_reported"),
            F.bool_or(in_clean | in_rejected).alias("is_received"),
            F.count_if(in_clean).alias("order_customers"),
            F.count_if(in_crm & F.isnotnull("customer_id")).alias("crm_customers"),
            F.count_if(in_clean & in_crm).alias("shared"),
            total("revenue").alias("revenue"),
            total(F.when(~in_crm, F.col("revenue"))).alias("unnamed_revenue"),
        )
    )
    clean_count, crm_count, matched_count = map(
        F.col, ("order_customers", "crm_customers", "shared")
    )
    outcome = (
        F.when(~F.col("is_received"), "not_received")
        .when(clean_count == 0, "cleaned_away")
        .when(crm_count == 0, "unconfirmed")
        .when((matched_count == clean_count) & (matched_count == crm_count), "agreed")
        .when(matched_count == 0, "conflict")
        .otherwise("partial")
    )
    disputed_revenue = (
        F.when(crm_count > 0, F.col("unnamed_revenue"))
        .otherwise(0)
        .alias("disputed_revenue")
    )
    reported = orders.filter("is_reported")
    return reported.select(
        "order_id",
        outcome.alias("outcome"),
        clean_count,
        crm_count,
        "revenue",
        disputed_revenue,
    )
