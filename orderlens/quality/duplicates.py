"""Duplicate order analysis: double billing, conflicting duplicates and resubmissions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import any_of, alias_columns
from orderlens.functions.money import net_revenue, total
from orderlens.operators.components import connected_components
from orderlens.operators.dedup import keep_first
from orderlens.operators.joins import GROUP_ROWS, join_groups, lookup, summarize_groups
from orderlens.operators.sequence import with_previous
from orderlens.quality.cleaning import clean_orders, drop_incomplete, usable_orders
from orderlens.schema import PURCHASE_KEY, TRANSACTION_KEY
from orderlens.sources.conform import with_revenue
from orderlens.workspace import materialize

# A purchase repeated within this many days is treated as a resubmission of the same order.
REENTRY_DAYS = 3

# Maps each conflict flag to the column it compares across a transaction's duplicates.
_CONFLICT_COLUMNS = {
    "date_differs": "order_date",
    "region_differs": "region",
    "discount_differs": "discount",
    "status_differs": "status",
}


def rows_sharing_an_order_id(orders: DataFrame, **aggregates: Column) -> DataFrame:
    """Return rows whose non-null order ID occurs more than once, with aggregates per ID."""
    orders_with_id = drop_incomplete(orders, ["order_id"])
    order_id_stats = summarize_groups(orders_with_id, ["order_id"], **aggregates)
    return join_groups(
        orders_with_id,
        order_id_stats.filter(F.col(GROUP_ROWS) > 1),
        ["order_id"],
        "inner",
    )


def double_billing_cases(raw: DataFrame) -> DataFrame:
    """Find order IDs with multiple clean rows, and their revenue in excess of the first row.

    Most IDs are unique, so only rows with a duplicated ID are cleaned.
    """
    candidates = clean_orders(rows_sharing_an_order_id(usable_orders(raw)))
    first_revenue = F.zeroifnull(F.min_by("revenue", "row_id"))
    cases = candidates.groupBy("order_id").agg(
        F.count("*").alias("clean_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product").alias("products"),
        F.min("row_id").alias("first_row_id"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        total("revenue").alias("revenue"),
        (total("revenue") - first_revenue).alias("extra_revenue"),
    )
    return cases.filter(F.col("clean_rows") > 1)


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Find transactions whose usable duplicates conflict, so it matters which row is kept."""

    def has_conflict(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return partly_null | ~F.min(name).eqNullSafe(F.max(name))

    transactions = (
        with_revenue(usable_orders(raw))
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.min("row_id").alias("kept_row_id"),
            F.count("*").alias("records"),
            *alias_columns(
                {flag: has_conflict(name) for flag, name in _CONFLICT_COLUMNS.items()}
            ),
            F.min_by("revenue", "row_id").alias("kept_revenue"),
            F.min("revenue").alias("min_revenue"),
            F.max("revenue").alias("max_revenue"),
        )
    )
    return transactions.filter(any_of(_CONFLICT_COLUMNS)).drop(*TRANSACTION_KEY)


def resubmitted_orders(raw: DataFrame, within_days: int = REENTRY_DAYS) -> DataFrame:
    """Find clean orders that repeat a recent purchase under a new order ID.

    Clean rows with the same purchase key all have different order IDs, so each row only needs to
    be compared with the previous one.
    """
    candidates = drop_incomplete(usable_orders(raw), ["order_id", "product"])
    # Duplicates can have different dates, so deduplicate before dropping rows with a null date.
    deduplicated = keep_first(candidates.drop("region", "status"))
    clean = materialize(drop_incomplete(deduplicated, ["order_date"]))
    sort_cols = ["order_date", "row_id"]
    return (
        with_previous(clean, PURCHASE_KEY, order=sort_cols, columns=sort_cols)
        .select(
            "row_id",
            "order_id",
            "customer_id",
            "previous_row_id",
            F.datediff("order_date", "previous_order_date").alias("days_apart"),
            net_revenue().alias("revenue"),
        )
        .filter(F.col("days_apart") <= within_days)
    )


def duplicate_clusters(raw: DataFrame, within_days: int = REENTRY_DAYS) -> DataFrame:
    """Cluster rows linked transitively by a shared order ID or the same purchase on nearby dates.

    To avoid pairwise comparison, each order ID and each run of purchases is one graph node,
    identified by its first row ID. Only a row that belongs to both node types contributes an edge.
    """
    by_order = rows_sharing_an_order_id(raw, order_node=F.min("row_id"))
    by_run = _rows_in_purchase_runs(raw, within_days)
    members = materialize(
        by_order.unionByName(by_run, allowMissingColumns=True)
        .groupBy("row_id", F.isnotnull("order_id").alias("has_order_id"))
        .agg(
            F.max("order_node").alias("order_node"), F.max("run_node").alias("run_node")
        )
    )
    components = connected_components(
        members.select(
            F.col("order_node").alias("node"), F.col("run_node").alias("neighbour")
        )
    )

    row_nodes = members.withColumn("node", F.coalesce("order_node", "run_node"))
    is_first_for_order_id = F.coalesce("order_node", "row_id") == F.col("row_id")
    labelled = materialize(
        lookup(row_nodes, components, ["node"]).select(
            "row_id",
            F.coalesce("component", "node").alias("component"),
            (F.col("has_order_id") & is_first_for_order_id).alias("opens_order_id"),
        )
    )
    clusters = summarize_groups(
        labelled,
        ["component"],
        cluster_id=F.min("row_id"),
        order_ids=F.count_if("opens_order_id"),
    )
    return join_groups(labelled, clusters, ["component"]).select(
        "row_id", "cluster_id", F.col(GROUP_ROWS).alias("cluster_rows"), "order_ids"
    )


def _rows_in_purchase_runs(raw: DataFrame, within_days: int) -> DataFrame:
    """Return rows whose purchase recurs within ``within_days``, grouped into runs.

    ``run_node`` is the run's first row ID. Runs are computed over each purchase key's distinct
    dates, which keeps window partitions small even for hot keys.
    """
    purchase_day_key = [*PURCHASE_KEY, "order_date"]
    dated_orders = drop_incomplete(raw, purchase_day_key)
    purchase_days = summarize_groups(
        dated_orders, purchase_day_key, first_row_id=F.min("row_id")
    )

    date_window = Window.partitionBy(*PURCHASE_KEY).orderBy("order_date")
    is_near_previous = (
        F.datediff("order_date", F.lag("order_date").over(date_window)) <= within_days
    )
    is_near_next = (
        F.datediff(F.lead("order_date").over(date_window), "order_date") <= within_days
    )
    run_window = Window.partitionBy(*PURCHASE_KEY, "run")
    runs = (
        purchase_days.withColumns(
            {
                "continues": is_near_previous.eqNullSafe(True),
                "is_continued": is_near_next,
            }
        )
        .filter(F.col("continues") | F.col("is_continued") | (F.col(GROUP_ROWS) > 1))
        .withColumn("run", F.count_if(~F.col("continues")).over(date_window))
        .select(
            *purchase_day_key,
            GROUP_ROWS,
            F.min("first_row_id").over(run_window).alias("run_node"),
        )
    )
    return join_groups(dated_orders, runs, purchase_day_key, "inner")
