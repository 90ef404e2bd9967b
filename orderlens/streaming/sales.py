"""Streaming jobs that incrementally maintain the clean orders table and its revenue aggregates.

Deduplication keeps the lowest ``row_id``, not the first row to arrive, so a late row can replace a
stored duplicate. Aggregates follow the clean table's changelog, adding inserted rows and
subtracting retracted ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import build_struct
from orderlens.functions.money import net_revenue
from orderlens.operators.dedup import keep_first
from orderlens.quality.cleaning import usable_orders
from orderlens.sales.summary import (
    TOP_CUSTOMERS,
    get_top_customers,
    best_first,
    revenue_per_customer,
    total_revenue,
    rounded_revenue,
)
from orderlens.sales.trends import filter_dated_orders
from orderlens.schema import (
    LONG,
    PERCENT,
    RAW_ORDERS,
    REVENUE,
    TEXT,
    TRANSACTION_KEY,
    schema_of,
)
from orderlens.sources.batch_table import ADDED
from orderlens.sources.conform import enrich, with_month
from orderlens.streaming.job import StreamJob


class CleanOrdersJob(StreamJob):
    """Maintains the clean orders table, deduplicating across all batches with no time limit."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._clean = self._table("clean_orders", RAW_ORDERS, TRANSACTION_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = usable_orders(batch_df).select(*RAW_ORDERS.names)
        self._clean.merge(
            batch_id, incoming, lambda stored, new: keep_first(stored.union(new))
        )

    def result(self) -> DataFrame:
        return enrich(self._clean.read())

    def _movements(self, batch_id: int) -> DataFrame:
        """Return the batch's changes with signed ``clean_rows`` and ``revenue`` deltas."""
        return with_month(self._clean.changes(batch_id)).withColumns(
            {"clean_rows": F.col("sign"), "revenue": F.col("sign") * net_revenue()}
        )


class MonthlyRevenueJob(CleanOrdersJob):
    """Maintains clean orders and their revenue by month and region. Empty groups are dropped."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schema_of(month=TEXT, region=TEXT, clean_rows=LONG, revenue=REVENUE)
        self._revenue = self._table("monthly_revenue", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        previous = self._revenue.read(before=batch_id)
        totals = (
            previous.union(
                filter_dated_orders(self._movements(batch_id)).select(*previous.columns)
            )
            .groupBy("month", "region")
            .agg(F.sum("clean_rows").alias("clean_rows"), total_revenue())
        )
        self._revenue.replace(batch_id, totals.filter(F.col("clean_rows") > 0))

    def result(self) -> DataFrame:
        return self._revenue.read().withColumn("revenue", rounded_revenue())


class TopCustomersJob(CleanOrdersJob):
    """Maintains clean orders and revenue per customer, publishing the top ``k`` after each batch.

    The top ``k`` come from a larger candidate set, and revenue shares from a running grand total,
    so each batch only looks up the customers it affects. All customers are re-ranked only when
    retractions leave fewer than ``k`` candidates.
    """

    _LEADERS_PER_PLACE = 10

    def __init__(self, spark: SparkSession, folder: str, k: int = TOP_CUSTOMERS):
        super().__init__(spark, folder)
        schema = schema_of(customer_id=TEXT, revenue=REVENUE)
        self._k = k
        self._customers = self._table("customer_revenue", schema, ["customer_id"])
        self._leaders = self._table("leading_customers", schema)
        self._total = self._table("total_revenue", schema_of(revenue=REVENUE))
        self._best = self._table(
            "top_customers",
            schema_of(rank=LONG, customer=TEXT, revenue=REVENUE, share_pct=PERCENT),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        deltas = self._movements(batch_id).select("customer_id", "revenue")
        self._customers.merge(
            batch_id,
            deltas,
            lambda stored, new: revenue_per_customer(stored.union(new)),
        )
        revenue_df = self._total.read(before=batch_id).union(deltas.select("revenue"))
        self._total.replace(batch_id, revenue_df.agg(total_revenue()))
        self._leaders.replace(batch_id, self._next_leaders(batch_id))
        top_k = get_top_customers(
            self._leaders.read(), self._k, everything=self._total.read()
        )
        self._best.replace(batch_id, top_k)

    def result(self) -> DataFrame:
        return self._best.read().orderBy("rank")

    def _next_leaders(self, batch_id: int) -> DataFrame:
        """Return the top-k candidate set after applying the batch's changes.

        The cutoff is the sort key of the lowest-ranked previous candidate. Customers ranked at or
        above it are guaranteed to outrank all others.
        """
        previous = self._leaders.read(before=batch_id)
        updated = (
            self._customers.changes(batch_id)
            .filter(F.col("sign") == ADDED)
            .drop("sign")
        )
        sort_key = build_struct(shortfall=-F.col("revenue"), customer_id="customer_id")
        leaders = previous.join(updated, "customer_id", "anti").union(updated)
        leaders = leaders.filter(sort_key <= previous.select(F.max(sort_key)).scalar())
        if leaders.count() < self._k:
            leaders = self._customers.read()
        return leaders.orderBy(*best_first("customer_id")).limit(
            self._LEADERS_PER_PLACE * self._k
        )
