"""Streaming jobs for the order feed: validation, late-order tracking and double-billing alerts."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import any_of, alias_columns
from orderlens.functions.money import net_revenue, sum_columns
from orderlens.functions.predicates import rejection_reason
from orderlens.operators.joins import KeyBloomFilter
from orderlens.operators.sequence import with_previous
from orderlens.quality.cleaning import drop_incomplete, usable_orders
from orderlens.sales.trends import filter_dated_orders
from orderlens.schema import (
    BOOLEAN,
    DATE,
    DOUBLE,
    FEED_TYPES,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from orderlens.sources.conform import nullify_invalid_amounts
from orderlens.streaming.job import FeedJob
from orderlens.workspace import cached

_FEED_ORDER_TYPES = {**FEED_TYPES, "order_date": DATE, "revenue": DOUBLE}


class IngestJob(FeedJob):
    """Appends valid messages to an order table and quarantines invalid ones unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = self._table("feed_orders", schema_of(**_FEED_ORDER_TYPES))
        self._quarantine = self._table(
            "quarantine", schema_of(**FEED_TYPES, outcome=TEXT)
        )

    def process_messages(self, messages: DataFrame, batch_id: int) -> None:
        cleaned = nullify_invalid_amounts(
            messages.withColumn("original", F.struct(*FEED_TYPES))
        )
        validated = cleaned.select("original.*", rejection_reason().alias("outcome"))
        self._orders.append(batch_id, _accepted_orders(messages))
        self._quarantine.append(batch_id, validated.filter(F.isnotnull("outcome")))

    def orders(self) -> DataFrame:
        """Return the accepted messages with their order date and revenue."""
        return self._orders.read()

    def quarantined(self) -> DataFrame:
        """Return the rejected messages unchanged, with the rejection reason in ``outcome``."""
        return self._quarantine.read()

    def result(self) -> DataFrame:
        accepted = self.orders().withColumn("outcome", F.lit("accepted"))
        rejected = self.quarantined().withColumn("order_date", F.to_date("order_date"))
        return accepted.unionByName(rejected, allowMissingColumns=True).select(
            "message_id", "outcome", "order_id", "order_date", "customer_id", "revenue"
        )


class LateOrdersJob(FeedJob):
    """Aggregates revenue by order date, split into on time (within ``allowed_days``) and late."""

    def __init__(self, spark: SparkSession, folder: str, allowed_days: int = 7):
        super().__init__(spark, folder)
        daily_schema = schema_of(
            order_date=DATE,
            on_time_orders=LONG,
            late_orders=LONG,
            on_time_revenue=DOUBLE,
            late_revenue=DOUBLE,
            max_lag_days=INT,
        )
        self._allowed_days = allowed_days
        self._late = self._table(
            "late_orders", schema_of(**_FEED_ORDER_TYPES, lag_days=INT)
        )
        self._daily = self._table("daily_revenue", daily_schema)

    def process_messages(self, messages: DataFrame, batch_id: int) -> None:
        lag_days = F.datediff(F.to_date("sent_at"), "order_date")
        orders = filter_dated_orders(_accepted_orders(messages)).withColumn(
            "lag_days", lag_days
        )
        is_late = F.col("lag_days") > self._allowed_days
        self._late.append(batch_id, orders.filter(is_late))

        metrics = {
            "on_time_orders": (~is_late).cast("long"),
            "late_orders": is_late.cast("long"),
            "on_time_revenue": F.when(~is_late, F.col("revenue")),
            "late_revenue": F.when(is_late, F.col("revenue")),
        }
        deltas = orders.select(
            "order_date", *alias_columns({**metrics, "max_lag_days": "lag_days"})
        )
        daily_totals = (
            deltas.unionByName(self._daily.read(before=batch_id))
            .groupBy("order_date")
            .agg(*sum_columns(metrics), F.max("max_lag_days").alias("max_lag_days"))
        )
        self._daily.replace(batch_id, daily_totals)

    def result(self) -> DataFrame:
        return self._daily.read()

    def late_orders(self) -> DataFrame:
        """Return one row per late message, with its ``lag_days``."""
        return self._late.read()


class DoubleBillingAlertsJob(FeedJob):
    """Alerts on each message that repeats a customer's order ID ``within`` a given time window.

    An out-of-order message can fall between two others and become the predecessor in an existing
    alert. This can only shorten a gap, so alerts are inserted or updated but never deleted.
    """

    _BILL = ("order_id", "customer_id")
    _MESSAGE = ("message_id", *_BILL, "sent_at", "product")

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, folder)
        alerts_schema = schema_of(
            message_id=LONG,
            order_id=TEXT,
            customer_id=TEXT,
            previous_message_id=LONG,
            seconds_apart=LONG,
            same_product=BOOLEAN,
        )
        self._within = within
        self._alerts = self._table(
            "double_billing_alerts", alerts_schema, ["message_id"]
        )

    def process_messages(self, messages: DataFrame, batch_id: int) -> None:
        incoming = drop_incomplete(messages, self._BILL).select(*self._MESSAGE)
        existing = self._neighbours(incoming, batch_id).withColumn(
            "is_new", F.lit(False)
        )
        with cached(
            incoming.withColumn("is_new", F.lit(True)).unionByName(existing)
        ) as combined:
            paired = with_previous(
                combined,
                self._BILL,
                order=["sent_at", "message_id"],
                columns=["message_id", "sent_at", "product", "is_new"],
            )
            gap = F.col("sent_at") - F.col("previous_sent_at")
            alerts = paired.filter(
                (F.col("is_new") | F.col("previous_is_new"))
                & (gap <= F.lit(self._within))
            ).select(
                "message_id",
                *self._BILL,
                "previous_message_id",
                gap.cast("long").alias("seconds_apart"),
                F.equal_null("product", "previous_product").alias("same_product"),
            )
            self._alerts.upsert(batch_id, alerts)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _neighbours(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return stored messages that may pair with incoming ones by order, customer and time."""
        day = F.unix_date(F.to_date("sent_at"))
        max_days = math.ceil(self._within / timedelta(days=1))
        keys_df = incoming.withColumn(
            "day", F.explode(F.sequence(day - max_days, day + max_days))
        )
        existing = self._received.read(before=batch_id).filter(
            self._sent_around(incoming)
        )
        candidates = KeyBloomFilter(keys_df, [*self._BILL, "day"]).narrow(
            existing.withColumn("day", day)
        )
        return candidates.select(*self._MESSAGE)

    def _sent_around(self, incoming: DataFrame) -> Column:
        """Build a data-skipping filter with one ``sent_at`` range per log2 message age bucket."""
        age_days = F.datediff(incoming.select(F.max("sent_at")).scalar(), "sent_at")
        max_gap = F.lit(self._within)
        ranges = (
            incoming.withColumn("age_class", F.floor(F.log2(age_days + 1)))
            .groupBy("age_class")
            .agg(
                (F.min("sent_at") - max_gap).cast(TEXT),
                (F.max("sent_at") + max_gap).cast(TEXT),
            )
        )
        return any_of(
            F.col("sent_at").between(
                F.lit(start).cast(TIMESTAMP), F.lit(end).cast(TIMESTAMP)
            )
            for _, start, end in ranges.collect()
        )


def _accepted_orders(messages: DataFrame) -> DataFrame:
    return usable_orders(nullify_invalid_amounts(messages)).withColumns(
        {"order_date": F.to_date("order_date"), "revenue": net_revenue()}
    )
