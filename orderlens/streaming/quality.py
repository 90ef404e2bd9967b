"""Streaming jobs that incrementally update the data quality audit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from orderlens.functions.money import sum_columns
from orderlens.quality.audit import (
    AUDIT_COUNTS,
    PASS_SCORE,
    SCORE_TYPES,
    invalid_rows,
    missing_rows,
    total_records,
    with_score,
)
from orderlens.quality.rules import FAIL
from orderlens.schema import (
    DATE,
    FEED_TYPES,
    ORDER_TYPES,
    TEXT,
    TRANSACTION_KEY,
    schema_of,
)
from orderlens.sources.batch_table import BatchTable
from orderlens.sources.conform import nullify_invalid_amounts
from orderlens.streaming.job import FeedJob, StreamJob

_DAY_CHANNEL_TYPES = {"sent_date": DATE, "channel": TEXT}


class QualitySummaryJob(StreamJob):
    """Publishes cumulative audit counts and the quality score for raw orders after every batch."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float = PASS_SCORE):
        super().__init__(spark, folder)
        self._audit = _IncrementalAudit(spark, folder, {}, ORDER_TYPES, threshold)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._audit.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self._audit.figures()


class QualityWindowsJob(FeedJob):
    """Scores message quality per day and channel, and tracks the groups that currently fail."""

    def __init__(self, spark: SparkSession, folder: str, threshold: float = PASS_SCORE):
        super().__init__(spark, folder)
        self._audit = _IncrementalAudit(
            spark, folder, _DAY_CHANNEL_TYPES, FEED_TYPES, threshold
        )
        self._alerts = self._table(
            "quality_alerts", schema_of(**_DAY_CHANNEL_TYPES, **SCORE_TYPES)
        )

    def process_messages(self, messages: DataFrame, batch_id: int) -> None:
        cleaned = nullify_invalid_amounts(messages).withColumn(
            "sent_date", F.to_date("sent_at")
        )
        self._audit.add(cleaned, batch_id)
        self._alerts.replace(batch_id, self.result().filter(F.col("status") == FAIL))

    def result(self) -> DataFrame:
        return self._audit.figures()

    def alerts(self) -> DataFrame:
        """Return the failing day and channel pairs. Late messages can raise or clear an alert."""
        return self._alerts.read()


class _IncrementalAudit:
    """Accumulates audit counts per group across batches.

    A row counts as a duplicate unless it is the first with its transaction key in its group.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group_types: Mapping[str, DataType],
        order_types: Mapping[str, DataType],
        threshold: float,
    ):
        key_schema = schema_of(
            **group_types, **{name: order_types[name] for name in TRANSACTION_KEY}
        )
        metrics_schema = schema_of(**group_types, **SCORE_TYPES)
        self._group = list(group_types)
        self._threshold = threshold
        self._seen = BatchTable(
            spark, f"{folder}/seen_transactions", key_schema, key_schema.names
        )
        self._figures = BatchTable(spark, f"{folder}/quality_figures", metrics_schema)

    def add(self, df: DataFrame, batch_id: int) -> None:
        transactions = df.select(*self._group, *TRANSACTION_KEY)
        self._seen.insert_new(batch_id, transactions)
        new_transactions = self._seen.changes(batch_id).withColumn(
            "duplicate_rows", F.lit(-1)
        )
        batch_counts = df.groupBy(*self._group).agg(
            total_records(),
            missing_rows(),
            invalid_rows(),
            F.count("*").alias("duplicate_rows"),
        )
        counts = self._figures.read(before=batch_id)
        for delta in (batch_counts, new_transactions):
            counts = counts.unionByName(delta, allowMissingColumns=True)
        self._figures.replace(batch_id, self._score(counts))

    def figures(self) -> DataFrame:
        metrics = self._figures.read()
        return metrics if self._figures.next_batch() else self._score(metrics)

    def _score(self, counts: DataFrame) -> DataFrame:
        return with_score(
            counts.groupBy(*self._group).agg(*sum_columns(AUDIT_COUNTS)),
            self._threshold,
        )
