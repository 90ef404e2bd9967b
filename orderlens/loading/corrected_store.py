"""Persisted order and revenue summary tables that support merging corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import sum_columns
from orderlens.quality.cleaning import clean_orders
from orderlens.repair.corrections import (
    DELETE,
    changed_rows,
    clean_changes,
    is_applicable,
    latest_versions,
)
from orderlens.schema import LONG, RAW_ORDERS, REVENUE, TABLES, TEXT, schema_of
from orderlens.sources.batch_table import BatchTable
from orderlens.sources.tables import empty_table
from orderlens.workspace import materialize, scratch_scope

_CORRECTIONS = TABLES["order_corrections"]
_GROUP_COLUMNS = ("month", "region")
_METRIC_COLUMNS = ("clean_rows", "revenue")


class CorrectedOrderStore:
    """A copy of the order table that applies corrections idempotently, in any order or batching.

    Each row records the correction that last set it, and deleted rows are kept as tombstones, so
    late-arriving older corrections or original orders cannot overwrite a newer version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._orders = BatchTable(spark, f"{folder}/orders", _CORRECTIONS, ["row_id"])
        self._quarantine = BatchTable(
            spark, f"{folder}/quarantined_corrections", _CORRECTIONS, ["correction_id"]
        )

    def add_orders(self, raw_df: DataFrame) -> None:
        """Insert orders whose ``row_id`` is not yet in the table, as uncorrected rows."""
        batch_id = self._orders.next_batch()
        empty_df = empty_table(raw_df.sparkSession, _CORRECTIONS)
        versions_df = empty_df.unionByName(raw_df, allowMissingColumns=True)
        self._orders.append(batch_id, self._orders.unseen(versions_df, before=batch_id))

    def apply(self, corrections_df: DataFrame) -> None:
        """Merge upserts and deletes, and quarantine corrections of any other type."""
        corrections_df = corrections_df.select(*_CORRECTIONS.names)
        unsupported_df = corrections_df.filter(~is_applicable())
        self._quarantine.insert_new(self._quarantine.next_batch(), unsupported_df)
        self._orders.merge(
            self._orders.next_batch(),
            corrections_df.filter(is_applicable()),
            lambda stored_df, updates_df: latest_versions(
                stored_df.unionByName(updates_df)
            ),
        )

    def read(self) -> DataFrame:
        """Return non-deleted orders, each with the ``correction_id`` that last set it, if any."""
        active_df = self._orders.read().filter(~F.col("change_type").eqNullSafe(DELETE))
        return active_df.select(*RAW_ORDERS.names, "correction_id")

    def quarantined(self) -> DataFrame:
        """Return the quarantined corrections, without duplicates."""
        return self._quarantine.read()


class RevenueSummaryStore:
    """Published clean revenue by month and region, restated as corrections arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = schema_of(month=TEXT, region=TEXT, clean_rows=LONG, revenue=REVENUE)
        self._original = BatchTable(
            spark, f"{folder}/monthly_revenue_as_published", schema, _GROUP_COLUMNS
        )
        self._summary = BatchTable(
            spark, f"{folder}/monthly_revenue", schema, _GROUP_COLUMNS
        )

    def restate(self, raw_df: DataFrame, corrections_df: DataFrame) -> None:
        """Apply all corrections, upsert the aggregates that changed and delete empty groups.

        Aggregates are recomputed from the current ``raw_df`` and the full correction log, never
        incremented from stored values. This picks up orders added since the last run and is
        idempotent: rerunning with the same orders and log writes nothing.
        """
        with scratch_scope(raw_df.sparkSession):
            _upsert_summary(
                self._original, _to_signed_deltas(clean_orders(raw_df), sign=1)
            )
            if self._summary.next_batch() == 0:
                self._summary.append(0, self._original.read())

            changes_df = materialize(clean_changes(raw_df, corrections_df))
            restated_df = (
                self._original.read()
                .unionByName(
                    _to_signed_deltas(changed_rows(changes_df, "old"), sign=-1)
                )
                .unionByName(_to_signed_deltas(changed_rows(changes_df, "new"), sign=1))
            )
            _upsert_summary(self._summary, restated_df)

    def read(self) -> DataFrame:
        """Return the current revenue summary."""
        return self._summary.read()

    def movements(self) -> DataFrame:
        """Compare the uncorrected revenue summary with the current one."""
        return _compare_summaries(self._original.read(), self.read())


def _upsert_summary(target_table: BatchTable, source_df: DataFrame) -> None:
    changed_df = materialize(
        _compare_summaries(target_table.read(), source_df)
        .filter(
            (F.col("new_rows") != F.col("old_rows")) | (F.col("revenue_change") != 0)
        )
        .withColumnsRenamed({"new_rows": "clean_rows", "new_revenue": "revenue"})
    )
    if not changed_df.isEmpty():
        target_table.upsert(
            target_table.next_batch(), changed_df, delete_where=F.col("clean_rows") == 0
        )


def _to_signed_deltas(clean_df: DataFrame, sign: int) -> DataFrame:
    return clean_df.filter(F.isnotnull("order_date")).select(
        *_GROUP_COLUMNS,
        F.lit(sign).alias("clean_rows"),
        (sign * F.col("revenue")).alias("revenue"),
    )


def _compare_summaries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df = old_df.withColumnsRenamed(
        {"clean_rows": "old_rows", "revenue": "old_revenue"}
    )
    new_df = new_df.withColumnsRenamed(
        {"clean_rows": "new_rows", "revenue": "new_revenue"}
    )
    metric_cols = ("old_rows", "new_rows", "old_revenue", "new_revenue")
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*sum_columns(metric_cols))
        .withColumn("revenue_change", F.col("new_revenue") - F.col("old_revenue"))
    )
