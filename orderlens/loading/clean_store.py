"""A persisted clean order table, loaded incrementally from batches of raw orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.dedup import keep_first
from orderlens.operators.joins import KeyBloomFilter
from orderlens.quality.cleaning import usable_orders
from orderlens.schema import LONG, ORDER_TYPES, RAW_ORDERS, TRANSACTION_KEY, schema_of
from orderlens.sources.batch_table import BatchTable
from orderlens.sources.conform import enrich
from orderlens.workspace import cached, scratch_scope


class CleanOrderStore:
    """Incremental clean table that matches a full rebuild regardless of batching or load order.

    Rows are deduplicated by row ID, so replayed or overlapping batches are counted once. The IDs
    are written last and act as the commit: a load that fails before then has no visible effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        clean_schema = schema_of(row_id=LONG, **ORDER_TYPES, times_seen=LONG)
        loaded_schema = schema_of(row_id=LONG)
        self._clean = BatchTable(
            spark, f"{folder}/clean_orders", clean_schema, TRANSACTION_KEY
        )
        self._loaded = BatchTable(
            spark, f"{folder}/loaded_rows", loaded_schema, ["row_id"]
        )

    def load(self, raw_df: DataFrame) -> None:
        """Merge a batch of raw orders, updating only the transactions it contains."""
        batch_id = self._loaded.next_batch()
        usable_df = usable_orders(raw_df).select(
            *RAW_ORDERS.names, F.lit(1).alias("times_seen")
        )
        unseen_df = self._loaded.unseen(usable_df, before=batch_id)
        with scratch_scope(raw_df.sparkSession), cached(unseen_df):
            num_rows, num_ids = unseen_df.agg(
                F.count("*"), F.count_distinct("row_id")
            ).first()
            if not num_rows:
                return
            with cached(
                unseen_df if num_rows == num_ids else _deduplicate_by_row_id(unseen_df)
            ) as new_df:
                self._clean.merge(batch_id, new_df, _merge_orders)
                self._loaded.append(batch_id, new_df)

    def read(self) -> DataFrame:
        """Return the clean orders, with ``times_seen`` counting usable rows per transaction."""
        stored_df = enrich(self._clean.read(before=self._loaded.next_batch()))
        return stored_df.select(*RAW_ORDERS.names, "revenue", "month", "times_seen")


def _deduplicate_by_row_id(df: DataFrame) -> DataFrame:
    duplicate_filter = KeyBloomFilter(df, ["row_id"], only_repeated=True)
    return duplicate_filter.rework(
        df, lambda candidates_df: candidates_df.dropDuplicates(["row_id"])
    )


def _merge_orders(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return keep_first(
        stored.unionByName(fresh), summed=["times_seen"], repeats_only=True
    )
