"""Base classes for checkpointed streaming jobs that write each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.schema import TABLES
from orderlens.sources.batch_table import BatchTable


class StreamJob(ABC):
    """Incrementally updates the tables in ``folder`` from a stream.

    Spark replays an unfinished batch from its checkpoint with the same ID, and ``BatchTable``
    writes are idempotent, so restarting a job on the same folder neither loses nor duplicates data.

    State is kept in those tables rather than Spark's state store. Rows may arrive arbitrarily
    late, so no watermark could evict state. A streaming ``dropDuplicates`` would also send all
    copies of a row to one task, whereas a batch partially deduplicates them before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given ``trigger``, such as ``processingTime="1 minute"``."""
        writer = stream.writeStream.foreachBatch(self.process)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self._folder}/checkpoint")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> BatchTable:
        return BatchTable(self._spark, f"{self._folder}/{name}", schema, keys)


class FeedJob(StreamJob):
    """Base class for order feed jobs. Deduplicates redelivered messages by ``message_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._received = self._table(
            "received_messages", TABLES["order_feed"], ["message_id"]
        )

    @abstractmethod
    def process_messages(self, messages: DataFrame, batch_id: int) -> None:
        """Apply the new messages from one micro-batch to the job's tables."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._received.insert_new(batch_id, batch)
        self.process_messages(self._received.changes(batch_id).drop("sign"), batch_id)
