"""Store token ids as ORC shards for parallel training reads and single-document lookups.

::

    tokens/part-*.orc    one row per document, sorted ascending within and across files
    manifest/            one row per shard: its document range, size and starting token offset

Token ids are stored as a run-length encoded ORC integer stream. Stripes can be read in parallel,
and the row indexes and Bloom filters on ``doc_id`` let a point lookup read a single row group.
The manifest is written last, so a folder without one is an incomplete write.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlens import files
from orderlens.llm.batches import Batches, as_bytes, map_batches, slice_batches
from orderlens.llm.documents import doc_id, text_or_empty
from orderlens.llm.tokenization import load_encoder, read_tokenizer
from orderlens.schema import INT, LONG, schema_of

STRIPE_BYTES = 32 * 1024**2

_TOKEN_SCHEMA = schema_of(
    shard=INT, doc_id=LONG, offset=LONG, n_tokens=LONG, ids=ArrayType(INT)
)
_MANIFEST_SCHEMA = schema_of(
    shard=INT,
    first_doc_id=LONG,
    last_doc_id=LONG,
    documents=LONG,
    tokens=LONG,
    start=LONG,
)
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so use small write batches and check the stripe size frequently.
    "orc.row.batch.size": "128",
    "orc.rows.between.memory.checks": "128",
}


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids sorted by ``doc_id``.

    A null or empty text encodes to just ``end_id``. Every row is written: null ``doc_id`` values
    sort first, and rows with the same ``doc_id`` are ordered by the signed XXH64 of their text and
    may span shards. Each text is one row regardless of length, other columns are ignored, and empty
    input writes an empty dataset. ``folder`` must not contain shards, as nothing is overwritten.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(spark, tokenizer_path)

    def encode_shard(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in slice_batches(batches, "text"):
            ids = load_encoder(definition).encode(as_bytes(batch["text"]), end_id)
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            columns = [
                batch["shard"],
                batch["doc_id"],
                offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, _TOKEN_SCHEMA.names)
            tokens_written = offsets[-1]

    # Sort before tokenizing, since range partitioning evaluates its input twice to sample bounds.
    # The source partition id lets identical rows span shards and is stable across task retries.
    shards = (
        documents.select(doc_id(), text_or_empty().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange("doc_id", "text_hash", "origin")
        .sortWithinPartitions("doc_id", "text_hash")
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )
    writer = map_batches(shards, encode_shard, _TOKEN_SCHEMA).write.options(
        **_ORC_OPTIONS
    )
    writer.option("orc.stripe.size", stripe_bytes).orc(f"{folder}/tokens")
    _summarize_shards(_read_tokens(spark, folder)).write.parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    # Safe to broadcast: the manifest has at most one row per shuffle partition of the write job.
    shard_offsets = F.broadcast(read_manifest(spark, folder).select("shard", "start"))
    global_offset = (F.col("start") + F.col("offset")).alias("start")
    with_offsets = _read_tokens(spark, folder).join(shard_offsets, "shard")
    return with_offsets.select("doc_id", global_offset, "n_tokens", "ids")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per shard with its ``doc_id`` range, size and starting token offset."""
    if not files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"There are no finished token shards in {folder}")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{folder}/tokens")


def _summarize_shards(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", cumulative_tokens - F.col("tokens"))
