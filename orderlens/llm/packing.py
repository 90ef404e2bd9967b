"""Pack documents into training sequences, splitting only those that exceed a single sequence.

A sequence is a bin with three capacities: tokens, documents, and attention cost, which is the sum
of the squared lengths under a per-document mask. Packing uses best-fit decreasing: pieces are
placed longest first, each in the feasible bin with the least weighted remaining capacity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from orderlens.llm.batches import (
    Batches,
    as_bytes,
    flatten,
    map_batches,
    ship_package,
    slice_batches,
)
from orderlens.llm.documents import doc_id
from orderlens.llm.tokenization import id_checksums, load_encoder, read_tokenizer
from orderlens.operators.joins import GROUP_ROWS, join_groups, summarize_groups
from orderlens.schema import INT, LONG, schema_of
from orderlens.session import shuffle_partitions
from orderlens.workspace import materialize

# Target size of each hash-assigned packing group. Each leaves about one sequence partly filled.
PIECES_PER_GROUP = 8192

# Columns that identify a piece, and the row count above which a key is treated as skewed.
_PIECE_KEY_COLUMNS = ("doc_id", "piece", "ids_crc32")
_MAX_ALIKE = 64

_PIECE_SCHEMA = schema_of(
    doc_id=LONG, piece=INT, start=LONG, length=LONG, ids_crc32=LONG
)
_PLACEMENT_SCHEMA = schema_of(sequence_id=LONG, offset=LONG)


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits and the weights used to score a bin's remaining capacity.

    If unset, ``documents`` defaults to ``tokens`` and ``attention`` to ``tokens ** 2``.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if min(self.limits()) < 1 or min(self.weights) < 0:
            raise ValueError(
                "Capacities must be positive, and weights must not be negative"
            )

    def limits(self) -> tuple[int, int, int]:
        """Return the token, document and attention cost limits for one sequence."""
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    def longest_piece(self) -> int:
        """Return the maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits()[2]))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: Capacity = Capacity(),
    with_ids: bool = True,
    lot_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack documents, returning one row per piece with its ``sequence_id`` and ``offset``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text is one token.
    A document is split only if it does not fit in an empty sequence. ``piece`` is a zero-based
    index, ``start`` is the piece's token offset in the document, and ``ids_crc32`` is the checksum
    of its ``length`` ids. If ``with_ids``, column ``ids`` holds them as little-endian 32-bit
    integers.

    Every row is packed, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored, and empty input returns an empty result. Length ties are broken by ascending
    ``doc_id``, so the result does not depend on partitioning, unless over 64 rows have the same id
    and text. Such skewed keys are distributed across all packing groups by row position.
    """
    tokenized = _tokenize_into_pieces(
        documents, tokenizer_path, end_id, capacity.longest_piece(), with_ids
    )
    pieces = materialize(
        tokenized.withColumn("serial", F.monotonically_increasing_id())
    )
    num_groups = pieces.count() // lot_pieces + 1

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in _PIECE_KEY_COLUMNS),
        ]
        order = pc.sort_indices(group, sort_keys).to_numpy()
        bins, offsets = np.empty((2, len(group)), np.int64)
        bins[order], offsets[order] = best_fit(
            group["length"].to_numpy()[order], capacity
        )
        placements = [pa.array(group["lot"][0].as_py() << 32 | bins), pa.array(offsets)]
        return pa.table(
            [*group.columns[:-1], *placements],
            [*group.column_names[:-1], *_PLACEMENT_SCHEMA.names],
        )

    spark = documents.sparkSession
    ship_package(spark)
    return (
        _assign_packing_groups(pieces, num_groups)
        .repartitionById(min(num_groups, shuffle_partitions(spark)), "lot")
        .groupBy("lot")
        .applyInArrow(pack_group, StructType([*tokenized.schema, *_PLACEMENT_SCHEMA]))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing in the given order, and return each piece's bin and offset."""
    limits = np.array(capacity.limits())
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    scale = np.array(capacity.weights) / limits
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    slack = scale @ residuals

    bins, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = 0
    for piece, demand in enumerate(demands):
        # The first unused bin always fits and has the most slack, so it acts as the fallback.
        fits = (residuals[:, : num_bins + 1] >= demand[:, None]).all(axis=0)
        best_bin = np.where(fits, slack[: num_bins + 1], np.inf).argmin()
        bins[piece], offsets[piece] = best_bin, capacity.tokens - residuals[0, best_bin]
        residuals[:, best_bin] -= demand
        slack[best_bin] = (scale * residuals[:, best_bin]).sum()
        num_bins = max(num_bins, best_bin + 1)
    return bins, offsets


def _assign_packing_groups(pieces: DataFrame, num_groups: int) -> DataFrame:
    """Assign each piece a packing group id in column ``lot``, and drop ``serial``."""
    skewed_keys = materialize(
        summarize_groups(pieces, _PIECE_KEY_COLUMNS).filter(
            F.col(GROUP_ROWS) > _MAX_ALIKE
        )
    )
    group_hash = F.xxhash64(*_PIECE_KEY_COLUMNS)
    if not skewed_keys.isEmpty():
        pieces = join_groups(
            pieces, skewed_keys, _PIECE_KEY_COLUMNS, spread_by="serial"
        )
        group_hash = F.when(F.isnull(GROUP_ROWS), group_hash).otherwise(
            F.xxhash64("serial")
        )
    return pieces.withColumn("lot", F.pmod(group_hash, num_groups).cast(INT)).drop(
        "serial", GROUP_ROWS
    )


def _tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    with_ids: bool,
) -> DataFrame:
    definition = read_tokenizer(documents.sparkSession, tokenizer_path)
    schema = StructType(
        [*_PIECE_SCHEMA, *(schema_of(ids=BinaryType()) if with_ids else [])]
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            ids, bounds = flatten(
                load_encoder(definition).encode(as_bytes(batch["text"]), end_id)
            )
            piece_counts = -(-np.diff(bounds) // max_tokens)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - (np.cumsum(piece_counts) - piece_counts)[row_indices]
            )
            offsets = np.append(
                bounds[row_indices] + piece_indices * max_tokens, len(ids)
            )
            columns = [
                batch["doc_id"].take(row_indices),
                piece_indices.astype(np.int32),
                piece_indices * max_tokens,
            ]
            columns += [
                np.diff(offsets),
                id_checksums(pa.ListArray.from_arrays(offsets, ids)),
            ]
            if with_ids:
                columns.append(
                    [
                        piece.astype("<u4").tobytes()
                        for piece in np.split(ids, offsets[1:-1])
                    ]
                )
            yield pa.record_batch(columns, schema.names)

    return map_batches(
        documents.select(doc_id(), F.col("text").alias("text")),
        tokenize_and_split,
        schema,
    )
