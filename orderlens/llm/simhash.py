"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Two 64-bit fingerprints within Hamming distance ``d`` differ in at most ``d`` of their eight bytes.
Fingerprints are indexed by byte position and value, and the exact distance is computed only for
pairs that share at least ``8 - d`` posting lists.

Indexing on a single byte would put 1/256 of the corpus in every posting list, so the index is first
bucketed by bands of several bytes. The bands are chosen so that every pair within the distance
threshold shares at least one bucket.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlens.llm.batches import (
    Batches,
    as_bytes,
    group_bounds,
    map_batches,
    run_bounds,
    rebatch_by_group,
    with_computed_columns,
)
from orderlens.llm.documents import doc_id, unique_column_name
from orderlens.llm.tiles import TILE, partition_into_tiles, spanning_forest
from orderlens.operators.components import connected_components
from orderlens.operators.joins import GROUP_ROWS, join_groups, summarize_groups
from orderlens.schema import LONG, schema_of
from orderlens.workspace import materialize, scratch_scope

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BYTES = 8
# Three bytes give 16 million buckets, so each holds a few blocks even at tens of billions of texts.
_ROUTING_BYTES = 3
_BLOCK_ROWS = 384
_SHINGLES_AT_ONCE = 50_000


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Identical fingerprints are deduplicated before
    the search, so exact duplicates cost a single entry. Null texts and texts without words have
    fingerprint zero and are matched normally. Rows with a null ``doc_id`` are never matched and
    get a null ``component_id``. Duplicate rows each get a result, texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    band_masks = _build_band_masks(max_distance)
    doc_fingerprints = materialize(fingerprints(documents, shingle_words))
    groups = materialize(
        summarize_groups(doc_fingerprints, ["fingerprint"], id=F.min("doc_id"))
    )
    components = connected_components(
        _build_edges(groups.dropna(), band_masks, max_distance)
    )
    labelled_groups = groups.join(
        components, F.col("id") == F.col("node"), "left"
    ).select(
        "fingerprint", GROUP_ROWS, F.coalesce("component", "id").alias("component")
    )
    component_id = F.when(F.isnotnull("doc_id"), F.col("component")).alias(
        "component_id"
    )
    doc_components = join_groups(
        doc_fingerprints, labelled_groups, ["fingerprint"], spread_by="doc_id"
    )
    return doc_components.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each of the ``simhash_components``.

    All columns are preserved. Rows with the same ``doc_id`` are kept or dropped together, and rows
    with a null ``doc_id`` are always kept.
    """
    duplicate_id_col = unique_column_name(documents, "duplicate_id")
    with scratch_scope(documents.sparkSession) as persist_result:
        doc_components = simhash_components(documents, shingle_words, max_distance)
        duplicates = doc_components.filter(F.col("doc_id") != F.col("component_id"))
        # Materialise so Spark has size statistics and can broadcast a small id list instead of
        # shuffling the texts.
        duplicate_ids = persist_result(
            duplicates.select(F.col("doc_id").alias(duplicate_id_col))
        )
    return documents.join(
        duplicate_ids, F.col("doc_id") == F.col(duplicate_id_col), "anti"
    )


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words) for text in as_bytes(texts)
        )
        return [pa.array(np.frombuffer(packed, np.int64))]

    texts = documents.select(doc_id(), "text")
    return with_computed_columns(
        texts,
        ["text"],
        fingerprint_batch,
        schema_of(fingerprint=LONG),
        dropping=["text"],
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(len(chunk), -1)
            .sum(0, np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _build_band_masks(max_distance: int) -> np.ndarray:
    """Return one boolean mask of byte positions per band.

    Any pair within ``max_distance`` matches on at least one full band. Positions are split into
    few enough groups that, by the pigeonhole principle, one group has enough matching bytes to
    fill a band. The bands are all combinations of that many positions within a group.
    """
    if not 0 <= max_distance <= _BYTES - 2:
        raise ValueError(f"The bit distance must be between 0 and {_BYTES - 2}")
    min_matches = _BYTES - max_distance
    band_size = min(_ROUTING_BYTES, min_matches - 1)
    groups = np.array_split(
        np.arange(_BYTES), (min_matches - 1) // (band_size - 1) if band_size > 1 else 1
    )
    bands = [
        positions for group in groups for positions in combinations(group, band_size)
    ]
    return np.array([np.isin(np.arange(_BYTES), positions) for positions in bands])


def _build_edges(
    groups: DataFrame, band_masks: np.ndarray, max_distance: int
) -> DataFrame:
    """Return a reduced edge list with the same connectivity as all near-duplicate pairs."""
    bitmasks = (band_masks * np.uint8(255)).view(np.int64).ravel().tolist()
    buckets = F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in bitmasks])
    postings = groups.select(
        "id", "fingerprint", F.posexplode(buckets).alias("table", "bucket")
    )
    schema = schema_of(node=LONG, neighbour=LONG)

    def find_tile_edges(batches: Batches) -> Batches:
        for tiles in rebatch_by_group(batches, TILE, 2 * _BLOCK_ROWS):
            ids = tiles["id"].to_numpy()
            simhashes = tiles["fingerprint"].to_numpy()
            left, right = _pairs_sharing_bytes(tiles, band_masks, _BYTES - max_distance)
            is_match = (
                np.bitwise_count((simhashes[left] ^ simhashes[right]).view(np.uint64))
                <= max_distance
            )
            if is_match.any():
                roots = spanning_forest(ids, left[is_match], right[is_match])
                yield pa.record_batch(
                    [ids[ids != roots], roots[ids != roots]], schema.names
                )

    return map_batches(
        partition_into_tiles(postings, _BLOCK_ROWS), find_tile_edges, schema
    )


def _pairs_sharing_bytes(
    tiles: pa.RecordBatch, band_masks: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs in each tile that match in at least ``min_matches`` byte positions."""
    bounds = group_bounds(tiles, TILE)
    side = tiles["side"].to_numpy()
    tile_ids = np.repeat(bounds[:-1], np.diff(bounds))
    byte_values = tiles["fingerprint"].to_numpy().view(np.uint8).reshape(-1, _BYTES)

    # Band bytes are identical within a bucket, so only index the remaining positions.
    rows, positions = np.nonzero(~band_masks[tiles["table"].to_numpy()])
    posting_keys = (tile_ids[rows] * _BYTES + positions) * 256 + byte_values[
        rows, positions
    ]
    order = np.argsort(posting_keys, kind="stable")
    rows = rows[order]
    bounds = run_bounds(posting_keys[order])

    indices = np.arange(len(rows))
    n_following = np.repeat(bounds[1:], np.diff(bounds)) - indices - 1
    left = np.repeat(rows, n_following)
    right = rows[
        np.arange(len(left))
        + np.repeat(indices + 1 + n_following - np.cumsum(n_following), n_following)
    ]
    pair_keys = (left * len(tiles) + right)[side[left] + side[right] == 0]
    pairs, match_counts = np.unique(pair_keys, return_counts=True)
    return np.divmod(
        pairs[band_masks[0].sum() + match_counts >= min_matches], len(tiles)
    )
