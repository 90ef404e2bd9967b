"""Near-duplicate detection for embeddings using p-stable locality-sensitive hashing (LSH).

For unit vectors, high cosine similarity implies small Euclidean distance. Each hash table buckets
the normalised vectors by several random Gaussian projections, quantised into equal-width cells
(Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable
distributions", SoCG 2004). Candidates that share a bucket are verified by exact cosine similarity.

Because there are many tables, they store compact sketches (sign bits of additional projections).
Full vectors are shuffled only to tiles where their sketch matched, once per distinct cluster.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from orderlens.llm.batches import (
    Batches,
    as_bytes,
    flatten,
    group_bounds,
    map_batches,
    run_bounds,
    rebatch_by_group,
    with_computed_columns,
)
from orderlens.llm.tiles import TILE, partition_into_tiles, spanning_forest
from orderlens.operators.components import connected_components
from orderlens.operators.dedup import keep_first
from orderlens.operators.joins import GROUP_ROWS, join_groups, summarize_groups
from orderlens.schema import LONG, schema_of
from orderlens.workspace import materialize

MIN_COSINE = 0.9
RECALL = 0.995

# Cell width, as a multiple of the maximum distance between matching vectors.
_CELL_WIDTH = 4
# A matrix product is much cheaper than a shuffle, so buckets may hold this many unrelated vectors.
_BUCKET_ROWS = 256
_MIN_PROJECTIONS = 4
_BLOCK_ROWS = 1024
_SKETCH_BITS = 192
# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
_SKETCH_MISSES = 0.02
# Rounding operands to this grid makes dot products exact, so a vector's buckets do not depend
# on the machine or on the other rows in its batch.
_GRID = 2.0**-20
_NO_PAIRS = np.empty((2, 0), np.int64)


@dataclass(frozen=True)
class HashTables:
    """LSH parameters for ``tables`` independent hash tables of ``projections`` projections each.

    Vectors in the same bucket are compared if their sketches differ in at most ``max_flips`` bits.
    """

    tables: int
    projections: int
    width: float
    max_flips: int
    seed: int

    @classmethod
    def for_search(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "HashTables":
        """Choose enough projections to keep buckets small and enough tables to reach ``recall``."""
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError(
                "The cosine and the recall must lie strictly between 0 and 1"
            )
        max_distance = math.sqrt(2 - 2 * min_cosine)
        width = _CELL_WIDTH * max_distance
        random_collision_prob = _collision_probability(math.sqrt(2), width)
        required_projections = math.log(
            _BUCKET_ROWS / max(num_vectors, 1), random_collision_prob
        )
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        miss_prob = 1 - _collision_probability(max_distance, width) ** projections
        tables = math.ceil(math.log((1 - recall) * (1 - _SKETCH_MISSES), miss_prob))
        max_flips = _max_hamming_distance(min_cosine, (1 - recall) * _SKETCH_MISSES)
        return cls(tables, projections, width, max_flips, seed)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row vector's bucket id in every hash table."""
        directions, shifts, weights, _ = _generate_lsh_tables(self, vectors.shape[1])
        cells = np.floor(
            _normalize_vectors(vectors) @ directions / self.width + shifts
        ).astype(np.int64)
        hashes = (cells * weights).reshape(len(vectors), self.tables, -1).sum(axis=2)
        # Store the dimension in the low bits so vectors of different dimensions never collide.
        return hashes >> 20 << 20 | vectors.shape[1]

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row vector's random-hyperplane sign bits, packed into bytes."""
        *_, hyperplanes = _generate_lsh_tables(self, vectors.shape[1])
        return np.packbits(_normalize_vectors(vectors) @ hyperplanes > 0, axis=1)


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    seed: int = 42,
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if their ``embedding`` values have a double-precision cosine similarity of
    at least ``min_cosine``. Each such pair is found with probability at least ``recall`` for any
    input size, and exact duplicates are always found. ``component_id`` is the smallest ``vec_id``
    in the connected component, and that row is kept.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has
    a null ``vec_id``. Vectors of different dimensions are never linked. Repeated rows count as
    exact duplicates, and different vectors with the same ``vec_id`` share their links. Other
    columns are ignored, and empty input returns an empty result.
    """
    is_valid = F.isnotnull("vec_id") & _is_finite_nonzero("embedding")
    rows = embeddings.select(
        F.col("vec_id").cast(LONG), F.when(is_valid, F.col("embedding")).alias("vector")
    )
    # Join results back on a 128-bit digest to avoid shuffling the vectors again.
    digest = F.struct(*[F.xxhash64(F.lit(salt), "vector") for salt in range(2)])
    rows = rows.withColumn("digest", F.when(F.isnotnull("vector"), digest))
    deduplicated = summarize_groups(rows, ["digest", "vector"], node=F.min("vec_id"))
    deduplicated = materialize(
        deduplicated.withColumn("id", F.monotonically_increasing_id())
    )
    tables = HashTables.for_search(deduplicated.count(), min_cosine, recall, seed)

    vectors = deduplicated.dropna().select(
        "id", "node", "vector", F.col(GROUP_ROWS).alias("copies")
    )
    candidates = _find_candidates(vectors.select("id", "vector"), tables).join(
        vectors, "id"
    )
    edges = materialize(_verify_candidates(candidates, tables, min_cosine))
    link_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_nodes = link_counts.join(connected_components(edges), "node", "left")
    labelled = deduplicated.drop("id", "vector").join(linked_nodes, "node", "left")

    is_invalid = F.isnull("digest")
    n_links = F.when(is_invalid, 0).otherwise(
        F.col(GROUP_ROWS) - 1 + F.zeroifnull("partners")
    )
    component = F.when(is_invalid, F.col("vec_id")).otherwise(
        F.coalesce("component", "node")
    )
    return join_groups(
        rows.drop("vector"), labelled, ["digest"], spread_by="vec_id"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector_col, lambda value: value != 0)


def _find_candidates(vectors: DataFrame, tables: HashTables) -> DataFrame:
    """Return the tiles in which each ``id`` may have a new link, along with its ``side``.

    The ``company`` column identifies a cluster of vectors connected by similar sketches within a
    tile. Near-duplicates form the same cluster in most tables, so only the first is kept.
    """

    def hash_vectors(vector_array: pa.ListArray) -> list[pa.Array]:
        values, bounds = flatten(vector_array)
        matrices = [
            _to_scaled_matrix(values, bounds, *span)
            for span in pairwise(run_bounds(np.diff(bounds)))
        ]
        buckets = np.concatenate([tables.buckets(matrix) for matrix in matrices])
        sketches = [
            sketch.tobytes()
            for matrix in matrices
            for sketch in tables.sketches(matrix)
        ]
        offsets = np.arange(len(bounds)) * tables.tables
        return [pa.ListArray.from_arrays(offsets, buckets.ravel()), pa.array(sketches)]

    hash_schema = schema_of(buckets=ArrayType(LONG), sketch=BinaryType())
    hashed = with_computed_columns(
        vectors, ["vector"], hash_vectors, hash_schema, dropping=["vector"]
    )
    postings = hashed.select(
        "id", "sketch", F.posexplode("buckets").alias("table", "bucket")
    )
    tiled = partition_into_tiles(postings, _BLOCK_ROWS).withColumn(
        "id_hash", F.xxhash64("id")
    )
    key_cols = ["id", *TILE, "side"]

    def cluster_sketches(batches: Batches) -> Batches:
        for tiles in rebatch_by_group(batches, TILE, 2 * _BLOCK_ROWS):
            pairs = _find_similar_sketch_pairs(tiles, tables.max_flips)
            roots = spanning_forest(np.arange(len(tiles)), *pairs)
            cluster_hashes = np.zeros(len(tiles), np.int64)
            np.add.at(cluster_hashes, roots, tiles["id_hash"].to_numpy())
            members = tiles.select(key_cols).append_column(
                "company", pa.array(cluster_hashes[roots])
            )
            yield members.take(np.unique(pairs))

    schema = StructType([*tiled.select(*key_cols).schema, *schema_of(company=LONG)])
    clustered = map_batches(tiled, cluster_sketches, schema)
    return keep_first(clustered, ["id", "company"], order_by="table").drop("company")


def _find_similar_sketch_pairs(tiles: pa.RecordBatch, max_flips: int) -> np.ndarray:
    """Return row pairs within each tile whose sketches differ in at most ``max_flips`` bits."""
    bits = np.unpackbits(np.frombuffer(b"".join(as_bytes(tiles["sketch"])), np.uint8))
    signs = 2 * bits.reshape(len(tiles), -1).astype(np.float32) - 1
    side = tiles["side"].to_numpy()
    # The cosine similarity of sign vectors decreases linearly with their Hamming distance.
    min_cosine = 1 - (2 * max_flips + 1) / _SKETCH_BITS
    pairs = [
        start + _find_similar_pairs(signs[start:end], side[start:end], min_cosine)
        for start, end in pairwise(group_bounds(tiles, TILE))
        if end - start > 1
    ]
    return np.concatenate([_NO_PAIRS, *pairs], axis=1)


def _verify_candidates(
    candidates: DataFrame, tables: HashTables, min_cosine: float
) -> DataFrame:
    """Return spanning-forest edges and partial link counts (``partners``) for verified matches."""
    schema = schema_of(node=LONG, neighbour=LONG, partners=LONG)

    def build_edges(batches: Batches) -> Batches:
        for tiles in rebatch_by_group(batches, TILE, 2 * _BLOCK_ROWS):
            left, right = _find_new_links(tiles, tables, min_cosine)
            if len(left):
                nodes = tiles["node"].to_numpy()
                row_counts = tiles["copies"].to_numpy()
                link_counts = np.zeros(len(nodes), np.int64)
                np.add.at(link_counts, left, row_counts[right])
                np.add.at(link_counts, right, row_counts[left])
                columns = [nodes, spanning_forest(nodes, left, right), link_counts]
                yield pa.record_batch(
                    [column[link_counts > 0] for column in columns], schema.names
                )

    by_tile = candidates.drop("id").repartition(*TILE).sortWithinPartitions(*TILE)
    return map_batches(by_tile, build_edges, schema)


def _find_new_links(
    tiles: pa.RecordBatch, tables: HashTables, min_cosine: float
) -> np.ndarray:
    """Return matching row pairs within each tile that share no bucket in an earlier table.

    Each pair is therefore emitted exactly once, so no deduplication is needed.
    """
    values, bounds = flatten(tiles["vector"])
    side = tiles["side"].to_numpy()
    table_ids = tiles["table"].to_numpy()
    links = [_NO_PAIRS]
    for start, end in pairwise(group_bounds(tiles, TILE)):
        if end - start == 1:
            continue
        vectors = _to_scaled_matrix(values, bounds, start, end)
        pairs = _find_similar_pairs(vectors, side[start:end], min_cosine)
        if pairs.size:
            for buckets in tables.buckets(vectors).T[: table_ids[start]]:
                pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
            links.append(start + pairs)
    return np.concatenate(links, axis=1)


def _find_similar_pairs(
    vectors: np.ndarray, side: np.ndarray, min_cosine: float
) -> np.ndarray:
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    sq_norms = np.square(vectors).sum(axis=1)
    cosines = (
        vectors[left]
        @ vectors[right].T
        / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
    )
    rows, columns = np.nonzero(cosines >= min_cosine)
    pairs = np.array([left[rows], right[columns]])
    return pairs if side[0] else pairs[:, rows < columns]


def _to_scaled_matrix(
    values: np.ndarray, bounds: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    vectors = (
        values[bounds[start] : bounds[end]].reshape(end - start, -1).astype(np.float64)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


@lru_cache(maxsize=8)
def _generate_lsh_tables(tables: HashTables, dimensions: int) -> tuple[np.ndarray, ...]:
    """Generate the projection directions, shifts, hash weights and sketch hyperplanes."""
    rng = np.random.default_rng([tables.seed, dimensions])
    count = tables.tables * tables.projections
    directions = _quantize(rng.standard_normal((dimensions, count)))
    shifts = rng.random(count)
    weights = rng.integers(-(2**63), 2**63, count)
    return (
        directions,
        shifts,
        weights,
        _quantize(rng.standard_normal((dimensions, _SKETCH_BITS))),
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return _quantize(vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True)))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _GRID) * _GRID


def _collision_probability(distance: float, width: float) -> float:
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


def _max_hamming_distance(cosine: float, miss_prob: float) -> int:
    """Return the Hamming distance exceeded with probability at most ``miss_prob`` at ``cosine``."""
    flip_prob = math.acos(cosine) / math.pi
    bits = _SKETCH_BITS
    pmf = [
        math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
        for n in range(bits, 0, -1)
    ]
    return sum(tail_prob > miss_prob for tail_prob in accumulate(pmf))
