"""Skew-resistant pairwise comparison within hash buckets of any size.

Buckets above a size threshold are split into blocks, and each pair of blocks forms a tile that can
be processed independently. Every pair of rows in a bucket is compared in exactly one tile, so
buckets are never truncated. Tiles emit a spanning forest instead of their full edge list.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import GROUP_ROWS, join_groups, summarize_groups

_BUCKET = ("table", "bucket")
TILE = (*_BUCKET, "tile")


def partition_into_tiles(postings: DataFrame, block_rows: int) -> DataFrame:
    """Repartition and sort postings (with ``table``, ``bucket`` and ``id`` columns) by ``TILE``.

    Each tile has at most roughly ``2 * block_rows`` rows. Two rows in a tile should be compared if
    their ``side`` values sum to zero. ``postings`` is read twice.
    """
    large_buckets = summarize_groups(postings, _BUCKET).filter(
        F.col(GROUP_ROWS) > block_rows
    )
    n_blocks = F.coalesce(F.ceil(F.col(GROUP_ROWS) / block_rows), F.lit(1))
    block = F.pmod(F.xxhash64("id"), n_blocks)
    other_block = F.col("other_block")
    tile = F.least(block, other_block) * n_blocks + F.greatest(block, other_block)
    side = F.sign(block - other_block).cast("byte")
    return (
        join_groups(postings, large_buckets, _BUCKET, spread_by="id")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(*postings.columns, tile.alias("tile"), side.alias("side"))
        .repartition(*TILE)
        .sortWithinPartitions(*TILE)
    )


def spanning_forest(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component, given edges as row indices."""
    unique_ids, rank = np.unique(ids, return_inverse=True)
    root = np.arange(len(unique_ids))
    left, right = rank[left], rank[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return unique_ids[root[rank]]
