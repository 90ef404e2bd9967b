"""Test that buckets of any size are split into bounded tiles for pairwise comparison."""

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.llm.batches import rebatch_by_group
from orderlens.llm.tiles import partition_into_tiles


def test_skewed_bucket_tiles_are_bounded_and_cover_each_pair_once(spark, as_if_large):
    bucket = F.when(F.col("id") % 3 > 0, F.col("id") % 100).otherwise(-1)
    postings_df = spark.range(900).select(
        "id", F.lit(0).alias("table"), bucket.alias("bucket")
    )
    tiles = defaultdict(list)
    for row in partition_into_tiles(postings_df, block_rows=50).collect():
        tiles[row.bucket, row.tile].append((row.id, row.side))

    tile_pairs = (
        pair for rows in tiles.values() for pair in combinations(sorted(rows), 2)
    )
    compared_pairs = [
        (a, b) for (a, side_a), (b, side_b) in tile_pairs if side_a + side_b == 0
    ]
    all_pairs = combinations(postings_df.collect(), 2)
    assert sorted(compared_pairs) == [
        (a.id, b.id) for a, b in all_pairs if a.bucket == b.bucket
    ]
    assert max(map(len, tiles.values())) < 130


@settings(max_examples=200)
@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 5))
def test_rebatching_does_not_split_groups(keys, batch_rows, target_rows):
    keys.sort()
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, ["key"], target_rows)
    ]
    assert sum(keys_per_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
