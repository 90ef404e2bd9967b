"""Many-to-one joins that handle skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import key_hash, alias_columns
from orderlens.session import broadcast_threshold, shuffle_partitions
from orderlens.workspace import materialize, materialized_bytes

GROUP_ROWS = "group_rows"
MAX_HOT_GROUPS = 50_000
# A Bloom filter has up to 2**22 words of 64 bits, and a key sets four bits in one of them.
_WORD_BITS, _BITS_PER_KEY = 22, 4


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def summarize_groups(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per key with the given aggregates and the row count in ``group_rows``."""
    return df.groupBy(*keys).agg(
        F.count("*").alias(GROUP_ROWS), *alias_columns(aggregates)
    )


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    spread_by: str = "row_id",
) -> DataFrame:
    """Add group aggregates to each row, like a window, without forcing a group into one partition.

    ``groups`` must derive from ``summarize_groups`` over the same rows, and only small groups may
    have been filtered out. It is materialized first so that its size is known, and Spark broadcasts
    it if it is small. Otherwise only the hot groups are broadcast: those larger than a quarter of
    an average partition, which bounds their number. Their rows are salted by ``spread_by``, a
    column that varies within a group, while all other rows are shuffled by key.
    """
    spark = df.sparkSession
    groups = materialize(groups)
    if materialized_bytes(groups) <= broadcast_threshold(spark):
        return join_null_safe(df, groups, keys, how)

    payload = F.struct(*[name for name in groups.columns if name not in keys])
    hot_group_limit = min(4 * shuffle_partitions(spark), MAX_HOT_GROUPS)
    is_hot = (
        F.col(GROUP_ROWS) > groups.select(F.sum(GROUP_ROWS) / hot_group_limit).scalar()
    )
    hot_groups = groups.filter(is_hot).select(*keys, payload.alias("_hot"))
    all_groups = groups.select(
        key_hash(keys).alias("_route"), *keys, payload.alias("_rest")
    )

    salt = F.when(F.isnull("_hot"), key_hash(keys)).otherwise(F.xxhash64(spread_by))
    salted = join_null_safe(df, F.broadcast(hot_groups), keys, "left").withColumn(
        "_route", salt
    )
    joined = join_null_safe(salted, all_groups, ["_route", *keys], "left")
    joined = joined.withColumn("_group", F.coalesce("_hot", "_rest"))
    if how == "inner":
        joined = joined.filter(F.isnotnull("_group"))
    return joined.select(*df.columns, "_group.*")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str = "row_id"
) -> DataFrame:
    """Left-join ``df`` to a lookup table of any size with one row per key. Null keys never match.

    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    values_by_key = summarize_groups(df, keys).join(lookup_df, list(keys), "left")
    return join_groups(df, values_by_key, keys, spread_by=spread_by).drop(GROUP_ROWS)


class KeyBloomFilter:
    """Bloom filter that prunes a large table to the keys of ``keys_df`` without shuffling it.

    Only non-zero words are built and broadcast, so the size grows with the number of distinct keys
    up to a fixed limit. False positives are possible, but always include every row of a key. The
    false positive rate is about 1 in 200 at 16 million keys, and negligible at one million.

    With ``only_repeated``, only keys that are duplicated in ``keys_df`` are added. Finding them
    shuffles all key hashes, so that filter is materialized eagerly.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], only_repeated: bool = False
    ):
        hashes = keys_df.select(key_hash(keys).alias("_hash"))
        if only_repeated:
            hashes = summarize_groups(hashes, ["_hash"]).filter(F.col(GROUP_ROWS) > 1)
        word_index, mask = _word_and_bits(F.col("_hash"))
        words = hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        word_index, mask = _word_and_bits(key_hash(keys))
        missing_bits = mask.bitwiseAND(F.bitwise_not("_bits"))
        self._words = F.broadcast(materialize(words) if only_repeated else words)
        self._may_hold = (word_index == F.col("_word")) & (missing_bits == 0)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key matches the filter, including any false positives."""
        return df.join(self._words, self._may_hold, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``narrow`` excludes."""
        return df.join(self._words, self._may_hold, "anti")

    def rework(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to matching rows and pass the rest through unchanged.

        ``transform`` must only change rows whose key was added to the filter.
        """
        return self.others(df).unionByName(transform(self.narrow(df)))


def _word_and_bits(hashed: Column) -> tuple[Column, Column]:
    positions = [
        F.shiftright(hashed, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR, [F.call_function("shiftleft", one, pos) for pos in positions]
    )
    return F.shiftrightunsigned(hashed, 64 - _WORD_BITS), mask
