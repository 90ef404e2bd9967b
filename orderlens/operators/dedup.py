"""Deduplication by key, keeping the first row. Keys are compared with null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import (
    GROUP_ROWS,
    KeyBloomFilter,
    join_groups,
    summarize_groups,
)
from orderlens.schema import TRANSACTION_KEY


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = TRANSACTION_KEY,
    order_by: str = "row_id",
    summed: Sequence[str] = (),
    repeats_only: bool = False,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key; ``order_by`` must be unique and non-null.

    Columns in ``summed`` are summed per key instead. Using an aggregate rather than a window lets
    Spark combine duplicates before the shuffle and prune unused columns.

    ``repeats_only`` returns the same rows, but shuffles only the key hashes and then the rows
    whose key may be duplicated, at the cost of scanning ``df`` three times.
    """
    if repeats_only:
        duplicate_filter = KeyBloomFilter(df, keys, only_repeated=True)
        return duplicate_filter.rework(
            df, lambda rows: keep_first(rows, keys, order_by, summed)
        )

    def aggregate_column(name: str) -> Column:
        if name in summed:
            return F.sum(name)
        return F.min(name) if name == order_by else F.min_by(name, order_by)

    aggregates = [
        aggregate_column(name).alias(name) for name in df.columns if name not in keys
    ]
    # String values force a sort-based aggregate, which is only fast if the keys differ in their
    # first eight bytes. Order IDs share a prefix, so group by a hash first.
    return df.groupBy(F.hash(*keys), *keys).agg(*aggregates).select(*df.columns)


def mark_duplicates(
    df: DataFrame,
    keys: Sequence[str] = TRANSACTION_KEY,
    order_by: str = "row_id",
    flag: str = "is_duplicate",
) -> DataFrame:
    """Flag every row after the first for each key as a duplicate.

    Only duplicated keys are joined back, and rows of a skewed key stay spread across partitions.
    """
    duplicates = summarize_groups(df, keys, _first=F.min(order_by)).filter(
        F.col(GROUP_ROWS) > 1
    )
    # The input may already have a group size column from an earlier step.
    renamed = df.withColumnRenamed(GROUP_ROWS, "_own_size")
    is_dup = (F.col(order_by) > F.col("_first")).eqNullSafe(True)
    flagged = join_groups(renamed, duplicates, keys, spread_by=order_by).withColumn(
        flag, is_dup
    )
    return flagged.drop(GROUP_ROWS, "_first").withColumnRenamed("_own_size", GROUP_ROWS)
