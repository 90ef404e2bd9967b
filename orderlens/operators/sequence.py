"""A skew-tolerant ``lag`` for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.draws import DEFAULT_SEED, draw
from orderlens.operators.joins import join_null_safe
from orderlens.session import shuffle_partitions

MAX_SPLIT_POINTS = 50_000


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row with the same key.

    Equivalent to ``lag``, but a large group is split across many tasks. A fixed number of rows are
    sampled as split points, so each group is split in proportion to its size. A split row ends one
    partition and is replicated to the start of the next, where it only supplies the lag value.

    ``order`` must have no ties within a key. ``df`` should be cheap to rescan.
    """
    sort_key = F.struct(*order)
    num_splits = min(8 * shuffle_partitions(df.sparkSession), MAX_SPLIT_POINTS)
    random_value = draw(F.xxhash64(*order), DEFAULT_SEED, "cut")
    splits = (
        # Without this filter, every task would send a full set of split points to the final task.
        df.filter(random_value * df.count() < 2 * num_splits)
        .orderBy(random_value, *order)
        .limit(num_splits)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )

    # Binary search for each row's partition: the number of its group's split points before it.
    indexed = join_null_safe(df, F.broadcast(splits), keys, "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(num_splits.bit_length())):
        probe = F.col("_slice") + (1 << bit)
        is_after = F.try_element_at("_cuts", probe) < sort_key
        indexed = indexed.withColumn(
            "_slice", F.when(is_after, probe).otherwise(F.col("_slice"))
        )

    is_split_point = F.try_element_at("_cuts", F.col("_slice") + 1) == sort_key
    replica_offsets = F.when(is_split_point, F.lit([0, 1])).otherwise(F.lit([0]))
    replicated = indexed.withColumn("_echo", F.explode(replica_offsets))

    window = Window.partitionBy(*keys, F.col("_slice") + F.col("_echo")).orderBy(*order)
    lags = {f"previous_{name}": F.lag(name).over(window) for name in columns}
    return (
        replicated.withColumns(lags)
        .filter(F.col("_echo") == 0)
        .drop("_cuts", "_slice", "_echo")
    )
