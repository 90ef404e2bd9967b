"""Ranks and running totals that avoid sorting a whole table in a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import ColumnOrName, alias_columns, build_struct
from orderlens.functions.money import total
from orderlens.operators.joins import join_null_safe
from orderlens.session import shuffle_partitions
from orderlens.workspace import materialize


def top_ranked(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order``, with a unique ``rank`` starting at 1.

    Each task emits only its local top ``k``, and the window runs over only the final ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(k).withColumn("rank", rank)


def with_rank(
    df: DataFrame, order: Sequence[ColumnOrName], rank_col: str = "rank"
) -> DataFrame:
    """Add a global row number by ``order``, starting at 1, with a single shuffle.

    Rows are sorted into range partitions. A row's rank is its position in its partition plus the
    row counts of the preceding partitions. Only one summary row per partition is collected.
    """
    partitioned = materialize(
        df.orderBy(*order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.max("_place")).collect()
    )
    last_ranks = accumulate(row_count for _, row_count, _ in stats)
    offsets = {
        index: rank - max_id for (index, _, max_id), rank in zip(stats, last_ranks)
    }
    literals = [
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    ]
    # Building the array as one SQL string takes a single JVM call regardless of its length.
    offset = F.expr(f"array({', '.join(literals)})[_slice]")
    return partitioned.withColumn(rank_col, F.col("_place") + offset).drop(
        "_slice", "_place"
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of each amount by ``order``, restarting for each ``within`` group.

    ``order`` must have no ties; the running total of 1 is then the row's rank. Rows are split into
    range partitions of similar size. Each partition computes its own running totals, offset by the
    sum of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    keys = [*within, "_slice"]

    sums = partitioned.groupBy(*keys).agg(
        *alias_columns({n: total(a) for n, a in amounts.items()})
    )
    offset_window = Window.partitionBy(*within).orderBy("_slice")
    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = build_struct(
        **{name: F.sum(name).over(preceding_window) for name in amounts}
    )
    # Only one group can span each partition boundary, which bounds the size of this broadcast.
    offsets = sums.select(
        *keys, F.when(F.row_number().over(offset_window) > 1, offset).alias("_start")
    ).dropna(subset=["_start"])

    running_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.zeroifnull(F.col("_start")[name])
        + F.zeroifnull(F.sum(amount).over(running_window))
        for name, amount in amounts.items()
    }
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    with_offsets = join_null_safe(repartitioned, F.broadcast(offsets), keys, "left")
    return with_offsets.withColumns(running_totals).drop("_slice", "_start")
