"""As-of join that matches each row to the latest history record on or before its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import (
    GROUP_ROWS,
    MAX_HOT_GROUPS,
    join_null_safe,
    summarize_groups,
)
from orderlens.session import shuffle_partitions
from orderlens.workspace import materialize

_BUCKETS_PER_TASK = 16


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tie_break: str,
) -> DataFrame:
    """Add the columns of the latest ``history`` record with the same keys, as of ``date_col``.

    Both sides must have ``keys`` and ``date_col``. Among records with the same date, the one with
    the highest ``tie_break`` is used. Nulls never match, and unmatched rows get nulls.

    Both sides are unioned and shuffled once into a window per key, which avoids a range join and
    keeps each key's rows together. A skewed key is salted across several buckets, each with a copy
    of its history (at most one record per day). ``df`` needs a ``row_id`` and is scanned twice.
    """
    keys_and_date = [*keys, date_col]
    payload = F.struct(*[name for name in history.columns if name not in keys_and_date])
    daily_history = (
        history.dropna(subset=keys_and_date)
        .groupBy(*keys_and_date)
        .agg(F.max_by(payload, tie_break).alias("_entry"))
    )
    skewed_keys = F.broadcast(_find_skewed_keys(df, keys))
    num_buckets = F.coalesce("_lanes", F.lit(1))
    salted = join_null_safe(df, skewed_keys, keys, "left").select(
        *df.columns, F.pmod(F.xxhash64("row_id"), num_buckets).alias("_lane")
    )
    daily_history = daily_history.join(skewed_keys, list(keys), "left").select(
        *daily_history.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_lane")
    )

    window = Window.partitionBy(*keys, "_lane").orderBy(date_col, "_is_row")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        salted.unionByName(daily_history, allowMissingColumns=True)
        .withColumn("_is_row", F.isnull("_entry"))
        .withColumn("_entry", F.last("_entry", ignorenulls=True).over(running_window))
        .filter("_is_row")
        .select(*df.columns, "_entry.*")
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the few keys that need multiple salt buckets, with the bucket count in ``_lanes``."""
    key_counts = materialize(summarize_groups(df, keys))
    total_buckets = min(
        _BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession), MAX_HOT_GROUPS
    )
    rows_per_bucket = key_counts.select(
        F.ceil(F.sum(GROUP_ROWS) / total_buckets)
    ).scalar()
    num_buckets = F.ceil(F.col(GROUP_ROWS) / rows_per_bucket).alias("_lanes")
    return key_counts.select(*keys, num_buckets).filter(F.col("_lanes") > 1)
