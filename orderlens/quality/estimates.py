"""Sketch-based quality estimates for very large order tables, in one scan with no row shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import key_hash, alias_columns
from orderlens.functions.money import total, sum_columns
from orderlens.quality.audit import (
    invalid_rows,
    missing_rows,
    total_records,
    with_score,
)
from orderlens.schema import TRANSACTION_KEY

# 2^19 HyperLogLog registers give a standard error of 0.15%, so a 1% error is beyond six sigma.
_DISTINCT_SKETCH_BITS = 19
# Pre-merge the per-partition sketches into this many groups so no single task fetches them all.
_MERGE_GROUPS = 256


def approx_quality_score(raw: DataFrame) -> DataFrame:
    """Return a one-row audit, with both duplicate counts estimated to within 1% of total rows."""
    dedup_keys = {
        "duplicate_rows": TRANSACTION_KEY,
        "duplicate_order_ids": ["order_id"],
    }
    sketches = {
        name: F.hll_sketch_agg(key_hash(key), _DISTINCT_SKETCH_BITS)
        for name, key in dedup_keys.items()
    }
    partial_aggs = raw.groupBy(_merge_group()).agg(
        total_records(), missing_rows(), invalid_rows(), *alias_columns(sketches)
    )

    def estimate_duplicates(sketch_col: str) -> Column:
        distinct_count = F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
        return F.greatest(total("total_records") - distinct_count, F.lit(0))

    counts = partial_aggs.agg(
        *sum_columns(["total_records", "missing_rows", "invalid_rows"]),
        *alias_columns({name: estimate_duplicates(name) for name in dedup_keys}),
    )
    return with_score(counts).drop("status")


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = ("order_id", "customer_id", "product"),
    min_support: float = 0.002,
) -> DataFrame:
    """Find the non-null heavy hitters in each column, with their estimated row counts.

    Every value whose fraction of rows is at least ``min_support`` is returned, and none below half
    of that. A Misra-Gries sketch with ``m`` counters is off by at most ``3.5 / m`` of the rows,
    regardless of row order, so the sketch is sized for an error below a fifth of ``min_support``.
    """
    num_counters = F.lit(math.ceil(20 / min_support))
    top_k = F.lit(math.ceil(2 / min_support) + 1)
    sketches = {
        name: F.call_function(
            "approx_top_k_accumulate", F.col(name).cast("string"), num_counters
        )
        for name in columns
    }
    partial_aggs = df.groupBy(_merge_group()).agg(
        F.count("*").alias("_rows"), *alias_columns(sketches)
    )

    def estimate_top_k(sketch_col: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", F.col(sketch_col), num_counters
        )
        return F.call_function("approx_top_k_estimate", merged, top_k)

    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    top_values = partial_aggs.groupBy(F.lit("all")).agg(
        F.sum("_rows").alias("_rows"),
        *alias_columns({name: estimate_top_k(name) for name in columns}),
    )
    return (
        top_values.unpivot("_rows", list(columns), "column_name", "values")
        .select("*", F.inline("values"))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= 0.75 * min_support * F.col("_rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("frequent_value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_group")
