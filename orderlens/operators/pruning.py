"""Range predicates built from a batch's keys, for data skipping when scanning a stored table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import any_of

MAX_RANGES = 32
_DROPPED_CHARACTERS = range(2, 20, 2)


def covering_ranges(batch: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges covering every ``column`` value in the batch, even null.

    A single min/max range would skip nothing if the batch contained just one old or placeholder
    ID. Instead, values are grouped by the longest prefix that the range limit allows, and each
    group gets its own range. ``batch`` is scanned twice.
    """
    text = F.col(column).cast("string")
    prefixes = [
        F.left(text, F.length(text) - suffix_len) for suffix_len in _DROPPED_CHARACTERS
    ]
    counts = batch.agg(
        *[F.approx_count_distinct(prefix, rsd=0.2) for prefix in prefixes]
    ).first()
    prefix = next(
        (p for p, n in zip(prefixes, counts) if n <= MAX_RANGES), F.isnull(column)
    )

    # Collect bounds as strings to avoid converting dates and timestamps to Python types.
    ranges = batch.groupBy(prefix).agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    )
    data_type = batch.schema[column].dataType
    return any_of(
        (
            F.isnull(column)
            if low is None
            else F.col(column).between(
                F.lit(low).cast(data_type), F.lit(high).cast(data_type)
            )
        )
        for _, low, high in ranges.collect()
    )
