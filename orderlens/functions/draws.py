"""Seeded random values that do not depend on partitioning, row order or task retries.

``rand(seed)`` is sensitive to all three, so these functions hash the row ID instead. The salt
identifies what a value is used for, keeping different draws for the same row independent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.columns import ColumnOrName

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


def ticket(row_id: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash the row ID, seed and salt to a uniformly distributed 64-bit integer.

    ``xxhash64`` is one-to-one on a single integer, so distinct integer IDs never collide.
    """
    return F.xxhash64(F.lit(f"{seed}:{salt}"), row_id)


def draw(row_id: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return (
        F.shiftrightunsigned(ticket(row_id, seed, salt), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )


def random_integer(low: int, high: int, uniform: Column) -> Column:
    """Return a random integer between ``low`` and ``high``, inclusive."""
    return F.floor(uniform * (high - low + 1)) + low


def random_choice(values: Sequence, uniform: Column) -> Column:
    """Select one of ``values`` with equal probability."""
    if not values:
        raise ValueError("There must be at least one value to choose from")
    return F.get(
        F.lit(list(values)), random_integer(0, len(values) - 1, uniform).cast("int")
    )


def random_date(start: str, end: str, uniform: Column) -> Column:
    """Return a random date between the ISO dates ``start`` and ``end``, inclusive."""
    min_date = date.fromisoformat(start)
    max_date = date.fromisoformat(end)
    if max_date < min_date:
        raise ValueError(f"The date range ends ({end}) before it starts ({start})")
    return F.date_add(
        F.lit(min_date),
        random_integer(0, (max_date - min_date).days, uniform).cast("int"),
    )
