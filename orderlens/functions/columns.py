"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key, for use in ``select``, ``agg`` or ``struct``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def build_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, map(as_column, conditions), F.lit(False))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a null-aware 64-bit hash of the key columns.

    ``xxhash64`` skips nulls, so ``('a', null)`` and ``(null, 'a')`` would otherwise collide.
    """
    return F.xxhash64(*keys, *[F.isnull(key) for key in keys])
