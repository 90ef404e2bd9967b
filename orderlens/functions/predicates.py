"""Row-level predicates for the audit and cleaning steps.

The rules differ intentionally: a row with a zero price or null quantity passes the audit, but
generates no revenue, so cleaning still removes it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.columns import any_of
from orderlens.schema import REQUIRED_COLUMNS


def is_missing(required_cols: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Check whether any required column is null. Empty strings count as present."""
    return any_of(map(F.isnull, required_cols))


def is_invalid() -> Column:
    """Check for a non-positive quantity or a negative price. The result is never null."""
    return F.coalesce(
        (F.col("quantity") <= 0) | (F.col("unit_price") < 0), F.lit(False)
    )


def rejection_reason() -> Column:
    """Return the first row-level cleaning rule that the row violates, or null if it passes all."""
    return (
        F.when(is_missing(), "missing_value")
        .when(F.isnull("quantity") | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("unit_price") <= 0, "bad_price")
    )


def is_usable() -> Column:
    """Check whether the row passes all row-level cleaning rules. Duplicates are not checked."""
    return rejection_reason().isNull()
