"""Exact monetary arithmetic. Half-even rounding is applied as the final step."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.columns import ColumnOrName, as_column


def net_revenue(
    quantity: ColumnOrName = "quantity",
    unit_price: ColumnOrName = "unit_price",
    discount: ColumnOrName = "discount",
) -> Column:
    """Return the unrounded revenue after discount, or null if any input is null."""
    return as_column(quantity) * as_column(unit_price) * (1 - as_column(discount))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Aggregate each column with ``total``, preserving its name."""
    return [total(name).alias(name) for name in names]


def round_half_even(value: ColumnOrName, places: int = 0) -> Column:
    """Round to ``places`` decimal places using half-even (banker's) rounding."""
    return F.bround(value, places)


def divide_half_even(
    dividend: ColumnOrName, divisor: ColumnOrName, places: int = 0
) -> Column:
    """Divide integers or decimals with exact half-even rounding. Return null for a zero divisor.

    Spark rounds a high-precision decimal quotient to six places, so double rounding can treat
    0.4999999 as a tie. The rounding direction is derived from the remainder to avoid this.
    """
    scale_factor = F.lit(Decimal(10**places))
    scaled = as_column(dividend) * scale_factor
    divisor = F.nullif(divisor, F.lit(0))
    remainder = scaled % divisor
    quotient = (scaled - remainder) / divisor
    midpoint_diff = 2 * F.abs(remainder) - F.abs(divisor)
    rounds_away = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 != 0))
    adjustment = (
        F.when(~rounds_away, 0).when((scaled < 0) == (divisor < 0), 1).otherwise(-1)
    )
    return ((quotient + adjustment) / scale_factor).cast(DecimalType(38, places))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole`` to one decimal place; null if ``whole`` is 0."""
    return divide_half_even(as_column(part) * F.lit(Decimal(100)), whole, places=1)


def unrounded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole`` in double precision; null if ``whole`` is 0."""
    return 100 * F.try_divide(
        as_column(part).cast("double"), as_column(whole).cast("double")
    )


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for notebooks and charts. Apply this as the final step."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
