"""Format values for display. Null values produce null labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.columns import ColumnOrName, as_column
from orderlens.functions.money import round_half_even


def count_label(count: ColumnOrName) -> Column:
    """Format a count as an integer with thousands separators, e.g. ``1,235``."""
    return F.format_number(round_half_even(count), 0)


def money_label(amount: ColumnOrName) -> Column:
    """Format an amount in whole dollars, e.g. ``$1,235`` or ``$-40``."""
    return F.concat(F.lit("$"), count_label(amount))


def percent_label(percent: ColumnOrName) -> Column:
    """Format a percentage with one decimal place, e.g. ``12.0%``."""
    return F.concat(
        round_half_even(percent, 1).cast("decimal(38,1)").cast("string"), F.lit("%")
    )


def month_label(date_col: ColumnOrName = "order_date") -> Column:
    """Format a date as its calendar month, e.g. ``2024-03``. Labels sort chronologically."""
    return F.date_format(date_col, "yyyy-MM")


def date_range_label(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Two days joined by an arrow, like ``2024-01-05 → 2024-12-31``."""
    start, end = (
        as_column(bound).cast("date").cast("string") for bound in (start_date, end_date)
    )
    return F.concat(start, F.lit(" → "), end)
