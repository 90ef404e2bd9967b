"""Conform loosely typed order records to the order schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.columns import alias_columns
from orderlens.functions.labels import month_label
from orderlens.functions.money import net_revenue, round_half_even
from orderlens.schema import (
    DISCOUNT,
    EXPORTED_ORDERS,
    ORDER_COLUMNS,
    ORDER_TYPES,
    PRICE,
)
from orderlens.sources.tables import require_columns

_AMOUNT_TYPES = {"unit_price": PRICE, "discount": DISCOUNT}
# Wide enough to hold any price at full double precision.
_UNROUNDED_AMOUNT = DecimalType(38, 27)


def conform_orders(df: DataFrame, row_id: str = "row_id", scale: int = 2) -> DataFrame:
    """Select and cast ``row_id`` and the order columns from any source, dropping other columns.

    Prices and discounts are rounded half-even to ``scale`` decimals. Unparseable, non-finite and
    out-of-range values become null so that the audit detects them.
    """
    require_columns(df, [row_id, *ORDER_COLUMNS])
    columns = {
        name: F.col(name).try_cast(data_type) for name, data_type in ORDER_TYPES.items()
    }
    for name, decimal_type in _AMOUNT_TYPES.items():
        rounded = round_half_even(F.col(name).try_cast(_UNROUNDED_AMOUNT), scale)
        columns[name] = rounded.try_cast(
            DecimalType(_integer_digits(decimal_type) + scale, scale)
        )
    return df.select(
        F.col(row_id).cast("long").alias("row_id"), *alias_columns(columns)
    )


def nullify_invalid_amounts(df: DataFrame) -> DataFrame:
    """Null out NaN or out-of-range floating-point prices and discounts, without rounding."""
    valid_amounts = {
        name: F.when(F.abs(name) < 10 ** _integer_digits(decimal_type), F.col(name))
        for name, decimal_type in _AMOUNT_TYPES.items()
    }
    return df.withColumns(valid_amounts)


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add each order's unrounded net ``revenue``."""
    return orders.withColumn("revenue", net_revenue())


def with_month(orders: DataFrame) -> DataFrame:
    """Add a ``month`` column derived from the order date."""
    return orders.withColumn("month", month_label())


def enrich(orders: DataFrame) -> DataFrame:
    """Add the derived ``revenue`` and ``month`` columns."""
    return with_month(with_revenue(orders))


def select_export_columns(orders: DataFrame) -> DataFrame:
    """Select the eleven export columns from enriched orders, in schema order."""
    return orders.select(*EXPORTED_ORDERS.names)


def _integer_digits(decimal_type: DecimalType) -> int:
    return decimal_type.precision - decimal_type.scale
