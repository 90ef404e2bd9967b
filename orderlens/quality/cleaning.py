"""Filter and deduplicate orders for revenue reporting, and record why each row is rejected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.predicates import is_usable, rejection_reason
from orderlens.operators.dedup import keep_first
from orderlens.operators.joins import GROUP_ROWS, join_groups, summarize_groups
from orderlens.schema import POSITIVE_COLUMNS, REQUIRED_COLUMNS, TRANSACTION_KEY
from orderlens.sources.conform import enrich


def drop_incomplete(
    orders: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Remove rows with a null in any required column."""
    # Unlike dropna, IS NOT NULL predicates are pushed down to the scan.
    for col_name in required:
        orders = orders.filter(F.isnotnull(col_name))
    return orders


def keep_positive(
    orders: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS
) -> DataFrame:
    """Keep rows in which all the given columns are greater than zero."""
    for col_name in columns:
        orders = orders.filter(F.col(col_name) > 0)
    return orders


def usable_orders(orders: DataFrame) -> DataFrame:
    """Return orders with all required values and a positive quantity and price; keep duplicates."""
    return keep_positive(drop_incomplete(orders))


def clean_orders(raw: DataFrame, repeats_only: bool = False) -> DataFrame:
    """Return the first usable row per transaction, with ``revenue`` and ``month`` added.

    Filtering runs before deduplication, so a later duplicate is kept if the first lacks a region.
    ``repeats_only`` trades two more scans for a much smaller shuffle, as in ``keep_first``.
    """
    return enrich(keep_first(usable_orders(raw), repeats_only=repeats_only))


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Return rows removed by cleaning, with a ``reason`` and, for duplicates, ``kept_row_id``."""
    unusable = raw.filter(~is_usable()).withColumn("reason", rejection_reason())

    usable = usable_orders(raw)
    transactions = summarize_groups(
        usable, TRANSACTION_KEY, kept_row_id=F.min("row_id")
    )
    duplicates = (
        join_groups(
            usable, transactions.filter(F.col(GROUP_ROWS) > 1), TRANSACTION_KEY, "inner"
        )
        .filter(F.col("row_id") > F.col("kept_row_id"))
        .select(*raw.columns, F.lit("duplicate").alias("reason"), "kept_row_id")
    )
    return unusable.unionByName(duplicates, allowMissingColumns=True)
