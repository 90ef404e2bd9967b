"""Apply late-arriving corrections to raw orders and compute the changes to the clean export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import alias_columns, build_struct
from orderlens.functions.labels import month_label
from orderlens.functions.money import net_revenue
from orderlens.operators.joins import KeyBloomFilter, join_null_safe
from orderlens.quality.cleaning import usable_orders
from orderlens.schema import EXPORTED_ORDERS, ORDER_COLUMNS, RAW_ORDERS, TRANSACTION_KEY
from orderlens.workspace import materialize

UPSERT, DELETE = "upsert", "delete"


def is_applicable() -> Column:
    """Return whether a correction has a supported ``change_type``. The result is never null."""
    return F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each ``row_id``, breaking ties by highest ``correction_id``.

    An original row has no ``issued_at`` or ``correction_id``, so any correction supersedes it.
    """
    latest = F.max_by(
        F.struct(*versions.columns), F.struct("issued_at", "correction_id")
    )
    return versions.groupBy("row_id").agg(latest.alias("latest")).select("latest.*")


def clean_changes(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the change set of clean rows that corrections add, remove or update.

    Each row has a ``row_id``, a ``change_kind`` and every export column as ``old_<name>`` and
    ``new_<name>``, null on a side where the row is not clean. An uncorrected row can also appear
    if one of its duplicates was corrected.
    """
    # A correction can change a row's transaction key, so pair the old and new versions by row_id.
    row_versions = F.array(
        build_struct(row_id="old.row_id", old="old", new=F.lit(None)),
        build_struct(row_id="new.row_id", old=F.lit(None), new="new"),
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("updated")
    )
    return (
        _changed_transactions(raw, corrections)
        .select(F.inline(row_versions))
        .filter(F.isnotnull("row_id"))
        .groupBy("row_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .select(
            "row_id",
            change_kind.alias("change_kind"),
            *_prefixed_export_columns("old"),
            *_prefixed_export_columns("new"),
        )
    )


def changed_rows(changes: DataFrame, side: str) -> DataFrame:
    """Return the export rows that a change set deletes (side ``old``) or inserts (side ``new``)."""
    excluded_kind = {"old": "added", "new": "removed"}[side]
    columns = {name: f"{side}_{name}" for name in EXPORTED_ORDERS.names}
    return changes.filter(F.col("change_kind") != excluded_kind).select(
        *alias_columns(columns)
    )


def apply_changes(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into a clean export on its unique transaction key, as it has no ``row_id``."""
    unchanged = join_null_safe(
        export, changed_rows(changes, "old"), TRANSACTION_KEY, "anti"
    )
    return unchanged.unionByName(changed_rows(changes, "new"))


def _changed_transactions(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` clean rows of each transaction where they differ.

    A single aggregation finds both rows, which avoids cleaning the table twice and diffing the
    results. Only transactions affected by corrections are shuffled.
    """
    latest = materialize(latest_versions(corrections.filter(is_applicable())))
    upserts = usable_orders(latest.filter(F.col("change_type") == UPSERT)).select(
        *RAW_ORDERS.names
    )
    originals = usable_orders(raw).select(*RAW_ORDERS.names)
    affected = KeyBloomFilter(latest, ["row_id"]).narrow(originals).union(upserts)
    originals = KeyBloomFilter(affected, TRANSACTION_KEY).narrow(originals)

    row_state = F.when(F.isnull("change_type"), "stays").otherwise("goes").alias("fate")
    versions = (
        originals.join(latest.select("row_id", "change_type"), "row_id", "left")
        .select(*RAW_ORDERS.names, row_state)
        .union(upserts.select("*", F.lit("comes")))
    )
    # row_id is the first struct field, so the minimum struct is the row with the lowest row_id.
    non_key_columns = [name for name in RAW_ORDERS.names if name not in TRANSACTION_KEY]
    first_row_by_state = {
        state: F.min(F.when(F.col("fate") == state, F.struct(*non_key_columns)))
        for state in ("stays", "goes", "comes")
    }

    def build_full_row(first_row: Column) -> Column:
        values = [first_row[name].alias(name) for name in non_key_columns]
        return F.when(first_row.isNotNull(), F.struct(*TRANSACTION_KEY, *values))

    old = F.least("stays", "goes")
    new = F.least("stays", "comes")
    return (
        versions.groupBy(*TRANSACTION_KEY)
        .agg(*alias_columns(first_row_by_state))
        .filter(~old.eqNullSafe(new))
        .select(build_full_row(old).alias("old"), build_full_row(new).alias("new"))
    )


def _prefixed_export_columns(side: str) -> list[Column]:
    order = F.col(side)
    columns = {name: order[name] for name in ORDER_COLUMNS}
    columns["revenue"] = net_revenue(
        order["quantity"], order["unit_price"], order["discount"]
    )
    columns["month"] = month_label(order["order_date"])
    return [column.alias(f"{side}_{name}") for name, column in columns.items()]
