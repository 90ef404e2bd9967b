"""Order exports. Each overwrites its previous output and returns the data read back."""

from pyspark.sql import DataFrame

from orderlens.quality.cleaning import clean_orders, rejected_orders
from orderlens.session import run_concurrently
from orderlens.sources.conform import enrich, select_export_columns
from orderlens.sources.datasets import write_dataset
from orderlens.workspace import scratch_scope


def export_raw(raw: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write all orders, valid or not, with revenue and month as the report's audit trail."""
    return write_dataset(select_export_columns(enrich(raw)), path, file_format)


def export_clean(
    clean: DataFrame, path: str, file_format: str = "parquet", rebalance: bool = False
) -> DataFrame:
    """Write clean orders for BI tools.

    Parquet output is partitioned by month to enable partition pruning. Each task writes one file
    per month; ``rebalance`` adds a shuffle to produce fewer, evenly sized files. CSV files keep
    all eleven columns because their consumers do not support partition discovery.
    """
    partition_cols = ["month"] if file_format == "parquet" else []
    orders = select_export_columns(clean)
    if rebalance:
        orders = orders.hint("rebalance", *partition_cols)
    return write_dataset(orders, path, file_format, partition_cols)


def export_quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write rejected rows partitioned by reason, and reconcile row counts with the input."""
    tasks = {
        "quarantined": lambda: write_dataset(
            rejected_orders(raw), path, split_by=["reason"]
        ),
        "kept": clean_orders(raw).count,
        "received": raw.count,
    }
    with scratch_scope(raw.sparkSession):
        quarantined, clean_count, raw_count = run_concurrently(
            raw.sparkSession, tasks
        ).values()
    rejected_count = quarantined.count()
    if clean_count + rejected_count != raw_count:
        raise RuntimeError(
            f"{clean_count} clean and {rejected_count} quarantined rows do not add up to {raw_count} raw rows"
        )
    return quarantined
