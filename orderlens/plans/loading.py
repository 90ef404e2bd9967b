"""Jobs that merge new data into stored tables. Reuse an ``output_dir`` to load incrementally."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.loading.clean_store import CleanOrderStore
from orderlens.loading.corrected_store import CorrectedOrderStore, RevenueSummaryStore
from orderlens.loading.order_files import FileQualityGate, OrderFileStore
from orderlens.plans.job import job, read_raw
from orderlens.repair.corrections import clean_changes
from orderlens.sources.datasets import write_dataset
from orderlens.sources.tables import read_table
from orderlens.workspace import output_folder


@job
def ingest_order_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest order files from ``csv_dir`` or ``order_file_lines`` and quarantine invalid lines."""
    store = OrderFileStore(spark, output_folder(spark, output_dir))
    store.load(csv_dir or read_table(spark, data_dir, "order_file_lines"))
    return store.outcomes()


@job
def file_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Audit each order file, accept those that pass and quarantine the rest."""
    gate = FileQualityGate(spark, output_folder(spark, output_dir))
    gate.inspect(csv_dir or read_table(spark, data_dir, "order_file_lines"))
    return gate.verdicts()


@job
def load_clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge one batch of raw orders into the stored clean table."""
    store = CleanOrderStore(spark, output_folder(spark, output_dir))
    store.load(read_raw(spark, data_dir))
    return store.read()


@job
def merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to a stored copy of the order table."""
    store = CorrectedOrderStore(spark, output_folder(spark, output_dir))
    store.add_orders(read_raw(spark, data_dir))
    store.apply(read_table(spark, data_dir, "order_corrections"))
    return store.read()


@job
def clean_export_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the rows of the clean export that corrections insert, update or delete."""
    corrections = read_table(spark, data_dir, "order_corrections")
    changes = clean_changes(read_raw(spark, data_dir), corrections)
    written = write_dataset(
        changes, f"{output_folder(spark, output_dir)}/clean_export_changes"
    )
    return written.select(
        "row_id", "change_kind", "old_month", "new_month", "old_revenue", "new_revenue"
    )


@job
def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate stored revenue by month and region after corrections, and return the deltas."""
    store = RevenueSummaryStore(spark, output_folder(spark, output_dir))
    store.restate(
        read_raw(spark, data_dir), read_table(spark, data_dir, "order_corrections")
    )
    return store.movements()
