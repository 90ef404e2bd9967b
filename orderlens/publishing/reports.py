"""Writers for the quality report, the revenue report and the full combined report."""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import decimals_as_doubles, net_revenue, total
from orderlens.publishing.exports import export_clean, export_raw
from orderlens.publishing.status import publishing, require_complete
from orderlens.quality.audit import (
    PASS_SCORE,
    audit_metrics,
    audit_tables,
    metric_table,
    with_score,
)
from orderlens.quality.cleaning import clean_orders
from orderlens.quality.rules import PASS
from orderlens.sales import summary
from orderlens.sales.breakdowns import revenue_breakdowns
from orderlens.schema import LONG, RAW_ORDERS, REVENUE, TEXT, schema_of
from orderlens.session import run_concurrently
from orderlens.sources.datasets import read_dataset, require_format, write_dataset
from orderlens.sources.tables import read_with_schema, with_null_row
from orderlens.workspace import materialize

_CONTENTS = schema_of(section=TEXT, table_name=TEXT, row_count=LONG, revenue=REVENUE)
_RAW, _CLEAN = "raw_data", "clean_data"
# Maps each table in the full report to its section.
_SECTIONS = {
    _RAW: "raw",
    "quality_summary": "quality",
    "missing_profile": "quality",
    "rule_violations": "quality",
    "duplicate_report": "quality",
    "clean_summary": "quality",
    "sales_kpis": "sales",
    "monthly_revenue": "sales",
    "top_customers": "sales",
    "region_performance": "sales",
    "product_performance": "sales",
    _CLEAN: "clean",
}

Tables = dict[str, DataFrame]


class LowQualityError(RuntimeError):
    """Raised when the quality score is below the threshold."""


@dataclass(frozen=True)
class QualityReport:
    """The persisted audit table, its score (None for empty input) and whether it passed."""

    table: DataFrame
    score: Decimal | None
    passed: bool


def write_quality_report(
    raw: DataFrame, path: str, threshold: float = PASS_SCORE
) -> QualityReport:
    """Compute and write all audit metrics without cleaning or exporting the orders."""
    metrics = materialize(audit_metrics(raw))
    score_row = with_score(metrics, threshold).first()
    table = write_dataset(metric_table(metrics), path)
    return QualityReport(table, score_row.quality_score, score_row.status == PASS)


def write_revenue_report(raw: DataFrame, path: str) -> DataFrame:
    """Clean the orders once and write the revenue report, partitioned by breakdown."""
    return write_dataset(
        revenue_breakdowns(clean_orders(raw)), path, split_by=["breakdown"]
    )


def publish_report_from(
    spark: SparkSession, input_path: str, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw orders from Parquet and publish the full report."""
    return publish_report(
        read_with_schema(spark, input_path, RAW_ORDERS), folder, file_format
    )


def publish_report(
    raw: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Run ``publish_tables`` and return the report manifest."""
    publish_tables(raw, folder, file_format)
    return report_contents(raw.sparkSession, folder)


def publish_tables(raw: DataFrame, folder: str, file_format: str = "parquet") -> Tables:
    """Write the raw, quality, sales and clean tables to ``folder/<section>/<table>``.

    The orders are audited once and cleaned once, from one listing of the input files, and the six
    summaries roll up from two aggregates. The status is ``running`` from before the first write
    until the last table has been read back, so an interrupted run is never mistaken for a complete
    report. Returns the tables read back from storage, keyed by name.
    """
    require_format(file_format)
    with publishing(raw.sparkSession, folder):
        tables = _write_tables(raw, folder, file_format)
        write_dataset(_summarize_tables(tables), f"{folder}/contents")
    return tables


def report_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed report's manifest: row counts per table and revenue for both exports."""
    require_complete(spark, folder)
    return read_dataset(spark, f"{folder}/contents", _CONTENTS)


def _write_tables(raw: DataFrame, folder: str, file_format: str) -> Tables:
    spark = raw.sparkSession

    def get_table_path(name: str) -> str:
        return f"{folder}/{_SECTIONS[name]}/{name}"

    def write_concurrently(*tasks: Callable[[], Tables]) -> Tables:
        return reduce(
            operator.or_, run_concurrently(spark, dict(enumerate(tasks))).values()
        )

    def write_table(name: str, df: DataFrame) -> Tables:
        return {
            name: write_dataset(
                decimals_as_doubles(df), get_table_path(name), file_format
            )
        }

    def write_derived(
        derive: Callable[[DataFrame], Tables], aggregate: DataFrame
    ) -> Tables:
        tables = derive(materialize(aggregate))
        return write_concurrently(
            *[partial(write_table, name, df) for name, df in tables.items()]
        )

    def write_clean() -> Tables:
        clean = export_clean(clean_orders(raw), get_table_path(_CLEAN), file_format)
        dimension_totals = summary.sales_totals(clean, "month", "region", "product")
        customer_totals = summary.sales_totals(clean, "customer_id")
        return {_CLEAN: clean} | write_concurrently(
            partial(write_derived, summary.summaries_of_cells, dimension_totals),
            partial(write_derived, summary.summaries_of_customers, customer_totals),
        )

    return write_concurrently(
        write_clean,
        lambda: write_derived(audit_tables, audit_metrics(raw)),
        lambda: {_RAW: export_raw(raw, get_table_path(_RAW), file_format)},
    )


def _summarize_tables(tables: Tables) -> DataFrame:
    def tag_rows(name: str) -> DataFrame:
        revenue = net_revenue() if name in (_RAW, _CLEAN) else F.lit(None)
        rows = with_null_row(
            tables[name].select(F.lit(1).alias("row"), revenue.alias("revenue"))
        )
        return rows.select(F.lit(_SECTIONS[name]), F.lit(name), "*")

    revenue = F.when(F.col("table_name").isin(_RAW, _CLEAN), total("revenue")).cast(
        REVENUE
    )
    return (
        reduce(DataFrame.union, map(tag_rows, tables))
        .toDF("section", "table_name", "row", "revenue")
        .groupBy("section", "table_name")
        .agg(F.count("row").alias("row_count"), revenue.alias("revenue"))
    )
