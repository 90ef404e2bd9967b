"""End-to-end pipelines that publish the report from loosely typed records or synthetic data."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.draws import DEFAULT_SEED
from orderlens.publishing.reports import Tables, publish_tables
from orderlens.quality.audit import AUDIT_COUNTS
from orderlens.sources.conform import conform_orders
from orderlens.synthetic.faults import generate_dirty_orders
from orderlens.workspace import materialize, scratch_scope

# The scalar metrics of each summary table, and the grouping column of each revenue breakdown.
_SUMMARY_METRICS = {
    "quality_summary": [*AUDIT_COUNTS, "quality_score"],
    "clean_summary": [
        "clean_rows",
        "total_revenue",
        "avg_order_value",
        "unique_customers",
    ],
}
_BREAKDOWNS = {
    "monthly_revenue": "month",
    "top_customers": "customer",
    "region_performance": "region",
    "product_performance": "product",
}


@dataclass(frozen=True)
class RunResult:
    """Row counts and quality score of a pipeline run.

    ``figures`` holds the metrics read back from the report as (figure, member, amount) rows.
    """

    raw_rows: int
    clean_rows: int
    quality_score: float | None
    figures: DataFrame


def publish_records(
    records: DataFrame,
    folder: str,
    file_format: str = "parquet",
    row_id: str = "row_id",
) -> RunResult:
    """Publish the report from loosely typed records, such as those with floating-point prices.

    Records with the same ``row_id`` are redeliveries and are deduplicated. ``conform_orders`` casts
    values before any check runs, so floating-point error cannot mask duplicates.
    """
    orders = conform_orders(records, row_id).dropDuplicates(["row_id"])
    with scratch_scope(records.sparkSession):
        return _build_run_result(
            publish_tables(materialize(orders), folder, file_format)
        )


def generate_and_publish(
    price_list: DataFrame,
    folder: str,
    n: int = 500,
    seed: int = DEFAULT_SEED,
    file_format: str = "parquet",
) -> RunResult:
    """Generate ``n`` orders, inject faults and duplicates, and publish the report."""
    with scratch_scope(price_list.sparkSession):
        orders = generate_dirty_orders(price_list, n, seed)
        return _build_run_result(publish_tables(orders, folder, file_format))


def _build_run_result(tables: Tables) -> RunResult:
    metric_dfs = [
        tables[name].unpivot(F.lit("all").alias("member"), columns, "figure", "amount")
        for name, columns in _SUMMARY_METRICS.items()
    ]
    metric_dfs += [
        tables[name].select(column, F.lit(name), "revenue")
        for name, column in _BREAKDOWNS.items()
    ]
    metrics = reduce(DataFrame.union, metric_dfs).select("figure", "member", "amount")
    audit_stats, clean_stats = (tables[name].first() for name in _SUMMARY_METRICS)
    return RunResult(
        audit_stats.total_records,
        clean_stats.clean_rows,
        audit_stats.quality_score,
        metrics,
    )
