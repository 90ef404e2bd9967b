"""Tests for the output written by exports and reports."""

from datetime import date
from decimal import Decimal

import pytest

from orderlens.plans import publishing, quality_sql, sales_sql
from orderlens.publishing import exports, reports, runs, star_schema
from orderlens.publishing.status import UnfinishedReportError
from orderlens.schema import EXPORTED_ORDERS
from orderlens.sources.conform import enrich, select_export_columns
from orderlens.sources.datasets import read_dataset
from orderlens.synthetic.faults import generate_dirty_orders
from orderlens.synthetic.orders import demo_price_list
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_df,
    order,
    list_scratch_folders,
    fail_on_nth_call,
    collect_tuples,
    collect_sorted,
    write_tables,
)

SUMMARY_TABLES = {
    "quality/quality_summary": quality_sql.QUALITY_SUMMARY,
    "quality/missing_profile": quality_sql.MISSING_PROFILE,
    "quality/rule_violations": quality_sql.RULE_VIOLATIONS,
    "quality/duplicate_report": quality_sql.DUPLICATE_REPORT,
    "quality/clean_summary": sales_sql.CLEAN_SUMMARY,
    "sales/sales_kpis": sales_sql.SALES_KPIS,
    "sales/monthly_revenue": sales_sql.MONTHLY_REVENUE,
    "sales/top_customers": sales_sql.TOP_CUSTOMERS,
    "sales/region_performance": sales_sql.REGION_PERFORMANCE,
    "sales/product_performance": sales_sql.PRODUCT_PERFORMANCE,
}


def list_subfolders(folder):
    return sorted(path.name for path in folder.iterdir() if path.is_dir())


def test_parquet_and_csv_reports_match(spark, awkward_dir, tmp_path):
    parquet_report = publishing.publish_report(spark, awkward_dir, str(tmp_path))
    for table, sql in SUMMARY_TABLES.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/report/{table}"), awkward_dir, sql
        )

    csv_report = publishing.publish_report(spark, awkward_dir, f"{tmp_path}/csv", "csv")
    assert collect_sorted(csv_report) == collect_sorted(parquet_report)
    for table in SUMMARY_TABLES:
        expected = spark.read.parquet(f"{tmp_path}/report/{table}")
        actual = read_dataset(
            spark, f"{tmp_path}/csv/report/{table}", expected.schema, "csv"
        )
        assert collect_sorted(actual) == collect_sorted(expected)


def test_interrupted_report_is_unfinished_until_rerun(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path)
    with pytest.raises(UnfinishedReportError):
        reports.report_contents(spark, output_dir)
    reports.publish_report(make_df(spark, [order(n) for n in range(5)]), output_dir)

    new_orders = make_df(spark, [order(1), order(2, region=None)])
    fail_on_nth_call(monkeypatch, reports, "write_dataset", call=3)
    with pytest.raises(Stopped):
        reports.publish_report(new_orders, output_dir)
    with pytest.raises(UnfinishedReportError):
        reports.report_contents(spark, output_dir)

    counts = dict(
        collect_tuples(
            reports.publish_report(new_orders, output_dir), "table_name", "row_count"
        )
    )
    assert (len(counts), counts["raw_data"], counts["clean_data"]) == (12, 2, 1)


def test_quality_report_checks_score_against_threshold(spark, tmp_path):
    raw = make_df(spark, [order(0, region=None), *map(order, range(1, 5))])
    report = reports.write_quality_report(raw, f"{tmp_path}/audit")
    assert (report.score, report.passed) == (80, True)

    strict_report = reports.write_quality_report(
        raw, f"{tmp_path}/audit", threshold=80.1
    )
    assert (strict_report.passed, strict_report.table.count()) == (False, 13)


def test_export_overwrite_removes_stale_month_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for days in ([date(2023, 5, 1)], [date(2024, 1, 1), None]):
        orders = [order(n, order_date=day) for n, day in enumerate(days)]
        data_dir = write_tables(tmp_path, {"raw_orders": orders})
        publishing.export_clean(spark, data_dir, str(tmp_path))

    export_dir = tmp_path / "clean_export"
    assert list_subfolders(export_dir / "parquet") == [
        "month=2024-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    ]
    headers = {
        file.read_text().partition("\n")[0]
        for file in (export_dir / "csv").glob("*.csv")
    }
    assert headers == {",".join(EXPORTED_ORDERS.names)}
    parquet_df, csv_df = (
        read_dataset(spark, f"{export_dir}/{file_format}", EXPORTED_ORDERS, file_format)
        for file_format in ("parquet", "csv")
    )
    assert (
        collect_sorted(parquet_df) == collect_sorted(csv_df) and parquet_df.count() == 2
    )


def test_export_preserves_decimal_precision(spark, tmp_path):
    raw = make_df(
        spark,
        [order(1, quantity=10**12 + 1, unit_price="9999999999.99", discount=0.01)],
    )
    exports.export_raw(raw, f"{tmp_path}/raw")
    exported = spark.read.parquet(f"{tmp_path}/raw")
    assert exported.schema == EXPORTED_ORDERS
    assert exported.first().revenue == Decimal("9899999999999999999999.9901")


def test_outputs_are_partitioned_by_breakdown_and_reason(spark, awkward_dir, tmp_path):
    publishing.revenue_report(spark, awkward_dir, str(tmp_path))
    publishing.quarantine_orders(spark, awkward_dir, str(tmp_path))
    assert (
        spark.read.parquet(f"{tmp_path}/revenue_report/breakdown=customer").count()
        == 10
    )
    assert list_subfolders(tmp_path / "quarantined_orders") == [
        f"reason={reason}"
        for reason in ("bad_price", "bad_quantity", "duplicate", "missing_value")
    ]


def test_quarantine_export_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    rejected_orders = exports.rejected_orders
    monkeypatch.setattr(
        exports, "rejected_orders", lambda raw: rejected_orders(raw).limit(1)
    )
    raw = make_df(spark, [order(1), order(2, quantity=0), order(3, quantity=0)])
    with pytest.raises(RuntimeError, match="do not add up to 3"):
        exports.export_quarantine(raw, f"{tmp_path}/quarantine")


def test_rebalanced_export_writes_one_file_per_small_partition(spark, tmp_path):
    orders = [order(n, order_date=date(2024, n % 3 + 1, 1)) for n in range(90)]
    clean = enrich(make_df(spark, orders)).repartition(5)
    assert exports.export_clean(clean, f"{tmp_path}/out", rebalance=True).count() == 90
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_demo_pipeline_runs_end_to_end(spark, tmp_path):
    scratch_before = list_scratch_folders(spark)
    run = runs.generate_and_publish(
        demo_price_list(spark), str(tmp_path), file_format="csv"
    )
    assert list_scratch_folders(spark) == scratch_before

    metrics = {
        (metric, member): amount
        for metric, member, amount in collect_tuples(run.figures)
    }
    assert run.raw_rows == metrics["total_records", "all"] == 515
    assert (
        425 < run.clean_rows == metrics["clean_rows", "all"] < 455
        and run.quality_score > 80
    )
    by_region = [
        amount for (name, _), amount in metrics.items() if name == "region_performance"
    ]
    assert sum(by_region) == pytest.approx(metrics["total_revenue", "all"], abs=3)

    published = read_dataset(spark, f"{tmp_path}/raw/raw_data", EXPORTED_ORDERS, "csv")
    generated = select_export_columns(
        enrich(generate_dirty_orders(demo_price_list(spark)))
    )
    assert collect_sorted(published) == collect_sorted(generated)


def test_sales_join_account_version_as_of_order_date(spark, tmp_path):
    days = [date(2024, 3, 30), date(2024, 3, 31), date(2024, 4, 2), None]
    versions = [
        (1, days[1], "Typo"),
        (2, days[1], "Old"),
        (3, days[2], "New"),
        (4, None, "Draft"),
    ]
    columns = ("record_id", "valid_from", "account_name")
    tables = {
        "raw_orders": [order(n, order_date=day) for n, day in enumerate(days)],
        "crm_accounts": [
            {"customer_id": "C1", **dict(zip(columns, row))} for row in versions
        ],
        "price_list": [{"product": "Unsold", "list_price": 5}],
    }
    sales = publishing.export_star_schema(
        spark, write_tables(tmp_path, tables), str(tmp_path)
    )
    assert collect_tuples(
        sales.orderBy("row_id"), "quarter", "account_name", "valid_to", "revenue"
    ) == [
        ("2024-Q1", None, None, 10),
        ("2024-Q1", "Old", date(2024, 4, 1), 10),
        ("2024-Q2", "New", None, 10),
        (None, None, None, 10),
    ]
    for dimension, row_count in {
        "calendar": 5,
        "products": 2,
        "regions": 1,
        "customers": 3,
    }.items():
        assert (
            spark.read.parquet(f"{tmp_path}/star_schema/{dimension}").count()
            == row_count
        )


def test_referential_integrity_error_leaves_star_schema_unfinished(
    spark, tmp_path, monkeypatch
):
    build_calendar = star_schema._calendar
    monkeypatch.setattr(
        star_schema, "_calendar", lambda orders: build_calendar(orders).dropna()
    )
    lookup_tables = [
        make_df(spark, [], name) for name in ("crm_accounts", "price_list")
    ]
    clean = enrich(make_df(spark, [order(1, order_date=None)]))
    with pytest.raises(
        star_schema.ReferentialIntegrityError, match="calendar has 0 rows"
    ):
        star_schema.export_star_schema(clean, *lookup_tables, str(tmp_path))
    with pytest.raises(UnfinishedReportError):
        star_schema.read_sales(spark, str(tmp_path))
