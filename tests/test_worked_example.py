"""Test the quality audit and sales summaries against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderlens.functions.money import decimals_as_doubles
from orderlens.quality import audit
from orderlens.quality.cleaning import clean_orders, rejected_orders
from orderlens.quality.rules import Check, Rule, evaluate_rules
from orderlens.sales import summary
from orderlens.schema import RAW_ORDERS
from tests.support import make_df, order, collect_tuples

ORDERS_CSV = """\
1,O1,2024-01-05,C1,Laptop,North,2,1000.00,0.10,Completed
2,O1,2024-01-05,C1,Laptop,North,2,1000.00,0.10,Completed
3,O1,2024-02-09,C1,Laptop,South,2,1000.00,0.20,Pending
4,O1,2024-02-29,C2,Mouse,South,1,81.00,0.00,Cancelled
5,O2,2024-03-01,,Phone,East,1,700.00,0.00,Completed
6,O2,2024-03-01,,Phone,East,1,700.00,0.00,Completed
7,O3,2024-03-02,C3,Tablet,West,3,,0.05,Completed
8,O4,2024-04-10,C3,Monitor,,1,400.00,0.00,Completed
9,O4,2024-04-10,C3,Monitor,East,1,400.00,0.00,Completed
10,O5,2024-05-01,C4,Webcam,West,0,130.00,0.00,Completed
11,O6,2024-05-02,C4,Webcam,,-5,-99.00,0.00,Pending
12,O7,2024-06-01,C5,Headset,Central,1,0.00,0.00,Completed
13,O8,2024-06-02,C5,Headset,Central,,200.00,0.00,Completed
14,O9,2024-12-31,C6,Laptop,Central,2,900.00,0.00,Pending
15,O10,2024-07-04,C7,Keyboard,West,1,150.00,0.25,Completed
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("example") / "orders.csv"
    path.write_text(ORDERS_CSV)
    return spark.read.csv(str(path), RAW_ORDERS)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_orders(raw)


def figures(df, *columns):
    return collect_tuples(decimals_as_doubles(df), *columns)


def test_quality_score_penalizes_each_violation(raw):
    assert figures(audit.quality_summary(raw)) == [(15, 5, 2, 4, 4, 26.7, "FAIL")]
    assert figures(audit.run_summary(raw)) == [(15, 5, 26.7)]


def test_required_columns_keys_and_threshold_are_configurable(raw):
    summary_df = audit.quality_summary(
        raw, required=["quantity"], keys=["order_id"], threshold=46.7
    )
    assert figures(summary_df) == [(15, 1, 2, 5, 7, 46.7, "PASS")]


def test_violations_are_counted_independently_per_check(raw):
    columns = ("rule", "violations", "pct", "severity", "status")
    assert figures(audit.missing_profile(raw), *columns) == [
        ("customer_id", 2, 13.3, "HIGH", "FAIL"),
        ("unit_price", 1, 6.7, "HIGH", "FAIL"),
        ("region", 2, 13.3, "HIGH", "FAIL"),
    ]
    assert figures(audit.rule_violations(raw), *columns) == [
        ("non_positive_quantity", 2, 13.3, "HIGH", "FAIL"),
        ("zero_quantity", 1, 6.7, "MEDIUM", "WARN"),
        ("negative_unit_price", 1, 6.7, "HIGH", "FAIL"),
    ]
    assert figures(audit.duplicate_report(raw), *columns) == [
        ("duplicate_rows", 4, 26.7, "MEDIUM", "WARN"),
        ("duplicate_order_ids", 5, 33.3, "MEDIUM", "WARN"),
    ]


def test_only_validity_rules_keep_their_status_without_violations(spark):
    valid_df = make_df(spark, [order(1)])
    assert collect_tuples(audit.missing_profile(valid_df), "status") == [("PASS",)] * 3
    assert collect_tuples(audit.duplicate_report(valid_df), "status") == [("PASS",)] * 2
    assert collect_tuples(audit.rule_violations(valid_df), "status") == [
        ("FAIL",),
        ("WARN",),
        ("FAIL",),
    ]


def test_custom_rules_run_on_any_dataframe(spark):
    rule = Rule(Check("odd", "LOW", action="Add one."), F.col("id") % 2 == 1)
    assert figures(evaluate_rules(spark.range(8), [rule])) == [
        ("odd", 4, 50.0, "LOW", "PASS", None, "Add one.")
    ]
    assert evaluate_rules(spark.range(8), []).collect() == []


def test_cleaning_filters_before_deduplicating(raw, clean):
    assert sorted(row.row_id for row in clean.collect()) == [1, 4, 9, 14, 15]
    duplicates_df = audit.row_flags(raw).filter("is_duplicate")
    assert sorted(row.row_id for row in duplicates_df.collect()) == [2, 3, 6, 9]


def test_every_rejected_row_has_a_reason(raw):
    assert sorted(
        collect_tuples(rejected_orders(raw), "row_id", "reason", "kept_row_id")
    ) == [
        (2, "duplicate", 1),
        (3, "duplicate", 1),
        *[(row_id, "missing_value", None) for row_id in (5, 6, 7, 8)],
        (10, "bad_quantity", None),
        (11, "missing_value", None),
        (12, "bad_price", None),
        (13, "bad_quantity", None),
    ]


def test_sales_summary_and_kpis(clean):
    assert figures(summary.clean_summary(clean)) == [
        (
            5,
            4194,
            839,
            5,
            date(2024, 1, 5),
            date(2024, 12, 31),
            "2024-01-05 → 2024-12-31",
        )
    ]
    assert figures(summary.sales_kpis(clean)) == [
        (4194, 5, 839, "Central", "$4,194", "5", "$839")
    ]
    assert collect_tuples(summary.top_group(clean, by="customer_id")) == [("C1",)]


def test_monthly_revenue_sorts_by_month_and_rounds_half_to_even(clean):
    assert figures(summary.monthly_revenue(clean)) == [
        ("2024-01", 1800),
        ("2024-02", 81),
        ("2024-04", 400),
        ("2024-07", 112),
        ("2024-12", 1800),
    ]


def test_rankings_sort_by_revenue_descending_then_name(clean):
    assert figures(summary.region_performance(clean)) == [
        ("Central", 1800, 1, 1800, 42.9),
        ("North", 1800, 1, 1800, 42.9),
        ("East", 400, 1, 400, 9.5),
        ("West", 112, 1, 112, 2.7),
        ("South", 81, 1, 81, 1.9),
    ]
    assert figures(summary.product_performance(clean)) == [
        ("Laptop", 3600, 4, 85.8),
        ("Monitor", 400, 1, 9.5),
        ("Keyboard", 112, 1, 2.7),
        ("Mouse", 81, 1, 1.9),
    ]


def test_top_customers_share_is_relative_to_total_revenue(clean):
    assert figures(summary.top_customers(clean, k=2)) == [
        (1, "C1", 1800, 42.9, "42.9%"),
        (2, "C6", 1800, 42.9, "42.9%"),
    ]


def test_regions_sort_by_unrounded_revenue(spark):
    orders = [
        order(1, region="A", unit_price=10.1),
        order(2, region="B", unit_price=10.2),
    ]
    regions_df = summary.region_performance(clean_orders(make_df(spark, orders)))
    assert figures(regions_df, "region", "revenue") == [("B", 10), ("A", 10)]


def test_summaries_handle_nulls_in_unvalidated_columns(spark):
    february = date(2024, 2, 1)
    orders = [
        order(1, unit_price=100, discount=None),
        order(2, order_date=None, product="Phone", region="South", unit_price=200),
        order(
            3,
            order_id=None,
            order_date=february,
            product=None,
            region="South",
            quantity=30,
        ),
    ]
    clean_df = clean_orders(make_df(spark, orders))
    assert figures(summary.clean_summary(clean_df))[0][:3] == (3, 500, 250)
    assert figures(summary.monthly_revenue(clean_df)) == [
        ("2024-01", 0),
        ("2024-02", 300),
    ]
    assert figures(summary.region_performance(clean_df)) == [
        ("South", 500, 1, 250, 100.0),
        ("North", 0, 1, None, 0.0),
    ]
    assert figures(summary.product_performance(clean_df)) == [
        ("Phone", 200, 1, 40.0),
        ("Mouse", 0, 1, 0.0),
    ]


def test_shares_are_null_when_total_revenue_is_zero(spark):
    orders = [order(1, discount=0.5), order(2, customer_id="C2", discount=1.5)]
    assert figures(summary.top_customers(clean_orders(make_df(spark, orders)))) == [
        (1, "C1", 5, None, None),
        (2, "C2", -5, None, None),
    ]
