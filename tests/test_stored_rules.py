"""Tests that quality rules stored in a table match row-by-row evaluation."""

import operator
from decimal import Decimal

import pytest

from orderlens.quality.stored_rules import evaluate_stored_rules, filter_passing_rows
from tests.support import make_df, order, collect_tuples

COMPARISONS = {
    "lt": operator.lt,
    "le": operator.le,
    "eq": operator.eq,
    "gt": operator.gt,
}


def make_rules_df(spark, rules):
    columns = ("column_name", "comparison", "threshold", "allowed_values")
    rows = [
        {"rule_name": str(index), "severity": "LOW", **dict(zip(columns, rule))}
        for index, rule in enumerate(rules)
    ]
    return make_df(spark, rows, "quality_rules")


def test_counts_violations_per_rule_in_large_rule_set(spark):
    quantities = [1, 2, 2, 700, 1499, 5000]
    rules = [
        ("quantity", op, Decimal(threshold))
        for op in COMPARISONS
        for threshold in range(1500)
    ]
    raw = make_df(
        spark, [order(n, quantity=units) for n, units in enumerate([*quantities, None])]
    )
    report = evaluate_stored_rules(raw, make_rules_df(spark, rules))
    assert sorted(collect_tuples(report, "rule_name", "violations")) == sorted(
        (str(index), sum(COMPARISONS[op](units, threshold) for units in quantities))
        for index, (_, op, threshold) in enumerate(rules)
    )


@pytest.mark.parametrize(
    "rule, expected", [(("region", "is_null"), 0), (("x", "is_null"), None)]
)
def test_evaluates_rule_on_empty_input(spark, rule, expected):
    report = evaluate_stored_rules(make_df(spark, []), make_rules_df(spark, [rule]))
    assert collect_tuples(report, "violations", "pct") == [(expected, None)]


def test_filter_keeps_only_rows_without_violations(spark):
    rules = [
        ("order_date", "is_null"),
        ("quantity", "gt", 100),
        ("quantity", "gt", 10),
        ("quantity", "eq", 7),
        ("unit_price", "lt", 1),
        ("unit_price", "lt", 5),
        ("product", "longer_than", 5),
        ("status", "not_in", None, ["Completed", "Pending", None]),
        ("status", "not_in", None, ["Completed", "Completed", "Cancelled"]),
        ("status", "gt", 0),
        ("carrier", "is_null"),
    ]
    passing = [
        {},
        {"quantity": 10},
        {"quantity": None},
        {"unit_price": 5},
        {"status": None},
    ]
    failing = [
        {"order_date": None},
        {"quantity": 11},
        {"quantity": 7},
        {"unit_price": 4},
    ]
    failing += [{"product": "Monitor"}, {"status": "Pending"}, {"status": "Lost"}]
    raw = make_df(
        spark, [order(n, **overrides) for n, overrides in enumerate(passing + failing)]
    )
    assert (
        sorted(collect_tuples(filter_passing_rows(raw, make_rules_df(spark, rules))))
        == collect_tuples(raw)[:5]
    )
