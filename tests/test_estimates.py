"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.plans import quality, sales
from orderlens.plans.publishing_sql import QUALITY_REPORT
from orderlens.plans.shared_sql import CLEAN
from orderlens.quality.estimates import approx_frequent_values
from orderlens.sales.estimates import approx_monthly_revenue
from tests.support import make_df, order, query, collect_tuples, collect_sorted


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return [
        tuple(row.values())
        for row in query(data_dir, f"WITH {CLEAN} {sql}").to_pylist()
    ]


def test_quality_score(spark, data_dir):
    exact = {row["metric"]: row for row in query(data_dir, QUALITY_REPORT).to_pylist()}
    estimate = quality.approx_quality_score(spark, data_dir).first()
    for name in ("total_records", "missing_rows", "invalid_rows"):
        assert estimate[name] == exact[name]["records"]
    for name in ("duplicate_rows", "duplicate_order_ids"):
        assert (
            abs(estimate[name] - exact[name]["records"])
            <= 0.01 * estimate.total_records
        )
    assert abs(estimate.quality_score - exact["clean_estimate"]["pct"]) <= 1.1


def assert_frequent_values(result_df, table):
    exact = Counter(
        (name, value) for name, values in table.to_pydict().items() for value in values
    )
    estimates = {
        (name, value): count for name, value, count in collect_tuples(result_df)
    }
    tolerance = 0.001 * table.num_rows
    frequent = {
        key
        for key, count in exact.items()
        if count >= 2 * tolerance and key[1] is not None
    }
    assert frequent <= estimates.keys()
    for key, count in estimates.items():
        assert (
            key[1] is not None
            and exact[key] >= tolerance
            and abs(count - exact[key]) <= tolerance
        )


def test_frequent_values(spark, data_dir):
    table = query(data_dir, "SELECT order_id, customer_id, product FROM raw_orders")
    assert_frequent_values(quality.approx_frequent_values(spark, data_dir), table)


@pytest.mark.parametrize("partitions", [1, 300])
def test_frequent_values_in_high_cardinality_column(spark, partitions):
    n = F.col("id")
    value = (
        F.when(n < 800, "early")
        .when(n % 500 == 499, "spread")
        .otherwise(n.cast("string"))
    )
    values_df = spark.range(400_000, numPartitions=partitions).select(
        value.alias("value")
    )
    assert_frequent_values(
        approx_frequent_values(values_df, ["value"]), values_df.toArrow()
    )


def test_unique_customers(spark, data_dir):
    exact = run_exact_query(
        data_dir,
        """SELECT region, month, count(*), count(DISTINCT customer_id) FROM clean
        WHERE month IS NOT NULL GROUP BY CUBE (region, month)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(sales.approx_unique_customers(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for region, month, row_count, customer_count in exact:
        assert estimates[region, month] == (
            row_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_order_value_quantiles(spark, data_dir):
    values_by_region = dict(
        run_exact_query(
            data_dir,
            """SELECT region, list(revenue::VARCHAR::DOUBLE ORDER BY revenue) FROM clean
            WHERE revenue IS NOT NULL GROUP BY ROLLUP (region)""",
        )
    )
    estimates = collect_tuples(sales.approx_order_value_quantiles(spark, data_dir))
    assert len(estimates) == len(values_by_region)
    for region, n, *quantiles in estimates:
        values = values_by_region[region]
        assert n == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            low = max(math.floor((q - 0.005) * n), 1)
            high = min(math.ceil((q + 0.005) * n), n)
            assert values[low - 1] <= estimate <= values[high - 1]


def test_monthly_revenue(spark, large_dir):
    exact = run_exact_query(
        large_dir,
        """SELECT month, sum(revenue)::DOUBLE, 3 * sqrt(sum(revenue::DOUBLE ** 2)) FROM clean
        WHERE month IS NOT NULL GROUP BY month""",
    )
    estimates = {
        row.month: row
        for row in sales.approx_monthly_revenue(spark, large_dir).collect()
    }
    assert len(estimates) == len(exact)
    for month, revenue, standard_error in exact:
        assert abs(estimates[month].revenue - revenue) <= 6 * standard_error


def test_monthly_revenue_ignores_duplicates(spark):
    orders = [order(n) for n in range(2000)]
    duplicates = [
        {**row, "row_id": row["row_id"] + 2000 * n} for row in orders for n in (1, 2)
    ]
    estimates = collect_sorted(approx_monthly_revenue(make_df(spark, orders)))
    assert (
        collect_sorted(approx_monthly_revenue(make_df(spark, duplicates + orders)))
        == estimates
    )

    ((_, sample_size, revenue, standard_error),) = estimates
    assert 120 < sample_size < 280
    assert (revenue, standard_error) == pytest.approx(
        (100 * sample_size, math.sqrt(90 * 100 * sample_size))
    )
