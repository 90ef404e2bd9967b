"""Tests for order generation, sampling and fault injection: counts, uniformity and determinism."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlens.functions.draws import ticket
from orderlens.functions.money import decimals_as_doubles
from orderlens.operators import sampling
from orderlens.operators.sampling import (
    SampleSize,
    choose_exactly,
    sample_by_rate,
    sample_rows,
)
from orderlens.plans import synthetic
from orderlens.quality.cleaning import clean_orders
from orderlens.sources.tables import read_table
from orderlens.synthetic import faults
from orderlens.synthetic.orders import (
    DEMO_PRICES,
    demo_price_list,
    generate_orders,
    price_orders,
)
from tests.support import make_df, order, collect_tuples, collect_sorted


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_table(spark, small_dir, "raw_orders")


def assert_within_binomial_bounds(successes, trials, p):
    assert abs(successes - trials * p) <= 6 * math.sqrt(trials * p * (1 - p))


def assert_uniform(values, domain):
    counts = Counter(values)
    assert counts.keys() == set(domain)
    for count in counts.values():
        assert_within_binomial_bounds(count, counts.total(), 1 / len(counts))


def test_generated_orders_cover_value_domains_uniformly(spark):
    n = 20_000
    orders = generate_orders(demo_price_list(spark), n).toPandas()
    assert sorted(orders.row_id) == list(range(n)) and orders.notna().all(axis=None)
    assert_uniform(
        orders.customer_id, [f"Customer_{number:03}" for number in range(1, 51)]
    )
    assert_uniform(orders["product"], DEMO_PRICES)
    assert_uniform(orders.quantity, range(1, 11))
    assert_uniform(
        zip(orders.region, orders.status),
        [
            (region, status)
            for region in ("Central", "East", "North", "South", "West")
            for status in ("Cancelled", "Completed", "Pending")
        ],
    )
    assert min(orders.order_date) == date(2024, 1, 1)
    assert max(orders.order_date) == date(2024, 12, 31)
    assert set(orders.discount) == {Decimal(percent) / 100 for percent in range(31)}
    assert (
        orders.order_id.str.removeprefix("ORD-")
        .astype(int)
        .between(1000, 999 + 18 * n)
        .all()
    )
    factors = orders.unit_price / orders["product"].map(DEMO_PRICES)
    assert Decimal("0.9") <= factors.min() < 0.901 and 1.099 < factors.max() <= Decimal(
        "1.1"
    )


def test_generate_orders_respects_size_seed_and_date_range(spark, small_dir):
    def generate(seed):
        return synthetic.generate_orders(
            spark, small_dir, 40, seed, "2020-02-29", "2020-02-29"
        )

    assert collect_tuples(generate(1), "order_date") == [(date(2020, 2, 29),)] * 40
    assert collect_sorted(generate(1)) != collect_sorted(generate(2))


def test_dirty_orders_have_exact_fault_counts(spark):
    dirty = faults.generate_dirty_orders(demo_price_list(spark))
    orders = {row.row_id: row for row in dirty.collect()}
    originals = [orders.pop(row_id) for row_id in range(500)]
    assert len(orders) == 15
    assert all(
        duplicate[1:] == originals[row_id - 500][1:]
        for row_id, duplicate in orders.items()
    )

    assert sum(row.customer_id is None for row in originals) == 20
    assert sum(row.region is None for row in originals) == 10
    assert sum(row.quantity in (-5, -1, 0) for row in originals) == 12
    assert sum(row.unit_price in (-99, -1) for row in originals) == 8
    assert 15 - 8 <= sum(row.unit_price is None for row in originals) <= 15


def test_dirty_dataset_is_overwritten_and_independent_of_partitioning(
    spark, small_dir, tmp_path, configure
):
    first_run = collect_sorted(
        synthetic.generate_dirty_orders(spark, small_dir, str(tmp_path))
    )
    assert len(first_run) == 3600 + 108
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted(synthetic.generate_dirty_orders(spark, small_dir, str(tmp_path)))
        == first_run
    )


def test_synthetic_prices_are_uniform_around_list_price(spark, small_dir):
    priced = synthetic.price_orders(spark, small_dir).toPandas()
    assert (
        len(priced) == 3600
        and (priced.list_price.isna() == priced.new_price.isna()).all()
    )
    factors = (priced.new_price / priced.list_price).dropna()
    assert abs(factors.mean() - 1) <= 0.35 / math.sqrt(len(factors))
    assert_uniform(((factors - 0.9) // 0.05).clip(0, 3), range(4))


def test_pricing_requires_exact_product_match(spark, awkward, awkward_dir):
    list_prices = {
        row["product"]: float(row["list_price"]) for row in awkward["price_list"]
    }
    priced = synthetic.price_orders(spark, awkward_dir)
    assert sorted(collect_tuples(priced.drop("new_price"))) == sorted(
        (row["row_id"], row["product"], list_prices.get(row["product"]))
        for row in awkward["raw_orders"]
    )
    assert priced.where(
        "abs(new_price - list_price) > 0.1 * list_price + 0.005"
    ).isEmpty()


@pytest.mark.parametrize(
    "job, untouched, rows",
    [
        (synthetic.sample_rows, "true", 15),
        (partial(synthetic.sample_rows_by_rate, rate=1), "true", 700),
        (synthetic.inject_nulls, "NOT (customer_hit OR price_hit OR region_hit)", 700),
        (synthetic.inject_values, "NOT (quantity_hit OR price_hit)", 700),
        (synthetic.inject_duplicates, "copy_of IS NULL", 721),
    ],
)
def test_edge_case_rows_pass_through_unchanged(
    spark, awkward_dir, job, untouched, rows
):
    original = decimals_as_doubles(read_table(spark, awkward_dir, "raw_orders"))
    result = job(spark, awkward_dir)
    assert result.count() == rows
    assert (
        result.where(untouched).select(*original.columns).exceptAll(original).isEmpty()
    )


def test_strict_pricing_error_names_unlisted_product(spark):
    orders = make_df(spark, [order(1), order(2, product="mouse")])
    with pytest.raises(PySparkException, match="No list price for product 'mouse'"):
        price_orders(orders, demo_price_list(spark), strict=True).collect()


@pytest.mark.parametrize("planted", [faults.MISSING_VALUES, faults.INVALID_VALUES])
def test_fault_injection_applies_exact_rates_and_preserves_other_values(raw, planted):
    originals = {row.row_id: row.asDict() for row in raw.collect()}
    results = [row.asDict() for row in faults.inject_faults(raw, planted).collect()]
    median_id = sorted(originals)[len(originals) // 2]

    for fault in planted:
        flagged = [row for row in results if row.pop(fault.flag)]
        assert len(flagged) == len(originals) * round(fault.size.rate * 1000) // 1000
        assert_uniform([row[fault.column] for row in flagged], fault.values)
        assert_within_binomial_bounds(
            sum(row["row_id"] < median_id for row in flagged), len(flagged), 0.5
        )
        for row in flagged:
            row[fault.column] = originals[row["row_id"]][fault.column]
    assert {row["row_id"]: row for row in results} == originals


def test_faults_can_be_injected_into_any_column_by_count(spark):
    orders = make_df(spark, map(order, range(50)))
    orders = faults.inject_nulls(orders, "order_date", SampleSize(count=7))
    orders = faults.inject_values(orders, "status", ["Lost"], SampleSize(count=99))
    assert orders.where("order_date IS NULL").count() == 7
    assert orders.where("status = 'Lost'").count() == 50


def test_injected_duplicates_get_higher_ids_and_are_removed_by_cleaning(raw):
    result = faults.inject_duplicates(raw)
    originals = {row.row_id: row for row in raw.collect()}
    duplicates = result.where("copy_of IS NOT NULL").collect()
    assert (
        len({row.copy_of for row in duplicates})
        == len({row.row_id for row in duplicates})
        == 108
    )
    assert all(
        row.row_id > max(originals) and row[1:-1] == originals[row.copy_of][1:]
        for row in duplicates
    )
    assert collect_sorted(clean_orders(result.drop("copy_of"))) == collect_sorted(
        clean_orders(raw)
    )


def test_duplicate_ids_do_not_overflow_for_wide_id_range(spark):
    max_id = 2**63 - 10
    orders = make_df(spark, map(order, [-(2**63), 0, max_id]))
    result = faults.inject_duplicates(orders, SampleSize(rate=1)).where(
        "copy_of IS NOT NULL"
    )
    assert sorted(row.row_id - max_id for row in result.collect()) == [1, 2, 3]


def test_exact_count_sampling_matches_sort_and_limit(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_SORTED", 2)
    ids = spark.range(20_000).toDF("row_id")
    sizes = {f"choice {k}": SampleSize(count=k) for k in (0, 1, 7777, 19_999, 20_000)}
    for name, is_sampled in choose_exactly(ids, sizes, seed=5).items():
        expected = ids.orderBy(ticket("row_id", 5, name)).limit(sizes[name].count)
        assert collect_sorted(ids.where(is_sampled)) == collect_sorted(expected)
    assert set(collect_tuples(sample_rows(ids, 15))) < set(
        collect_tuples(sample_rows(ids, 500))
    )
    assert sample_rows(ids, 500).count() == 500


def test_sampling_is_uniform(spark, raw):
    assert sample_rows(raw).count() == 15
    assert sample_rows(make_df(spark, [order(1)])).count() == 1
    assert_within_binomial_bounds(sample_by_rate(raw, 0.03).count(), 3600, 0.03)

    ids = spark.range(1000).toDF("row_id")
    sampled_ids = [
        row.row_id for seed in range(20) for row in sample_rows(ids, 50, seed).collect()
    ]
    assert_uniform(
        [(row_id % 2, row_id // 500) for row_id in sampled_ids],
        [(0, 0), (0, 1), (1, 0), (1, 1)],
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sample_rows(df, seed=seed),
        lambda df, seed: sample_by_rate(df, 0.03, seed),
        lambda df, seed: faults.inject_faults(df, faults.INVALID_VALUES, seed),
        lambda df, seed: faults.inject_duplicates(df, seed=seed),
    ],
    ids=["count", "rate", "faults", "copies"],
)
def test_output_depends_on_seed_not_partitioning(raw, draw):
    expected = collect_sorted(draw(raw, 42))
    assert collect_sorted(draw(raw.repartition(5, F.col("product")), 42)) == expected
    assert collect_sorted(draw(raw, 43)) != expected


def test_rates_are_exact_decimals():
    assert SampleSize(rate=0.29).out_of(100) == 29


@pytest.mark.parametrize(
    "size", [{}, {"count": 1, "rate": 0.1}, {"count": -1}, {"rate": 1.5}]
)
def test_invalid_sample_sizes_are_rejected(size):
    with pytest.raises(ValueError):
        SampleSize(**size)
