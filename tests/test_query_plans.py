"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from orderlens import session
from orderlens.cli import all_jobs
from orderlens.plans.job import read_clean
from orderlens.sales.breakdowns import revenue_cube
from orderlens.sources.tables import read_table
from tests.support import (
    physical_plan,
    scanned_rows,
    list_scratch_folders,
    shuffled_rows,
)

JOBS = all_jobs()

# Maximum hash-partitioning shuffles per job. Single-partition exchanges for totals are excluded.
SHUFFLE_COUNTS = {
    "missing_profile": 0,
    "rule_violations": 0,
    "correct_prices": 0,
    "price_orders": 0,
    "generate_orders": 0,
    "sample_rows": 0,
    "inject_nulls": 0,
    "inject_duplicates": 0,
    "clean_orders": 1,
    "quality_summary": 1,
    "run_summary": 1,
    "unknown_references": 1,
    "duplicate_conflicts": 1,
    "duplicate_report": 2,
    "monthly_revenue": 2,
    "sales_kpis": 2,
}


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_limits_shuffles_and_avoids_expensive_operators(spark, small_dir, name):
    plan = physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("Exchange hashpartitioning") <= SHUFFLE_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|Python|Window", plan)


def test_cleaning_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(JOBS["monthly_revenue"](spark, small_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    for predicate in (
        "IsNotNull(customer_id)",
        "IsNotNull(region)",
        "GreaterThan(quantity,0)",
    ):
        assert predicate in pushed_filters
    assert "status" not in read_schema


def test_top_customers_reuses_exchange_for_total(spark, small_dir):
    top_customers = JOBS["top_customers"](spark, small_dir)
    top_customers.collect()
    assert "TakeOrderedAndProject" in physical_plan(top_customers)
    assert "ReusedExchange" in physical_plan(top_customers)


@pytest.mark.parametrize("name", ["region_performance", "product_performance"])
def test_rankings_aggregate_orders_once_without_materializing(spark, small_dir, name):
    scratch_before = list_scratch_folders(spark)
    ranking = JOBS[name](spark, small_dir)
    assert (
        scanned_rows(spark, ranking.collect)
        == read_table(spark, small_dir, "raw_orders").count()
    )
    assert re.search(rf"ReusedExchange \[{ranking.columns[0]}#", physical_plan(ranking))
    assert list_scratch_folders(spark) == scratch_before


def test_row_flags_shuffles_rows_once_without_broadcast_joins(
    spark, small_dir, as_if_large
):
    flags = JOBS["row_flags"](spark, small_dir)
    assert shuffled_rows(spark, flags.collect) < 1.1 * flags.count()


def test_cube_partition_count_scales_with_input_size(
    spark, small_dir, medium_dir, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_TASK", 200, raising=False)

    def get_partition_count(data_dir):
        plan = physical_plan(revenue_cube(read_clean(spark, data_dir)))
        return int(re.search(r"hashpartitioning\(customer_id#\d+, (\d+)\)", plan)[1])

    assert get_partition_count(medium_dir) > 5 * get_partition_count(small_dir)


def test_regional_top_customers_applies_group_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(JOBS["regional_top_customers"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "table, key",
    [("lineitem", "l_orderkey"), ("lineitem", "l_partkey"), ("orders", "o_custkey")],
)
def test_warehouse_joins_split_skewed_partitions(
    spark, medium_dir, tmp_path, as_if_large, configure, table, key
):
    for name in ("lineitem", "orders", "customer", "nation", "region", "part"):
        df = read_table(spark, medium_dir, name)
        if name == table:
            use_hot_key = F.hash(*df.columns) % 3 == 0
            df = df.withColumn(
                key, F.when(use_hot_key, 1).otherwise(F.col(key))
            ).repartition(8)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    audit = JOBS["audit_warehouse_orders"](spark, str(tmp_path))
    audit.collect()
    assert f"SortMergeJoin(skew=true) [{key}" in physical_plan(audit)
