"""Test every job that has an equivalent SQL query against that reference query."""

import pytest

from orderlens.cli import all_jobs
from orderlens.plans import (
    loading_sql,
    publishing_sql,
    quality_sql,
    repair_sql,
    sales_sql,
    streaming_sql,
)
from orderlens.quality.audit import AUDIT_COUNTS
from tests.support import assert_matches_sql

JOBS = all_jobs()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        loading_sql,
        publishing_sql,
        quality_sql,
        repair_sql,
        sales_sql,
        streaming_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_typical_tables(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), small_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_with_large_data_config(
    spark, awkward_dir, as_if_large, configure, name
):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), empty_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_STATEMENTS.keys()))
def test_jobs_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    expected_grand_totals = {
        "approx_order_value_quantiles": [(None, 0, None, None, None)],
        "approx_quality_score": [(0, 0, 0, 0, 0, None)],
        "approx_unique_customers": [(None, None, 0, 0)],
        "generate_and_publish": [
            *[(name, "all", 0) for name in AUDIT_COUNTS],
            ("quality_score", "all", None),
            ("clean_rows", "all", 0),
            ("total_revenue", "all", 0),
            ("avg_order_value", "all", None),
            ("unique_customers", "all", 0),
        ],
    }
    assert JOBS[name](spark, empty_dir).collect() == expected_grand_totals.get(name, [])
