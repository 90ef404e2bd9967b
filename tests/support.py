"""Test helpers for building small tables and comparing results with reference SQL."""

import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens import files
from orderlens.functions.money import decimals_as_doubles
from orderlens.schema import TABLES
from orderlens.workspace import shared_folder


def order(row_id, **changes):
    """Build a valid raw order with an order ID derived from `row_id`, then apply any overrides."""
    row = {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": date(2024, 1, 15),
        "customer_id": "C1",
        "product": "Mouse",
        "region": "North",
        "quantity": 1,
        "unit_price": 10,
        "discount": 0,
        "status": "Completed",
        **changes,
    }
    for name in ("unit_price", "discount"):
        if row[name] is not None:
            row[name] = Decimal(str(row[name]))
    return row


def as_arrow(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def make_df(spark, rows, table_name="raw_orders"):
    return spark.createDataFrame(as_arrow(table_name, rows), TABLES[table_name])


def write_tables(data_dir, tables):
    """Write one Parquet file per table to `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            as_arrow(table_name, rows), Path(data_dir) / f"{table_name}.parquet"
        )
    return str(data_dir)


def append_file_atomically(data_dir, table_name, rows):
    """Atomically add a part file to a table directory so streams never read a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / ".arriving"
    pq.write_table(as_arrow(table_name, rows), staging_path)
    return staging_path.rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def query(data_dir, sql):
    """Run DuckDB SQL with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def collect_tuples(df, *columns):
    """Collect rows as tuples, preserving the DataFrame's row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted(df):
    return sorted(collect_tuples(df), key=repr)


def assert_matches_sql(df, data_dir, sql):
    """Assert that schema and rows match the SQL result, in any row order and with float tolerance."""
    actual, expected = decimals_as_doubles(df).toArrow(), query(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-11, 1e-9, err_msg=name
        )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sum_stage_metric(spark, action, metric):
    """Run `action` and sum a metric across its stages using Spark's status store."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        getattr(store.lastStageAttempt(stage_id), metric)() for stage_id in stage_ids
    )


def shuffled_rows(spark, action):
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def shuffled_bytes(spark, action):
    return _sum_stage_metric(spark, action, "shuffleWriteBytes")


def scanned_rows(spark, action):
    return _sum_stage_metric(spark, action, "inputRecords")


def list_scratch_folders(spark):
    """List only this process's scratch folders, since others may use the same shared folder."""
    created_folders = [
        folder for folder in files._own_folders if "orderlens-scratch" in folder
    ]
    return {Path(folder).name for folder in created_folders} & {
        *files.list_names(spark, shared_folder(spark))
    }


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_on_nth_call(monkeypatch, target, method_name, call):
    """Patch a method to raise `Stopped` instead of running on invocation number `call` (1-based)."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) == call:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, wrapper)


def edit_distance(source, target):
    previous = range(len(target) + 1)
    for row, source_char in enumerate(source, start=1):
        current = [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous[column] + (source_char != target_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]
