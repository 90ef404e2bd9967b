"""Tests for streaming jobs against reference SQL, with out-of-order data, crashes and restarts."""

import os
import random
import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from orderlens.plans import streaming_sql
from orderlens.sources.batch_table import BatchTable
from orderlens.sources.tables import stream_table
from orderlens.streaming.feed import DoubleBillingAlertsJob, IngestJob, LateOrdersJob
from orderlens.streaming.quality import QualitySummaryJob, QualityWindowsJob
from orderlens.streaming.sales import CleanOrdersJob, MonthlyRevenueJob, TopCustomersJob
from tests.support import (
    assert_matches_sql,
    append_file_atomically,
    make_df,
    order,
    fail_on_nth_call,
    collect_tuples,
)

# Job class -> (input table, reference SQL, number of tables written per batch).
JOBS = {
    CleanOrdersJob: ("raw_orders", streaming_sql.STREAM_CLEAN_ORDERS, 1),
    MonthlyRevenueJob: ("raw_orders", streaming_sql.STREAM_MONTHLY_REVENUE, 2),
    TopCustomersJob: ("raw_orders", streaming_sql.STREAM_TOP_CUSTOMERS, 5),
    QualitySummaryJob: ("raw_orders", streaming_sql.STREAM_QUALITY_SUMMARY, 2),
    QualityWindowsJob: ("order_feed", streaming_sql.STREAM_QUALITY_WINDOWS, 3),
    IngestJob: ("order_feed", streaming_sql.STREAM_INGEST_ORDERS, 2),
    LateOrdersJob: ("order_feed", streaming_sql.STREAM_LATE_ORDERS, 2),
    DoubleBillingAlertsJob: (
        "order_feed",
        streaming_sql.STREAM_DOUBLE_BILLING_ALERTS,
        2,
    ),
}


@pytest.mark.parametrize("job_type", JOBS)
def test_output_is_exactly_once_after_crash_between_writes(
    spark, awkward, tmp_path, monkeypatch, job_type
):
    table, sql, writes_per_batch = JOBS[job_type]
    rows = random.Random(1).sample(awkward[table], len(awkward[table]))
    data_dir = f"{tmp_path}/data"

    def restart_job():
        stream = stream_table(spark, data_dir, table, files_per_batch=1)
        return job_type(spark, f"{tmp_path}/out").catch_up(stream)

    append_file_atomically(data_dir, table, rows[0::3])
    assert_matches_sql(restart_job(), data_dir, sql)

    append_file_atomically(data_dir, table, rows[1::3])
    fail_on_nth_call(monkeypatch, BatchTable, "_write", call=writes_per_batch)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        restart_job()

    append_file_atomically(data_dir, table, rows[2::3])
    assert_matches_sql(restart_job(), data_dir, sql)
    assert_matches_sql(restart_job(), data_dir, sql)


def test_running_job_publishes_after_every_batch(spark, tmp_path):
    (tmp_path / "raw_orders.parquet").mkdir()
    job = MonthlyRevenueJob(spark, f"{tmp_path}/out")
    query = job.start(stream_table(spark, str(tmp_path), "raw_orders"))
    try:
        append_file_atomically(
            tmp_path, "raw_orders", [order(2, order_id="O1", region="South")]
        )
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("2024-01", "South", 1, 10)]

        append_file_atomically(tmp_path, "raw_orders", [order(1, discount=0.5)])
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("2024-01", "North", 1, 5)]
    finally:
        query.stop()


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    job = QualitySummaryJob(spark, f"{tmp_path}/out")
    append_file_atomically(tmp_path, "raw_orders", [order(1)])
    job.catch_up(stream_table(spark, str(tmp_path), "raw_orders"))

    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(
        append_file_atomically(tmp_path, "raw_orders", [order(2)]),
        (one_year_ago, one_year_ago),
    )
    assert (
        job.catch_up(stream_table(spark, str(tmp_path), "raw_orders"))
        .first()
        .total_records
        == 2
    )


def test_quality_summary_is_available_before_first_batch(spark, tmp_path):
    assert collect_tuples(QualitySummaryJob(spark, str(tmp_path)).result()) == [
        (0, 0, 0, 0, None, "FAIL")
    ]


def test_rejected_messages_are_quarantined_unchanged(
    spark, awkward, awkward_dir, tmp_path
):
    job = IngestJob(spark, str(tmp_path))
    job.catch_up(stream_table(spark, awkward_dir, "order_feed"))
    quarantined = job.quarantined().drop("outcome")
    assert not quarantined.filter("isnan(unit_price)").isEmpty()
    assert quarantined.exceptAll(
        make_df(spark, awkward["order_feed"], "order_feed")
    ).isEmpty()


def test_each_late_message_is_stored_once(spark, awkward_dir, tmp_path):
    job = LateOrdersJob(spark, str(tmp_path))
    daily_stats = job.catch_up(stream_table(spark, awkward_dir, "order_feed")).collect()
    late_rows = job.late_orders().collect()
    assert (
        len({row.message_id for row in late_rows})
        == len(late_rows)
        == sum(d.late_orders for d in daily_stats)
    )
    assert min(row.lag_days for row in late_rows) == 8


def test_late_messages_can_clear_an_alert(spark, awkward, tmp_path):
    valid_message = {**awkward["order_feed"][0], "customer_id": "C1", "region": "North"}
    valid_message.update(quantity=1, unit_price=1.0)
    job = QualityWindowsJob(spark, f"{tmp_path}/out")

    append_file_atomically(
        tmp_path, "order_feed", [{**valid_message, "message_id": 0, "region": None}]
    )
    job.catch_up(stream_table(spark, str(tmp_path), "order_feed"))
    assert collect_tuples(job.alerts(), "total_records", "status") == [(1, "FAIL")]

    late_messages = [
        {**valid_message, "message_id": n, "order_id": f"late {n}"} for n in range(1, 5)
    ]
    append_file_atomically(tmp_path, "order_feed", late_messages)
    metrics = job.catch_up(stream_table(spark, str(tmp_path), "order_feed"))
    assert collect_tuples(metrics, "quality_score", "status") == [(80, "PASS")]
    assert job.alerts().isEmpty()


def test_non_candidate_enters_top_k_when_candidate_revenue_drops(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(TopCustomersJob, "_LEADERS_PER_PLACE", 2)
    job = TopCustomersJob(spark, str(tmp_path), k=1)
    sales = [
        order(10 + n, customer_id=name, quantity=5 - n) for n, name in enumerate("ABC")
    ]
    job.process(make_df(spark, sales), 0)

    # A duplicate with a lower row_id replaces the sale, and its 100% discount zeroes the revenue.
    duplicates = [{**sale, "row_id": n, "discount": 1} for n, sale in enumerate(sales)]
    with monkeypatch.context() as patched:
        patched.setattr(
            job._customers, "read", lambda: pytest.fail("All customers were ranked")
        )
        job.process(make_df(spark, duplicates[:1]), 1)
    assert collect_tuples(job.result(), "customer", "revenue") == [("B", 40)]
    job.process(make_df(spark, duplicates[1:2]), 2)
    assert collect_tuples(job.result()) == [(1, "C", 30, 100)]


def test_late_message_lookup_is_limited_to_matching_keys_and_nearby_dates(
    spark, tmp_path
):
    def make_message(message_id, order_id, day):
        sent_at = datetime(2024, 1, 1) + timedelta(day)
        return dict(
            message_id=message_id, order_id=order_id, customer_id="C1", sent_at=sent_at
        )

    job = DoubleBillingAlertsJob(spark, str(tmp_path))
    history = [make_message(n, f"O{n % 10}", day=n // 10 * 2) for n in range(1000)]
    job.process(make_df(spark, history, "order_feed"), 0)
    batch = make_df(
        spark,
        [make_message(1000, "O3", day=1), make_message(1001, "O4", day=199)],
        "order_feed",
    )
    assert sorted(collect_tuples(job._neighbours(batch, 1), "message_id")) == [
        (3,),
        (13,),
        (994,),
    ]

    job.process(batch, 1)
    alerts = dict(collect_tuples(job.result(), "message_id", "previous_message_id"))
    assert alerts == {1000: 3, 13: 1000, 1001: 994}
