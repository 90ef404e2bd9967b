"""Tests for the models on held-out data, injected effects and edge cases."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.models import anomalies, cancellation, double_billing, forecast, segments
from orderlens.models.classifier import load_classifier
from orderlens.plans import models
from orderlens.plans.job import read_clean, read_raw
from orderlens.plans.shared_sql import CLEAN, total
from orderlens.quality.cleaning import clean_orders
from orderlens.sources.tables import read_table
from orderlens.synthetic.orders import demo_price_list
from orderlens.workspace import shared_folder
from tests.support import (
    assert_matches_sql,
    make_df,
    order,
    query,
    list_scratch_folders,
    collect_tuples,
    collect_sorted,
    write_tables,
)

SCORED_ORDERS_SQL = f"""
WITH {CLEAN} SELECT row_id, if(status = 'Pending', 'pending', 'test') AS data_split,
    status = 'Cancelled' AS label, revenue::DOUBLE AS revenue
FROM clean
WHERE status = 'Pending' OR (status IN ('Cancelled', 'Completed') AND order_date >= '2024-07-01')
"""

REPEAT_ORDERS_SQL = """
SELECT row_id, order_id, CASE WHEN reviewed_at < '2024-07-01' THEN 'train'
    WHEN reviewed_at IS NOT NULL THEN 'test' ELSE 'unlabelled' END AS data_split,
    double_billed AS label
FROM (FROM raw_orders WHERE order_id IS NOT NULL
      QUALIFY row_id > min(row_id) OVER (PARTITION BY order_id))
LEFT JOIN (FROM billing_reviews WHERE double_billed IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY row_id
                                      ORDER BY reviewed_at DESC, review_id DESC) = 1) USING (row_id)
"""

CUSTOMER_FEATURES_SQL = f"""
WITH {CLEAN}
SELECT customer_id, ((SELECT max(order_date) FROM clean) - max(order_date))::INT AS recency_days,
    count(*) AS clean_rows, {total()}::DOUBLE AS revenue
FROM clean WHERE order_date IS NOT NULL GROUP BY customer_id
"""

FORECAST_DAYS_SQL = f"""
WITH {CLEAN}
SELECT region, forecast_date,
    (SELECT {total()} FROM clean WHERE region = days.region AND order_date = forecast_date)::DOUBLE
        AS actual, baseline
FROM (SELECT region, DATE '2024-10-01' + unnest(range(28))::INT AS forecast_date,
          {total("if(order_date >= '2024-09-03', revenue, 0)")} / 28 AS baseline
      FROM clean WHERE order_date < '2024-10-01' GROUP BY region) AS days
"""


def area_under_roc(pdf):
    is_positive = pdf.label.astype(bool)
    mean_negatives_below = (
        pdf.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    )
    return mean_negatives_below / (~is_positive).sum()


def with_labels(scored_df, data_dir, sql):
    return scored_df.toPandas().merge(query(data_dir, sql).to_pandas())


def test_cancellation_model_is_accurate_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    result_df = models.cancellation_risk(spark, medium_dir, str(tmp_path))
    scored_pdf = with_labels(result_df, medium_dir, SCORED_ORDERS_SQL)
    test_pdf = scored_pdf[scored_pdf.data_split == "test"]
    assert area_under_roc(test_pdf) >= 0.68
    assert abs(test_pdf.probability.mean() - test_pdf.label.mean()) <= 0.06
    np.testing.assert_allclose(
        scored_pdf.expected_revenue, scored_pdf.revenue * (1 - scored_pdf.probability)
    )

    model_dir = f"{tmp_path}/cancellation_model"
    metrics = spark.read.parquet(f"{model_dir}/quality").first()
    assert metrics.test_rows == len(test_pdf)
    assert metrics.area_under_roc == pytest.approx(area_under_roc(test_pdf), abs=1e-3)

    unlabelled_df = read_clean(spark, medium_dir).drop("status")
    rescored_df = cancellation.score_cancellations(
        load_classifier(model_dir), unlabelled_df
    )
    assert set(zip(scored_pdf.row_id, scored_pdf.probability)) < set(
        collect_tuples(rescored_df, "row_id", "probability")
    )


def test_double_billing_is_predicted_without_test_label_leakage(
    spark, medium_dir, tmp_path
):
    result_df = models.double_billing_model(spark, medium_dir, str(tmp_path))
    scored_pdf = with_labels(result_df, medium_dir, REPEAT_ORDERS_SQL)
    assert area_under_roc(scored_pdf[scored_pdf.data_split == "test"]) >= 0.86

    raw_df = read_raw(spark, medium_dir)
    label = F.col("double_billed")
    rescored_df = double_billing.score_repeats(
        load_classifier(f"{tmp_path}/double_billing_model"), raw_df
    )
    assert collect_sorted(rescored_df) == collect_sorted(result_df.drop("data_split"))

    is_test = F.to_date("reviewed_at") >= date(2024, 7, 1)
    flipped_df = read_table(spark, medium_dir, "billing_reviews").withColumn(
        "double_billed", F.when(is_test, 1 - label).otherwise(label)
    )
    retrained_df = double_billing.double_billing_model(
        raw_df, flipped_df, f"{tmp_path}/other", "2024-07-01"
    )
    assert collect_sorted(retrained_df) == collect_sorted(result_df)


def test_classifiers_score_expected_rows_on_edge_cases(spark, awkward_dir):
    for job, sql, key_columns in (
        (models.cancellation_risk, SCORED_ORDERS_SQL, ["row_id", "data_split"]),
        (
            models.double_billing_model,
            REPEAT_ORDERS_SQL,
            ["row_id", "order_id", "data_split"],
        ),
    ):
        scored_df = job(spark, awkward_dir)
        expected_sql = f"SELECT {', '.join(key_columns)} FROM ({sql})"
        assert_matches_sql(scored_df.select(*key_columns), awkward_dir, expected_sql)
        assert all(0 <= row.probability <= 1 for row in scored_df.collect())


@pytest.mark.parametrize("folder, limit", [("small_dir", 1.15), ("large_dir", 0.95)])
def test_forecast_error_is_bounded_relative_to_trailing_mean_baseline(
    spark, request, folder, limit
):
    forecast_pdf = models.revenue_forecast(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    errors = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast <= limit * errors.baseline


def test_forecast_covers_every_region_and_day(spark, awkward_dir):
    forecast_df = models.revenue_forecast(spark, awkward_dir)
    assert_matches_sql(forecast_df.drop("forecast"), awkward_dir, FORECAST_DAYS_SQL)
    assert all(0 <= row.forecast < np.inf for row in forecast_df.collect())


def test_forecast_learns_weekly_seasonality_without_lookahead(spark):
    monday = date(2024, 3, 4)
    past_orders = [
        order(n, order_date=monday - timedelta(weeks=1 + n % 4)) for n in range(4000)
    ]
    future_orders = [order(9000, order_date=monday, quantity=1000)]

    def predict(orders):
        clean_df = clean_orders(make_df(spark, orders))
        forecast_df = forecast.revenue_forecast(clean_df, "2024-03-04", horizon=3)
        return [row.forecast for row in forecast_df.orderBy("forecast_date").collect()]

    monday_forecast, tuesday_forecast, _ = predict(past_orders)
    assert monday_forecast > 10 * tuesday_forecast
    assert predict(past_orders + future_orders) == predict(past_orders)


def test_segments_are_compact_and_ordered_by_revenue(spark, medium_dir, tmp_path):
    customers_pdf = models.customer_segments(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "clean_rows", "revenue"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    by_segment = scaled_features.groupby(customers_pdf.segment)
    within_cluster_sse = (
        ((scaled_features - by_segment.transform("mean")) ** 2).to_numpy().sum()
    )
    assert within_cluster_sse <= 0.3 * (scaled_features**2).to_numpy().sum()

    mean_revenue = customers_pdf.groupby("segment").revenue.mean()
    assert (
        list(mean_revenue.index) == [0, 1, 2, 3, 4]
        and mean_revenue.is_monotonic_increasing
    )
    saved_segments = (
        spark.read.parquet(f"{tmp_path}/customer_segments").orderBy("segment").collect()
    )
    assert [row.customers for row in saved_segments] == list(by_segment.size())
    np.testing.assert_allclose(
        [row.centre for row in saved_segments], by_segment.mean()
    )


def test_segmentation_handles_edge_cases_and_identical_customers(spark, awkward_dir):
    customers_df = models.customer_segments(spark, awkward_dir)
    assert_matches_sql(customers_df.drop("segment"), awkward_dir, CUSTOMER_FEATURES_SQL)

    identical_df = clean_orders(
        make_df(spark, [order(n, customer_id=f"C{n}") for n in range(3)])
    )
    assert (
        collect_tuples(segments.segment_customers(identical_df).customers, "segment")
        == [(0,)] * 3
    )


def test_injected_anomalies_rank_above_routine_bulk_orders(spark):
    rng = random.Random(1)

    def make_order(row_id, **overrides):
        defaults = {
            "customer_id": f"C{row_id % 40}",
            "quantity": rng.randint(1, 5),
            "unit_price": rng.randint(72, 86),
            "discount": rng.randint(0, 20) / 100,
        }
        return order(row_id, **{**defaults, **overrides})

    orders = [make_order(n) for n in range(3, 3000)]
    orders += [
        make_order(n, customer_id="Wholesaler", quantity=500) for n in range(3000, 3030)
    ]
    orders += [
        make_order(0, unit_price=790),
        make_order(1, quantity=500),
        make_order(2, discount=0.9),
    ]
    clean_df = clean_orders(make_df(spark, orders))
    scores_df = anomalies.order_anomaly_scores(clean_df, demo_price_list(spark))
    assert dict(collect_tuples(scores_df.where("rank <= 3"), "row_id", "reason")) == {
        0: "unusual_price",
        1: "unusual_quantity",
        2: "unusual_discount",
    }


def test_anomalies_missed_by_checks_rank_first_and_known_faults_are_excluded(
    spark, tmp_path
):
    rng = random.Random(2)

    def make_order(row_id, **overrides):
        defaults = dict(quantity=rng.randint(1, 10), unit_price=rng.randint(91, 109))
        defaults.update(
            customer_id=f"C{row_id % 20}", discount=rng.randint(0, 30) / 100
        )
        return order(row_id, **{**defaults, **overrides})

    orders = [make_order(n) for n in range(10, 1500)]
    orders += [
        make_order(n, customer_id="One at a time", quantity=1)
        for n in range(1500, 1700)
    ]
    orders += [
        make_order(n, product="Never reduced", discount=0) for n in range(1700, 1900)
    ]
    orders += [make_order(0, customer_id="One at a time", quantity=10)]
    orders += [make_order(1, product="Never reduced", discount=0.3)]
    known_faults = [
        make_order(2, unit_price=1000),
        make_order(3, quantity=500),
        make_order(4, product="Mose"),
    ]
    tables = {
        "raw_orders": orders + known_faults,
        "price_list": [
            dict(product=name, list_price=100) for name in ("Mouse", "Never reduced")
        ],
        "quality_rules": [dict(column_name="quantity", comparison="gt", threshold=10)],
    }
    ranked_df = models.order_anomaly_scores(
        spark, write_tables(tmp_path, tables)
    ).orderBy("rank")
    reasons = collect_tuples(ranked_df, "row_id", "reason")
    assert dict(reasons[:2]) == {0: "unusual_quantity", 1: "unusual_discount"}
    assert sorted(dict(reasons)) == sorted(row["row_id"] for row in orders)


def test_every_clean_order_gets_an_anomaly_rank(spark, awkward_dir, as_if_large):
    clean_df = read_clean(spark, awkward_dir)
    price_list_df = read_table(spark, awkward_dir, "price_list")
    ranked_pdf = (
        anomalies.order_anomaly_scores(clean_df, price_list_df)
        .orderBy("rank")
        .toPandas()
    )
    assert list(ranked_pdf["rank"]) == list(range(1, clean_df.count() + 1))
    assert (
        ranked_pdf.anomaly_score.is_monotonic_decreasing
        and np.isfinite(ranked_pdf.anomaly_score).all()
    )


def test_anomaly_scoring_materializes_orders_twice_without_derived_columns(spark):
    clean_df = make_df(spark, [order(n, quantity=1 + n % 7) for n in range(50)])
    dirs_before = list_scratch_folders(spark)
    scores_df = anomalies.order_anomaly_scores(clean_df, demo_price_list(spark))
    assert sorted(row.rank for row in scores_df.collect()) == list(range(1, 51))

    new_dirs = list_scratch_folders(spark) - dirs_before
    materialized_dfs = [
        spark.read.parquet(f"{shared_folder(spark)}/{name}/rows") for name in new_dirs
    ]
    assert sum("row_id" in df.columns for df in materialized_dfs) == 2
    assert not any(
        {"anomaly_score", "reason"} & {*df.columns} for df in materialized_dfs
    )
