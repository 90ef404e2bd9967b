"""Property-based tests for invariants that must hold for any order table."""

from datetime import date

from hypothesis import given
from hypothesis import strategies as st

from orderlens.quality.audit import audit_metrics
from orderlens.quality.cleaning import clean_orders, rejected_orders
from orderlens.quality.diagnostics import cleaning_revenue_impact, score_reconciliation
from orderlens.schema import TRANSACTION_KEY
from tests.support import make_df, order, collect_tuples

COLUMN_VALUES = {
    "order_id": ["O1", None],
    "order_date": [date(2024, 1, 31), date(2024, 2, 1), None],
    "customer_id": ["C1", "C1", "", None],
    "region": ["North", "South", None],
    "quantity": [1, 1, 1, 0, -1, None],
    "unit_price": ["2.50", "2.50", "2.50", "0", "-1", None],
    "discount": ["0", "0.25", None],
}
ORDER_TABLE_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {name: st.sampled_from(values) for name, values in COLUMN_VALUES.items()}
    ),
    min_size=30,
).map(lambda rows: [order(row_id, **values) for row_id, values in enumerate(rows)])


@given(ORDER_TABLE_STRATEGY)
def test_every_row_is_either_clean_or_rejected(spark, orders):
    raw_df = make_df(spark, orders)
    clean_df = clean_orders(raw_df)
    row_ids = collect_tuples(clean_df, "row_id") + collect_tuples(
        rejected_orders(raw_df), "row_id"
    )
    assert sorted(row_ids) == [(row["row_id"],) for row in orders]

    transaction_keys = collect_tuples(clean_df, *TRANSACTION_KEY)
    assert len(set(transaction_keys)) == len(transaction_keys)


@given(ORDER_TABLE_STRATEGY)
def test_gaps_reconcile_estimated_and_actual_clean_row_counts(spark, orders):
    raw_df = make_df(spark, orders)
    metrics = audit_metrics(raw_df).first()
    total_gap = sum(row.gap for row in score_reconciliation(raw_df).collect())
    assert total_gap == metrics.clean_rows - metrics.clean_estimate
    assert metrics.duplicate_order_ids >= metrics.duplicate_rows


@given(ORDER_TABLE_STRATEGY)
def test_cleaning_outcomes_sum_to_raw_revenue(spark, orders):
    factors = [(row["quantity"], row["unit_price"], row["discount"]) for row in orders]
    revenue = sum(
        qty * price * (1 - discount)
        for qty, price, discount in factors
        if None not in (qty, price, discount)
    )
    outcomes = cleaning_revenue_impact(make_df(spark, orders)).collect()
    assert sum(row.revenue for row in outcomes) == revenue
    assert sum(row.records for row in outcomes) == len(orders)
