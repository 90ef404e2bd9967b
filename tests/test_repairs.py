"""Tests for each outcome of each data repair, using handwritten rows."""

from datetime import date
from decimal import Decimal

from orderlens.plans import repair
from orderlens.repair import invalid, missing
from tests.support import make_df, order, collect_tuples, write_tables


def test_customer_is_filled_only_when_crm_match_is_unique(spark, tmp_path):
    crm_pairs = [
        ("O1", "A"),
        ("O1", "A"),
        ("O1", None),
        ("O2", "A"),
        ("O2", "B"),
        ("O3", None),
    ]
    crm_pairs += [(None, "A")]
    tables = {
        "raw_orders": [
            *(order(n, customer_id=None) for n in (1, 2, 3, 4)),
            order(5, customer_id=None, order_id=None),
            order(6, customer_id="", order_id="O1"),
        ],
        "crm_orders": [
            {"order_id": order_id, "customer_id": customer_id}
            for order_id, customer_id in crm_pairs
        ],
    }
    outcomes = repair.repair_customers(
        spark, write_tables(tmp_path, tables), str(tmp_path)
    )
    assert sorted(collect_tuples(outcomes.drop("order_id"))) == [
        (1, 1, "A", "filled"),
        (2, 2, None, "ambiguous"),
        (3, 0, None, "not_found"),
        (4, 0, None, "not_found"),
        (5, 0, None, "not_found"),
    ]
    unresolved = spark.read.parquet(f"{tmp_path}/customer_review_list")
    assert sorted(row.row_id for row in unresolved.collect()) == [2, 3, 4, 5]


def test_imputed_median_uses_positive_prices_and_rounds_half_to_even(spark):
    prices = {
        "down": ["1.00", "1.01", "0", "-5"],
        "up": ["1.01", "1.02"],
        "weighted": ["1", "1", "1", "2", "9"],
        "unpriced": ["0"],
        None: ["3"],
    }
    sales = [
        (name, price) for name, values in prices.items() for price in [*values, None]
    ]
    orders = [
        order(n, product=name, unit_price=price)
        for n, (name, price) in enumerate(sales)
    ]
    imputed = missing.impute_prices(make_df(spark, orders)).orderBy("row_id")
    assert collect_tuples(imputed, "product", "basis_rows", "imputed_price") == [
        ("down", 2, Decimal("1.00")),
        ("up", 2, Decimal("1.02")),
        ("weighted", 5, 1),
        ("unpriced", 0, None),
        (None, 0, None),
    ]


def test_region_repair_uses_address_as_of_order_date_without_fallback(spark):
    versions = [(2, "12000"), (2, " 12345 "), (4, "99999"), (None, "12000")]
    accounts = [
        dict(
            record_id=n,
            customer_id="C1",
            valid_from=day and date(2024, 1, day),
            postal_code=code,
        )
        for n, (day, code) in enumerate(versions)
    ]
    zones = [
        dict(postal_prefix="12", region="Wide"),
        dict(postal_prefix="123", region="Narrow"),
    ]
    orders = [
        order(day, region=None, order_date=date(2024, 1, day)) for day in (1, 2, 3, 4)
    ]
    outcomes = missing.repair_regions(
        make_df(spark, orders),
        make_df(spark, accounts, "crm_accounts"),
        make_df(spark, zones, "postal_zones"),
    )
    assert sorted(collect_tuples(outcomes)) == [
        (1, None, None, "no_account"),
        (2, 1, "Narrow", "filled"),
        (3, 1, "Narrow", "filled"),
        (4, 2, None, "no_zone"),
    ]


def test_price_tolerance_allows_half_cent_rounding_margin(spark):
    price_list = make_df(
        spark, [dict(product="Mouse", list_price=Decimal("10.05"))], "price_list"
    )
    prices = ["0", "9.03", "9.04", "11.06", "11.07", None]
    orders = make_df(
        spark, [order(n, unit_price=price) for n, price in enumerate(prices)]
    )
    assert sorted(
        collect_tuples(invalid.correct_prices(orders, price_list), "row_id", "finding")
    ) == [
        (0, "non_positive"),
        (1, "below_list"),
        (4, "above_list"),
    ]


def test_return_is_refunded_at_latest_sale_price(spark):
    orders = [
        order(1, quantity=2, unit_price=5),
        order(2, quantity=2, unit_price=8, discount=0.5),
        order(3, order_date=date(2024, 1, 21)),
        order(4, quantity=-3, order_date=date(2024, 1, 20)),
        order(5, quantity=-3, order_date=date(2024, 1, 25), order_id="O4"),
        order(6, quantity=-2),
        order(7, quantity=-1, order_date=date(2024, 1, 14)),
    ]
    columns = (
        "row_id",
        "returned_units",
        "sale_row_id",
        "days_after",
        "exceeds_sale",
        "refund",
    )
    assert sorted(
        collect_tuples(invalid.match_returns(make_df(spark, orders)), *columns)
    ) == [
        (4, 3, 2, 5, True, 12),
        (6, 2, 2, 0, False, 8),
        (7, 1, None, None, None, None),
    ]
