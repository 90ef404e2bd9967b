"""Test outliers, fuzzy matching and incidents against brute-force results and synthetic cases."""

import random
import re
import unicodedata
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest

from orderlens.functions.money import decimals_as_doubles
from orderlens.plans import repair
from orderlens.quality.cleaning import clean_orders
from orderlens.quality.diagnostics import column_profile, fault_spikes
from orderlens.quality.duplicates import duplicate_clusters, resubmitted_orders
from orderlens.quality.outliers import price_outliers
from orderlens.repair.accounts import merge_customer_accounts
from orderlens.repair.invalid import revenue_after_returns, review_zero_quantities
from orderlens.repair.spelling import standardize_orders
from orderlens.schema import REQUIRED_COLUMNS
from tests.awkward_tables import UNDATED_FIRST_ROW
from tests.support import (
    edit_distance,
    make_df,
    order,
    physical_plan,
    query,
    scanned_rows,
    collect_tuples,
    collect_sorted,
    write_tables,
)


def clip(prices):
    """Apply iterative 3-sigma clipping to the prices.

    Return the iteration in which each outlier was removed and the mean of the remaining prices.
    """
    removed_in, remaining = {}, [Fraction(price) for price in prices]
    for iteration in range(1, len(prices) + 2):
        mean = sum(remaining) / len(remaining)
        threshold = 9 * sum((price - mean) ** 2 for price in remaining) / len(remaining)
        outliers = {price for price in remaining if (price - mean) ** 2 > threshold}
        if not outliers:
            break
        removed_in.update(dict.fromkeys(outliers, iteration))
        remaining = [price for price in remaining if price not in outliers]
    return removed_in, float(mean)


def test_price_outliers_match_exact_iterative_sigma_clipping(spark):
    rng = random.Random(1)
    prices = {
        "masked": ["1.00", "1.01"] * 10 + [f"{10**power}" for power in range(1, 10, 2)],
        "exactly three deviations": ["0.10"] * 9 + ["9999999999.99"],
        "just over three": ["0.10"] * 10 + ["0.11"],
        "low": ["9999999999.99"] * 20 + ["0.01"],
        "constant": ["5.00"] * 30,
        **{
            f"random {n}": [
                f"{rng.lognormvariate(2, 1.5) + 0.01:.2f}" for _ in range(60)
            ]
            for n in range(20)
        },
    }
    sales = [(product, price) for product, values in prices.items() for price in values]
    orders = [
        order(n, product=name, unit_price=price)
        for n, (name, price) in enumerate(sales)
    ]
    outliers_df = price_outliers(clean_orders(make_df(spark, orders)))

    clipped = {product: clip(values) for product, values in prices.items()}
    assert sorted(
        collect_tuples(outliers_df, "row_id", "removed_in", "typical_price")
    ) == [
        (
            row_id,
            clipped[product][0][Fraction(price)],
            pytest.approx(clipped[product][1]),
        )
        for row_id, (product, price) in enumerate(sales)
        if Fraction(price) in clipped[product][0]
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_misspelled_products_match_closest_price_list_name(spark, request, folder):
    def normalize(name):
        lowered = unicodedata.normalize("NFC", name).lower()
        return re.sub(r"\s+", " ", lowered, flags=re.ASCII).strip(" ")

    data_dir = request.getfixturevalue(folder)
    catalog, ordered_products = (
        query(data_dir, f"SELECT product FROM {table}")["product"]
        .drop_null()
        .to_pylist()
        for table in ("price_list", "raw_orders")
    )
    expected = []
    for product, count in Counter(
        name for name in ordered_products if name not in catalog
    ).items():
        name = normalize(product)
        candidates = [
            entry for entry in catalog if abs(len(normalize(entry)) - len(name)) <= 2
        ]
        distances = [
            (edit_distance(name, normalize(entry)), entry) for entry in candidates
        ]
        distance, match = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        expected.append((product, count, match, distance))
    assert sorted(
        collect_tuples(repair.standardize_products(spark, data_dir))
    ) == sorted(expected)


def test_standardize_orders_changes_only_spelling(
    spark, awkward, awkward_dir, as_if_large
):
    variants = repair.spelling_variants(spark, awkward_dir).collect()
    replacements = {
        (row.column_name, row.variant): row.usual_spelling for row in variants
    }
    for row in repair.standardize_products(spark, awkward_dir).dropna().collect():
        replacements["product", row.product] = row.matched_product
    assert (replacements["product", "Mose"], replacements["customer_id", "c1"]) == (
        "Mouse",
        "C1",
    )

    standardized_rows = [
        {name: replacements.get((name, value), value) for name, value in row.items()}
        for row in awkward["raw_orders"]
    ]
    expected_df = decimals_as_doubles(make_df(spark, standardized_rows))
    assert collect_sorted(
        repair.standardize_orders(spark, awkward_dir)
    ) == collect_sorted(expected_df)


def test_master_or_normalized_spelling_takes_precedence_over_frequency(spark):
    canonical = {
        "CU-1": "CU-1",
        " CU-1": "CU-1",
        "cu-2": "CU-2",
        "CU-3": "CU-3",
        "cu-3": "cu-3",
        "New  Firm\t": "New Firm",
        "New Firm\u00a0": "New Firm",
        "New Firm": "New Firm",
    }
    customers = [*canonical, *["cu-2", "New  Firm\t"] * 3]
    raw_df = make_df(
        spark, [order(n, customer_id=name) for n, name in enumerate(customers)]
    )
    accounts = [{"customer_id": name} for name in ("CU-1", "CU-2", "CU-3", "cu-3")]
    master_tables = {"customer_id": make_df(spark, accounts, "crm_accounts")}
    orders_df = standardize_orders(
        raw_df, make_df(spark, [], "price_list"), master_tables
    ).orderBy("row_id")
    assert [row.customer_id for row in orders_df.collect()] == [
        canonical[name] for name in customers
    ]


def test_desk_order_screening_detects_duplicates_across_spelling_variants(
    spark, tmp_path
):
    cases = [
        (order(11, order_id="O1", discount=0.1), "duplicate"),
        (order(12, order_id="O1", customer_id="c1 "), "respelt_duplicate"),
        (
            order(13, order_id="O2", product="Mose", status="COMPLETED"),
            "respelt_duplicate",
        ),
        (order(14, order_id="O1", quantity=2, product="MOUSE"), "new"),
        (order(15, order_id="O1", quantity=2), "respelt_duplicate"),
    ]
    tables = {
        "raw_orders": [order(1), order(2, customer_id="c1")],
        "desk_orders": [row for row, _ in cases],
        "price_list": [{"product": "Mouse", "list_price": 10}],
        "crm_accounts": [{"customer_id": "C1"}],
        "postal_zones": [],
    }
    screened_df = repair.screen_desk_orders(spark, write_tables(tmp_path, tables))
    assert sorted(
        collect_tuples(
            screened_df, "row_id", "customer_id", "product", "status", "outcome"
        )
    ) == [
        (row["row_id"], "C1", "Mouse", "Completed", outcome) for row, outcome in cases
    ]


def test_standardize_orders_scans_input_at_most_three_times(spark, tmp_path):
    orders = [order(n, customer_id="C1" if n else "c1") for n in range(20_000)]
    master_tables = dict.fromkeys(["price_list", "crm_accounts", "postal_zones"], [])
    data_dir = write_tables(tmp_path, {"raw_orders": orders, **master_tables})
    scanned_count = scanned_rows(
        spark, lambda: repair.standardize_orders(spark, data_dir)
    )
    assert 20_000 <= scanned_count < 61_000


def test_dated_duplicate_of_undated_order_is_not_a_prior_purchase(spark):
    assert resubmitted_orders(make_df(spark, UNDATED_FIRST_ROW)).isEmpty()


def test_refunds_are_capped_at_sale_revenue(spark):
    february = date(2024, 2, 1)
    sale = order(1, quantity=3)
    returns = [order(2, quantity=-2), order(3, quantity=-5, order_date=february)]
    unmatched = order(4, quantity=-1, customer_id="C2", order_date=february)
    assert collect_tuples(
        revenue_after_returns(make_df(spark, [sale, *returns, unmatched]))
    ) == [
        ("2024-01", 30, 1, 0, 20, 0, 10),
        ("2024-02", 0, 2, 1, 10, 40, -10),
    ]


def test_zero_quantities_are_classified_by_order_details_not_purchase_frequency(spark):
    daily_orders = [order(n, order_date=date(2024, 1, n)) for n in range(1, 29)]
    cases = [
        (order(101, order_id="O15"), "error"),
        (order(102, order_id="O15", product="Mouse pad"), "giveaway"),
        (order(103, unit_price=0), "giveaway"),
        (order(104, discount=1), "giveaway"),
        (order(105), "unknown"),
        (order(106, order_id="O14", product="Mouse pad"), "unknown"),
    ]
    raw_df = make_df(
        spark, [*daily_orders, *({**row, "quantity": 0} for row, _ in cases)]
    )
    verdicts = dict(collect_tuples(review_zero_quantities(raw_df), "row_id", "verdict"))
    assert verdicts == {row["row_id"]: verdict for row, verdict in cases}


def test_duplicates_linked_by_alternating_keys_form_one_cluster(spark):
    chain = [order(n, order_id=f"O{n // 2}", quantity=(n + 1) // 2) for n in range(200)]
    unrelated_order = order(999, quantity=5, order_date=date(2024, 1, 19))
    clusters_df = duplicate_clusters(make_df(spark, [*chain, unrelated_order]))
    assert sorted(collect_tuples(clusters_df)) == [(n, 0, 200, 100) for n in range(200)]


def test_accounts_with_shared_contacts_are_merged_transitively(spark):
    # The contact details are synthetic.
    accounts = [
        dict(
            record_id=n,
            customer_id=f"K{n:02}",
            email=f"{n // 2}@x",
            phone=f"{(n + 1) // 2:08}",
        )
        for n in range(60)
    ]
    clean_df = clean_orders(make_df(spark, [order(1, customer_id="K59")]))
    merged_df = merge_customer_accounts(
        make_df(spark, accounts, "crm_accounts"), clean_df
    )
    assert sorted(collect_tuples(merged_df)) == [
        (f"K{n:02}", "K00", 60, 10) for n in range(60)
    ]


def test_outage_is_detected_as_fault_spike(spark):
    start_date = date(2024, 1, 1)
    outage_date = date(2024, 1, 21)
    days = [start_date + timedelta(n // 100) for n in range(3000)]
    orders = [
        order(
            n,
            order_date=day,
            region=None if n % (2 if day == outage_date else 50) == 0 else "North",
        )
        for n, day in enumerate(days)
    ]
    spikes_df = fault_spikes(make_df(spark, orders)).drop("z_score")
    assert collect_tuples(spikes_df) == [
        (outage_date, "missing_region", 100, 50, 50, 2)
    ]


def test_repair_fills_only_nulls_and_logs_every_change(
    spark, awkward, awkward_dir, tmp_path
):
    repair.repair_and_rescore(spark, awkward_dir, str(tmp_path))
    repaired = spark.read.parquet(f"{tmp_path}/repaired_orders").collect()
    originals = {row["row_id"]: row for row in awkward["raw_orders"]}
    assert sorted(row.row_id for row in repaired) == sorted(originals)

    changes = [
        (row.row_id, name, str(row[name]))
        for row in repaired
        for name, value in originals[row.row_id].items()
        if row[name] != value
    ]
    assert all(originals[row_id][name] is None for row_id, name, _ in changes)
    assert {name for _, name, _ in changes} == set(REQUIRED_COLUMNS)
    assert sorted(
        collect_tuples(spark.read.parquet(f"{tmp_path}/repair_log"))
    ) == sorted(changes)


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward):
    raw_df = make_df(spark, awkward["raw_orders"])
    clean_df = clean_orders(raw_df)
    assert collect_sorted(clean_orders(clean_df)) == collect_sorted(clean_df)
    assert collect_sorted(
        clean_orders(raw_df.repartition(5, "status"))
    ) == collect_sorted(clean_df)


def test_column_profile_avoids_expand_and_sort_operators(spark):
    rows = [
        order(1, quantity=10, region=" "),
        order(2, quantity=9),
        order(3, quantity=None),
    ]
    profile_df = column_profile(make_df(spark, rows), ["quantity", "region"])
    assert not re.search(r"Expand|Sort \[", physical_plan(profile_df))
    assert collect_sorted(profile_df) == [
        ("quantity", 1, 0, 2, "9", "10", "9", 1),
        ("region", 0, 1, 2, " ", "North", "North", 2),
    ]
