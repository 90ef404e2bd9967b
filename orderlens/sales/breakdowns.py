"""Multidimensional revenue aggregates for BI tools."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import any_of, alias_columns
from orderlens.functions.money import (
    divide_half_even,
    percent,
    total,
    sum_columns,
    unrounded_percent,
)
from orderlens.functions.text import fold_ascii
from orderlens.operators.ranking import with_running_totals
from orderlens.sales.summary import (
    TOP_CUSTOMERS,
    best_first,
    total_revenue,
    rounded_revenue,
)
from orderlens.session import estimate_task_count
from orderlens.sources.tables import with_null_row
from orderlens.workspace import materialize

_DIMENSIONS = ("month", "region", "product")
_STATUSES = ("completed", "pending", "cancelled")


def revenue_breakdowns(
    clean: DataFrame, top_customers: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the grand total and every month, region, product and top customer as ranked rows.

    Orders are aggregated in one pass with two grouping sets: customer, and (month, region,
    product). The four non-customer breakdowns are rolled up from the latter, much smaller set.
    """
    measures = {**_additive_measures(), "valued_rows": F.count("revenue")}
    aggregated = (
        with_null_row(clean)
        .groupingSets([_DIMENSIONS, ["customer_id"]], *_DIMENSIONS, "customer_id")
        .agg(
            *alias_columns(measures),
            F.when(F.grouping("customer_id") == 1, "all").alias("total"),
        )
        .withColumnRenamed("customer_id", "customer")
    )
    groups = materialize(
        aggregated.unpivot(
            list(measures), ["total", *_DIMENSIONS, "customer"], "breakdown", "member"
        )
        .filter(F.isnotnull("member"))
        .groupBy("breakdown", "member")
        .agg(*sum_columns(measures))
    )

    breakdown = F.col("breakdown")
    customers = groups.filter(breakdown == "customer").orderBy(*best_first("member"))
    report_rows = groups.filter(breakdown != "customer").union(
        customers.limit(top_customers)
    )
    order_by = [F.when(breakdown != "month", F.col("revenue")).desc(), "member"]
    ranked = with_running_totals(
        report_rows, order_by, {"rank": F.lit(1)}, within=["breakdown"]
    )

    grand_total = groups.filter(breakdown == "total").select("revenue").scalar()
    return ranked.withColumn("everything", grand_total).select(
        "breakdown",
        "member",
        "rank",
        "clean_rows",
        "units",
        rounded_revenue(),
        divide_half_even("revenue", "valued_rows").alias("avg_order"),
        percent("revenue", "everything").alias("share_pct"),
    )


def revenue_cube(clean: DataFrame) -> DataFrame:
    """Cube row counts, units, revenue and exact distinct customers by month, region and product.

    A null dimension means all values. An order with no month or product is counted only where that
    dimension is rolled up.

    A cube with a distinct count would shuffle every order eight times. Instead, each customer is
    counted in just one (month, region, product) cell per group. Those counts are additive, so the
    cube runs over pre-aggregated cells rather than orders. A customer's window partition holds at
    most one row per cell, regardless of their order count.
    """
    measures = _additive_measures()
    customer_cells = clean.groupBy("customer_id", *_DIMENSIONS).agg(
        *alias_columns(measures)
    )
    # Each task buffers its rows in three sorts at once, which AQE partition sizing ignores.
    customer_cells = customer_cells.repartition(
        estimate_task_count(clean), "customer_id"
    )
    first_flags = {
        f"first_in_{grouping_id}": flag
        for grouping_id, flag in enumerate(_first_occurrence_flags())
    }
    cells = (
        customer_cells.withColumns(first_flags)
        .groupBy(*_DIMENSIONS)
        .agg(*sum_columns([*measures, *first_flags]))
    )

    customer_count = F.get(
        F.array(*map(total, first_flags)), F.grouping_id().cast("int")
    )
    has_null_key = any_of(
        (F.grouping(name) == 0) & F.isnull(name) for name in _DIMENSIONS
    )
    groups = (
        with_null_row(cells)
        .cube(*_DIMENSIONS)
        .agg(
            *sum_columns(measures),
            customer_count.alias("unique_customers"),
            has_null_key.alias("unknown"),
        )
    )
    return groups.filter(~F.col("unknown")).drop("unknown")


def revenue_by_status(clean: DataFrame) -> DataFrame:
    """Pivot monthly revenue by status: completed, pending, cancelled and other."""
    status_totals = (
        clean.groupBy("month", "status")
        .agg(total_revenue())
        .filter(F.isnotnull("month"))
    )
    status = fold_ascii("status")
    category = F.when(status.isin(*_STATUSES), status).otherwise("other_status")
    pivot_columns = {
        name: total(F.when(category == name, F.col("revenue")))
        for name in (*_STATUSES, "other_status")
    }
    months = status_totals.groupBy("month").agg(
        *alias_columns(pivot_columns), total_revenue()
    )
    return months.withColumn("cancelled_pct", unrounded_percent("cancelled", "revenue"))


def price_realization(clean: DataFrame, price_list: DataFrame) -> DataFrame:
    """Compute each listed product's sales at list price, at charged prices and after discounts."""
    gross = F.col("quantity") * F.col("unit_price")
    product_sales = (
        clean.filter(F.isnotnull("discount"))
        .groupBy("product")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(gross).alias("gross_value"),
            total_revenue(),
        )
    )
    units, gross_value, revenue = map(F.zeroifnull, ("units", "gross_value", "revenue"))
    list_value = units * F.col("list_price")
    return price_list.join(product_sales, "product", "left").select(
        "product",
        units.alias("units"),
        list_value.alias("list_value"),
        gross_value.alias("gross_value"),
        (gross_value - revenue).alias("discount_value"),
        revenue.alias("revenue"),
        unrounded_percent(revenue, list_value).alias("realized_pct"),
    )


def _additive_measures() -> dict[str, Column]:
    return {
        "clean_rows": F.count("quantity"),
        "units": total("quantity"),
        "revenue": total("revenue"),
    }


def _first_occurrence_flags() -> list[Column]:
    """Return one flag per grouping ID: 1 for a customer's first cell in each group, else 0."""
    flags = {}
    # Every dimension subset is a prefix of one of these orderings, so three sorts cover all eight.
    for sort_keys in (_DIMENSIONS, ("region", "product"), ("product", "month")):
        customer_window = Window.partitionBy("customer_id").orderBy(*sort_keys)
        for prefix_length in range(len(sort_keys) + 1):
            group_keys = ("customer_id", *sort_keys[:prefix_length])
            grouping_id = int(
                "".join("0" if name in group_keys else "1" for name in _DIMENSIONS), 2
            )
            key_changes = (
                ~F.equal_null(name, F.lag(name).over(customer_window))
                for name in group_keys
            )
            flags.setdefault(grouping_id, any_of(key_changes).cast("int"))
    return [flags[grouping_id] for grouping_id in sorted(flags)]
