"""Month-over-month distribution drift for each order column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import build_struct
from orderlens.functions.money import total, sum_columns
from orderlens.operators.ranking import with_running_totals
from orderlens.schema import DOUBLE, LONG, TEXT
from orderlens.workspace import materialize

_TEXT_COLUMNS = ("customer_id", "product", "region", "status")
_NUMERIC_COLUMNS = ("quantity", "unit_price", "discount")
_SERIES_KEYS = ["month", "column_name"]
_PERIODS = ("now", "before")


def distribution_drift(raw: DataFrame) -> DataFrame:
    """Compute the ``distance`` (0 to 1) from the previous calendar month, per month and column.

    Text columns use total variation distance and numeric columns the Kolmogorov-Smirnov statistic.
    ``top_value`` is where the months differ most, with ties going to the smallest value. Both are
    null if either month has no values. All dated rows are included, even invalid or duplicate ones.

    The orders are scanned once to build value counts. Proportions are compared as exact integers.
    """
    value_counts = materialize(_count_values(raw))
    current_month = build_struct(month="month", now="rows", before=F.lit(0))
    next_month = build_struct(
        month=F.add_months("month", 1), now=F.lit(0), before="rows"
    )
    period_counts = value_counts.select(
        "column_name", "text", "number", F.inline(F.array(current_month, next_month))
    )

    has_value = F.isnotnull("text") | F.isnotnull("number")
    sample_sizes = period_counts.groupBy(*_SERIES_KEYS).agg(
        total(F.when(has_value, F.col("now"))).alias("month_rows"),
        total(F.when(has_value, F.col("before"))).alias("previous_rows"),
        (F.max("now") > 0).alias("has_orders"),
    )
    sample_sizes = materialize(sample_sizes.filter("has_orders"))

    frequencies = period_counts.groupBy(*_SERIES_KEYS, "text", "number").agg(
        *sum_columns(_PERIODS)
    )
    cumulative_counts = with_running_totals(
        frequencies.filter(F.isnotnull("number")),
        ["number"],
        {name: F.col(name) for name in _PERIODS},
        _SERIES_KEYS,
    )
    distributions = frequencies.filter(F.isnotnull("text")).unionByName(
        cumulative_counts
    )
    nonzero_sizes = sample_sizes.filter(F.least("month_rows", "previous_rows") > 0)
    return sample_sizes.join(
        _compute_distances(distributions.join(nonzero_sizes, _SERIES_KEYS)),
        _SERIES_KEYS,
        "left",
    ).select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "column_name",
        "month_rows",
        "previous_rows",
        "distance",
        "top_value",
    )


def _count_values(raw: DataFrame) -> DataFrame:
    def build_value_struct(name: str) -> Column:
        text, number = (
            (name, F.lit(None)) if name in _TEXT_COLUMNS else (F.lit(None), name)
        )
        return build_struct(column_name=F.lit(name), text=text, number=number)

    unpivoted = raw.filter(F.isnotnull("order_date")).select(
        F.trunc("order_date", "month").alias("month"),
        F.inline(F.array(*map(build_value_struct, _TEXT_COLUMNS + _NUMERIC_COLUMNS))),
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))


def _compute_distances(distributions: DataFrame) -> DataFrame:
    def multiply_exact(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    # The difference between the two proportions, multiplied by both months' sample sizes.
    scaled_diff = F.abs(
        multiply_exact("now", "previous_rows") - multiply_exact("before", "month_rows")
    )
    diff_stats = distributions.groupBy(
        *_SERIES_KEYS, multiply_exact("month_rows", "previous_rows").alias("scale")
    ).agg(
        F.sum(scaled_diff).alias("all_gaps"),
        F.min(build_struct(lead=-scaled_diff, text="text", number="number")).alias(
            "top"
        ),
    )
    is_text = F.col("column_name").isin(*_TEXT_COLUMNS)
    scaled_distance = F.when(is_text, F.col("all_gaps").cast(DOUBLE) / 2).otherwise(
        F.abs("top.lead")
    )
    top_value = (
        F.when(is_text, F.col("top.text"))
        .when(
            F.col("column_name") == "quantity",
            F.col("top.number").cast(LONG).cast(TEXT),
        )
        .otherwise(F.col("top.number").cast(TEXT))
    )
    distance = (scaled_distance / F.col("scale").cast(DOUBLE)).alias("distance")
    return diff_stats.select(*_SERIES_KEYS, distance, top_value.alias("top_value"))
