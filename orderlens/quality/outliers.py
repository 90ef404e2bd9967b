"""Detection of mistyped prices by iterative three-sigma clipping, without a price list."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import build_struct
from orderlens.quality.cleaning import drop_incomplete
from orderlens.workspace import materialize

_INTEGER = "decimal(38,0)"


def price_outliers(clean: DataFrame, z_threshold: int = 3) -> DataFrame:
    """Find rows priced more than ``z_threshold`` standard deviations from their product's mean.

    A large outlier inflates the standard deviation and masks smaller ones, so clipping repeats
    until a pass removes nothing. ``removed_in`` is the 1-based pass that removed the row, and
    ``typical_price`` is the mean of the prices remaining after the last pass.

    The passes run on a price histogram rather than the orders. A product's remaining prices always
    form one interval, so the state is one row per product, and converged products are skipped.
    """
    orders_with_product = drop_incomplete(clean, ["product"])
    prices = materialize(orders_with_product.select("row_id", "product", "unit_price"))
    cents = (F.col("unit_price") * 100).cast("long")
    histogram = materialize(prices.groupBy("product", cents.alias("cents")).count())

    has_outliers = _is_outlier("low", z_threshold) | _is_outlier("high", z_threshold)
    is_inlier = F.col("cents").between(F.col("low"), F.col("high")) & ~_is_outlier(
        "cents", z_threshold
    )
    pass_stats = [materialize(_compute_price_stats(histogram, pass_number=0))]
    while not (unconverged := pass_stats[-1].filter(has_outliers)).isEmpty():
        inliers = histogram.join(unconverged, "product").filter(is_inlier)
        pass_stats.append(
            materialize(_compute_price_stats(inliers, pass_number=len(pass_stats)))
        )

    mean_price = (F.col("centre") + F.col("excess").cast("double") / F.col("n")) / 100
    clipped_stats = materialize(
        reduce(DataFrame.union, pass_stats)
        .filter(F.col("pass_number") > 0)
        .groupBy("product")
        .agg(
            F.collect_list(build_struct(low="low", high="high")).alias("intervals"),
            F.max("low").alias("low"),
            F.min("high").alias("high"),
            F.max_by(mean_price, "pass_number").alias("typical_price"),
        )
    )
    # The intervals are nested, so the number containing a price is the number of passes keeping it.
    inlier_passes = F.size(
        F.filter(
            "intervals", lambda bounds: cents.between(bounds["low"], bounds["high"])
        )
    )
    return (
        prices.join(clipped_stats, "product")
        .filter(~cents.between(F.col("low"), F.col("high")))
        .select(
            *prices.columns, (inlier_passes + 1).alias("removed_in"), "typical_price"
        )
    )


def _compute_price_stats(histogram: DataFrame, pass_number: int) -> DataFrame:
    """Compute each product's price range and moments in integer cents.

    The mean is ``centre + excess / n``, and ``squares`` sums squared deviations from ``centre``.
    """
    cents = F.col("cents").cast("decimal(12,0)")
    count = F.col("count")
    sums = histogram.groupBy("product").agg(
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
        F.sum(count).alias("n"),
        F.sum(count * cents).alias("sum"),
        F.sum(count * cents * cents).alias("sum_of_squares"),
    )
    integer_mean = F.expr("sum div n")
    remainder = F.col("sum") % F.col("n")
    return sums.select(
        "product",
        "low",
        "high",
        "n",
        integer_mean.alias("centre"),
        remainder.alias("excess"),
        (F.col("sum_of_squares") - integer_mean * (F.col("sum") + remainder)).alias(
            "squares"
        ),
        F.lit(pass_number).alias("pass_number"),
    )


def _is_outlier(cents_col: str, z_threshold: int) -> Column:
    """Test ``(price - mean)^2 > z_threshold^2 * variance`` using exact integer arithmetic.

    Let ``d = price - centre``, ``e = excess`` and ``k = z_threshold^2``. The inequality expands
    to ``n * slack < (k + 1) * e^2``, where ``slack = k * squares + 2de - nd^2``.
    Since ``e < n``, the slack can be clamped first, which keeps the product within 38 digits.
    """
    k = z_threshold**2
    n = F.col("n").cast(_INTEGER)
    remainder = F.col("excess")
    deviation = F.col(cents_col) - F.col("centre")
    slack = k * F.col("squares") + deviation * (2 * remainder - n * deviation)
    return (
        n * F.greatest(F.least(slack, (k + 1) * n), F.lit(-1))
        < (k + 1) * remainder * remainder
    )
