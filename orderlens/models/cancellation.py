"""Order cancellation prediction."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import net_revenue
from orderlens.models.classifier import (
    fit_classifier,
    save_classifier,
    with_probability,
)
from orderlens.workspace import materialize

_NUMERIC_FEATURES = ("discount_level", "quantity_level", "price_level")
_USUAL_MAX_DISCOUNT = 0.3
_USUAL_MAX_QUANTITY = 10


def cancellation_risk(clean_df: DataFrame, folder: str, cutoff: str) -> DataFrame:
    """Train on settled orders dated before ``cutoff``; score later settled and all pending orders.

    The model and its evaluation metrics on the later settled orders are saved to ``folder``.
    """
    status = F.col("status")
    order_date = F.col("order_date")
    is_settled = status.isin("Cancelled", "Completed")
    split_expr = (
        F.when(status == "Pending", "pending")
        .when(is_settled & (order_date < F.to_date(F.lit(cutoff))), "train")
        .when(is_settled & order_date.isNotNull(), "test")
    )
    orders_df = materialize(
        clean_df.select(
            "row_id",
            "region",
            "quantity",
            "unit_price",
            "discount",
            split_expr.alias("data_split"),
            (status == "Cancelled").cast("int").alias("label"),
        )
    )

    data_split = F.col("data_split")
    model = fit_classifier(
        _features(orders_df.filter(data_split == "train")),
        _NUMERIC_FEATURES,
        ["region"],
    )
    scored_df = score_cancellations(model, orders_df.filter(data_split != "train"))
    save_classifier(model, scored_df.filter(data_split == "test"), folder)
    return scored_df.select("row_id", "data_split", "probability", "expected_revenue")


def score_cancellations(model: PipelineModel, orders_df: DataFrame) -> DataFrame:
    """Add each clean order's cancellation ``probability`` and its ``expected_revenue``."""
    expected_revenue = net_revenue() * (1 - F.col("probability"))
    scored_df = with_probability(model, _features(orders_df)).drop(*_NUMERIC_FEATURES)
    return scored_df.withColumn("expected_revenue", expected_revenue)


def _features(orders_df: DataFrame) -> DataFrame:
    """Centre and quantize discount, quantity and price. Out-of-range discounts get the midpoint."""
    discount = F.col("discount").cast("double")
    in_range_discount = F.when(discount.between(0, _USUAL_MAX_DISCOUNT), discount)
    scaled_features = (
        2 * in_range_discount / _USUAL_MAX_DISCOUNT - 1,
        2 * F.least(F.col("quantity") / _USUAL_MAX_QUANTITY, F.lit(1.0)) - 1,
        F.log10("unit_price") - 2,
    )
    return orders_df.withColumns(
        dict(zip(_NUMERIC_FEATURES, map(_quantize, scaled_features)))
    )


def _quantize(level: Column) -> Column:
    return F.zeroifnull(F.rint(level * 5) / 5)
