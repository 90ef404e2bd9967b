"""Double-billing detection for duplicate order IDs, trained on past reviews."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import alias_columns
from orderlens.models.classifier import (
    fit_classifier,
    save_classifier,
    with_probability,
)
from orderlens.operators.dedup import mark_duplicates
from orderlens.operators.joins import GROUP_ROWS
from orderlens.quality.duplicates import rows_sharing_an_order_id
from orderlens.schema import PURCHASE_KEY
from orderlens.workspace import materialize

_ID_COLUMNS = ("row_id", "order_id")
# An order ID shared by more rows than this is treated as a placeholder, not a single order.
_PLACEHOLDER_ROWS = 20


def double_billing_model(
    raw_df: DataFrame, reviews_df: DataFrame, folder: str, cutoff: str
) -> DataFrame:
    """Train on reviews before ``cutoff`` and score every row that duplicates an earlier order ID.

    Each row is labelled by its latest review. The model and its evaluation metrics on the later
    reviews are saved to ``folder``; those held-out labels do not affect any probability.
    """
    features_df = _features(raw_df)
    split_expr = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.to_date("reviewed_at") < F.to_date(F.lit(cutoff)), "train")
        .otherwise("test")
    )
    duplicates_df = materialize(
        features_df.join(_get_latest_labels(reviews_df), "row_id", "left").withColumn(
            "data_split", split_expr
        )
    )

    numeric_cols = features_df.drop(*_ID_COLUMNS).columns
    model = fit_classifier(
        duplicates_df.filter(F.col("data_split") == "train"), numeric_cols
    )
    scored_df = with_probability(model, duplicates_df)
    save_classifier(model, scored_df.filter(F.col("data_split") == "test"), folder)
    return scored_df.select(*_ID_COLUMNS, "data_split", "probability")


def score_repeats(model: PipelineModel, raw_df: DataFrame) -> DataFrame:
    """Return the double-billing ``probability`` of each row that duplicates an earlier order ID."""
    return with_probability(model, _features(raw_df)).select(
        *_ID_COLUMNS, "probability"
    )


def _get_latest_labels(reviews_df: DataFrame) -> DataFrame:
    return (
        reviews_df.filter(F.isnotnull("double_billed"))
        .groupBy("row_id")
        .agg(
            F.max(F.struct("reviewed_at", "review_id", "double_billed")).alias("latest")
        )
        .select(
            "row_id",
            "latest.reviewed_at",
            (F.col("latest.double_billed") == 1).cast("int").alias("label"),
        )
    )


def _features(raw_df: DataFrame) -> DataFrame:
    """Build features comparing each duplicate with its order ID's first and other earlier rows."""
    compare_cols = (*PURCHASE_KEY, "order_date")
    shared_id_df = materialize(
        rows_sharing_an_order_id(
            raw_df.select(*_ID_COLUMNS, *compare_cols),
            first=F.min(F.struct("row_id", *compare_cols)),
        )
    )
    line_flags_df = mark_duplicates(
        shared_id_df, ["order_id", "customer_id", "product"], flag="repeats_line"
    )
    duplicates_df = (
        mark_duplicates(shared_id_df, flag="repeats_transaction")
        .join(line_flags_df.select("row_id", "repeats_line"), "row_id")
        .filter(F.col("row_id") > F.col("first.row_id"))
    )

    def matches_first(name: str) -> Column:
        return F.equal_null(name, f"first.{name}")

    days_apart = F.abs(F.datediff("order_date", "first.order_date"))
    features = {
        **{f"same_{name}": matches_first(name) for name in compare_cols},
        "repeats_transaction": F.col("repeats_transaction"),
        "repeats_line": F.col("repeats_line"),
        "is_placeholder": F.col(GROUP_ROWS) > _PLACEHOLDER_ROWS,
        "delay": F.ceil(F.log2(days_apart + 1)) / 5,
    }
    numeric_features = {
        name: F.zeroifnull(value.cast("double")) for name, value in features.items()
    }
    return duplicates_df.select(*_ID_COLUMNS, *alias_columns(numeric_features))
