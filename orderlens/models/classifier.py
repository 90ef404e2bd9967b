"""Logistic regression on low-cardinality features, shared by the order classifiers."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import run_concurrently
from orderlens.sources.datasets import write_dataset
from orderlens.workspace import materialize

_CATEGORY_SLOTS = 1024


def fit_classifier(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a logistic regression pipeline on the 0/1 ``label``.

    ``numeric_cols`` must be non-null, roughly unit-scale and low-cardinality. Identical examples
    are first aggregated into one weighted row, so the input is scanned once and the solver iterates
    over a table whose size depends on feature cardinality rather than row count.
    """
    columns = [*numeric_cols, *categorical_cols, "label"]
    # Add one neutral example per class so the fit is defined for single-class or empty input.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in numeric_cols], F.col("id").alias("label")
    )
    weighted_df = materialize(
        train_df.select(*columns)
        .unionByName(prior_df, allowMissingColumns=True)
        .groupBy(*columns)
        .agg(F.count("*").alias("weight"))
        .orderBy(*columns)
    )

    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                numFeatures=_CATEGORY_SLOTS,
                inputCols=categorical_cols,
                outputCol="_hashed",
            )
        )
        input_cols.append("_hashed")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="_features"))
    stages.append(
        LogisticRegression(
            featuresCol="_features",
            weightCol="weight",
            probabilityCol="_probabilities",
            rawPredictionCol="_margins",
            predictionCol="_prediction",
            standardization=False,
            regParam=1 / weighted_df.agg(F.sum("weight")).first()[0],
        )
    )
    return Pipeline(stages=stages).fit(weighted_df)


def with_probability(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    probability = vector_to_array(F.col("_probabilities"))[1].alias("probability")
    return model.transform(features_df).select(*features_df.columns, probability)


def save_classifier(
    model: PipelineModel, predictions_df: DataFrame, folder: str
) -> None:
    """Save the model and its evaluation metrics, from held-out ``probability`` and ``label``."""
    tasks = {
        "model": lambda: model.write().overwrite().save(f"{folder}/model"),
        "quality": lambda: write_dataset(
            evaluate_classifier(predictions_df), f"{folder}/quality"
        ),
    }
    run_concurrently(predictions_df.sparkSession, tasks)


def evaluate_classifier(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the row count, ROC AUC, mean probability and observed positive rate."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count"
    )
    counts_df = materialize(predictions_df.groupBy("probability", "label").count())

    def weighted_mean(column: str) -> Column:
        return F.sum(F.col(column) * F.col("count")) / F.sum("count")

    has_both_labels = F.min("label") < F.max("label")
    return counts_df.agg(
        F.zeroifnull(F.sum("count")).alias("test_rows"),
        F.when(has_both_labels, evaluator.evaluate(counts_df)).alias("area_under_roc"),
        weighted_mean("probability").alias("mean_probability"),
        weighted_mean("label").alias("positive_share"),
    )


def load_classifier(folder: str) -> PipelineModel:
    """Load a model saved by ``save_classifier`` for scoring new orders."""
    return PipelineModel.load(f"{folder}/model")
