"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import alias_columns
from orderlens.operators.ranking import top_ranked
from orderlens.sales.summary import total_revenue
from orderlens.sales.trends import filter_dated_orders
from orderlens.session import run_concurrently
from orderlens.workspace import materialize

_RFM_FEATURES = ("recency_days", "clean_rows", "revenue")
# Cell width, in standard deviations, of the grid on which centroids are fitted.
_CELL_WIDTH = 0.1
# k-means has converged once the centroids move less than this distance (a fraction of a cell).
_CONVERGENCE_TOLERANCE = 0.02
# k-means can converge to a poor local optimum, so it is run once per seed.
_SEEDS = (1, 2, 3)


@dataclass(frozen=True)
class Segmentation:
    """Customer ``segment`` assignments, and each segment's size, centroid and feature means."""

    customers: DataFrame
    segments: DataFrame


def segment_customers(clean_df: DataFrame, num_segments: int = 5) -> Segmentation:
    """Cluster customers on the standardised logarithms of recency, order count and revenue.

    Segments are numbered from 0 by ascending mean revenue.
    """
    customers_df = _with_scaled_features(_compute_rfm_features(clean_df))
    clustered_df = materialize(_with_cluster(customers_df, num_segments))

    centroid = F.array(
        *[F.avg(F.col("position")[axis]) for axis in range(len(_RFM_FEATURES))]
    )
    feature_means = {
        f"mean_{name}": F.avg(F.col(name).cast("double")) for name in _RFM_FEATURES
    }
    cluster_stats_df = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("customers"),
        centroid.alias("centre"),
        *alias_columns(feature_means),
    )
    ranked_df = top_ranked(cluster_stats_df, ["mean_revenue", "cluster"], num_segments)
    segments_df = materialize(
        ranked_df.withColumn("segment", (F.col("rank") - 1).cast("int"))
    )
    return Segmentation(
        customers=clustered_df.join(segments_df, "cluster").select(
            "customer_id", *_RFM_FEATURES, "segment"
        ),
        segments=segments_df.select("segment", "customers", "centre", *feature_means),
    )


def _compute_rfm_features(clean_df: DataFrame) -> DataFrame:
    last_date = F.max("order_date").alias("last_date")
    customers_df = materialize(
        filter_dated_orders(clean_df)
        .groupBy("customer_id")
        .agg(last_date, F.count("*").alias("clean_rows"), total_revenue())
    )
    as_of_date = customers_df.select(F.max("last_date")).scalar()
    return customers_df.withColumn("recency_days", F.datediff(as_of_date, "last_date"))


def _with_scaled_features(customers_df: DataFrame) -> DataFrame:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_FEATURES
    ]
    stats = [
        F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
        for x in log_features
    ]
    scaled_features = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, customers_df.agg(*stats).first())
    ]
    return customers_df.withColumn("position", F.array(*scaled_features))


def _with_cluster(customers_df: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each customer to the nearest k-means centroid.

    The model is fitted on grid cells weighted by customer count. Every customer contributes, but
    the cost of an iteration depends on the number of cells rather than the number of customers.
    """
    cell = F.transform("position", lambda x: F.rint(x / _CELL_WIDTH) * _CELL_WIDTH)
    grid_df = materialize(
        customers_df.groupBy(cell.alias("position")).count().orderBy("position")
    )
    if grid_df.count() < 2:
        return customers_df.withColumn("cluster", F.lit(0))

    feature_vector = array_to_vector(F.col("position"))
    kmeans = KMeans(
        k=num_clusters,
        tol=_CONVERGENCE_TOLERANCE,
        weightCol="count",
        featuresCol="point",
        predictionCol="cluster",
    )
    train_df = grid_df.withColumn("point", feature_vector)
    fit_tasks = {
        seed: partial(kmeans.copy({kmeans.seed: seed}).fit, train_df) for seed in _SEEDS
    }
    models = run_concurrently(customers_df.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(customers_df.withColumn("point", feature_vector)).drop(
        "point"
    )
