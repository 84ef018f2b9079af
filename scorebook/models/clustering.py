"""K-means with multiple initialisations, since a single run can converge to a poor local optimum."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from scorebook.concurrency import run_concurrently

NUM_INITIALISATIONS = 4


def fit_k_means(features_df: DataFrame, k: int) -> KMeansModel | None:
    """Return the lowest-cost model for a materialised DataFrame; None if under two distinct ``features`` vectors."""
    k = len(features_df.select("features").distinct().take(k))
    if k < 2:
        return None
    estimators = (
        KMeans(k=k, seed=seed, maxIter=40, predictionCol="cluster")
        for seed in range(NUM_INITIALISATIONS)
    )
    models = run_concurrently(
        features_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
