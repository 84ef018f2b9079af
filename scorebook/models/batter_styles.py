"""Identify batting styles by clustering plate appearance outcome rates."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.plays import plate_appearances
from scorebook.layout import UNKNOWN_PLAYER
from scorebook.models.clustering import fit_k_means
from scorebook.storage import checkpoint

OUTCOMES = ("strikeout", "walk", "single", "home_run")


def batter_clusters(
    log: DataFrame, num_clusters: int = 4, min_plate_appearances: int = 50
) -> DataFrame:
    """Return four outcome rates and a cluster per qualifying batter. Features are standardised for equal weight."""
    appearances = plate_appearances(log).filter(F.col("player_id") != UNKNOWN_PLAYER)
    rates = {
        f"{outcome}_rate": F.count_if(F.col("outcome") == outcome) / F.count("*")
        for outcome in OUTCOMES
    }
    batters = checkpoint(
        appearances.groupBy("player_id")
        .agg(
            F.count("*").alias("plate_appearances"),
            *(rate.alias(name) for name, rate in rates.items()),
        )
        .filter(F.col("plate_appearances") >= min_plate_appearances)
    )
    stddevs = (
        batters.agg(*(F.stddev_pop(name).alias(name) for name in rates))
        .fillna(0.0)
        .first()
    )
    scaled_rates = (
        F.col(name) / (stddevs[name] if stddevs[name] > 1e-12 else 1.0)
        for name in rates
    )
    features_df = batters.withColumn(
        "features", array_to_vector(F.array(*scaled_rates))
    )
    model = fit_k_means(features_df, num_clusters)
    return (
        batters.withColumn("cluster", F.lit(0))
        if model is None
        else model.transform(features_df).drop("features")
    )
