"""Entry points that run each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.models import (
    attendance,
    batter_styles,
    duration,
    strikeouts,
    topics,
    win_probability,
)
from scorebook.sources.tables import read_staged_log


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home team's win probability before every play of the latest season."""
    return win_probability.win_probability_model(read_staged_log(spark, data_dir))


def game_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duration of each complete game from its event counts."""
    return duration.game_duration_model(read_staged_log(spark, data_dir))


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest season's attendance from earlier seasons."""
    return attendance.attendance_forecast(read_staged_log(spark, data_dir))


def matchup_strikeout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the strikeout probability for each plate appearance of the latest season."""
    return strikeouts.matchup_strikeout_model(read_staged_log(spark, data_dir))


def batter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four styles by their plate appearance outcome rates."""
    return batter_styles.batter_clusters(read_staged_log(spark, data_dir))


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scorers' comments into topics and label each comment with its topic."""
    return topics.comment_topics(read_staged_log(spark, data_dir))
