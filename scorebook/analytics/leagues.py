"""Group games into leagues: connected components of the team matchup graph that can be rated independently."""

from pyspark.sql import DataFrame

from scorebook.operators.graph import connected_components
from scorebook.operators.joins import lookup
from scorebook.storage import scratch_table


def with_leagues(matchups_df: DataFrame) -> DataFrame:
    """Add a ``league`` column to ``team``/``opponent`` rows. Each league is identified by its first team."""
    matchups_df = scratch_table(matchups_df)
    components_df = connected_components(
        matchups_df.filter("team < opponent").select("team", "opponent").distinct()
    )
    return lookup(matchups_df, components_df.toDF("team", "league"), "team", "inner")
