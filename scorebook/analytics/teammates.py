"""The teammate graph, in which two players share an edge if they were on the same team in a game."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.layout import UNKNOWN_PLAYER
from scorebook.operators.graph import connected_components, compute_hop_distances
from scorebook.operators.joins import lookup
from scorebook.plans.tables import game_rosters
from scorebook.storage import checkpoint, scratch_table

_TEAM_GAME_KEYS = ["game_id", "is_home_team"]


def teammate_components(log: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph and label each with its smallest player ID."""
    memberships = _build_team_memberships(log)
    # Linking each roster to one hub player gives the same components as linking all pairs.
    hubs = memberships.groupBy(*_TEAM_GAME_KEYS).agg(F.min("node").alias("anchor"))
    labels = connected_components(
        lookup(memberships, hubs, _TEAM_GAME_KEYS, "inner")
        .select("node", "anchor")
        .distinct()
    )
    components = labels.groupBy("component").agg(
        F.min("node").alias("name"), F.count("*").alias("component_size")
    )
    return lookup(labels, components, "component").selectExpr(
        "node AS player_id", "name AS component", "component_size"
    )


def teammate_distance(log: DataFrame) -> DataFrame:
    """Compute each player's hop distance from the player with the most games, or null if unreachable."""
    memberships = _build_team_memberships(log)
    players = memberships.groupBy("node").agg(
        F.count_distinct("game_id").alias("games")
    )
    source_player = checkpoint(players.orderBy(F.desc("games"), "node").limit(1))
    source_id = F.lit(next((row.node for row in source_player.collect()), None)).cast(
        "string"
    )
    distances = players.select("node").join(
        compute_hop_distances(memberships, source_player), "node", "left"
    )
    return distances.select(
        F.col("node").alias("player_id"), source_id.alias("source_id"), "distance"
    )


def _build_team_memberships(log: DataFrame) -> DataFrame:
    roster_entries = game_rosters(log).filter(
        F.col("is_home_team").isNotNull() & (F.col("player_id") != UNKNOWN_PLAYER)
    )
    return scratch_table(
        roster_entries.select(
            F.col("player_id").alias("node"), *_TEAM_GAME_KEYS
        ).distinct()
    )
