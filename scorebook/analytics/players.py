"""Player directory with one row per player, built from game rosters and the player register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.plans.tables import game_rosters


def get_latest_players(players_df: DataFrame) -> DataFrame:
    """Return the latest record for each player by ``updated_at``."""
    attribute_cols = ["last_name", "first_name", "bats", "throws"]
    return players_df.groupBy("player_id").agg(
        *(F.max_by(name, "updated_at").alias(name) for name in attribute_cols)
    )


def player_directory(log: DataFrame, players_df: DataFrame) -> DataFrame:
    """Return each player's game counts and most frequent name and position, left-joined to the register.

    A single scan counts each player's games, names and positions. A second aggregation picks the most
    frequent values, so no task holds all rows or all name variants for one player ID.
    """
    rosters_df = game_rosters(log).filter("player_id IS NOT NULL")
    grouping_cols = ["game_id", "player_name", "fielding_position"]
    counts_df = rosters_df.groupingSets(
        [["player_id", col_name] for col_name in grouping_cols],
        "player_id",
        *grouping_cols,
    ).agg(
        F.count("*").alias("uses"), F.expr("bool_or(event_type = 'start') AS started")
    )

    def build_mode_expr(col_name: str) -> str:
        return (
            f"min(if({col_name} IS NULL, NULL, struct(-uses, {col_name}))).{col_name}"
        )

    directory_df = counts_df.groupBy("player_id").agg(
        F.expr("count(game_id) AS games"),
        F.expr("count_if(started AND game_id IS NOT NULL) AS games_started"),
        F.expr(f"{build_mode_expr('player_name')} AS usual_name"),
        F.expr("count(player_name) AS name_variants"),
        F.expr(f"{build_mode_expr('fielding_position')} AS usual_position"),
    )
    register_df = get_latest_players(players_df).selectExpr(
        "player_id", "true AS in_register", "last_name AS register_last_name"
    )
    return directory_df.join(register_df, "player_id", "left").fillna(
        False, ["in_register"]
    )
