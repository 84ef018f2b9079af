"""Per-game completeness and internal consistency checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.plays import plate_appearances
from scorebook.analytics.records import per_game, parse_typed_records
from scorebook.functions.notation import count_before_last_pitch
from scorebook.layout import HEADER_TAG, ROSTER_TAGS
from scorebook.operators.ordered import OrderedGroups, max_before, next_non_null

LINEUP_SIZE = 9
REGULATION_INNINGS = 9

_MAX_RECORD_ID = 2**63 - 1


def game_completeness(log: DataFrame) -> DataFrame:
    """Assign each game a completeness status, so that analyses can filter to the usable games."""
    return compute_game_completeness(parse_typed_records(log))


def compute_game_completeness(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute :func:`game_completeness` from typed records, evaluating ``extra_aggs`` in the same pass."""

    def build_starter_count_sql(team_filter: str) -> str:
        # A bitmask with one bit per lineup slot counts the distinct slots without a second shuffle.
        is_starter = f"event_type = 'start' AND {team_filter} AND batting_order BETWEEN 1 AND {LINEUP_SIZE}"
        return f"bigint(bit_count(bit_or(if({is_starter}, shiftleft(1, batting_order), 0))))"

    game_stats = records.groupBy("game_id").agg(
        F.expr(f"count_if(event_type = '{HEADER_TAG}') AS id_records"),
        F.expr("count_if(event_type = 'info') AS info_records"),
        F.expr("count_if(is_play) AS plays"),
        F.expr(f"{build_starter_count_sql('NOT is_home_team')} AS away_starters"),
        F.expr(f"{build_starter_count_sql('is_home_team')} AS home_starters"),
        F.max("inning").alias("last_inning"),
        *extra_aggs,
    )
    status = f"""CASE
        WHEN id_records > 1 THEN 'repeated'
        WHEN plays = 0 THEN 'no_plays'
        WHEN info_records = 0 THEN 'no_info'
        WHEN least(away_starters, home_starters) < {LINEUP_SIZE} THEN 'short_lineup'
        WHEN coalesce(last_inning, 0) < {REGULATION_INNINGS} THEN 'short_game'
        ELSE 'complete' END"""
    return game_stats.withColumn("status", F.expr(status))


@per_game
def batters_not_in_lineup(log: DataFrame, games: OrderedGroups) -> DataFrame:
    """Find plays whose batter was not in the team's current lineup, with reason ``replaced`` or ``never_entered``."""
    records = (
        parse_typed_records(log, ["play", *ROSTER_TAGS])
        .filter(
            f"is_home_team IS NOT NULL AND (is_play OR batting_order BETWEEN 1 AND {LINEUP_SIZE})"
        )
        .select(
            "record_id",
            "game_id",
            "is_home_team",
            "batting_order",
            "player_id",
            "is_play",
        )
    )
    records = games.refine("is_home_team", "batting_order").running(
        games.gather(records), next_entry=next_non_null(F.col("record_id"))
    )
    held_until = max_before(
        F.expr(f"if(is_play, NULL, coalesce(next_entry, {_MAX_RECORD_ID}))")
    )
    records = games.refine("is_home_team", "player_id").running(
        games.store_if_split(records), held_until=held_until
    )
    violations = records.filter(
        "is_play AND player_id IS NOT NULL AND (held_until IS NULL OR held_until < record_id)"
    )
    reason = "if(held_until IS NULL, 'never_entered', 'replaced') AS reason"
    return violations.selectExpr("record_id", "game_id", "player_id", reason)


def pitch_count_mismatches(log: DataFrame) -> DataFrame:
    """Find plate appearances whose recorded ball-strike count does not match their pitch sequence."""
    eligible = plate_appearances(log).filter(
        F.col("count").rlike(r"\A\d\d\z") & F.col("pitches").rlike("[A-Z]")
    )
    counts = eligible.select(
        "record_id",
        "game_id",
        "pitches",
        F.col("count").alias("recorded_count"),
        count_before_last_pitch().alias("derived_count"),
    )
    return counts.filter("recorded_count != derived_count")
