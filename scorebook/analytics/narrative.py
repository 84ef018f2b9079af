"""Ordered event timelines for each game, and comments linked to their plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.records import per_game
from scorebook.functions.casts import to_integer
from scorebook.layout import ADJUSTMENT_KINDS, ROSTER_TAGS
from scorebook.operators.ordered import (
    OrderedGroups,
    last_non_null,
    segment_bits,
    sum_before,
)
from scorebook.plans.tables import is_comment, is_umpire_change


@per_game
def game_timeline(log: DataFrame, games: OrderedGroups) -> DataFrame:
    """Interleave the five tables that have a ``record_id`` into numbered steps, each with the current inning."""
    event_type = F.col("event_type")
    adjustment_cases = " ".join(
        f"WHEN '{tag}' THEN '{label}'" for tag, (label, *_) in ADJUSTMENT_KINDS.items()
    )
    table_name = (
        F.when(event_type == "play", "game_events")
        .when(event_type.isin(*ROSTER_TAGS), "game_rosters")
        .when(event_type.isin(*ADJUSTMENT_KINDS), "adjustments")
        .when(is_comment(), "comments")
    )
    records_df = log.select(
        "game_id",
        "record_id",
        table_name.alias("table_name"),
        F.expr(
            f"CASE event_type WHEN 'play' THEN col7 {adjustment_cases} ELSE col2 END AS detail"
        ),
        is_umpire_change().alias("is_change"),
        F.when(is_umpire_change(), F.get(F.split("col2", ","), 3)).alias("umpire_id"),
        F.when(event_type == "play", to_integer(F.col("col2"), "smallint")).alias(
            "inning"
        ),
    ).filter("table_name IS NOT NULL OR is_change")
    numbered_df = games.running(
        records_df,
        steps_before=sum_before(F.expr("int(table_name IS NOT NULL) + int(is_change)")),
        inning=last_non_null(F.col("inning"), inclusive=True),
    )
    # A record can appear in both its event type's table and umpire_change_events; the latter sorts last by name.
    stack_expr = """stack(2,
        1, table_name, detail,
        1 + int(table_name IS NOT NULL), if(is_change, 'umpire_change_events', NULL), umpire_id
    ) AS (nth, table_name, detail)"""
    return (
        numbered_df.selectExpr(
            "game_id", "steps_before", "record_id", "inning", stack_expr
        )
        .filter("table_name IS NOT NULL")
        .selectExpr(
            "game_id",
            "steps_before + nth AS step",
            "record_id",
            "table_name",
            "inning",
            "detail",
        )
    )


@per_game
def play_comments(log: DataFrame, games: OrderedGroups) -> DataFrame:
    """Concatenate consecutive comments into notes and link each note to the preceding play."""
    records_df = log.select(
        "game_id",
        "record_id",
        F.when(is_comment(), F.col("col2")).alias("note"),
        F.expr("if(event_type = 'play', struct(record_id, col4, col7), NULL) AS play"),
    )
    # Consecutive comments share the same preceding non-comment record, so use its ID as the grouping key.
    last_non_comment_id = last_non_null(F.expr("if(note IS NULL, record_id, NULL)"))
    notes_df = games.running(
        records_df, anchor=last_non_comment_id, play=last_non_null(F.col("play"))
    ).filter("note IS NOT NULL")
    notes_df = notes_df.withColumn("pieces", F.lit(1))
    if games.splits:
        segment = F.shiftright("record_id", segment_bits(log.sparkSession))
        notes_df = _concat_note_texts(
            notes_df.withColumn("segment", segment), "segment"
        )
    return _concat_note_texts(notes_df).selectExpr(
        "record_id AS first_record_id",
        "game_id",
        "pieces",
        "note",
        "play.record_id AS play_record_id",
        "play.col4 AS player_id",
        "play.col7 AS play_description",
    )


def _concat_note_texts(notes_df: DataFrame, *extra_keys: str) -> DataFrame:
    return notes_df.groupBy("game_id", "anchor", "play", *extra_keys).agg(
        F.min("record_id").alias("record_id"),
        F.sum("pieces").alias("pieces"),
        F.expr(
            "array_join(sort_array(collect_list(struct(record_id, note))).note, ' ') AS note"
        ),
    )
