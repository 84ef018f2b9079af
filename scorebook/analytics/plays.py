"""Play-level outcomes, pitches and runner movements. None of these transformations requires a shuffle."""

from pyspark.sql import DataFrame

from scorebook.functions.notation import (
    OUTCOME_COLUMNS,
    RUNNERS,
    explode_pitches,
    with_moves,
    with_outcomes,
)
from scorebook.plans.tables import game_events


def decoded_plays(log: DataFrame) -> DataFrame:
    """Return the plays table with each play's outcome columns."""
    return with_outcomes(game_events(log))


def plate_appearances(log: DataFrame) -> DataFrame:
    """Return the decoded plays that completed a plate appearance."""
    return decoded_plays(log).filter("is_plate_appearance")


def play_outcomes(log: DataFrame) -> DataFrame:
    """Return the outcome, hit bases and runs scored for each play."""
    return decoded_plays(log).select(
        "record_id", "game_id", "player_id", *OUTCOME_COLUMNS
    )


def runner_moves(log: DataFrame) -> DataFrame:
    """Return one row per play and runner who moved. ``runner`` is the starting base, or ``B`` for the batter."""
    stack_args = ", ".join(f"'{runner}', to_{runner}" for runner in RUNNERS)
    return (
        with_moves(decoded_plays(log))
        .selectExpr(
            "record_id",
            "game_id",
            f"stack({len(RUNNERS)}, {stack_args}) AS (runner, destination)",
        )
        .filter("destination IS NOT NULL")
        .selectExpr(
            "record_id",
            "runner",
            "game_id",
            "nullif(destination, 'X') AS to_base",
            "destination = 'X' AS is_out",
        )
    )


def pitch_events(log: DataFrame) -> DataFrame:
    """Return one row per pitch, with the ball-strike count before it was thrown.

    Uses only plate appearances to avoid duplicates: pitches before a steal are repeated in the batter's last record.
    """
    return explode_pitches(plate_appearances(log), "record_id", "game_id").select(
        "record_id",
        "pitch_no",
        "game_id",
        "code",
        "result",
        "balls_before",
        "strikes_before",
    )
