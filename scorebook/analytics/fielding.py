"""Putouts, assists and errors per play and fielder.

A play description lists the fielders who handled the ball as sequences of position numbers, such as
``64`` and ``3`` in ``64(1)3``. The last fielder in a sequence gets a putout, and the preceding ones get an assist.
"""

from pyspark.sql import DataFrame

from scorebook.analytics.lineups import with_fielders
from scorebook.analytics.records import per_game, parse_typed_records
from scorebook.functions.notation import RUNNERS, with_moves, with_outcomes
from scorebook.layout import ROSTER_TAGS
from scorebook.operators.ordered import OrderedGroups

# Placeholder that scorers use instead of a fielding sequence when the play was not recorded.
UNRECORDED_PLAY = "99"


@per_game
def fielding_credits(log: DataFrame, games: OrderedGroups) -> DataFrame:
    """Return one row per play and credited position. A position gets at most one assist per play."""
    records_df = parse_typed_records(log, ["play", *ROSTER_TAGS]).drop("pitches")
    plays_df = with_moves(
        with_outcomes(with_fielders(records_df, games).filter("is_play"))
    )
    plays_df = plays_df.filter(
        f"outcome != 'unknown' AND NOT startswith(play_description, '{UNRECORDED_PLAY}')"
    )
    credits_df = plays_df.selectExpr(
        "*", f"{_fielding_sequences_sql()} AS chains"
    ).selectExpr(
        "record_id",
        "game_id",
        "fielders",
        "regexp_extract_all(chains, '([1-9])(?![1-9])') AS putouts",
        "array_distinct(regexp_extract_all(chains, '([1-9])(?=[1-9])')) AS assists",
        "regexp_extract_all(play_description, 'E([1-9])') AS errors",
    )
    return credits_df.selectExpr(
        "*", "explode(array_distinct(concat(putouts, assists, errors))) AS digit"
    ).selectExpr(
        "record_id",
        "int(digit) AS position",
        "game_id",
        "fielders[int(digit) - 1] AS player_id",
        *(
            f"size({name}) - size(array_remove({name}, digit)) AS {name}"
            for name in ("putouts", "assists", "errors")
        ),
    )


def _fielding_sequences_sql() -> str:
    """Build a SQL expression that extracts a decoded play's credited fielding sequences, separated by spaces."""
    event_expr = r"regexp_extract(play_description, r'\A[^/.]*', 0)"
    advances_expr = r"concat(';', regexp_extract(play_description, r'(?s)\.(.*)'))"
    batted_ball_sequences = rf"regexp_extract_all(regexp_replace({event_expr}, r'\([^)]*\)', ' '), '[1-9]+', 0)"
    # The fielder who made one putout starts the next sequence. Prepend them if the notation omits them.
    relay_sequences = rf"regexp_replace(array_join({batted_ball_sequences}, ' '), r'([1-9]) (?!\1)', '$1 $1')"
    sequence_pattern = r"r'\(([1-9]+)\)'"
    event_sequences = rf"""CASE
        WHEN outcome = 'field_out' THEN {relay_sequences}
        WHEN outcome = 'strikeout' AND to_B = 'X'
            THEN coalesce(nullif(regexp_extract(play_description, r'\AK([1-9]+)'), ''), '2')
        WHEN left(play_description, 2) IN ('CS', 'PO') THEN regexp_extract({event_expr}, {sequence_pattern}) END"""
    advance_sequences = (
        f"""CASE to_{runner} WHEN 'X'
            THEN regexp_extract(regexp_extract({advances_expr}, ';{runner}[-X][123H]([^;]*)'), {sequence_pattern}) END"""
        for runner in RUNNERS
    )
    return f"concat_ws(' ', {event_sequences}, {', '.join(advance_sequences)})"
