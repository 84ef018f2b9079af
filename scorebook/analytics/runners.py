"""Track base runners and charge each run to the responsible pitcher.

The log records a runner's starting base but not their identity, so two kinds of state are tracked
through each half-inning as running aggregates:

* The runner on each base. Runners only advance, so first base depends only on the plays,
  second depends on first, and third depends on both.
* Pitcher responsibility: a queue of up to three charges, lead runner first. A charge is added when
  a pitcher allows a batter to reach base. When the batter's own ground ball retires a runner, the
  charges keep their positions and transfer to the trailing runners, as the scoring rules require.
  Charges only move toward the front, so the third position depends only on the plays, and so on.

This allows three passes over the same sorted rows to replace a sequential replay.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.lineups import (
    OPPOSING_PITCHER_EXPR,
    current_pitcher_folds,
    with_fielders,
)
from scorebook.analytics.records import per_game, parse_typed_records
from scorebook.analytics.states import (
    HALF_INNING_KEYS,
    base_occupancy_folds,
    with_base_moves,
)
from scorebook.functions.notation import (
    BASES,
    BATTER,
    OUTCOME_COLUMNS,
    RUNNERS,
    with_outcomes,
)
from scorebook.layout import ROSTER_TAGS, UNKNOWN_PLAYER
from scorebook.operators.ordered import (
    OrderedGroups,
    last_non_null,
    sum_after,
    sum_before,
    next_non_null,
)

PINCH_RUNNER_POSITION = 12

_PLAY_COLUMNS = ["record_id", "game_id", *HALF_INNING_KEYS, "logged_side"]
_MOVE_COLUMNS = [f"to_{runner}" for runner in RUNNERS]

# Columns copied to each run from the play on which it scored.
_RUN_CONTEXT_COLUMNS = [
    "player_id",
    "pitcher_id",
    "own_pitcher_id",
    "home_lead",
    "outs_before",
    "outcome",
    "play_description",
]


@per_game
def charge_runs_to_pitchers(log: DataFrame, games: OrderedGroups) -> DataFrame:
    """Return one row per run with the scoring runner, current pitcher and charged pitcher.

    ``basis`` is ``own`` if the current pitcher is charged, ``inherited`` if an earlier pitcher left
    the runner on base, and ``adjustment`` if a ``presadj`` record assigns the charge. ``is_earned`` is
    false for runs marked unearned and for runners placed on base by a ``radj`` record. The runner
    is null if the records of anyone reaching that base are missing.

    Runs are included even if the play's inning or side cannot be parsed. In that case ``inning`` is
    the imputed value, while ``is_home_team`` keeps its logged value.
    """
    return extract_scored_runs(build_game_states(log, games), games).drop(
        "own_pitcher_id"
    )


def build_game_states(
    log: DataFrame, games: OrderedGroups, fielders: bool = False
) -> DataFrame:
    """Return all decoded plays, runner adjustments, pinch runners and pitchers' entries, with the state before each.

    That is the half-inning, ``outs_before``, ``on_1`` to ``on_3``, ``runners_on``, ``home_lead``, the
    ``pitcher_id`` faced, the ``own_pitcher_id`` of the record's ``logged_side``, the player's
    ``batting_order`` and, if asked for, the ``fielders``. ``stated_runners_on`` counts the runners as if
    there were only the plays that state their half-inning, and is null on all other rows.
    """
    records = games.gather(
        parse_typed_records(log, ["play", *ROSTER_TAGS, "radj", "presadj"]).drop(
            "pitches"
        )
    )
    # A window separates outcome and move parsing; a single generated method would be too large for the JVM to compile.
    records = games.refine("player_id").running(
        with_outcomes(records),
        batting_order=last_non_null(F.col("batting_order"), inclusive=True),
        usual_side=last_non_null(
            F.when(F.col("player_id") != UNKNOWN_PLAYER, F.col("is_home_team"))
        ),
    )
    records = _assign_half_innings(
        games.store_if_split(with_base_moves(records)), games
    )
    if fielders:
        # Nine fielder IDs make each row much wider, so add them after most of the sorting.
        records = with_fielders(
            games.store_if_split(records), games, side="logged_side"
        )
    record_filter = f"is_play OR takes_mound OR setting IN ('1', '2', '3') OR fielding_position = {PINCH_RUNNER_POSITION}"
    detail_columns = [
        "event_type",
        "player_id",
        "batting_order",
        "setting",
        "play_description",
        "takes_mound",
        "is_stated",
    ]
    context_columns = [
        "home_lead",
        "pitcher_id",
        "own_pitcher_id",
        *(["fielders"] if fielders else []),
    ]
    game_states = records.filter(record_filter).select(
        *_PLAY_COLUMNS,
        *detail_columns,
        *context_columns,
        *OUTCOME_COLUMNS,
        *_MOVE_COLUMNS,
        "outs_on_play",
    )
    stated_occupancy_aggs = {
        f"stated_{name}": replace(agg, value=F.when(F.col("is_stated"), agg.value))
        for name, agg in base_occupancy_folds().items()
    }
    game_states = games.refine(*HALF_INNING_KEYS).running(
        games.store_if_split(game_states),
        **base_occupancy_folds(),
        **stated_occupancy_aggs,
        outs_before=sum_before(F.col("outs_on_play")),
        runs_to_end=sum_after(F.col("runs"), inclusive=True),
    )
    stated_runners_sql = f"if(is_stated AND event_type = 'play', {_count_bases_ahead_sql(BATTER, 'stated_on_{0}')}, NULL)"
    runner_count_exprs = (
        f"{_count_bases_ahead_sql(BATTER, 'on_{0}')} AS runners_on",
        f"{stated_runners_sql} AS stated_runners_on",
    )
    return game_states.selectExpr("*", *runner_count_exprs).drop(*stated_occupancy_aggs)


def _assign_half_innings(records: DataFrame, games: OrderedGroups) -> DataFrame:
    """Assign each parsed record to a half-inning and add the home lead and pitchers before it.

    Non-play records are backfilled from the next play with an explicit half-inning. A play's missing side
    is imputed from its batter, falling back to an adjacent play. A missing inning is imputed from the previous
    or next play with an explicit half-inning if the side matches; otherwise it stays null.
    """
    stated_half_inning = F.expr(
        "if(is_play AND is_stated, struct(inning, is_home_team), NULL)"
    )
    runs_scored_sql = " + ".join(f"int({move} <=> 'H')" for move in _MOVE_COLUMNS)
    records = records.selectExpr(
        "*",
        "is_home_team AS logged_side",
        "NOT is_play OR inning IS NOT NULL AND is_home_team IS NOT NULL AS is_stated",
        "fielding_position <=> 1 AND player_id IS NOT NULL AS takes_mound",
    )
    records = games.running(
        records,
        **current_pitcher_folds(),
        home_named=last_non_null(
            F.expr("if(takes_mound AND logged_side, player_id, NULL)")
        ),
        away_named=last_non_null(
            F.expr("if(takes_mound AND NOT logged_side, player_id, NULL)")
        ),
        home_lead=sum_before(
            F.expr(f"({runs_scored_sql}) * (2 * int(logged_side) - 1)")
        ),
        before=last_non_null(stated_half_inning),
        after=next_non_null(stated_half_inning),
    )
    side_sql = "if(is_play, coalesce(logged_side, usual_side, before.is_home_team, after.is_home_team), after.is_home_team)"
    adjacent_inning_sql = """CASE is_home_team
        WHEN before.is_home_team THEN before.inning WHEN after.is_home_team THEN after.inning END"""
    own_pitcher_sql = "CASE logged_side WHEN true THEN home_named WHEN false THEN away_named END AS own_pitcher_id"
    return (
        records.withColumn("is_home_team", F.expr(side_sql))
        .withColumn(
            "inning",
            F.expr(
                f"if(is_play, coalesce(inning, {adjacent_inning_sql}), after.inning)"
            ),
        )
        .selectExpr("*", OPPOSING_PITCHER_EXPR, own_pitcher_sql)
    )


def extract_scored_runs(game_states: DataFrame, games: OrderedGroups) -> DataFrame:
    """Return one row per run in the output of :func:`build_game_states`."""

    def build_stack_row_sql(runner: str) -> str:
        charge_sql = f"coalesce(get(array(queued_1, queued_2, queued_3), place_{runner} - 1), own_charge)"
        scored_ahead_sql = _count_bases_ahead_sql(runner, "to_{0} = 'H'")
        return f"'{runner}', to_{runner}, runner_{runner}, {charge_sql}, {scored_ahead_sql}"

    unpivot_runners_sql = f"stack(4, {', '.join(map(build_stack_row_sql, RUNNERS))}) AS (from_base, destination, runner, charge, ahead)"
    runners = _track_base_runners(game_states, games).selectExpr(
        *_PLAY_COLUMNS, *_RUN_CONTEXT_COLUMNS, "event_type", unpivot_runners_sql
    )
    annotations_sql = "substring_index(split_part(play_description, concat(from_base, '-H'), 2), ';', 1) AS marks"
    is_rbi_sql = """contains(marks, '(RBI)') OR NOT (marks RLIKE 'NR|NORBI' OR contains(play_description, '/GDP')) AND (
        outcome NOT IN ('no_play', 'running', 'unknown', 'strikeout', 'error')
        OR outcome = 'error' AND from_base = '3' AND outs_before < 2)"""
    runs = _runs_with_scorers(runners, games).selectExpr("*", annotations_sql)
    return runs.selectExpr(
        "record_id",
        "game_id",
        "inning",
        "logged_side AS is_home_team",
        "from_base",
        "runner_id",
        "runner.record_id AS reached_record_id",
        "player_id AS batter_id",
        "pitcher_id",
        "charge.pitcher_id AS charged_pitcher_id",
        """CASE WHEN charge.is_adjusted THEN 'adjustment' WHEN charge.pitcher_id <=> pitcher_id THEN 'own'
            ELSE 'inherited' END AS basis""",
        "NOT (runner.is_placed <=> true OR contains(marks, '(UR)')) AS is_earned",
        f"{is_rbi_sql} AS is_batted_in",
        "logged_side IS NOT NULL AND if(logged_side, home_lead, -home_lead) + ahead = 0 AS takes_lead",
        "own_pitcher_id",
    )


def _track_base_runners(df: DataFrame, games: OrderedGroups) -> DataFrame:
    """Add the base runners ``runner_1`` to ``runner_3`` and the pitcher charges ``queued_1`` to ``queued_3``.

    Only rows that change the base state before a run scores are needed, which is about 20% of the input.
    """
    changes_bases_sql = "coalesce(nullif(to_B, 'X'), to_1, to_2, to_3) IS NOT NULL OR event_type != 'play'"
    state_columns = [
        "event_type",
        "setting",
        "batting_order",
        "runners_on",
        *base_occupancy_folds(),
    ]
    df = df.filter("runs_to_end > 0 AND NOT takes_mound").filter(changes_bases_sql)
    df = _with_queue_positions(
        df.select(*_PLAY_COLUMNS, *_RUN_CONTEXT_COLUMNS, *_MOVE_COLUMNS, *state_columns)
    )
    for base, position in zip(BASES, (3, 2, 1)):
        running_aggs = {
            f"runner_{base}": last_non_null(_arriving_runner(base)),
            f"queued_{position}": last_non_null(_new_pitcher_charge(position)),
        }
        df = games.refine(*HALF_INNING_KEYS).running(
            games.store_if_split(df), **running_aggs
        )
    return df


def _runs_with_scorers(runners: DataFrame, games: OrderedGroups) -> DataFrame:
    """Filter to runners who scored. ``runner_id`` is the pinch runner if one took over their lineup slot."""
    is_pinch_runner_sql = f"event_type = 'sub' AND from_base = '{BATTER}'"
    runs_and_subs = runners.filter(
        f"destination = 'H' OR {is_pinch_runner_sql}"
    ).selectExpr("*", "runner.batting_order")
    latest_pinch_runner = last_non_null(
        F.expr(f"if({is_pinch_runner_sql}, runner, NULL)")
    )
    runs_and_subs = games.refine(*HALF_INNING_KEYS, "batting_order").running(
        games.store_if_split(runs_and_subs), substitute=latest_pinch_runner
    )
    runner_id_sql = "if(substitute.record_id > runner.record_id, substitute, runner).player_id AS runner_id"
    return runs_and_subs.filter("destination = 'H'").selectExpr("*", runner_id_sql)


def _with_queue_positions(df: DataFrame) -> DataFrame:
    """Add the previous queue position of each runner's charge (0 for a new charge) and the updated ``queue``.

    ``queue`` concatenates those positions for the runners left on base, lead runner first. For example,
    it is ``"20"`` after a single that scores the first of two runners.
    """
    is_batted_out_sql = "outcome IN ('field_out', 'fielders_choice')"

    def build_runner_position_sql(runner: str) -> str:
        remaining_ahead_sql = _count_bases_ahead_sql(
            runner, f"on_{{0}} AND NOT (to_{{0}} <=> 'X' AND {is_batted_out_sql})"
        )
        has_position_sql = (
            f"{remaining_ahead_sql} < runners_on"
            if runner == BATTER
            else f"on_{runner}"
        )
        return f"if({has_position_sql}, {remaining_ahead_sql} + 1, 0) AS place_{runner}"

    def build_base_position_sql(base: str) -> str:
        arrival_cases = " ".join(
            f"WHEN to_{runner} = '{base}' THEN place_{runner}" for runner in RUNNERS
        )
        return f"CASE {arrival_cases} WHEN on_{base} AND to_{base} IS NULL THEN place_{base} END"

    return (
        df.selectExpr(
            "*",
            "struct(player_id, record_id, batting_order, event_type = 'radj' AS is_placed) AS runner_B",
            "struct(pitcher_id, false AS is_adjusted) AS own_charge",
        )
        .selectExpr("*", *map(build_runner_position_sql, RUNNERS))
        .selectExpr(
            "*",
            f"concat_ws('', {', '.join(f'string({build_base_position_sql(base)})' for base in BASES[::-1])}) AS queue",
        )
    )


def _arriving_runner(base: str) -> Column:
    """Return the runner who reaches ``base`` on this row. A runner who moves backward is treated as unknown."""
    advance_cases = " ".join(
        f"WHEN to_{runner} = '{base}' THEN runner_{runner}"
        for runner in RUNNERS[: int(base)]
    )
    backward_moves_sql = _count_bases_ahead_sql(base, f"to_{{0}} <=> '{base}'")
    unknown_runner_sql = "named_struct('player_id', NULL, 'record_id', NULL, 'batting_order', NULL, 'is_placed', false)"
    return F.expr(
        f"CASE {advance_cases} WHEN {backward_moves_sql} > 0 THEN {unknown_runner_sql} END"
    )


def _new_pitcher_charge(position: int) -> Column:
    """Return the charge this row assigns to a queue position, or null if the position is unchanged."""
    adjusted_position_sql = "CASE setting WHEN '1' THEN place_1 WHEN '2' THEN place_2 WHEN '3' THEN place_3 END"
    source_position_sql = f"substring(queue, {position}, 1)"
    shift_cases = " ".join(
        f"WHEN {source_position_sql} = '{later_position}' THEN queued_{later_position}"
        for later_position in range(position + 1, 4)
    )
    return F.expr(f"""CASE
            WHEN event_type = 'presadj' AND {adjusted_position_sql} = {position}
                THEN struct(player_id AS pitcher_id, true AS is_adjusted)
            {shift_cases}
            WHEN {source_position_sql} NOT IN ('', '{position}') THEN own_charge END""")


def _count_bases_ahead_sql(runner: str, condition: str) -> str:
    """Build SQL that counts the bases ahead of a runner matching ``condition``, where ``{0}`` is the base placeholder."""
    bases_ahead = RUNNERS[RUNNERS.index(runner) + 1 :]
    return (
        "("
        + " + ".join(
            ["0", *(f"if({condition.format(base)}, 1, 0)" for base in bases_ahead)]
        )
        + ")"
    )
