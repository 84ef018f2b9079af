"""Tests for run attribution and box scores, using scoring-rule examples and a play-by-play replay."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from scorebook.analytics import queries
from scorebook.analytics.box_scores import official_box_scores
from scorebook.analytics.runners import charge_runs_to_pitchers
from scorebook.functions.notation import with_fielding
from scorebook.operators.ordered import SEGMENT_BITS_SETTING
from tests.support import make_staged_log, collect_sorted_rows, run_statement

RELIEF = "sub,second,S,1,0,1"

# Each case: the top of an inning against pitcher "first", and the expected (runner, charged pitcher, basis) per run.
CASES = {
    "inherited": (
        ["a W", RELIEF, "b HR.1-H"],
        [("a", "first", "inherited"), ("b", "second", "own")],
    ),
    "forced": (
        ["a W", RELIEF, "b 64(1)/FO", "c 64(1)/FO", "d T9.1-H"],
        [("c", "first", "inherited")],
    ),
    "caught": (
        ["a W", RELIEF, "b CS2(26)", "b W", "c T9.1-H"],
        [("b", "second", "own")],
    ),
    "out at home": (
        ["a T9", RELIEF, "b W", "c FC5.3XH(52);1-2", "d D7.2-H;1-H"],
        [("b", "first", "inherited"), ("c", "second", "own")],
    ),
    "thrown out on a hit": (
        ["a D7", RELIEF, "b S8.2XH(82)", "c T9.1-H"],
        [("b", "second", "own")],
    ),
    "three pitchers": (
        [
            "a W",
            RELIEF,
            "b W.1-2",
            "sub,third,T,1,0,1",
            "c W.2-3;1-2",
            "d 52(3)/FO.2-3;1-2",
            "e T9.3-H;2-H;1-H",
        ],
        [
            ("b", "first", "inherited"),
            ("c", "second", "inherited"),
            ("d", "third", "own"),
        ],
    ),
    "adjusted": (
        [RELIEF, "a D7", "b W", "presadj,first,1", "c SB3", "c D7.3-H;1-H"],
        [("a", "second", "own"), ("b", "first", "adjustment")],
    ),
    "placed": (["radj,z,2", RELIEF, "a S8.2-H"], [("z", "first", "inherited")]),
    "pinch runners": (
        [
            "a W",
            "b W.1-2",
            "sub,x,X,0,1,12",
            "sub,y,Y,0,2,12",
            "sub,w,W,0,1,12",
            "c T9.2-H;1-H",
        ],
        [("w", "first", "own"), ("y", "first", "own")],
    ),
    "junk inning": (
        ["a W", RELIEF, "play,x,0,b,00,X,HR.1-H"],
        [("a", "first", "inherited"), ("b", "second", "own")],
    ),
    "junk inning alone": (["play,x,0,a,00,X,HR"], [("a", "first", "own")]),
    "junk side": (
        ["play,1,?,a,00,X,T9", RELIEF, "play,,,b,00,X,S8.3-H", "c K"],
        [("a", "first", "inherited")],
    ),
    "lost record": (["a S8.3-H"], [(None, "first", "own")]),
}


def records(steps, inning=1, home=0):
    return [
        (
            step
            if " " not in step
            else "play,{},{},{},00,X,{}".format(inning, home, *step.split())
        )
        for step in steps
    ]


def make_log_from_games(spark, games):
    lineup = [
        f"start,{player_id},N,0,{order},{order + 1}"
        for order, player_id in enumerate("abcde", start=1)
    ]
    start_records = ["start,first,F,1,0,1", "start,guest,G,0,0,1", *lineup]
    return make_staged_log(
        spark,
        "\n".join(
            line
            for game_id, lines in games.items()
            for line in [f"id,{game_id}", *start_records, *lines]
        ),
    )


@pytest.mark.parametrize("segment_bits", ["14", "2"])
def test_run_attribution_follows_scoring_rules(spark, segment_bits):
    spark.conf.set(SEGMENT_BITS_SETTING, segment_bits)
    log_df = make_log_from_games(
        spark, {name: records(steps) for name, (steps, _) in CASES.items()}
    )
    runs = collect_sorted_rows(
        charge_runs_to_pitchers(log_df),
        "game_id",
        "runner_id",
        "charged_pitcher_id",
        "basis",
        "is_earned",
    )
    assert {name: [run[1:4] for run in runs if run[0] == name] for name in CASES} == {
        name: expected for name, (_, expected) in CASES.items()
    }
    assert [run[0] for run in runs if not run[4]] == ["placed"]


def replay_half_inning(half_inning, moves):
    """Replay runner moves and return each run with its charged pitcher, or None if the half-inning is inconsistent."""
    bases, runs = {}, []
    for *_, record_id, batter, pitcher, outcome in half_inning:
        runner_states, destinations = {**bases, "B": (record_id, pitcher)}, moves[
            record_id
        ]
        runners = [
            runner for runner in "321B" if runner in bases or runner in destinations
        ]
        reached = [
            to_base
            for runner in runners
            if (to_base := destinations.get(runner, runner))
        ]
        on_base = [to_base for to_base in reached if to_base != "H"]
        if (
            not destinations.keys() <= runner_states.keys()
            or reached != sorted(reached)[::-1]
            or len(set(on_base)) < len(on_base)
        ):
            return None
        charged_pitchers, bases = [runner_states[runner][1] for runner in runners], {}
        for runner in runners:
            to_base = destinations.get(runner, runner)
            if to_base == "H":
                runs.append(
                    (
                        record_id,
                        runner,
                        runner_states[runner][0],
                        charged_pitchers.pop(0),
                    )
                )
            elif to_base:
                bases[to_base] = runner_states[runner][0], charged_pitchers.pop(0)
            elif outcome not in ("field_out", "fielders_choice"):
                charged_pitchers.pop(0)
    return runs


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_runs_match_replay_of_consistent_half_innings(request, spark, data):
    data_dir = request.getfixturevalue(data)
    moves = defaultdict(dict)
    for record_id, runner, to_base in collect_sorted_rows(
        run_statement("runner_moves", data_dir), "record_id", "runner", "to_base"
    ):
        moves[record_id][runner] = to_base
    columns = [
        "game_id",
        "inning",
        "is_home_team",
        "record_id",
        "batter_id",
        "pitcher_id",
        "outcome",
    ]
    plays = collect_sorted_rows(run_statement("pitched_plays", data_dir), *columns)
    adjustments = collect_sorted_rows(
        run_statement("adjustment_records", data_dir),
        "event_type",
        "game_id",
        "record_id",
    )
    excluded_ids = {
        min(
            (play[3] for play in plays if play[0] == game_id and play[3] > record_id),
            default=None,
        )
        for tag, game_id, record_id in adjustments
        if tag in ("radj", "presadj")
    }
    charged_df = queries.charge_runs_to_pitchers(spark, data_dir)
    runs = collect_sorted_rows(
        charged_df, "record_id", "from_base", "reached_record_id", "charged_pitcher_id"
    )
    assert len(runs) == sum(
        to_base == "H" for play in plays for to_base in moves[play[3]].values()
    )

    # The replay does not support adjustments or plays with a missing inning or batting side.
    sorted_plays = sorted(plays, key=lambda play: (play[0], play[3]))
    excluded_ids |= {
        play[3]
        for pair in pairwise(sorted_plays)
        if None in pair[0][:3] + pair[1][:3]
        for play in pair
    }
    half_innings = (list(half) for _, half in groupby(plays, key=lambda play: play[:3]))
    replays = [
        replay_half_inning(half, moves)
        for half in half_innings
        if excluded_ids.isdisjoint(play[3] for play in half)
    ]
    expected = {run for replay in replays if replay for run in replay}
    assert expected and expected <= set(runs)


FIELDING = {
    "8/F8": ("8", "", ""),
    "63/G6": ("3", "6", ""),
    "64(1)3/GDP": ("43", "64", ""),
    "6(1)63/GDP": ("63", "6", ""),
    "3(B)3(1)/LDP": ("33", "", ""),
    "54(1)/FO/G5.B-1": ("4", "5", ""),
    "K": ("2", "", ""),
    "K23": ("3", "2", ""),
    "K+WP.B-1": ("", "", ""),
    "K+CS2(26)": ("26", "2", ""),
    "POCS2(1361)": ("1", "136", ""),
    "CS2(2E4).1-3": ("", "2", "4"),
    "S8.2XH(82);1X3(25)": ("25", "82", ""),
    "E5/TH.B-2": ("", "", "5"),
    "6E3": ("", "6", "3"),
    "99": ("", "", ""),
    None: ("", "", ""),
}


def test_parses_putouts_assists_and_errors_from_notation(spark):
    plays_df = spark.createDataFrame(
        [(description,) for description in FIELDING], "play_description string"
    )
    fielding_df = with_fielding(plays_df).select(
        "play_description", "putouts", "assists", "errors"
    )
    assert {
        description: tuple(map("".join, fielders))
        for description, *fielders in fielding_df.collect()
    } == FIELDING


def test_decisions_are_assigned_to_pitchers_of_record(spark):
    def make_strikeout_innings(first_inning, last_inning):
        return [
            line
            for inning in range(first_inning, last_inning + 1)
            for line in records(["a K"] * 3, inning)
        ]

    one_run_lead = records(["h HR"], 1, 1)
    five_run_lead = records(["h HR"] * 5, 1, 1)
    closer_sub = "sub,third,T,1,0,1"
    games = {
        "saved": [
            *one_run_lead,
            *make_strikeout_innings(1, 8),
            RELIEF,
            *make_strikeout_innings(9, 9),
        ],
        "rout": [
            *five_run_lead,
            *make_strikeout_innings(1, 8),
            RELIEF,
            *make_strikeout_innings(9, 9),
        ],
        "short start": [
            *five_run_lead,
            *make_strikeout_innings(1, 2),
            RELIEF,
            *make_strikeout_innings(3, 6),
            closer_sub,
            *make_strikeout_innings(7, 9),
        ],
        "blown": [
            *one_run_lead,
            *make_strikeout_innings(1, 8),
            *records(["a W", RELIEF, "b HR.1-H"], 9),
            *records(["h K"] * 3, 9, 1),
        ],
        "tied": [*one_run_lead, *records(["a HR"], 2)],
    }
    box_scores_df = official_box_scores(make_log_from_games(spark, games))
    decisions = collect_sorted_rows(
        box_scores_df.filter("decision IS NOT NULL"), "game_id", "decision", "player_id"
    )
    assert {
        name: {
            decision: player_id
            for game_id, decision, player_id in decisions
            if game_id == name
        }
        for name in games
    } == {
        "saved": {"W": "first", "L": "guest", "S": "second"},
        "rout": {"W": "first", "L": "guest"},
        "short start": {"W": "second", "L": "guest", "S": "third"},
        "blown": {"W": "guest", "L": "second"},
        "tied": {},
    }


def test_rbi_excludes_runs_scored_on_misplays_and_double_plays(spark):
    steps = [
        "a T9",
        "b 8/SF.3-H",
        "a T9",
        "c WP.3-H",
        "a T9",
        "a W",
        "d 64(1)3/GDP.3-H",
        "a D7",
        "e E5.2-H(UR)",
    ]
    box_scores_df = official_box_scores(
        make_log_from_games(spark, {"G": records(steps)})
    )
    stats_by_player = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            box_scores_df, "player_id", "runs", "runs_batted_in", "earned_runs"
        )
    }
    assert {
        player_id: stats for player_id, stats in stats_by_player.items() if any(stats)
    } == {
        "a": (4, 0, 0),
        "b": (0, 1, 0),
        "first": (0, 0, 3),
    }


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_box_scores_reconcile_with_plays(request, spark, data):
    data_dir = request.getfixturevalue(data)
    box_scores = queries.official_box_scores(spark, data_dir).toArrow()
    assert len(
        set(collect_sorted_rows(box_scores, "game_id", "is_home_team", "player_id"))
    ) == len(box_scores)
    assert set(
        Counter(
            row
            for row in collect_sorted_rows(box_scores, "game_id", "decision")
            if row[1]
        ).values()
    ) <= {1}

    columns = [
        "game_id",
        "inning",
        "is_home_team",
        "hit_bases",
        "batter_id",
        "pitcher_id",
    ]
    plays = collect_sorted_rows(run_statement("pitched_plays", data_dir), *columns)
    hits = [play for play in plays if play[2] is not None and play[3]]
    for stat_column, player_index in (("hits", 4), ("hits_allowed", 5)):
        totals = Counter()
        for game_id, player_id, count in collect_sorted_rows(
            box_scores, "game_id", "player_id", stat_column
        ):
            totals[game_id, player_id] += count
        assert +totals == Counter(
            (play[0], play[player_index]) for play in hits if play[player_index]
        )
