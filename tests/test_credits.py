"""Test fielding credits and pitching decisions against worked examples and reference implementations."""

import re
from collections import Counter, defaultdict

import pytest

from scorebook.analytics import queries
from scorebook.analytics.decisions import pitching_decisions
from scorebook.analytics.fielding import fielding_credits
from scorebook.analytics.lineups import FIELDER_COLUMNS
from scorebook.operators.ordered import SEGMENT_BITS_SETTING
from tests.support import make_staged_log, collect_sorted_rows, run_statement

DATA_DIR_FIXTURES = ["sample_dir", "odd_dir", "empty_dir"]

# Expected (putouts, assists, errors) by fielding position for each play description.
CREDITS = {
    "64(1)3/GDP": {6: (0, 1, 0), 4: (1, 1, 0), 3: (1, 0, 0)},
    "3(B)3(1)/LDP": {3: (2, 0, 0)},
    "5(2)4(1)3/GTP": {5: (1, 1, 0), 4: (1, 1, 0), 3: (1, 0, 0)},
    "K": {2: (1, 0, 0)},
    "K23": {2: (0, 1, 0), 3: (1, 0, 0)},
    "K+WP.B-1": {},
    "POCS2(1361)": {1: (1, 1, 0), 3: (0, 1, 0), 6: (0, 1, 0)},
    "CS2(2E4).1-3": {4: (0, 0, 1)},
    "S8.2XH(UR)(82);1X3(825);2XH(92)": {8: (0, 1, 0), 2: (1, 1, 0), 5: (1, 0, 0)},
    "E5/TH.B-2(E5)": {5: (0, 0, 2)},
    "99/E4": {},
    "?E4": {},
}


def test_credits_are_derived_from_fielding_chains(spark):
    log_df = make_staged_log(
        spark,
        "\n".join(
            f"id,{text}\nstart,cat,C,1,1,2\nplay,1,0,p,00,X,{text}" for text in CREDITS
        ),
    )
    actual = {text: {} for text in CREDITS}
    for _, position, text, player_id, *counts in collect_sorted_rows(
        fielding_credits(log_df)
    ):
        assert player_id == ("cat" if position == 2 else None)
        actual[text][position] = tuple(counts)
    assert actual == CREDITS


def parse_fielding_chains(description, outcome, batter_is_out):
    event = re.split("[/.]", description)[0]
    chains = []
    if outcome == "field_out":
        for chain in re.findall("[1-9]+", re.sub(r"\(.*?\)", " ", event)):
            chains.append(
                chains[-1][-1] + chain
                if chains and chain[0] != chains[-1][-1]
                else chain
            )
    elif outcome == "strikeout" and batter_is_out:
        chains.append(re.match("K([1-9]*)", description)[1] or "2")
    elif event.startswith(("CS", "PO")):
        chains += re.findall(r"\(([1-9]+)\)", event)[:1]
    advances = [
        token
        for token in description.partition(".")[2].split(";")
        if re.match("[B123][-X][123H]", token)
    ]
    for advance in {advance[0]: advance for advance in reversed(advances)}.values():
        chains += re.findall(r"\(([1-9]+)\)", advance)[: advance[1] == "X"]
    return chains


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_fielding_credits_match_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    defense_by_record = {
        row[0]: row
        for row in collect_sorted_rows(
            run_statement("plays_with_defense", data_dir),
            "record_id",
            *FIELDER_COLUMNS.values(),
        )
    }
    runner_moves = set(
        collect_sorted_rows(
            run_statement("runner_moves", data_dir), "record_id", "runner", "is_out"
        )
    )
    plays = collect_sorted_rows(
        run_statement("decoded_plays", data_dir),
        "record_id",
        "game_id",
        "play_description",
        "outcome",
    )
    for record_id, game_id, description, outcome in plays:
        if outcome == "unknown" or description.startswith("99"):
            continue
        chains = parse_fielding_chains(
            description, outcome, (record_id, "B", True) in runner_moves
        )
        for position in "123456789":
            putouts = sum(chain[-1] == position for chain in chains)
            has_assist = any(position in chain[:-1] for chain in chains)
            if any(
                counts := (putouts, int(has_assist), description.count(f"E{position}"))
            ):
                expected.append(
                    (
                        record_id,
                        int(position),
                        game_id,
                        defense_by_record[record_id][int(position)],
                        *counts,
                    )
                )
    assert collect_sorted_rows(queries.fielding_credits(spark, data_dir)) == expected


def reference_pitcher_decision(runs, pitcher_entries, outs, base_states):
    """Return a game's deciding record ID and its winning, losing and saving pitchers, or None for a tie.

    All arguments describe one game: runs in order, pitcher entries, outs keyed by side and pitcher ID,
    and the base state before each play.
    """

    def compute_lead(side, scored_runs):
        return sum(1 if run[2] == side else -1 for run in scored_runs)

    if not compute_lead(True, runs):
        return None
    winning_side = compute_lead(True, runs) > 0
    deciding_id, _, _, loser = [
        run for i, run in enumerate(runs) if compute_lead(winning_side, runs[:i]) <= 0
    ][-1]
    pitchers = [
        (record_id, player_id)
        for record_id, side, player_id in pitcher_entries
        if side == winning_side
    ]
    winner = next(
        (
            player_id
            for record_id, player_id in reversed(pitchers)
            if record_id < deciding_id
        ),
        None,
    )
    if pitchers and winner == pitchers[0][1] and outs[winning_side, winner] < 15:
        winner = max(
            (player_id for _, player_id in pitchers if player_id != winner),
            key=lambda reliever: outs[winning_side, reliever],
            default=winner,
        )
    if not pitchers or pitchers[-1][0] < deciding_id or pitchers[-1][1] == winner:
        return deciding_id, winner, loser, None
    entry_id, closer = pitchers[-1]
    entry_lead = compute_lead(winning_side, [run for run in runs if run[0] < entry_id])
    closer_outs = outs[winning_side, closer]
    runners = next(
        (bases.bit_count() for record_id, bases in base_states if record_id > entry_id),
        0,
    )
    is_save = (
        closer_outs >= 9
        or (closer_outs >= 3 and entry_lead <= 3)
        or (closer_outs >= 1 and entry_lead <= 2 + runners)
    )
    return deciding_id, winner, loser, closer if is_save else None


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_pitching_decisions_match_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    runs = defaultdict(list)
    pitcher_entries = defaultdict(list)
    base_states = defaultdict(list)
    outs = defaultdict(Counter)
    for run in (
        queries.charge_runs_to_pitchers(spark, data_dir)
        .dropna(subset="is_home_team")
        .collect()
    ):
        runs[run.game_id].append(
            (
                run.record_id,
                "321B".index(run.from_base),
                run.is_home_team,
                run.charged_pitcher_id,
            )
        )
    columns = ["game_id", "fielding_position", "record_id", "is_home_team", "player_id"]
    for game_id, position, *entry in collect_sorted_rows(
        run_statement("game_rosters", data_dir), *columns
    ):
        pitcher_entries[game_id] += [entry] * (position == 1 and entry[2] is not None)
    for game_id, *state in collect_sorted_rows(
        run_statement("base_out_states", data_dir),
        "game_id",
        "record_id",
        "bases_before",
    ):
        base_states[game_id].append(state)
    move_counts = Counter(
        collect_sorted_rows(
            run_statement("runner_moves", data_dir), "record_id", "is_out"
        )
    )
    plays = collect_sorted_rows(
        run_statement("pitched_plays", data_dir),
        "game_id",
        "record_id",
        "is_home_team",
        "pitcher_id",
    )
    for game_id, record_id, batting_side, pitcher_id in plays:
        outs[game_id][not batting_side, pitcher_id] += move_counts[record_id, True]
    decisions = {
        game_id: reference_pitcher_decision(
            sorted(game_runs),
            pitcher_entries[game_id],
            outs[game_id],
            base_states[game_id],
        )
        for game_id, game_runs in runs.items()
    }
    expected = sorted(
        (game_id, *decision) for game_id, decision in decisions.items() if decision
    )
    assert collect_sorted_rows(queries.pitching_decisions(spark, data_dir)) == expected


@pytest.mark.parametrize("segment_bits", ["14", "2"])
def test_one_out_save_requires_tying_run_at_least_on_deck(spark, segment_bits):
    spark.conf.set(SEGMENT_BITS_SETTING, segment_bits)
    opening_lines = [
        "start,ace,A,1,0,1",
        "start,guest,G,0,0,1",
        *["play,1,1,h,00,X,HR"] * 4,
        *["play,2,0,a,00,X,K"] * 15,
    ]
    scenarios = {
        "near": ["play,9,0,a,00,X,W", "play,9,0,b,00,X,W.1-2"],
        "safe": ["play,9,0,a,00,X,W", "com,calm"],
    }
    closing_lines = ["sub,closer,C,1,0,1", "play,9,0,c,00,X,K"]
    log_df = make_staged_log(
        spark,
        "\n".join(
            line
            for game_id, lines in scenarios.items()
            for line in [f"id,{game_id}", *opening_lines, *lines, *closing_lines]
        ),
    )
    assert collect_sorted_rows(pitching_decisions(log_df)) == [
        ("near", 3, "ace", "guest", "closer"),
        ("safe", 29, "ace", "guest", None),
    ]
