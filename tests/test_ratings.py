"""Test iteratively computed metrics against reference implementations and their defining equations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, zip_longest
from statistics import fmean

import pytest

from scorebook.analytics import queries
from scorebook.analytics.elo import team_elo
from scorebook.analytics.strength import team_strength
from tests.support import (
    assert_same_rows,
    make_staged_log,
    collect_sorted_rows,
    run_statement,
)

DATA_DIR_FIXTURES = ["sample_dir", "odd_dir", "empty_dir"]


def reference_elo(games):
    ratings = defaultdict(lambda: 1500.0)
    for game_date, daily_games in groupby(sorted(games), key=lambda game: game[0]):
        residuals_by_team = defaultdict(list)
        for _, home, away, winner in daily_games:
            expected_score = 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
            residual = {"home": 1, "tie": 0.5, "away": 0}[winner] - expected_score
            residuals_by_team[home].append(residual)
            residuals_by_team[away].append(-residual)
        for team, residuals in residuals_by_team.items():
            yield team, game_date, len(residuals), ratings[team], ratings[
                team
            ] + 20 * sum(residuals)
            ratings[team] += 20 * sum(residuals)


def assert_strengths_satisfy_equations(rows, wins):
    """Assert that the team strengths satisfy the regularized Bradley-Terry equations.

    ``wins`` lists the season, winner and loser of every game that was not a tie.
    """
    strengths = {(season, team): value for season, team, _, _, value in rows}
    assert strengths.keys() == {
        (season, team) for season, *teams in wins for team in teams
    }
    for season, team, game_count, win_count, strength in rows:
        opponents = [
            winner if loser == team else loser
            for year, winner, loser in wins
            if year == season and team in (winner, loser)
        ]
        assert (game_count, win_count) == (
            len(opponents),
            sum(win[:2] == (season, team) for win in wins),
        )
        expected_wins = 2 * strength / (strength + 1) + sum(
            strength / (strength + strengths[season, opponent])
            for opponent in opponents
        )
        assert expected_wins == pytest.approx(win_count + 1, abs=1e-8)


def make_log_from_wins(spark, wins):
    template = "id,G{}\ninfo,date,{}-05-0{}\ninfo,hometeam,{}\ninfo,visteam,{}\nplay,1,1,p1,00,X,HR"
    game_logs = (
        template.format(i, season, i % 2 + 1, *teams)
        for i, (season, *teams) in enumerate(wins)
    )
    return make_staged_log(spark, "\n".join(game_logs))


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_elo_matches_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    games = collect_sorted_rows(
        run_statement("league_games", data_dir),
        "game_date",
        "home_team",
        "away_team",
        "winner",
    )
    assert_same_rows(
        collect_sorted_rows(queries.team_elo(spark, data_dir)),
        sorted(reference_elo(games)),
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_strengths_satisfy_bradley_terry_equations(request, spark, data):
    data_dir = request.getfixturevalue(data)
    games = collect_sorted_rows(
        run_statement("league_games", data_dir),
        "season",
        "home_team",
        "away_team",
        "winner",
    )
    wins = [
        (season, home, away) for season, home, away, winner in games if winner == "home"
    ]
    wins += [
        (season, away, home) for season, home, away, winner in games if winner == "away"
    ]
    assert_strengths_satisfy_equations(
        collect_sorted_rows(queries.team_strength(spark, data_dir)), wins
    )


def test_strengths_converge_for_unbeaten_teams_chains_and_skewed_schedules(spark):
    wins = (
        [(2018, "A", "B")] * 3000
        + [(2018, "B", "C"), (2018, "C", "D")] * 400
        + [(2018, "D", "E")]
    )
    wins += [(2019, f"T{i}", f"T{i + 1}") for i in range(60)] * 5
    assert_strengths_satisfy_equations(
        collect_sorted_rows(team_strength(make_log_from_wins(spark, wins))), wins
    )


@pytest.fixture
def connected_league(spark):
    """Build a connected league of 30 teams playing over 360 dates.

    Return the staged log and a list of (date, home team, away team, winner) tuples.
    """
    rng = random.Random(0)
    teams = [f"T{i:02d}" for i in range(30)]
    matchups = [
        (date(2019, 1, 1) + timedelta(i // 3), *rng.sample(teams, 2))
        for i in range(1080)
    ]
    games = [
        (
            *matchup,
            (
                "home"
                if rng.random() < (0.7 if matchup[1] < matchup[2] else 0.3)
                else "away"
            ),
        )
        for matchup in matchups
    ]
    template = (
        "id,G{}\ninfo,date,{}\ninfo,hometeam,{}\ninfo,visteam,{}\nplay,1,{},p1,00,X,HR"
    )
    game_logs = (
        template.format(i, *game[:3], int(game[3] == "home"))
        for i, game in enumerate(games)
    )
    return make_staged_log(spark, "\n".join(game_logs)), games


def test_elo_streams_connected_league_without_one_job_per_date(spark, connected_league):
    log_df, games = connected_league
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "connected league")
    ratings = collect_sorted_rows(team_elo(log_df))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(ratings, sorted(reference_elo(games)))
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("connected league"))
        < 30
    )


def test_strengths_do_not_depend_on_block_size(connected_league):
    log_df, games = connected_league
    wins = [
        (2019, *((home, away) if winner == "home" else (away, home)))
        for _, home, away, winner in games
    ]
    multi_block_rows = collect_sorted_rows(
        team_strength(log_df, meetings_per_block=150)
    )
    assert_strengths_satisfy_equations(multi_block_rows, wins)
    assert_same_rows(
        multi_block_rows, collect_sorted_rows(team_strength(log_df)), tolerance=1e-8
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_markov_run_expectancy_satisfies_bellman_equation(request, spark, data):
    data_dir = request.getfixturevalue(data)
    columns = ["game_id", "inning", "is_home_team", "record_id", "runs_on_play"]
    columns += ["season", "outs_before", "bases_before"]
    plays = collect_sorted_rows(
        run_statement("states_in_whole_half_innings", data_dir), *columns
    )
    rows = collect_sorted_rows(queries.markov_run_expectancy(spark, data_dir))
    run_expectancy = {row[:3]: row[4] for row in rows}
    targets_by_state = defaultdict(list)
    for _, half_inning in groupby(plays, key=lambda play: play[:3]):
        half_inning = list(half_inning)
        for play, next_play in zip_longest(half_inning, half_inning[1:]):
            targets_by_state[play[5:]].append(
                play[4] + (run_expectancy[next_play[5:]] if next_play else 0)
            )
    assert {row[:3]: row[3] for row in rows} == Counter(play[5:] for play in plays)
    assert run_expectancy == pytest.approx(
        {state: fmean(targets) for state, targets in targets_by_state.items()}
    )
