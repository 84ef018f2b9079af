"""Entry points that run the baseball analytics queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import (
    batting,
    box_scores,
    decisions,
    elo,
    fielding,
    lineups,
    narrative,
    pitching,
    players,
    plays,
    run_values,
    runners,
    sketches,
    states,
    strength,
    teammates,
    teams,
)
from scorebook.sources.tables import read_staged_log, read_table


def play_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each play into its outcome, bases and runs."""
    return plays.play_outcomes(read_staged_log(spark, data_dir))


def runner_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every explicit or implied move of the batter and the runners."""
    return plays.runner_moves(read_staged_log(spark, data_dir))


def pitch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pitch with the count on which it was thrown."""
    return plays.pitch_events(read_staged_log(spark, data_dir))


def game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the tables into one ordered timeline per game."""
    return narrative.game_timeline(read_staged_log(spark, data_dir))


def play_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate multi-record comments and attach each to its play."""
    return narrative.play_comments(read_staged_log(spark, data_dir))


def plays_with_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with its pitcher, fielders and plate umpire."""
    return lineups.plays_with_defense(read_staged_log(spark, data_dir))


def lineup_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval of the game during which each player held a lineup slot."""
    return lineups.lineup_stints(read_staged_log(spark, data_dir))


def plate_appearance_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve batter and pitcher handedness for each plate appearance."""
    return lineups.plate_appearance_hands(
        read_staged_log(spark, data_dir), read_table(spark, data_dir, "players")
    )


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player with their most common name and position and their register entry."""
    return players.player_directory(
        read_staged_log(spark, data_dir), read_table(spark, data_dir, "players")
    )


def base_out_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base-out state before each play and the runs scored in the rest of the half-inning."""
    return states.base_out_states(read_staged_log(spark, data_dir))


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute empirical run expectancy per season and base-out state."""
    return states.run_expectancy(read_staged_log(spark, data_dir))


def markov_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's run expectancy from a Markov chain of base-out states."""
    return states.markov_run_expectancy(read_staged_log(spark, data_dir))


def charge_runs_to_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each run to the runner who scored it and the responsible pitcher."""
    return runners.charge_runs_to_pitchers(read_staged_log(spark, data_dir))


def official_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's batting, fielding and pitching line per game, with pitching decisions."""
    return box_scores.official_box_scores(read_staged_log(spark, data_dir))


def pitching_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the pitchers credited with the win, loss and save in each decided game."""
    return decisions.pitching_decisions(read_staged_log(spark, data_dir))


def fielding_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit every putout, assist and error to the fielder who made it."""
    return fielding.fielding_credits(read_staged_log(spark, data_dir))


def player_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runs above average per season for each batter and pitcher."""
    return run_values.player_run_values(read_staged_log(spark, data_dir))


def batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's totals and rates per season."""
    return batting.batting_lines(read_staged_log(spark, data_dir))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's top ten batters in five categories."""
    return batting.season_leaders(read_staged_log(spark, data_dir))


def batter_pitcher_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batting results for each batter-pitcher pair."""
    return batting.batter_pitcher_matchups(read_staged_log(spark, data_dir))


def hitting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batter's longest streak of consecutive games with a hit."""
    return batting.hitting_streaks(read_staged_log(spark, data_dir))


def pitching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's totals and earned run average per season."""
    return pitching.pitching_lines(read_staged_log(spark, data_dir))


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pitcher's days of rest and seven-day workload."""
    return pitching.pitcher_workload(read_staged_log(spark, data_dir))


def umpire_call_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare plate umpires by called-strike rate, adjusted for the count."""
    return pitching.umpire_call_rates(read_staged_log(spark, data_dir))


def game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each game's final score and winner."""
    return teams.game_scores(read_staged_log(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win-loss record and run totals per season."""
    return teams.team_standings(read_staged_log(spark, data_dir))


def park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each ballpark raises or lowers scoring."""
    return teams.park_factors(read_staged_log(spark, data_dir))


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attendance and game duration by season and home team, with totals."""
    return teams.attendance_rollup(read_staged_log(spark, data_dir))


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season, adjusted for opponent strength."""
    return strength.team_strength(read_staged_log(spark, data_dir))


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's daily Elo rating."""
    return elo.team_elo(read_staged_log(spark, data_dir))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return teammates.teammate_components(read_staged_log(spark, data_dir))


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances in the teammate graph from the player with the most games."""
    return teammates.teammate_distance(read_staged_log(spark, data_dir))


def approx_distinct_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of batters, descriptions and pitch sequences per season and overall."""
    return sketches.approx_distinct_by_season(read_staged_log(spark, data_dir))


def approx_game_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of attendance, game duration and temperature per season."""
    return sketches.approx_game_quantiles(read_staged_log(spark, data_dir))


def frequent_pitch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pitch sequences that occur in at least 0.1% of plate appearances with pitch data."""
    return sketches.frequent_pitch_sequences(read_staged_log(spark, data_dir))
