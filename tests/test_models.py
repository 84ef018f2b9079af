"""Test the models for accuracy on the held-out season, data leakage and edge-case handling."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from scorebook.models import queries
from tests.support import (
    collect_sorted_rows,
    run_statement,
    parse_staged_rows,
    write_tables,
)

PREDICTIONS = {
    "win_probability_model": "win_probability",
    "game_duration_model": "predicted_minutes",
    "attendance_forecast": "predicted_attendance",
    "matchup_strikeout_model": "strikeout_probability",
    "batter_clusters": "cluster",
    "comment_topics": "topic",
}

# Keyword patterns that identify the theme of a comment in the sample data.
THEMES = {
    "ejection": "^ej,",
    "weather": "fog|gust|drizzle|lightning|hail",
    "scoring": "ledger|scoresheet|paper|scorer",
    "injury": "knee|elbow|ankle|thumb|limps",
    "crowd": "band|mascot|goat|crowd|kite",
}


def make_complete_game(game_id, season):
    starter_lines = [
        f"start,p{order},N,{home},{order},{order}"
        for home in (0, 1)
        for order in range(1, 10)
    ]
    info_lines = [
        f"info,date,{season}-05-01",
        "info,attendance,900",
        "info,timeofgame,150",
    ]
    return "\n".join(
        [
            f"id,{game_id}",
            *info_lines,
            *starter_lines,
            *["play,9,1,p1,00,X,HR"] * 60,
            "com,rain",
        ]
    )


def with_latest_results_changed(data_dir):
    """Yield the staged records with the latest season's attendance, durations, strikeouts and winners altered."""
    calendar = run_statement("game_calendar", data_dir).to_pandas()
    holdout_game_ids = set(calendar.game_id[calendar.season == calendar.season.max()])
    for record_id, game_id, event_type, *fields in collect_sorted_rows(
        pq.read_table(f"{data_dir}/staged_records.parquet")
    ):
        if (
            game_id in holdout_game_ids
            and event_type == "info"
            and fields[0] in ("attendance", "timeofgame")
        ):
            fields[1] = "77"
        if game_id in holdout_game_ids and event_type == "play" and fields[5] == "K":
            fields[5] = "63"
        if game_id in holdout_game_ids and event_type == "version":
            event_type = "play"
            fields = [None, "0", None, None, None, "NP.3-H;2-H;1-H"]
        yield record_id, game_id, event_type, *fields


@pytest.fixture(scope="module")
def result(application, pool, sample_dir, odd_dir, empty_dir, tmp_path_factory):
    def write_dataset(records):
        return write_tables(tmp_path_factory.mktemp("models"), staged_records=records)

    data_dirs = {
        "sample": sample_dir,
        "changed": write_dataset(with_latest_results_changed(sample_dir)),
        "odd": odd_dir,
        "empty": empty_dir,
        "one season": write_dataset(parse_staged_rows(make_complete_game("A", 2019))),
        "two games": write_dataset(
            parse_staged_rows(
                make_complete_game("A", 2018) + "\n" + make_complete_game("B", 2019)
            )
        ),
    }

    def run_model(name, dataset):
        return (
            getattr(queries, name)(application.newSession(), data_dirs[dataset])
            .toArrow()
            .to_pandas()
        )

    futures = {
        (name, dataset): pool.submit(run_model, name, dataset)
        for dataset in data_dirs
        for name in PREDICTIONS
    }
    return lambda name, dataset="sample": futures[name, dataset].result()


def test_win_probability_beats_chance_on_holdout_season(result):
    plays = result("win_probability_model")
    assert ((plays.win_probability - plays.home_won) ** 2).mean() < 0.18


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_win_probability_scores_all_holdout_states_consistently(request, result, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    states, scores, calendar = (
        run_statement(name, data_dir).to_pandas()
        for name in ("base_out_states", "game_scores", "game_calendar")
    )
    states = (
        states.merge(scores[scores.winner != "tie"])
        .merge(calendar)
        .sort_values("record_id")
    )
    states = states[states.season == states.season.max()]
    lead_delta = states.runs_on_play.where(states.is_home_team, -states.runs_on_play)
    states = states.assign(
        home_lead=lead_delta.groupby(states.game_id).cumsum() - lead_delta,
        home_won=states.winner == "home",
    )
    plays = result("win_probability_model", data)
    matched = plays.merge(states, on=["record_id", "game_id", "home_lead", "home_won"])
    assert len(matched) == len(plays) == len(states) > 0
    state_columns = [
        "inning",
        "is_home_team",
        "outs_before",
        "bases_before",
        "home_lead",
    ]
    assert matched.groupby(state_columns).win_probability.nunique().max() == 1
    assert plays.win_probability.between(0, 1).all()


def test_duration_model_beats_training_mean_baseline(result, sample_dir):
    games = result("game_duration_model")
    completeness = run_statement("game_completeness", sample_dir).to_pandas()
    completeness = completeness.merge(
        run_statement("game_calendar", sample_dir).to_pandas()
    ).dropna(subset="season")
    assert sorted(games.game_id) == sorted(
        completeness.game_id[completeness.status == "complete"]
    )
    holdout = games[games.season == games.season.max()].dropna(subset="minutes")
    baseline_mae = (
        (games.minutes[games.is_training].mean() - holdout.minutes).abs().mean()
    )
    assert not holdout.is_training.any()
    assert (
        holdout.predicted_minutes - holdout.minutes
    ).abs().mean() < 0.6 * baseline_mae


def test_attendance_forecast_beats_holdout_mean_baseline(result):
    games = result("attendance_forecast").dropna(subset="attendance")
    baseline_mae = (games.attendance.mean() - games.attendance).abs().mean()
    assert (
        games.predicted_attendance - games.attendance
    ).abs().mean() < 0.4 * baseline_mae


def test_strikeout_model_beats_holdout_base_rate(result):
    matchups = result("matchup_strikeout_model")

    def log_loss(probability):
        return -np.log(
            np.where(matchups.struck_out, probability, 1 - probability)
        ).mean()

    assert log_loss(matchups.strikeout_probability) < 0.99 * log_loss(
        matchups.struck_out.mean()
    )
    assert (
        matchups.groupby(["batter_id", "pitcher_id"], dropna=False)
        .strikeout_probability.nunique()
        .max()
        == 1
    )


def test_batters_are_assigned_to_nearest_centroid(result):
    batters = result("batter_clusters")
    rates = batters.filter(like="_rate")
    features = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = features.groupby(batters.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3] and batters.plate_appearances.min() >= 50
    )
    assert (squared_distances.argmin(axis=1) == batters.cluster).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), batters.cluster].sum()
        <= 0.5 * (features**2).to_numpy().sum()
    )


def test_topic_model_recovers_comment_themes(result, sample_dir):
    comments = result("comment_topics")
    assert len(comments) == len(run_statement("comments", sample_dir))
    distributions = [
        comments.topic[comments.comment.str.contains(pattern)].value_counts(True)
        for pattern in THEMES.values()
    ]
    assert min(distribution.max() for distribution in distributions) > 0.9
    assert len({distribution.idxmax() for distribution in distributions}) == len(THEMES)


@pytest.mark.parametrize("name", list(PREDICTIONS)[:4])
def test_holdout_labels_do_not_leak_into_predictions(result, name):
    original = result(name)
    changed = result(name, "changed")
    joined = original.merge(changed, on=original.columns[0])
    assert len(joined) > 0.8 * len(original) and not original.equals(changed)
    assert np.allclose(
        joined[f"{PREDICTIONS[name]}_x"], joined[f"{PREDICTIONS[name]}_y"], rtol=1e-6
    )


@pytest.mark.parametrize("data", ["odd", "two games"])
@pytest.mark.parametrize("name", PREDICTIONS)
def test_edge_case_predictions_are_finite_and_non_negative(result, name, data):
    predictions = result(name, data)[PREDICTIONS[name]]
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )


def test_models_return_defaults_without_training_season(result):
    def get_predictions(name):
        return result(name, "one season")[PREDICTIONS[name]]

    assert (
        set(get_predictions("win_probability_model"))
        == set(get_predictions("matchup_strikeout_model"))
        == {0.5}
    )
    assert (
        list(get_predictions("game_duration_model").isna())
        == list(get_predictions("attendance_forecast").isna())
        == [True]
    )


@pytest.mark.parametrize("name", PREDICTIONS)
def test_empty_log_returns_empty_result_with_same_columns(result, name):
    assert result(name, "empty").empty and list(result(name, "empty").columns) == list(
        result(name).columns
    )
