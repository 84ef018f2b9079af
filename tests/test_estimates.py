"""Test approximate aggregations and sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from scorebook.analytics import queries
from scorebook.analytics.sketches import QUANTILES
from scorebook.operators.rows import sample_groups
from scorebook.plans.queries import sample_whole_games
from scorebook.sources.tables import read_staged_log
from tests.support import collect_sorted_rows, run_statement

pytestmark = pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])


def test_approx_distinct_counts_are_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list, {("all", None): []})
    plays = run_statement("decoded_plays", data_dir)
    for season, *values in collect_sorted_rows(
        plays, "season", "player_id", "play_description", "pitches"
    ):
        groups["all", None].append(values)
        groups["season", season].append(values)
    rows = collect_sorted_rows(queries.approx_distinct_by_season(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        for index, estimate in enumerate(row[3:]):
            exact_count = len({values[index] for values in groups[row[:2]]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_quantile_rank_error_is_within_one_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    season_by_game = dict(
        collect_sorted_rows(
            run_statement("game_calendar", data_dir), "game_id", "season"
        )
    )
    for measure in ("attendance", "timeofgame", "temp"):
        for value, game_id in collect_sorted_rows(
            run_statement("game_info", data_dir), measure, "game_id"
        ):
            if value and value > 0:
                groups[season_by_game[game_id], measure].append(value)
    rows = collect_sorted_rows(queries.approx_game_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values, tolerance = groups[row[:2]], 0.01 * row[2] + 1
        for quantile, estimate in zip(QUANTILES.values(), row[3:]):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - tolerance
                <= quantile * row[2]
                <= bisect_right(values, estimate) + tolerance
            )


def test_sampling_selects_whole_games_independently_of_other_rows(request, spark, data):
    data_dir = request.getfixturevalue(data)
    log_df = read_staged_log(spark, data_dir)
    records = collect_sorted_rows(log_df)
    sample = collect_sorted_rows(sample_whole_games(spark, data_dir))
    game_ids = {record[1] for record in records}
    sampled_ids = {record[1] for record in sample}
    assert (
        abs(len(sampled_ids) - 0.1 * len(game_ids))
        <= 1.2 * math.sqrt(len(game_ids)) + 1
    )
    assert sample == [record for record in records if record[1] in sampled_ids]
    filtered_sample_df = sample_groups(
        log_df.repartition(3).filter("event_type = 'data'"), "game_id", 0.1
    )
    assert collect_sorted_rows(filtered_sample_df) == [
        record for record in sample if record[2] == "data"
    ]
