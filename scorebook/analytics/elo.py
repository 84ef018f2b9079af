"""Daily team Elo ratings.

Spark aggregates plays to one row per date, team and opponent, and sorts the result. Each day's ratings
depend on all earlier days in the same league, so each league is processed sequentially by one task. The
task streams the rows and keeps only one rating per team, regardless of the number of games and dates.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched, groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.leagues import with_leagues
from scorebook.analytics.teams import team_games

INITIAL_RATING = 1500.0
K_FACTOR = 20
# A rating advantage of this many points makes a win ten times as likely as a loss.
RATING_SCALE = 400

_SCHEMA = "team string, game_date date, games bigint, rating_before double, rating_after double"
_BATCH_ROWS = 10_000


def team_elo(log: DataFrame) -> DataFrame:
    """Compute each team's Elo rating before and after every date it played. Ratings carry over between seasons."""

    def compute_league_ratings(matchups: Iterator[tuple]) -> Iterator[tuple]:
        ratings = defaultdict(lambda: INITIAL_RATING)
        for date, daily_matchups in groupby(matchups, attrgetter("game_date")):
            game_counts = Counter()
            score_residuals = Counter()
            for matchup in daily_matchups:
                expected_score = 1 / (
                    1
                    + 10
                    ** (
                        (ratings[matchup.opponent] - ratings[matchup.team])
                        / RATING_SCALE
                    )
                )
                game_counts[matchup.team] += matchup.games
                score_residuals[matchup.team] += (
                    matchup.points - matchup.games * expected_score
                )
            for team in game_counts:
                rating_before = ratings[team]
                ratings[team] += K_FACTOR * score_residuals[team]
                yield team, date, game_counts[team], rating_before, ratings[team]

    def compute_partition_ratings(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        leagues = groupby(
            (row for batch in batches for row in batch.itertuples()),
            attrgetter("league"),
        )
        rating_rows = (
            row for _, matchups in leagues for row in compute_league_ratings(matchups)
        )
        return map(pd.DataFrame, batched(rating_rows, _BATCH_ROWS))

    matchups_df = (
        team_games(log)
        .groupBy("game_date", "team", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.expr("sum(sign(runs_for - runs_against) + 1) / 2 AS points"),
        )
    )
    sorted_df = (
        with_leagues(matchups_df)
        .repartition("league")
        .sortWithinPartitions("league", "game_date", "team", "opponent")
    )
    return sorted_df.mapInPandas(compute_partition_ratings, _SCHEMA)
