"""Bradley-Terry ratings: a team of strength s beats one of strength t with probability s / (s + t).

As a prior, each team gets one win and one loss against a virtual opponent of strength 1. This makes
the solution unique and keeps the strengths of undefeated teams finite.

Each season's teams are hash-partitioned into blocks of bounded size. Each iteration joins the matchups
to both teams' current log strengths (*skills*) and solves each block with all other teams held fixed.
Recent iterates are then combined by Anderson acceleration (Anderson, 1965), using inner products
aggregated in Spark. A league converges in tens of iterations regardless of its block count, or in one
iteration if it fits in a single block.
"""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.analytics.leagues import with_leagues
from scorebook.analytics.teams import team_games
from scorebook.operators.joins import lookup
from scorebook.storage import scratch_scope, scratch_table

# A team has converged when its actual and expected wins differ by at most this fraction of the prior's curvature
# (which bounds the relative error of its strength), plus the floating-point error from summing over its games.
TOLERANCE = 1e-10
NOISE_PER_GAME = 1e-14

MEETINGS_PER_BLOCK = 200_000
MAX_STEP_SIZE = 1.0
MAX_ITERATIONS = 20_000

_ANDERSON_HISTORY_SIZE = 8
_TEAM_SEASON_KEYS = ["season", "team"]


def team_strength(
    log: DataFrame, meetings_per_block: int = MEETINGS_PER_BLOCK
) -> DataFrame:
    """Rate each team per season from its decided games, adjusted for opponent strength."""
    with scratch_scope(log.sparkSession) as retain:
        matchups = scratch_table(_partition_matchups(log, meetings_per_block))
        ratings = matchups.select(*_TEAM_SEASON_KEYS).distinct()
        ratings = ratings.selectExpr(
            "*",
            "0D AS skill",
            "CAST(array() AS array<struct<fit: double, move: double>>) AS past",
        )
        history_size, best_residual = 0, np.inf
        for _ in range(MAX_ITERATIONS):
            history_size = min(history_size + 1, _ANDERSON_HISTORY_SIZE)
            history_entry_sql = (
                "struct(fit, if(meets_other_blocks, fit - skill, 0) AS move)"
            )
            fitted = _solve_blocks(matchups, ratings).join(ratings, _TEAM_SEASON_KEYS)
            fitted = scratch_table(
                fitted.withColumn(
                    "past",
                    F.expr(
                        f"slice(array_prepend(past, {history_entry_sql}), 1, {history_size})"
                    ),
                )
            )
            residual, gram_matrix = _compute_residual_stats(fitted, history_size)
            if residual <= TOLERANCE:
                return retain(
                    fitted.selectExpr(
                        *_TEAM_SEASON_KEYS, "games", "wins", "exp(fit) AS strength"
                    )
                )
            # Unaccelerated iterations always converge, so reset the history if acceleration diverges.
            history_size, best_residual = (
                1 if residual > 4 * best_residual else history_size
            ), min(residual, best_residual)
            weights = _anderson_weights(gram_matrix[:history_size, :history_size])
            accelerated_skill = sum(
                float(weight) * F.col("past")[lag].fit
                for lag, weight in enumerate(weights)
            )
            skill = F.when(F.col("meets_other_blocks"), accelerated_skill).otherwise(
                F.col("fit")
            )
            ratings = fitted.select(*_TEAM_SEASON_KEYS, skill.alias("skill"), "past")
    raise ArithmeticError(f"strengths did not settle in {MAX_ITERATIONS} steps")


def _partition_matchups(log: DataFrame, meetings_per_block: int) -> DataFrame:
    matchups = with_leagues(
        team_games(log)
        .where("runs_for != runs_against")
        .groupBy(*_TEAM_SEASON_KEYS, "opponent")
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(runs_for > runs_against) AS wins"),
        )
    )
    block_counts = matchups.groupBy("season", "league").agg(
        F.ceil(F.count("*") / meetings_per_block).alias("blocks")
    )
    return lookup(matchups, block_counts, ["season", "league"]).selectExpr(
        "* EXCEPT (blocks)",
        "pmod(xxhash64(team), blocks) AS block",
        "pmod(xxhash64(team), blocks) != pmod(xxhash64(opponent), blocks) AS meets_other_blocks",
    )


def _solve_blocks(matchups: DataFrame, ratings: DataFrame) -> DataFrame:
    """Estimate each team's log strength (``fit``) by gradient ascent with the Barzilai-Borwein (1988) step size."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["team", "opponent"])
        aggs = {
            "games": "sum",
            "wins": "sum",
            "meets_other_blocks": "any",
            "skill": "first",
        }
        teams = block.groupby(["season", "team"], as_index=False).agg(aggs)
        team_idx, opponent_idx = (
            pd.Index(teams["team"]).get_indexer(block[column])
            for column in ("team", "opponent")
        )
        matchup_games = block["games"].to_numpy()
        fixed_opponent_skill = block["opposing"].to_numpy()
        games = teams["games"].to_numpy()
        wins = teams["wins"].to_numpy()
        skill = teams.pop("skill").to_numpy()
        step, prev_gradient = np.zeros((2, len(teams)))
        for _ in range(MAX_ITERATIONS):
            win_prob = 1 / (
                1
                + np.exp(
                    np.where(
                        opponent_idx < 0, fixed_opponent_skill, skill[opponent_idx]
                    )
                    - skill[team_idx]
                )
            )
            prior_win_prob = 1 / (1 + np.exp(-skill))
            prior_curvature = 2 * prior_win_prob * (1 - prior_win_prob)
            gradient = (
                wins
                + 1
                - 2 * prior_win_prob
                - np.bincount(team_idx, matchup_games * win_prob)
            )
            curvature = prior_curvature + np.bincount(
                team_idx, matchup_games * win_prob * (1 - win_prob)
            )
            if (
                np.abs(gradient) <= TOLERANCE * prior_curvature + NOISE_PER_GAME * games
            ).all():
                return teams.assign(fit=skill)
            secant_curvature = step @ (prev_gradient - gradient)
            step_size = (
                step @ (curvature * step) / secant_curvature
                if secant_curvature > 0
                else 1.0
            )
            step = np.clip(
                step_size * gradient / curvature, -MAX_STEP_SIZE, MAX_STEP_SIZE
            )
            prev_gradient = gradient
            skill = skill + step
        raise ArithmeticError(
            f"a block's strengths did not settle in {MAX_ITERATIONS} iterations"
        )

    skills = ratings.select(*_TEAM_SEASON_KEYS, "skill")
    rated_matchups = matchups.join(skills, _TEAM_SEASON_KEYS).join(
        skills.toDF("season", "opponent", "opposing"), ["season", "opponent"]
    )
    schema = "season int, team string, games bigint, wins bigint, meets_other_blocks boolean, fit double"
    return rated_matchups.groupBy("season", "league", "block").applyInPandas(
        solve_block, schema
    )


def _compute_residual_stats(
    fitted: DataFrame, history_size: int
) -> tuple[float, np.ndarray]:
    """Return the latest iteration's maximum absolute residual and the Gram matrix of the residual history."""
    index_pairs = list(combinations_with_replacement(range(history_size), 2))
    inner_product_exprs = (
        f"sum(past[{i}].move * past[{j}].move)" for i, j in index_pairs
    )
    max_residual, *inner_products = fitted.selectExpr(
        "max(abs(past[0].move))", *inner_product_exprs
    ).first()
    gram_matrix = np.zeros((history_size, history_size))
    for (i, j), value in zip(index_pairs, inner_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0
    return max_residual or 0, gram_matrix


def _anderson_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
