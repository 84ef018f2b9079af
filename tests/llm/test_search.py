import numpy as np
import pytest

from scorebook.llm.search import top_inner_products
from scorebook.llm.voronoi import (
    DataSummary,
    JoinPlan,
    QuerySummary,
    pivot_distances,
    lift_data,
    lift_queries,
)
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows


def make_vectors_df(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force_top_k(queries, data, k, skip_own_id=True):
    for query_id, query in sorted(queries):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in data
            if vec_id != query_id or not skip_own_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def clusters(count, dimensions=4, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))
    centres *= 300 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[rng.integers(12, size=count)] + rng.normal(0, 5, (count, dimensions))
    ).astype(int)


def test_matches_brute_force_with_clusters_ties_and_duplicates_in_small_blocks(spark):
    matrix = clusters(900)
    matrix[::3], matrix[1] = matrix[0], 0
    data = list(enumerate(matrix.tolist()))
    result_df = top_inner_products(
        make_vectors_df(spark, data[:150]),
        make_vectors_df(spark, data),
        5,
        block_bytes=1024,
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(data[:150], data, 5)
    )


def test_handles_double_vectors_with_widely_varying_norms(spark):
    rng = np.random.default_rng(1)
    data = list(
        enumerate((rng.normal(size=(400, 3)) * rng.lognormal(0, 2, (400, 1))).tolist())
    )
    result_df = top_inner_products(
        make_vectors_df(spark, data[:40], "double"),
        make_vectors_df(spark, data, "double"),
        3,
        skip_own_id=False,
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        list(brute_force_top_k(data[:40], data, 3, skip_own_id=False)),
    )


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    valid_rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, []), (-4, [1, 1, 5])]
    vectors_df = with_clashing_columns(
        make_vectors_df(
            spark,
            [*valid_rows, valid_rows[0], (5, None), (6, [1, None]), (None, [9, 9])],
        ),
        "score",
    )
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 5)) == list(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_non_finite_vectors_return_empty_result(spark):
    data_df = make_vectors_df(
        spark, [(1, [float("nan")]), (2, [float("-inf")])], "float"
    )
    result_df = top_inner_products(
        make_vectors_df(spark, [(0, [1.0])], "float"), data_df, 5
    )
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_distance_bounds_limit_replication_of_clustered_data():
    matrix = clusters(3000).astype(float)
    data = lift_data(matrix, np.linalg.norm(matrix, axis=1).max())
    queries = lift_queries(matrix[:200])
    pivots = data[:60]
    data_distances = pivot_distances(data, pivots)
    query_distances = pivot_distances(queries, pivots)
    cells = [
        np.sort(data_distances[data_distances.argmin(axis=1) == cell, cell])
        for cell in range(60)
    ]
    nearest = np.array([np.append(cell, [np.inf] * 5)[:5] for cell in cells])
    radii = DataSummary(
        np.array([len(cell) for cell in cells]), np.zeros(60), nearest
    ).search_radii(query_distances)
    cell_mask = query_distances.argmin(axis=1) == np.arange(60)[:, None]
    summary = QuerySummary(
        cell_mask.sum(axis=1),
        (cell_mask * radii).max(axis=1),
        (cell_mask * (radii + query_distances.min(axis=1))).max(1),
    )
    assert JoinPlan.of(pivots, summary, 15).needed_by(
        data_distances
    ).mean() == pytest.approx(0.25, abs=0.2)
