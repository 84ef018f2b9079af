import numpy as np
import pytest

from scorebook.llm.binary_codes import Quantiser, sketch
from scorebook.llm.embedding_dedup import group_similar_embeddings
from scorebook.llm.vectors import normalise_rows
from tests.llm.support import (
    reference_connected_components,
    table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def rotate_vectors(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the input vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalise_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_groups_match_brute_force_near_threshold_and_in_tiled_dense_cluster(spark):
    rng = np.random.default_rng(0)
    base = normalise_rows(rng.normal(size=(400, 48)))
    chain = [base[:1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    above_threshold = rotate_vectors(base[:150], 0.9501, rng)
    below_threshold = rotate_vectors(base[150:250], 0.9499, rng)
    dense_cluster = rotate_vectors(np.tile(base[300], (350, 1)), 0.975, rng)
    duplicates = np.tile(base[1], (40, 1))
    embeddings = np.vstack(
        [base, *chain, 3 * above_threshold, below_threshold, dense_cluster, duplicates]
    ).astype(np.float32)
    ids = rng.permutation(len(embeddings)).tolist()
    unit_vectors = normalise_rows(embeddings.astype(float))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(ids, adjacency)
    expected = sorted(
        (n, int(match_count) - 1, components[n], components[n] == n)
        for n, match_count in zip(ids, adjacency.sum(axis=1))
    )
    assert (
        collect_sorted_rows(
            group_similar_embeddings(
                table(spark, "embeddings", zip(ids, embeddings.tolist())),
                block_rows=128,
            )
        )
        == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [3e38, 0.0]),
        (10, [3e38, 0.0]),
        (11, [1e-40]),
        (12, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    actual = group_similar_embeddings(
        with_clashing_columns(
            table(spark, "embeddings", rows), "kept", "digest", "node"
        )
    )
    singletons = [(n, 0, n, True) for n in range(len(invalid_vectors))]
    assert collect_sorted_rows(actual) == [
        *singletons,
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 0, 12, True),
    ]


def test_similarity_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    quantiser = Quantiser.draw(64, rng)
    vectors = normalise_rows(rng.normal(size=(20_000, 64)))
    codes, factors = quantiser.encode(vectors)
    for cosine in (0.3, 0.95):
        sketches, steps = sketch(
            rotate_vectors(vectors, cosine, rng), np.arange(len(vectors))
        )
        estimates = (
            quantiser.estimators(codes, factors) * sketches * steps[:, None]
        ).sum(axis=1)
        assert estimates.mean() == pytest.approx(cosine, abs=0.002)
        upper_bounds = estimates + quantiser.margins(factors, steps.max(), 0.95, 1e-3)
        assert np.mean(upper_bounds >= 0.95) == pytest.approx(
            float(cosine >= 0.95), abs=1e-3
        )
