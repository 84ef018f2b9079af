"""Test the graph and similarity operators against brute-force results."""

import random
import re
from itertools import combinations, pairwise

import pytest

from scorebook import storage
from scorebook.operators import graph, similarity
from scorebook.operators.graph import connected_components, compute_hop_distances
from scorebook.operators.similarity import SetIndex
from scorebook.quality import queries
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_sorted_rows,
    run_statement,
)


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return {frozenset(members) for members in component_by_node.values()}


def components_from_labels(labels):
    return {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }


def test_connected_components_handles_paths_and_stars_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    rng = random.Random(2)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    labels = collect_sorted_rows(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), edges_per_task=10
        )
    )
    assert {label for _, label in labels} == set(map(min, reference_components(edges)))
    assert components_from_labels(labels) == reference_components(edges)
    assert len(labels) == len({node for edge in edges for node in edge})


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_hop_distances_are_shortest_paths_to_all_reachable_nodes(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    groups = [*pairwise(range(9)), (0, 2, 20), (30, 31)]
    memberships = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    distances_df = compute_hop_distances(
        spark.createDataFrame(memberships, "node int, team int"),
        spark.sql("SELECT 0 AS node"),
    )
    assert collect_sorted_rows(distances_df) == [
        (0, 0),
        (1, 1),
        *((node, node - 1) for node in range(2, 9)),
        (20, 1),
    ]


def test_small_bfs_frontiers_use_broadcast_joins(spark, monkeypatch):
    def spy_on_joins(persist_fn):
        def wrapper(df):
            join_strategies.update(
                re.findall(r"(\w+Join) .*LeftSemi", executed_plan(df.select("*")))
            )
            return persist_fn(df)

        return wrapper

    join_strategies = set()
    for name in ("checkpoint", "materialize"):
        monkeypatch.setattr(
            graph, name, spy_on_joins(getattr(storage, name)), raising=False
        )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    memberships_df = spark.range(3).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS team"
    )
    assert collect_sorted_rows(
        compute_hop_distances(memberships_df, spark.range(1).toDF("node"))
    ) == [(node, node) for node in range(4)]
    assert join_strategies == {"BroadcastHashJoin"}


def test_similar_sets_match_brute_force_when_groups_span_multiple_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_TILE", 3)
    sets = {f"copy{i}": set(range(20)) for i in range(8)}
    sets |= {f"near{i}": {*range(19), 100 + i % 6} for i in range(10)}
    sets |= {"edge": set(range(14)), "under": set(range(7, 20)), "alone": {500}}
    rows = [(name, element) for name, elements in sets.items() for element in elements]
    index = SetIndex(
        spark.createDataFrame(rows + rows[:50], "name string, element int"), 0.7
    )
    jaccard_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    assert_same_rows(
        collect_sorted_rows(index.similar_pairs()),
        [pair for pair in jaccard_pairs if pair[2] >= 0.7],
    )
    assert collect_sorted_rows(index.clusters()) == [
        (name, "copy0", 19) for name in sorted(sets.keys() - {"under", "alone"})
    ]


def test_clusters_link_sets_dissimilar_to_bucket_anchor(spark, monkeypatch):
    def assign_single_bucket(index):
        return index._sets.selectExpr("id", "size", "0L AS bucket")

    monkeypatch.setattr(SetIndex, "_min_hash_buckets", assign_single_bucket)
    sets = {
        "anchor": range(10),
        "b": range(20, 30),
        "c": range(21, 31),
        "d": range(22, 32),
        "e": range(1, 10),
    }
    rows = [(name, element) for name, elements in sets.items() for element in elements]
    clusters_df = SetIndex(
        spark.createDataFrame(rows, "name string, element int"), 0.7
    ).clusters()
    assert collect_sorted_rows(clusters_df) == [
        ("anchor", "anchor", 2),
        *((name, "b", 3) for name in "bcd"),
        ("e", "anchor", 2),
    ]


def test_similar_pairs_has_high_recall_at_threshold(spark):
    elements_df = spark.range(4000).selectExpr(
        "id div 10 AS pair", "id", "explode(array('a', 'b')) AS side"
    )
    elements_df = elements_df.filter("side = 'a' OR id % 10 < 7").selectExpr(
        "concat(pair, side)", "id"
    )
    assert 392 <= SetIndex(elements_df, 0.7).similar_pairs().count() <= 400


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
def test_duplicate_games_match_brute_force(request, spark, data):
    data_dir = request.getfixturevalue(data)
    pairs = collect_sorted_rows(run_statement("similar_game_pairs", data_dir))
    assert_same_rows(
        collect_sorted_rows(queries.near_duplicate_games(spark, data_dir)), pairs
    )
    groups = reference_components(pair[:2] for pair in pairs)
    expected = sorted(
        (game_id, min(group), len(group)) for group in groups for game_id in group
    )
    assert (
        collect_sorted_rows(queries.duplicate_game_groups(spark, data_dir)) == expected
    )
