"""Connected components and hop distances. Iterations are materialised, so executor loss recomputes only one."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import broadcast_if_small, lookup
from scorebook.operators.rows import union_all
from scorebook.storage import checkpoint, materialize, scratch_scope, scratch_table

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of a two-column, non-null edge list with its ``component``: the smallest reachable node.

    Each iteration contracts every partition's edges into star graphs. Where stars from different
    partitions share a node, their roots are linked, forming a much smaller graph for the next
    iteration. Roots are chosen by a hash reseeded on each iteration, so even a long chain shrinks by
    a constant factor each time. Iteration stops once the remaining edges fit in a single task.
    An isolated node must have a self-loop to be included.
    """
    with scratch_scope(edges.sparkSession) as persist_result:
        edges, parents = scratch_table(edges.toDF("node", "other")), []
        while edges.count() > edges_per_task:
            symmetric_edges = edges.selectExpr(
                "stack(2, node, other, other, node) AS (node, other)"
            )
            # Rebalancing co-locates a node's edges but still splits high-degree nodes across tasks.
            stars = scratch_table(
                _contract_local_components(
                    symmetric_edges.hint("rebalance", "node"),
                    edges_per_task,
                    len(parents) + 1,
                )
            )
            parents.append(stars.groupBy("node").agg(F.min("other").alias("component")))
            root_links = lookup(stars, parents[-1], "node", "inner").where(
                "other != component"
            )
            edges = scratch_table(
                root_links.select("other", "component").distinct().toDF("node", "other")
            )
        labels = _contract_local_components(edges.coalesce(1), edges_per_task).toDF(
            "node", "component"
        )
        if not parents:
            return persist_result(labels)
        for parent in reversed(parents):
            merged = lookup(parent, labels.toDF("component", "merged"), "component")
            labels = scratch_table(
                merged.select(
                    "node", F.coalesce("merged", "component").alias("component")
                )
            )
        min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
        return persist_result(
            lookup(labels, min_nodes, "component").select(
                "node", F.col("smallest").alias("component")
            )
        )


def compute_hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its ``distance`` from ``sources``, where sharing a group is one hop.

    ``memberships`` contains ``node`` and the group key columns. The breadth-first search alternates between
    nodes and groups, so it never generates the node pairs within a group. Whenever half of the remaining
    nodes have been visited, their memberships are pruned, so later levels scan less data.

    Every level scans ``memberships``, so pass a materialised DataFrame. Each frontier's nodes and groups
    are broadcast if small enough; ``memberships`` is shuffled only when they are too large to broadcast.
    """
    group_cols = [name for name in memberships.columns if name != "node"]
    levels = [sources.select("node")]
    node_count = memberships.select("node").distinct().count()
    visited_count = 0
    first_unpruned_level = 0
    while frontier_size := levels[-1].count():
        frontier_memberships = memberships.join(
            broadcast_if_small(levels[-1]), "node", "left_semi"
        )
        with materialize(frontier_memberships.select(*group_cols).distinct()) as groups:
            neighbours = (
                memberships.join(broadcast_if_small(groups), group_cols, "left_semi")
                .select("node")
                .distinct()
            )
            # The graph is undirected, so any visited neighbour must be in one of the last two levels.
            levels.append(
                checkpoint(neighbours.join(union_all(levels[-2:]), "node", "left_anti"))
            )
        visited_count += frontier_size
        if node_count <= 2 * visited_count and not levels[-1].isEmpty():
            visited_nodes = broadcast_if_small(
                union_all(levels[first_unpruned_level:-1])
            )
            memberships = scratch_table(
                memberships.join(visited_nodes, "node", "left_anti")
            )
            node_count = node_count - visited_count
            visited_count = 0
            first_unpruned_level = len(levels) - 1
    return union_all(
        [level.withColumn("distance", F.lit(hops)) for hops, level in enumerate(levels)]
    )


def _contract_local_components(
    edges: DataFrame, edges_per_chunk: int, seed: int | None = None
) -> DataFrame:
    """Replace each partition's edges with edges from every node to the root of its local component.

    The root is the smallest node, or the node with the smallest seeded hash if ``seed`` is given. Each task
    buffers only about ``edges_per_chunk`` edges at a time.
    """

    def iter_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edges_per_chunk:
                yield pd.concat(buffer)
                buffer = []
        if buffer:
            yield pd.concat(buffer)

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in iter_chunks(batches):
            codes, nodes = pd.factorize(chunk.to_numpy().ravel())
            sort_keys = (
                nodes
                if seed is None
                else pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
            )
            sort_order = np.argsort(sort_keys)
            nodes = nodes[sort_order]
            endpoints = np.argsort(sort_order)[codes].reshape(-1, 2)
            roots = np.arange(len(nodes))
            while len(endpoints):
                np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
                while not np.array_equal(roots, roots[roots]):
                    roots = roots[roots]
                endpoints = roots[endpoints]
                endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
            yield pd.DataFrame({"node": nodes, "other": nodes[roots]})

    return edges.mapInPandas(contract_partition, edges.schema)
