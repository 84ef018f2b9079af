"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance (Yianilos, 1993).

A node partitions its fingerprints by distance to a vantage point. Each fingerprint is resident in (owned
by) exactly one child. By the triangle inequality, it can have a match in the other child only if it lies
within the search radius of the boundary, and only then is it replicated to that child.

Distances over all 64 bits concentrate around 32, so a radius of 4 overlaps most boundaries. The bits are
therefore split across several trees, each searching its own bits with a smaller radius. The radii are
chosen so that every close pair is within the radius in at least one tree, which keeps the search exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from scorebook.llm.vectors import iter_row_slices

_ALL_BITS = (1 << 64) - 1
_LEAF_SIZE = 96
_VANTAGE_CANDIDATES = 3
_MIN_SPLIT_FRACTION = 0.1


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with the search radius within which pairs must be found."""

    mask: int
    radius: int


def build_tree_metrics(
    max_distance: int, num_trees: int
) -> list[tuple[HammingMetric, HammingMetric]]:
    """Return a metric over each tree's band of bits, plus a 64-bit fallback for nodes that the band cannot split.

    A pair outside the radius in every tree differs in at least ``max_distance + 1`` bits.
    """
    num_trees = min(num_trees, max_distance + 1)
    bands = zip(
        np.array_split(np.arange(64), num_trees),
        np.array_split(np.arange(max_distance + 1), num_trees),
    )
    fallback = HammingMetric(_ALL_BITS, max_distance)
    return [
        (HammingMetric(sum(1 << int(bit) for bit in bits), len(budget) - 1), fallback)
        for bits, budget in bands
    ]


class Split(NamedTuple):
    """A node's split condition or, when the fields are arrays, one condition per fingerprint."""

    vantage: np.uint64 | np.ndarray
    mask: np.uint64 | np.ndarray
    boundary: np.uint8 | np.ndarray
    radius: np.uint8 | np.ndarray

    @classmethod
    def choose(
        cls, points: np.ndarray, metrics: Sequence[HammingMetric]
    ) -> Self | None:
        """Choose a split near the median distance to a vantage point, using the first metric that is balanced enough."""
        for metric in metrics:
            for vantage in points[:: len(points) // _VANTAGE_CANDIDATES + 1]:
                cdf = np.cumsum(
                    np.bincount(np.bitwise_count((points ^ vantage) & metric.mask))
                ) / len(points)
                boundary = np.abs(cdf - 0.5).argmin()
                if _MIN_SPLIT_FRACTION <= cdf[boundary] <= 1 - _MIN_SPLIT_FRACTION:
                    return cls(
                        vantage,
                        np.uint64(metric.mask),
                        np.uint8(boundary),
                        np.uint8(metric.radius),
                    )
        return None

    def sides(
        self, points: np.ndarray, is_resident: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return masks of the fingerprints routed to and resident in the inner and outer child.

        Outer residents are not replicated to the inner child, because their matches are replicated to the outer one.
        """
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        is_inside = distance <= self.boundary
        routed_to_inner = is_inside | (
            ~is_resident & (distance <= self.boundary + self.radius)
        )
        return [
            (routed_to_inner, is_resident),
            (distance + self.radius > self.boundary, is_resident & ~is_inside),
        ]


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a tree, with one shard per leaf. A node's children are indexed from its ``first_child``."""

    splits: Split
    first_child: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, metrics: Sequence[HammingMetric], leaf_size: int
    ) -> Self:
        """Split a sample until each leaf has at most ``leaf_size`` fingerprints or cannot be split."""
        no_split = Split(np.uint64(0), np.uint64(0), np.uint8(0), np.uint8(0))
        nodes, splits, first_child = [sample], [], []
        for points in nodes:
            split = Split.choose(points, metrics) if len(points) > leaf_size else None
            splits.append(split or no_split)
            first_child.append(len(nodes) if split else -1)
            if split:
                sides = split.sides(points, np.ones(len(points), bool))
                nodes += [points[routed & resident] for routed, resident in sides]
        return cls(Split(*map(np.array, zip(*splits))), np.array(first_child))

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Route fingerprints to shards, yielding arrays of fingerprints, shard ids and resident flags."""
        node, is_resident = np.zeros(len(points), np.int64), np.ones(len(points), bool)
        while len(points):
            child = self.first_child[node]
            at_leaf = child < 0
            if at_leaf.any():
                yield points[at_leaf], node[at_leaf], is_resident[at_leaf]
            sides = Split(*(field[node] for field in self.splits)).sides(
                points, is_resident
            )
            next_level = [
                [
                    values[routed & ~at_leaf]
                    for values in (points, child + side, resident)
                ]
                for side, (routed, resident) in enumerate(sides)
            ]
            points, node, is_resident = map(np.concatenate, zip(*next_level))


def find_close_pairs(
    points: np.ndarray,
    is_resident: np.ndarray,
    metrics: Sequence[HammingMetric],
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Continue splitting within a shard and yield the indices of pairs within ``max_distance`` bits."""
    stack = [(np.arange(len(points)), is_resident)]
    while stack:
        rows, is_resident = stack.pop()
        node_points, resident_rows = points[rows], rows[is_resident]
        if len(resident_rows) > _LEAF_SIZE and (
            split := Split.choose(points[resident_rows], metrics)
        ):
            stack += [
                (rows[routed], resident[routed])
                for routed, resident in split.sides(node_points, is_resident)
            ]
            continue
        for batch in iter_row_slices(len(resident_rows), len(rows)):
            matches = np.flatnonzero(
                np.bitwise_count(points[resident_rows[batch], None] ^ node_points)
                <= max_distance
            )
            yield resident_rows[batch][matches // len(rows)], rows[matches % len(rows)]
