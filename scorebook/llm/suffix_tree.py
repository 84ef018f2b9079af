"""Sparse word-level suffix trees for finding repeated passages.

A full suffix tree would have one leaf per word. Instead, each window of words selects one of its suffixes
as its *anchor* (a minimizer): the one whose first words, the *seed*, have the smallest hash. Equal windows
select the same offset, and neighbouring windows usually share an anchor, so a tree of only the anchors has
far fewer leaves and still contains every window-length repeat.

A node at least as deep as the seed represents a right-maximal repeat. A second tree, built over the
words before the anchors in reverse order, determines how far the repeat extends to the left.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from scorebook.llm.arrays import mix64, concat_ranges
from scorebook.llm.words import Words

_PREFIX_WORDS = (1, 2, 4, 8, 16)
_BITS_PER_PREFIX = 10


class Anchors(NamedTuple):
    """Anchor suffixes: each one's start position and how many words its windows cover ``before`` and ``after`` it."""

    text: np.ndarray
    position: np.ndarray
    before: np.ndarray
    after: np.ndarray
    path: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Selects an anchor for each sliding window of ``window`` words."""

    window: int

    @property
    def prefix_words(self) -> list[int]:
        """The prefix lengths at which the tree can be partitioned into subtrees. The longest is the seed length."""
        return [
            length for length in _PREFIX_WORDS if length <= max(self.window // 3, 1)
        ]

    @property
    def prefix_shifts(self) -> list[int]:
        """For each prefix length, the right shift that extracts the ``path`` bits determined by that prefix alone."""
        return [
            64 - _BITS_PER_PREFIX * level for level in range(1, len(self.prefix_words))
        ] + [0]

    @property
    def lead(self) -> int:
        """The maximum number of words before the anchor in a window."""
        return self.window - self.prefix_words[-1]

    def anchors(self, words: Words) -> Anchors:
        """Find the anchors of all windows. A ``path`` packs hashes of successively longer prefixes into 64 bits."""
        window_starts = concat_ranges(
            words.first[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        if not len(window_starts):
            return Anchors(*[window_starts] * 5)
        prefix_hashes = [_hash_words(words)]
        for length in self.prefix_words[:-1]:
            prefix_hashes.append(
                prefix_hashes[-1][:-length] * pow(0x9E3779B97F4A7C15, length, 1 << 64)
                + prefix_hashes[-1][length:]
            )
        window_anchors = _sliding_argmin(mix64(prefix_hashes[-1]), self.lead + 1)[
            window_starts
        ]
        run_bounds = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
        anchor_offsets = window_anchors[run_bounds[:-1]]
        first_window = window_starts[run_bounds[:-1]]
        last_window = window_starts[run_bounds[1:] - 1]
        path = np.zeros(len(anchor_offsets), np.uint64)
        for level, hashes in enumerate(prefix_hashes):
            path ^= mix64(~hashes[anchor_offsets]) >> (_BITS_PER_PREFIX * level)
        text_indices = np.searchsorted(words.first, anchor_offsets, "right") - 1
        after = last_window + self.window - anchor_offsets
        return Anchors(
            text_indices,
            anchor_offsets - words.first[text_indices],
            anchor_offsets - first_window,
            after,
            path.view(np.int64),
        )


class SuffixTree:
    """A compacted trie, stored as its sorted leaf order and a longest common prefix (LCP) array."""

    def __init__(self, sequences: np.ndarray):
        """Build the tree from a matrix of word ids whose rows are zero-terminated and zero-padded."""
        order = np.argsort(
            sequences.view(f"S{sequences.shape[1] * sequences.itemsize}").ravel()
        )
        leaves = sequences[order]
        matches_previous = (leaves[1:] == leaves[:-1]) & (leaves[1:] != 0)
        self._join_depths = np.concatenate([[0], matches_previous.argmin(axis=1)])
        self._leaf_of = np.argsort(order)

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of each sequence's highest ancestor that is at least ``depth`` words deep."""
        return np.cumsum(self._join_depths < depth)[self._leaf_of]


def find_repeat_extents(
    excerpts: Words, before: np.ndarray, doc_ids: np.ndarray, selector: AnchorSelector
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many words before and after each anchor belong to a passage repeated from an earlier document.

    ``excerpts`` holds the words covered by each anchor's windows, sorted by document. Two anchors that share
    a node at depth ``d`` in the forward tree and at depth ``window - d`` in the backward tree belong to the
    same maximal repeat, at least one window long. Both counts are 0 for an anchor outside any repeat.
    """
    word_ids = excerpts.distinct()[1] + 1
    after = excerpts.counts - before
    anchor_offsets = excerpts.first[:-1] + before
    forward_tree = SuffixTree(
        _gather_word_ids(word_ids, anchor_offsets, after, selector.window, 1)
    )
    backward_tree = SuffixTree(
        _gather_word_ids(word_ids, anchor_offsets - 1, before, selector.lead, -1)
    )
    left = np.zeros_like(anchor_offsets)
    right = np.zeros_like(anchor_offsets)
    for backward_depth in range(selector.lead + 1):
        forward_depth = selector.window - backward_depth
        leaves = np.flatnonzero((before >= backward_depth) & (after >= forward_depth))
        window_keys = (
            forward_tree.nodes(forward_depth) * (len(anchor_offsets) + 1)
            + backward_tree.nodes(backward_depth)
        )[leaves]
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        duplicates = leaves[doc_ids[leaves] > doc_ids[leaves[first_indices]][inverse]]
        left[duplicates], right[duplicates] = backward_depth, np.maximum(
            right[duplicates], forward_depth
        )
    return left, right


def _gather_word_ids(
    word_ids: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    max_length: int,
    direction: int,
) -> np.ndarray:
    offsets = np.arange(max_length + 1)
    return word_ids.take(start[:, None] + direction * offsets, mode="clip") * (
        offsets < length[:, None]
    )


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word's first and last eight bytes and its length.

    Collisions are safe: hashes are only used to route suffixes, and the trees compare the actual words.
    """
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=1)
    start = words.starts[:-1]
    length = np.diff(words.starts)
    excess_bits = (8 * np.maximum(8 - length, 0)).astype(np.uint64)
    head, tail = (
        uint64_view[offset] << excess_bits
        for offset in (start, start + np.maximum(length - 8, 0))
    )
    return mix64(mix64(head + length.astype(np.uint64)) + tail)


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only the upper 32 bits."""
    packed_keys = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        current_size = current_size + step
    return (packed_keys & 0xFFFFFFFF).astype(np.int64)
