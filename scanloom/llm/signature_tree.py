"""Token bitmap trees and a dual-tree traversal that finds similar sets between two tiles within a task."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from scanloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    lookup_sorted,
    segment_sums,
    count_values,
)

FANOUT = 4
MAX_WORDS_PER_STEP = 1 << 20


class TreeLevel(NamedTuple):
    """The nodes at one tree level. Each holds the bitwise OR of its leaves' bitmaps and their min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> Self:
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with a dedicated bit for each token that occurs in at least two sets.

    The bitmaps of two leaves therefore give their exact intersection size.
    """
    distinct_tokens, counts = count_values(tokens)
    shared_tokens = distinct_tokens[counts > 1]
    bit_indices = lookup_sorted(shared_tokens, tokens)
    num_words = len(shared_tokens) // 64 + 1
    set_indices = sizes_to_segment_ids(sizes)[bit_indices >= 0]
    bit_indices = bit_indices[bit_indices >= 0]
    bitmaps = np.zeros(len(sizes) * num_words, np.uint64)
    np.add.at(
        bitmaps,
        set_indices * num_words + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, num_words)


def _may_be_similar(
    left_level: TreeLevel,
    left: np.ndarray,
    right_level: TreeLevel,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of node pairs whose Jaccard upper bound (max overlap / min union) meets the threshold."""
    shared_bits = np.bitwise_count(
        left_level.bitmaps[left] & right_level.bitmaps[right]
    ).sum(axis=1, dtype=np.int64)
    max_overlap = np.minimum(
        shared_bits, np.minimum(left_level.largest[left], right_level.largest[right])
    )
    min_union = (
        np.maximum(left_level.smallest[left], max_overlap)
        + np.maximum(right_level.smallest[right], max_overlap)
        - max_overlap
    )
    return max_overlap * threshold.denominator >= min_union * threshold.numerator


def _traverse(
    left_tree: list[TreeLevel], right_tree: list[TreeLevel], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two trees together and yield the unpruned leaf pairs. A self-join visits each unordered pair once."""
    batch_size = max(1, MAX_WORDS_PER_STEP // left_tree[0].bitmaps.shape[1])
    left_child_offsets, right_child_offsets = np.divmod(
        np.arange(FANOUT * FANOUT), FANOUT
    )
    stack = [(len(left_tree) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left, right = stack.pop()
        is_candidate = _may_be_similar(
            left_tree[level], left, right_tree[level], right, threshold
        )
        if not level:
            yield left[is_candidate], right[is_candidate]
            continue
        left = (left[is_candidate, None] * FANOUT + left_child_offsets).ravel()
        right = (right[is_candidate, None] * FANOUT + right_child_offsets).ravel()
        is_valid = (left < len(left_tree[level - 1].bitmaps)) & (
            right < len(right_tree[level - 1].bitmaps)
        )
        if left_tree is right_tree:
            is_valid &= left <= right if level > 1 else left < right
        left, right = left[is_valid], right[is_valid]
        stack += [
            (level - 1, left[i : i + batch_size], right[i : i + batch_size])
            for i in range(0, len(left), batch_size)
        ]


def find_similar_pairs(
    tokens: np.ndarray, sizes: np.ndarray, sides: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return exactly the set pairs whose Jaccard similarity meets the threshold, as two arrays of set indices.

    Sets must be sorted, non-empty and concatenated in `tokens`. If `sides` has two distinct values, only cross-side
    pairs are considered. Leaves are ordered by their minimum token, which similar sets tend to share, then by size.
    """
    bitmaps = _build_bitmaps(tokens, sizes)
    order = np.lexsort((sizes, tokens[sizes_to_offsets(sizes)[:-1]]))
    indices_by_side = [order[sides[order] == side] for side in np.unique(sides)]
    trees = [
        [TreeLevel(bitmaps[indices], sizes[indices], sizes[indices])]
        for indices in indices_by_side
    ]
    while len(trees[0]) == 1 or any(len(tree[-1].bitmaps) > 1 for tree in trees):
        for tree in trees:
            tree.append(tree[-1].parents())
    left, right = map(
        np.concatenate,
        zip((order[:0], order[:0]), *_traverse(trees[0], trees[-1], threshold)),
    )
    return indices_by_side[0][left], indices_by_side[-1][right]


def is_in_core(
    tokens: np.ndarray, sizes: np.ndarray, centre: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the sets close enough to the sorted `centre` that any two are guaranteed to be similar.

    This is the lower-bound counterpart of the pruning bound. The intersection of two sets is at least the centre minus
    their missing tokens, and their union is at most the centre plus their extra tokens. A set is in the core if it uses
    no more than half of the slack that the threshold allows for these differences.
    """
    overlap = segment_sums(lookup_sorted(centre, tokens) >= 0, sizes_to_offsets(sizes))
    slack_used = (len(centre) - overlap) * threshold.denominator + (
        sizes - overlap
    ) * threshold.numerator
    return 2 * slack_used <= len(centre) * (threshold.denominator - threshold.numerator)
