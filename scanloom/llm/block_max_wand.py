"""An inverted index for batched queries within a task, searched with block-max WAND (Ding and Suel, 2011).

Blocks are ranges of entry IDs shared by all terms (Dimopoulos, Nepomnyachiy and Suel, 2013). Blocks that can't reach
the threshold can therefore be pruned for all queries in one step, and the cursors traverse only the remaining blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from scanloom.llm.arrays import (
    sizes_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    find_run_starts,
    segment_sums,
)

BLOCK_ENTRIES = 8
MAX_CELLS_PER_STEP = 1 << 18
# Upper bounds are summed in a different order than scores, so allow for rounding error to avoid pruning a valid hit.
BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index of sorted postings encoded as `term * entries + entry`, where `term` is an index into `terms`.

    Term `t` spans blocks `term_borders[t]` to `term_borders[t + 1]`. Each block has a number in `block_numbers`, a
    maximum impact in `block_maxima`, and posting offsets in `block_borders`.
    """

    entries: int
    terms: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    term_borders: np.ndarray
    block_numbers: np.ndarray
    block_maxima: np.ndarray
    block_borders: np.ndarray

    @classmethod
    def build(cls, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray) -> Self:
        """Build an index from at least one posting. An impact is a term's contribution to the score of an entry."""
        num_blocks = int(entries.max()) // BLOCK_ENTRIES + 1
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        postings = term_ids * num_blocks * BLOCK_ENTRIES + entries
        order = np.argsort(postings)
        postings = postings[order]
        impacts = impacts[order]
        starts = find_run_starts(postings // BLOCK_ENTRIES)
        block_terms, block_numbers = np.divmod(
            postings[starts] // BLOCK_ENTRIES, num_blocks
        )
        term_offsets = np.append(find_run_starts(block_terms), len(starts))
        maxima = np.maximum.reduceat(impacts, starts)
        offsets = np.append(starts, len(postings))
        return cls(
            num_blocks * BLOCK_ENTRIES,
            vocabulary,
            postings,
            impacts,
            term_offsets,
            block_numbers,
            maxima,
            offsets,
        )

    def _walk(
        self, queries: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND with one cursor per query term in each candidate block, advancing all cursors in lockstep."""
        cursors = self.block_borders[blocks]
        while len(cursors):
            keys = queries * self.entries + self.postings[cursors] % self.entries
            order = np.argsort(keys)
            queries, blocks, cursors, keys = (
                queries[order],
                blocks[order],
                cursors[order],
                keys[order],
            )
            starts = find_run_starts(keys // BLOCK_ENTRIES)
            stops = np.append(starts[1:], len(cursors))
            groups = sizes_to_segment_ids(stops - starts)

            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            bounds = np.append(0, np.cumsum(self.block_maxima[blocks]))
            pivot_idx = np.maximum(
                starts,
                np.searchsorted(bounds, bounds[starts] + threshold - BOUND_TOLERANCE)
                - 1,
            )
            pivots = keys[np.minimum(pivot_idx, stops - 1)]
            active = (pivot_idx < stops)[groups]
            queries, blocks, cursors, keys, groups = (
                arr[active] for arr in (queries, blocks, cursors, keys, groups)
            )

            pivot_postings = self.postings[cursors] + pivots[groups] - keys
            before_pivot = keys < pivots[groups]
            cursors[before_pivot] = np.searchsorted(
                self.postings, pivot_postings[before_pivot]
            )
            at_pivot = self.postings.take(cursors, mode="clip") == pivot_postings
            scores = np.bincount(
                groups[at_pivot], self.impacts[cursors[at_pivot]], len(pivots)
            )
            yield *np.divmod(pivots[scores >= threshold], self.entries), scores[
                scores >= threshold
            ]

            cursors += at_pivot
            active = cursors < self.block_borders[blocks + 1]
            queries, blocks, cursors = queries[active], blocks[active], cursors[active]

    def search(
        self, term_ids: np.ndarray, query_offsets: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query, entry and score of every hit scoring at least `threshold`, which must be positive.

        Each query is a segment of distinct `term_ids`, delimited by `query_offsets`.
        """
        num_blocks = self.entries // BLOCK_ENTRIES
        blocks_per_term = np.diff(self.term_borders)[term_ids]
        costs = segment_sums(blocks_per_term, query_offsets)
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for rows in slice_by_weight(costs + num_blocks, MAX_CELLS_PER_STEP):
            term_slice = slice(query_offsets[rows.start], query_offsets[rows.stop])
            blocks = concat_ranges(
                self.term_borders[term_ids[term_slice]], blocks_per_term[term_slice]
            )
            cells = (
                np.repeat(np.arange(rows.stop - rows.start) * num_blocks, costs[rows])
                + self.block_numbers[blocks]
            )
            is_candidate = (
                np.bincount(cells, self.block_maxima[blocks])
                >= threshold - BOUND_TOLERANCE
            )[cells]
            hits += self._walk(
                cells[is_candidate] // num_blocks + rows.start,
                blocks[is_candidate],
                threshold,
            )
        return tuple(map(np.concatenate, zip(*hits)))
