"""Levenshtein edit distance between texts of any length."""

from collections import defaultdict
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce, length, levenshtein, when

# Spark computes one matrix cell per character pair. Above this many cells, Myers' algorithm is faster even in Python.
MAX_BUILT_IN_CELLS = 250_000


def _bit_parallel_distance(old: str, new: str) -> int:
    """Compute edit distance with Myers' algorithm (1999), storing a matrix column as bit vectors of +1/-1 deltas."""
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([old, new]))
        old = old[prefix_length:][::-1]
        new = new[prefix_length:][::-1]
    shorter, longer = sorted((old, new), key=len)
    char_masks = defaultdict(int)
    for position, character in enumerate(longer):
        char_masks[character] |= 1 << position
    full_mask = (1 << len(longer)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    for character in shorter:
        match_or_neg = char_masks[character] | vertical_neg
        diagonal_zero = (
            ((match_or_neg & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_or_neg
        horizontal_pos = (
            vertical_neg | (full_mask ^ (diagonal_zero | vertical_pos))
        ) << 1 | 1
        horizontal_neg = (vertical_pos & diagonal_zero) << 1
        vertical_pos = (
            horizontal_neg | (full_mask ^ (diagonal_zero | horizontal_pos))
        ) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
    return len(shorter) + vertical_pos.bit_count() - vertical_neg.bit_count()


def edit_distance(old: Column | str, new: Column | str) -> Column:
    """Return the Levenshtein distance over code points, or null if either text is null."""

    def compute_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pairs in batches:
            yield pa.array(
                [pair and _bit_parallel_distance(*pair) for pair in pairs.to_pylist()],
                pa.int32(),
            )

    is_long = length(old).cast("bigint") * length(new) > MAX_BUILT_IN_CELLS
    return coalesce(
        arrow_udf(compute_distances, "int")(when(is_long, array(old, new))),
        levenshtein(old, new),
    )
