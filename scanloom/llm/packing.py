"""Pack document chunks into training sequences using best-fit decreasing (Ding et al., 2024)."""

import math
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from scanloom.llm.arrays import sizes_to_offsets
from scanloom.llm.frames import (
    materialize_table,
    materialize_with_metrics,
    unique_column_name,
)


class CapacityTree:
    """A segment tree over the remaining capacities of open bins. Each node holds the maximum in its range, or 0."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)

    def mark(self, free_space: int, present: bool) -> None:
        node = self.leaves + free_space
        self.largest[node] = free_space if present else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits `length`, or None, in logarithmic time."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        return node - self.leaves


class Run(NamedTuple):
    """An assignment of equal-length chunks to consecutive sequences, `per_sequence` in each, starting at `offset`."""

    length: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Assign each chunk, longest first, to the best-fitting sequence, given a histogram of chunk lengths.

    Equal-length chunks are assigned to equally full sequences one run at a time. Each length splits at most two ranges
    of sequences, so the running time and plan size are bounded by the capacity, regardless of the number of chunks.
    """
    tree = CapacityTree(capacity)
    open_ranges = defaultdict(list)
    runs = []
    num_sequences = 0

    def add_open_range(free_space: int, first: int, count: int) -> None:
        if free_space and count:
            open_ranges[free_space].append((first, count))
            tree.mark(free_space, True)

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if free_space := tree.tightest(length):
                first, count = open_ranges[free_space].pop()
                tree.mark(free_space, bool(open_ranges[free_space]))
            else:
                free_space, first, count = (
                    capacity,
                    num_sequences,
                    max(1, remaining // (capacity // length)),
                )
                num_sequences += count
            per_sequence = min(free_space // length, remaining)
            used = min(count, remaining // per_sequence)
            runs.append(
                Run(
                    length,
                    used * per_sequence,
                    first,
                    per_sequence,
                    capacity - free_space,
                )
            )
            add_open_range(free_space, first + used, count - used)
            add_open_range(free_space - per_sequence * length, first, used)
            remaining -= used * per_sequence
    return runs


def _locate_chunk(runs: list[Run], length: Column, rank: Column) -> Column:
    """Return a chunk's `sequence_id` and `offset`, given its rank among chunks of the same length."""
    plan = Run(*np.array(runs, np.int64).reshape(-1, len(Run._fields)).T)
    run_offsets = sizes_to_offsets(plan.pieces)

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_position(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        global_ranks = (
            run_offsets[np.searchsorted(-plan.length, -lengths.to_numpy())]
            + ranks.to_numpy()
        )
        run = np.searchsorted(run_offsets, global_ranks, "right") - 1
        sequence, slot = np.divmod(
            global_ranks - run_offsets[run], plan.per_sequence[run]
        )
        columns = [
            plan.first_sequence[run] + sequence,
            plan.offset[run] + slot * plan.length[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_position(length, rank)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`. Both start at 0 and leave no gaps.

    Best-fit decreasing is applied globally, not per partition. Spark counts the chunks of each length, the packing plan
    is built from those `capacity` counts, and each chunk's position is looked up by its rank among chunks of the same
    length. Ranking is salted to avoid skew, since most chunks may have the same length.

    Ties in length are ordered by a hash of `doc_id` and `piece`, so the result doesn't depend on partitioning. Duplicate
    rows and null ids are packed like any other row. Raises ValueError if a length is null or outside 1 to `capacity`.
    All columns are passed through, except that `sequence_id` and `offset` are replaced.
    """
    row_col, salt_col, rank_col, position_col = (
        unique_column_name(chunks, name) for name in ("row", "salt", "before", "seat")
    )
    is_invalid = ~coalesce(col("length").between(1, capacity), lit(False))
    materialized, metrics = materialize_with_metrics(
        chunks,
        "pieces",
        number=row_col,
        pieces=F.count("*"),
        misfits=count_if(is_invalid),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )

    chunk_hash = xxhash64("doc_id", "piece")
    salted = materialized.withColumn(
        salt_col, pmod(chunk_hash, lit(math.isqrt(metrics["pieces"]) // 4 + 1))
    )
    salt_window = Window.partitionBy("length").orderBy(salt_col)
    sizes = salted.groupBy("length", salt_col).count()
    salt_offsets = materialize_table(
        sizes.withColumn(rank_col, F.sum("count").over(salt_window) - col("count")),
        "piece-counts",
    )
    runs = best_fit_decreasing(
        dict(salt_offsets.rows.groupBy("length").sum("count").collect()), capacity
    )

    rank = (
        col(rank_col)
        + row_number().over(
            Window.partitionBy("length", salt_col).orderBy(chunk_hash, row_col)
        )
        - 1
    )
    ranked = salted.join(
        salt_offsets.lookup.drop("count"), ["length", salt_col]
    ).withColumn(rank_col, rank)
    with_position = ranked.withColumn(
        position_col, _locate_chunk(runs, col("length"), col(rank_col))
    )
    packed = with_position.withColumns(
        {name: col(position_col)[name] for name in ("sequence_id", "offset")}
    )
    return packed.drop(row_col, salt_col, rank_col, position_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its chunks' `doc_ids` and `offsets` for the attention mask."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
