"""Shuffle rows uniformly into shards of exact sizes, using a hypergeometric communication matrix (Gustedt, 2003).

Rows are numbered and split into source blocks, and each shard is split into target cells. Blocks and cells both hold
about sqrt(total rows) rows. The matrix gives the number of rows each block sends to each cell. It is sampled from the
distribution induced by a uniform permutation, so permuting each block, exchanging rows and then permuting each cell
yields a uniform permutation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, row_number, xxhash64

from scanloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    mix_hash64,
)
from scanloom.llm.frames import unique_column_name
from scanloom.scratch import materialize


def draw_hypergeometric(
    rng: np.random.Generator, population_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample without replacement and return per-category counts. NumPy's sampler is limited to a billion items.

    Each item is selected with equal probability, and any surplus or shortfall is corrected the same way until the
    sample has `sample_size` items. Every step is unbiased, so all subsets of that size are equally likely.
    """
    sample_counts = np.zeros_like(population_counts)
    while shortfall := sample_size - int(sample_counts.sum()):
        pool = population_counts - sample_counts if shortfall > 0 else sample_counts
        sample_counts = sample_counts + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample_counts


@dataclass(frozen=True)
class Exchange:
    """The communication matrix for shuffling `rows` rows.

    The full matrix is never materialized: any task can regenerate any matrix row from the seed.
    """

    rows: int
    shards: int
    seed: int

    @property
    def side(self) -> int:
        """The maximum number of rows in a block or cell."""
        return max(1, math.isqrt(self.rows))

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard, first slot and size of each cell. Remainder rows go to the first shards."""
        shard_sizes = (
            self.rows + self.shards - 1 - np.arange(self.shards)
        ) // self.shards
        cell_counts = -(-shard_sizes // self.side)
        cell_shards = sizes_to_segment_ids(cell_counts)
        first_slots = concat_ranges(0, cell_counts) * self.side
        return (
            cell_shards,
            first_slots,
            np.minimum(self.side, shard_sizes[cell_shards] - first_slots),
        )

    def matrix_row(self, block: int) -> np.ndarray:
        """Return the number of rows that `block` sends to each cell.

        Bisects the block range, sampling the lower half's share of every cell at each step.
        """
        low = 0
        high = -(-self.rows // self.side)
        capacity = self.cells()[2]
        while high - low > 1:
            middle = (low + high) // 2
            lower_counts = draw_hypergeometric(
                np.random.default_rng([self.seed, low, high]),
                capacity,
                (middle - low) * self.side,
            )
            low, high, capacity = (
                (low, middle, lower_counts)
                if block < middle
                else (middle, high, capacity - lower_counts)
            )
        return capacity

    def targets(self, block: int) -> np.ndarray:
        """Return the target cell of each row in a block."""
        return np.random.default_rng([self.seed, block, block + 1]).permutation(
            sizes_to_segment_ids(self.matrix_row(block))
        )


def _shuffle_files(df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a random `shard` and `slot` to each row of a file-backed DataFrame.

    Row numbers are derived from the source file and row index, so they don't depend on which task reads the row.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    metadata = df.metadataColumn("_metadata")
    file_counts_df = (
        df.groupBy(metadata.file_path.alias("path"))
        .count()
        .withColumn("file", xxhash64("path"))
    )
    file_counts = file_counts_df.toArrow().sort_by("path")
    file_offsets = sizes_to_offsets(file_counts["count"].to_numpy())
    sorted_file_hashes, file_indices = np.unique(
        file_counts["file"].to_numpy(), return_index=True
    )
    file_starts = file_offsets[file_indices]
    exchange = Exchange(int(file_offsets[-1]), num_shards, seed)

    @arrow_udf("shard int, first_slot bigint, lot bigint")
    def assign_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cell_shards, first_slots, _ = exchange.cells()
        salt = np.random.default_rng(seed).integers(1 << 62)
        cached_block, targets = None, None
        for file_hashes, row_indices in batches:
            row_numbers = (
                file_starts[np.searchsorted(sorted_file_hashes, file_hashes.to_numpy())]
                + row_indices.to_numpy()
            )
            blocks, positions = np.divmod(row_numbers, exchange.side)
            cells = np.empty_like(row_numbers)
            for block in np.unique(blocks).tolist():
                if block != cached_block:
                    cached_block = block
                    targets = exchange.targets(block)
                cells[blocks == block] = targets[positions[blocks == block]]
            sort_keys = mix_hash64((row_numbers + salt).view(np.uint64)).view(np.int64)
            columns = [
                cell_shards[cells].astype(np.int32),
                first_slots[cells],
                sort_keys,
            ]
            yield pa.StructArray.from_arrays(columns, ["shard", "first_slot", "lot"])

    target_col_name = unique_column_name(df, "address")
    target = col(target_col_name)
    rank_in_cell = row_number().over(
        Window.partitionBy(target.shard, target.first_slot).orderBy(target.lot)
    )
    assigned_df = df.withColumn(
        target_col_name,
        assign_targets(xxhash64(metadata.file_path), metadata.row_index),
    )
    return assigned_df.withColumns(
        {"shard": target.shard, "slot": target.first_slot + rank_in_cell - 1}
    ).drop(target_col_name)


def shard_table(
    spark: SparkSession, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Read a Parquet table and assign each row a `shard` and a contiguously numbered `slot` within that shard.

    Shard sizes differ by at most one. Every permutation is equally likely, and the result is deterministic for the same
    files and seed, even across task retries. Rows are shuffled once, and no task sorts a whole shard. Only per-file row
    counts are collected to the driver.

    Assignment is independent of row values: nulls, empty or long texts and duplicate rows get no special handling. All
    columns are passed through, except that `shard` and `slot` are overwritten. With fewer rows than shards, the last
    shards are empty.
    """
    return _shuffle_files(spark.read.parquet(path), num_shards, seed)


def shard_rows(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shard any DataFrame like `shard_table`, materializing it first so that its row order is stable."""
    return _shuffle_files(materialize(df, "unsharded"), num_shards, seed)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
