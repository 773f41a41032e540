"""Find duplicate fingerprints with counting quotient filters (Pandey, Bender, Johnson and Patro, 2017)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scanloom.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    segment_sums,
    count_values,
)

FILTER_SCHEMA = "shard bigint, remainder_bits bigint, occupied binary, run_ends binary, counters binary, slots binary"
COUNT_BYTES = 6
BATCHES_PER_FILTER = 256


def _to_bytes(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.pad(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        ((0, 0), (0, max(0, width - 8))),
    )
    return padded[:, :width]


def _from_bytes(byte_rows: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(byte_rows), 8), np.uint8)
    padded[:, : byte_rows.shape[1]] = byte_rows[:, :8]
    return padded.view("<i8").ravel()


def _encode_bit_vector(positions: np.ndarray) -> bytes:
    return np.packbits(np.bincount(positions) > 0).tobytes()


def _decode_bit_vector(vector: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(vector, np.uint8)))


def _slot_shape(remainder_bits: int) -> tuple[int, int]:
    """Return the number of bytes per slot and the number of slots per counter."""
    width = max(1, -(-remainder_bits // 8))
    return width, -(-COUNT_BYTES // width)


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints. The high bits (the quotient) select a slot, and only the remainder is stored.

    Remainders with the same quotient form a sorted run, which starts at that slot or right after the previous run. The
    n-th set bit in `occupied` is the quotient of the run that ends at the n-th set bit in `run_ends`. A remainder that
    occurs more than once is followed by its count, stored in slots flagged by `counters`.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build a filter from a non-empty array of sorted, distinct fingerprints that are `bits` bits wide.

        The quotient width grows with the number of fingerprints.
        """
        remainder_bits = max(0, bits - (len(fingerprints) - 1).bit_length())
        width, slots_per_counter = _slot_shape(remainder_bits)
        quotients = fingerprints >> remainder_bits
        has_counter = counts > 1
        entry_sizes = 1 + slots_per_counter * has_counter
        offsets = sizes_to_offsets(entry_sizes)[:-1]
        positions = np.maximum.accumulate(quotients - offsets) + offsets
        counter_positions = concat_ranges(positions + 1, entry_sizes - 1)

        slots = np.zeros((positions[-1] + entry_sizes[-1], width), np.uint8)
        slots[positions] = _to_bytes(fingerprints & ((1 << remainder_bits) - 1), width)
        slots[counter_positions] = _to_bytes(
            counts[has_counter], width * slots_per_counter
        ).reshape(-1, width)
        run_ends = (positions + entry_sizes - 1)[
            np.append(quotients[1:] != quotients[:-1], True)
        ]
        return cls(
            remainder_bits,
            _encode_bit_vector(quotients),
            _encode_bit_vector(run_ends),
            _encode_bit_vector(counter_positions),
            slots.tobytes(),
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their exact counts."""
        width, slots_per_counter = _slot_shape(self.remainder_bits)
        slots = np.frombuffer(self.slots, np.uint8).reshape(-1, width)
        quotients = _decode_bit_vector(self.occupied)
        run_ends = _decode_bit_vector(self.run_ends)
        counter_positions = _decode_bit_vector(self.counters)
        run_starts = np.maximum(quotients, np.append(0, run_ends[:-1] + 1))
        positions = np.setdiff1d(
            concat_ranges(run_starts, run_ends + 1 - run_starts),
            counter_positions,
            assume_unique=True,
        )
        fingerprints = quotients[
            np.searchsorted(run_ends, positions)
        ] << self.remainder_bits | _from_bytes(slots[positions])
        counts = np.ones(len(positions), np.int64)
        duplicate_indices = (
            np.searchsorted(positions, counter_positions[::slots_per_counter]) - 1
        )
        counts[duplicate_indices] = _from_bytes(
            slots[counter_positions].reshape(-1, width * slots_per_counter)
        )
        return fingerprints, counts

    @classmethod
    def merge(cls, filters: Iterable[Self], bits: int) -> Self:
        """Merge filters, summing their counts. Each input is already sorted, so a stable sort acts as a merge."""
        fingerprints, counts = map(
            np.concatenate,
            zip(*(quotient_filter.items() for quotient_filter in filters)),
        )
        order = np.argsort(fingerprints, kind="stable")
        run_starts = find_run_starts(fingerprints[order])
        return cls.build(
            fingerprints[order[run_starts]],
            segment_sums(counts[order], np.append(run_starts, len(order))),
            bits,
        )


def _build_partition_filters(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build per-shard filters over the low `bits` bits of each fingerprint. The higher bits are the shard ID."""
    while buffered := [
        batch["fingerprint"].to_numpy() for batch in islice(batches, BATCHES_PER_FILTER)
    ]:
        fingerprints, counts = count_values(np.concatenate(buffered))
        shard_starts = find_run_starts(fingerprints >> bits)
        filters = [
            {"shard": int(shard_values[0] >> bits)}
            | vars(
                QuotientFilter.build(
                    shard_values & ((1 << bits) - 1), shard_counts, bits
                )
            )
            for shard_values, shard_counts in zip(
                np.split(fingerprints, shard_starts)[1:],
                np.split(counts, shard_starts)[1:],
            )
        ]
        if filters:
            yield pa.RecordBatch.from_pylist(filters)


def find_duplicate_fingerprints(
    df: DataFrame, row_count: int, bits: int, shard_rows: int = 1 << 18
) -> DataFrame:
    """Return each `fingerprint` that occurs more than once, with its count as `copies`. `bits` must be at most 63.

    Each partition pre-aggregates its rows into filters, so a value adds only a few bytes to the shuffle regardless of
    its frequency. The filters are split by their high bits into shards of about `shard_rows` fingerprints, and each
    shard is merged in a single task.
    """
    low_bits = max(0, bits - (row_count // shard_rows).bit_length())

    def merge_shard(shard_table: pa.Table) -> pa.Table:
        filters = (
            QuotientFilter(**fields)
            for fields in shard_table.drop_columns("shard").to_pylist()
        )
        fingerprints, counts = QuotientFilter.merge(filters, low_bits).items()
        full_fingerprints = shard_table["shard"][0].as_py() << low_bits | fingerprints
        return pa.table(
            {"fingerprint": full_fingerprints[counts > 1], "copies": counts[counts > 1]}
        )

    filters_df = df.select("fingerprint").mapInArrow(
        partial(_build_partition_filters, low_bits), FILTER_SCHEMA
    )
    return filters_df.groupBy("shard").applyInArrow(
        merge_shard, "fingerprint bigint, copies bigint"
    )
