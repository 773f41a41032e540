"""Split a corpus of sets into neighbourhoods, such that no similar pair lies across two.

Two sets with Jaccard similarity t differ in at most d = (1 - t) / t times the smaller size. Cut the range of token
hashes into d + q parts: the sets then agree wholly in at least q of them, the quorum (Deng, Li, Wen and Feng, 2015).
Each part's content is hashed into a key. The number of parts follows the set's size class; a set also takes the
layouts of the smaller classes that its partners can be in.

Nothing here is approximate: a hash collision can only make a neighbourhood larger than it need be.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    shiftleft,
    shiftright,
)

from scanloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    sizes_to_segment_ids,
    lookup_sorted,
    concat_ranges,
    find_run_starts,
    segment_sums,
    mix_hash64,
    split_batches,
    count_values,
)
from scanloom.llm.components import connected_components
from scanloom.llm.frames import materialize, materialize_table

LAYOUTS_TYPE = "array<struct<size_class:bigint,keys:binary>>"
CLASS_BITS = 6
BUCKET_KEYS = 1 << 20
KNOWN_SHARED, NO_LAYOUT = 0, -1


def _min_shared_keys(size_class: np.ndarray) -> np.ndarray:
    return (1 << size_class) // 4 + 2


def _layout_min_shared_keys() -> Column:
    return lit(_min_shared_keys(np.arange(32)))[
        (col("layout") % (1 << CLASS_BITS)).cast("int")
    ]


def _layout_node() -> Column:
    return shiftright("layout", CLASS_BITS)


def build_set_layouts(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> pa.ListArray:
    """The layouts of sorted sets. Size class c has the sets whose d is c bits long; class 0 only has equal partners.

    A set keeps the keys of its d + q fullest parts. All sets order their parts alike, so the first q parts in which
    two sets agree are among those of both.
    """

    def difference(size: np.ndarray) -> np.ndarray:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    smallest_partner = -(-sizes * threshold.numerator // threshold.denominator)
    lowest = np.maximum(1, np.frexp(difference(smallest_partner))[1])
    layout_counts = np.frexp(difference(sizes))[1] + 1 - lowest
    sets = sizes_to_segment_ids(layout_counts)
    classes = concat_ranges(lowest, layout_counts)
    widths = (1 << classes) - 1 + _min_shared_keys(classes)
    kept = np.minimum(widths, difference(sizes[sets]) + _min_shared_keys(classes))

    first_parts = sizes_to_offsets(widths)
    held = sizes[sets]
    tokens = tokens[concat_ranges(sizes_to_offsets(sizes)[sets], held)]
    parts = ((tokens >> 33).view(np.int64) * np.repeat(widths, held) >> 31) + np.repeat(
        first_parts[:-1], held
    )
    fill = np.bincount(parts, minlength=first_parts[-1])
    contents = segment_sums(tokens, sizes_to_offsets(fill))

    ranked = np.sort(
        sizes_to_segment_ids(widths) << 40
        | (255 - np.minimum(fill, 255)) << 32
        | concat_ranges(0, widths)
    )
    chosen = ranked[concat_ranges(first_parts[:-1], kept)] & 0xFFFFFFFF
    labels = (chosen << CLASS_BITS | np.repeat(classes, kept)).view(np.uint64)
    keys = mix_hash64(contents[chosen + np.repeat(first_parts[:-1], kept)] + labels)
    layouts = pa.StructArray.from_arrays(
        [classes, to_binary_array(keys, sizes_to_offsets(kept))], ["size_class", "keys"]
    )
    return to_list_array(layouts, sizes_to_offsets(layout_counts))


def _explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "keys", 8 * BUCKET_KEYS):
        keys, sizes = from_binary_array(batch["keys"], np.int64)
        yield pa.record_batch(
            {"layout": np.repeat(batch["layout"].to_numpy(), sizes), "key": keys}
        )


def _packed(hashes: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that the hashes choose, with its share of each column as a binary cell."""
    targets = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(targets, kind="stable")
    starts = find_run_starts(targets[order])
    cells = {
        name: to_binary_array(values[order], np.append(starts, len(order)))
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": targets[order[starts]].astype(np.int64)} | cells)


def _partition_keys(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack 32 bits of each key into one row per bucket, which the other bits choose.

    A key that is frequent even in this batch is sent once. Its holders are marked as sharing and dealt out evenly.
    """
    for batch in _explode_keys(batches):
        layouts = batch["layout"].to_numpy()
        keys = batch["key"].to_numpy().view(np.uint64)
        distinct, counts = count_values(keys)
        frequent = distinct[counts > 2]
        marks = mix_hash64(layouts.view(np.uint64)) << 32 | KNOWN_SHARED
        keys = np.append(
            np.where(lookup_sorted(frequent, keys) < 0, keys, marks), frequent
        )
        layouts = np.append(layouts, np.full(len(frequent), NO_LAYOUT))
        yield _packed(keys >> 32, buckets, keys=keys.astype(np.uint32), layouts=layouts)


def _count_shared_keys(buckets: int, bucket: pa.Table) -> pa.Table:
    """Count each layout's keys in a bucket that another has too, and pack the counts by layout."""
    (keys, _), (layouts, _) = from_binary_array(
        bucket["keys"], np.uint32
    ), from_binary_array(bucket["layouts"], np.int64)
    distinct, counts = count_values(keys)
    shared = (keys == KNOWN_SHARED) | (lookup_sorted(distinct[counts > 1], keys) >= 0)
    layouts, counts = count_values(layouts[shared & (layouts != NO_LAYOUT)])
    return pa.table(
        _packed(
            mix_hash64(layouts.view(np.uint64)), buckets, layouts=layouts, counts=counts
        )
    )


def _filter_candidate_layouts(bucket: pa.Table) -> pa.Table:
    layouts, places = np.unique(
        from_binary_array(bucket["layouts"], np.int64)[0], return_inverse=True
    )
    shared = np.bincount(places, from_binary_array(bucket["counts"], np.int64)[0])
    return pa.table(
        {"layout": layouts[shared >= _min_shared_keys(layouts % (1 << CLASS_BITS))]}
    )


def find_neighbourhoods(
    sets: DataFrame, key_count: int, wanted: DataFrame
) -> DataFrame:
    """`node` and `neighbourhood` for those of the `wanted` nodes that may have a partner among them.

    `sets` is a stored table of `node` and `layouts`, with `key_count` keys in all. A first pass over packed keys sets
    aside the layouts that share less than a quorum with the whole corpus, which is most of them. The others give up
    their q - 1 most frequent keys, so that boilerplate connects nothing, and are connected through the rest.
    """
    layout = (shiftleft("node", CLASS_BITS) + col("size_class")).alias("layout")
    layouts = sets.select("node", inline("layouts")).select(layout, "keys")
    buckets = key_count // BUCKET_KEYS + 1
    by_key = layouts.mapInArrow(
        partial(_partition_keys, buckets), "bucket bigint, keys binary, layouts binary"
    )
    by_layout = by_key.groupBy("bucket").applyInArrow(
        lambda bucket: _count_shared_keys(buckets, bucket),
        "bucket bigint, layouts binary, counts binary",
    )
    quorate = by_layout.groupBy("bucket").applyInArrow(
        _filter_candidate_layouts, "layout bigint"
    )
    suspects = materialize_table(
        quorate.join(wanted, _layout_node() == col("node"), "semi").select("layout"),
        "suspects",
    )

    keys = layouts.join(suspects.lookup, "layout", "semi").mapInArrow(
        _explode_keys, "layout bigint, key bigint"
    )
    keys = materialize(keys, "suspect-keys")
    blocks = keys.groupBy("key").agg(
        count("*").alias("holders"), F.min(_layout_node()).alias("leader")
    )
    # A few thousand near copies already share too many keys to broadcast. Stored, a hot key's join can be split.
    blocks = materialize(blocks.filter(col("holders") > 1), "shared-keys")
    frequency = row_number().over(
        Window.partitionBy("layout").orderBy(desc("holders"), "key")
    )
    ranked = keys.join(blocks, "key").withColumn("frequency", frequency)
    edges = ranked.filter(col("frequency") >= _layout_min_shared_keys()).select(
        _layout_node().alias("node"), "leader"
    )
    return connected_components(edges).toDF("node", "neighbourhood")
