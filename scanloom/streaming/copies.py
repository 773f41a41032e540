"""Streaming deduplication that tolerates skew, where much of a batch consists of duplicates of one row."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

# Metadata entry on the first key column that records the keys a stream was deduplicated by.
_DEDUP_KEY = "unique_by"


def _mark_first_in_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for keys in batches:
        table = pa.Table.from_struct_array(keys)
        row_indices = np.arange(len(keys))
        groups = table.append_column("_row", [row_indices]).group_by(
            table.column_names, use_threads=False
        )
        yield pa.array(
            np.isin(
                row_indices, groups.aggregate([("_row", "min")])["_row_min"].to_numpy()
            )
        )


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle. Only the key columns are sent to Python."""
    return df.filter(
        arrow_udf(_mark_first_in_batch, "boolean").asNondeterministic()(struct(*keys))
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key across micro-batches and restarts.

    Streaming `dropDuplicates` has no map-side aggregation, so it would shuffle all duplicates of a row to one task.
    A stream that this function already deduplicated by the same keys is returned unchanged. This lets a source
    deduplicate before adding file content, which keeps the content out of the shuffle.
    """
    if stream.schema[keys[0]].metadata.get(_DEDUP_KEY) == list(keys):
        return stream
    return (
        deduplicate_within_batches(stream, keys)
        .dropDuplicates(list(keys))
        .withMetadata(keys[0], {_DEDUP_KEY: list(keys)})
    )
