"""Compute running aggregates over an ordered group without moving the whole group to one partition.

A window partitioned by source or document runs each group in a single task, however large it is. This module splits a
group into blocks of consecutive rows, runs windows within each block, and joins in the aggregates of preceding blocks
from a table with one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    spark_partition_id,
)

from scanloom.scratch import materialize

BLOCK = "_block"
MAX_BLOCK_ROWS = 1 << 12


def assign_blocks_by_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign blocks of about one shuffle partition each. `order` must be a total order, so any group can be split.

    Range boundaries are sampled and may differ between evaluations, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(BLOCK, spark_partition_id()),
        "blocks",
    )


def assign_blocks_by_number(df: DataFrame, sequence_column: str) -> DataFrame:
    """Assign blocks of up to 4,096 rows by an int column unique within its group, so at most 2^20 blocks per group."""
    return df.withColumn(BLOCK, floor(col(sequence_column) / MAX_BLOCK_ROWS))


def with_preceding_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    maxima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running maxima and sums over all preceding rows in each group. Keys must not be null.

    With no preceding rows, a maximum is null and a sum is 0. To get the previous row, take the maximum of a struct
    whose leading fields are the `order` columns.
    """
    maxima, sums = maxima or {}, sums or {}
    aggs = [(name, F.max, value) for name, value in maxima.items()]
    aggs += [(name, F.sum, value) for name, value in sums.items()]

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_aggs = blocks.groupBy(*keys, BLOCK).agg(
        *(agg_fn(value).alias(name) for name, agg_fn, value in aggs)
    )
    prefix_aggs = block_aggs.select(
        *keys,
        BLOCK,
        *(
            agg_fn(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name, agg_fn, _ in aggs
        ),
    )

    preceding_rows = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = blocks.withColumns(
        {name: agg_fn(value).over(preceding_rows) for name, agg_fn, value in aggs}
    )
    combined = {name: greatest(name, f"_carried_{name}") for name in maxima}
    combined |= {
        name: coalesce(name, lit(0)) + coalesce(f"_carried_{name}", lit(0))
        for name in sums
    }
    joined = within_block.join(prefix_aggs, [*keys, BLOCK]).withColumns(combined)
    return joined.drop(*(f"_carried_{name}" for name in combined))
