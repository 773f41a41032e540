"""Shared DataFrame helpers for selecting documents, materializing intermediate results and handling skewed joins."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from scanloom import scratch

MAX_BROADCAST_BYTES = 16 << 20
FILE_BYTES = 8 << 20


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), *extra_cols
    )


def text_key() -> Column:
    """Return a text hash that, together with `doc_id`, identifies a document even when ids are null or duplicated."""
    return xxhash64(coalesce(col("text").cast("string"), lit("")))


def join_documents(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a table keyed by `doc_id` and `text_key`, dropping that table's join key columns."""
    key_col = unique_column_name(docs, "document")
    value_cols = [
        column for column in lookup_df.columns if column not in ("doc_id", "text_key")
    ]
    keyed_df = lookup_df.select(
        struct("doc_id", "text_key").alias(key_col),
        *(() if how in ("semi", "anti") else value_cols),
    )
    join_condition = col("doc_id").eqNullSafe(col(key_col).doc_id) & (
        text_key() == col(key_col).text_key
    )
    return docs.join(keyed_df, join_condition, how).drop(key_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def _prepare_for_write(rows: DataFrame, number: str | None) -> DataFrame:
    """Set the write partitioning and optionally add a row id. Metrics added later count once, even on task retries.

    Adaptive query execution coalesces small partitions before a write. If that is disabled, DataFrames with small
    inputs are repartitioned here, after their last keyed operation, to avoid writing hundreds of tiny files.
    """
    conf = rows.sparkSession.conf
    if "false" in (
        conf.get(f"spark.sql.adaptive.{name}")
        for name in ("enabled", "coalescePartitions.enabled")
    ):
        inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
        num_files = (
            sum(
                int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size())
            )
            // FILE_BYTES
            + 1
        )
        if 8 * num_files < int(conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartition(num_files)
    return rows.withColumn(number, monotonically_increasing_id()) if number else rows


def materialize(rows: DataFrame, purpose: str, number: str | None = None) -> DataFrame:
    """Compute the rows once and write them to shared scratch storage. `number` names an optional unique id column."""
    return scratch.materialize(_prepare_for_write(rows, number), purpose)


@dataclass(frozen=True)
class MaterializedTable:
    """A table in shared scratch storage, with the metrics collected while writing it."""

    rows: DataFrame
    count: int
    size: int
    totals: dict[str, int]

    @property
    def lookup(self) -> DataFrame:
        """The rows for use in a join: broadcast up to `MAX_BROADCAST_BYTES`, and shuffled otherwise.

        Because this side is a plain scan, adaptive query execution can split skewed partitions in a shuffle join.
        """
        return broadcast(self.rows) if self.size <= MAX_BROADCAST_BYTES else self.rows


def _estimate_row_bytes(schema: StructType) -> Column:
    size = lit(8 + 8 * len(schema)).cast("bigint")
    for field in schema:
        column = col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, StringType | BinaryType):
            size += coalesce(octet_length(column), lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += coalesce(octet_length(to_json(column)), lit(0)).cast("bigint") * 4
    return size


def materialize_with_metrics(
    rows: DataFrame, purpose: str, /, number: str | None = None, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the rows and collect aggregate metrics during the write. Metrics default to 0 for empty input."""
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in metric_exprs.items()]
    materialized = scratch.materialize(
        _prepare_for_write(rows, number).observe(observation, *aliased_exprs), purpose
    )
    return materialized, {name: observation.get.get(name) or 0 for name in metric_exprs}


def materialize_table(
    rows: DataFrame, purpose: str, **metric_exprs: Column
) -> MaterializedTable:
    """Materialize a lookup table for later joins, recording its row count and estimated size."""
    materialized, metrics = materialize_with_metrics(
        rows,
        purpose,
        count=F.count("*"),
        size=F.sum(_estimate_row_bytes(rows.schema)),
        **metric_exprs,
    )
    return MaterializedTable(
        materialized, metrics.pop("count"), metrics.pop("size"), metrics
    )


def compute_salt(rows: DataFrame, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic salt, with one possible value per shuffle partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*columns), lit(num_partitions)).cast("int")


def aggregate_with_salt(
    rows: DataFrame, keys: Sequence[str], **aggs: tuple[Callable, Column | str]
) -> DataFrame:
    """Aggregate by `keys` in two stages, returning each group's totals once for each of its `salt` values.

    Each aggregation is a (function, column) pair. The function must be able to merge its own partial results, like
    `F.sum` or `F.min`. Join the result back on the keys and `salt` so that each task handles only part of a group.
    """
    partials = rows.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    return partials.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(*keys))
            for name, (agg_fn, _) in aggs.items()
        }
    )


def apply_dedup_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of `docs` that deduplication marked as `kept`, preserving all columns.

    `verdicts` has `doc_id`, `text_key` and `kept` for each row. If several rows share a kept id and text, one remains.
    """
    keep_flags = verdicts.groupBy("doc_id", "text_key").agg(
        F.max("kept").alias("some"), F.min("kept").alias("every")
    )
    duplicates = materialize_table(
        keep_flags.filter(~col("every")).drop("every"),
        "dropped",
        repeated=count_if("some"),
    )
    unaffected_docs = join_documents(docs, duplicates.lookup, "anti")
    if not duplicates.totals["repeated"]:
        return unaffected_docs
    repeated_docs = join_documents(docs, duplicates.lookup.filter(col("some")), "semi")
    return unaffected_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))
