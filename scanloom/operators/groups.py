"""Skew-tolerant lookup joins, deduplication and per-group row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from scanloom.scratch import materialize


def join_lookup(
    df: DataFrame,
    join_key: Column,
    table: DataFrame,
    table_key: str,
    **values: Column | str,
) -> DataFrame:
    """Left-join a lookup table and add the named `values`, null for unmatched keys. The table's keys must be unique.

    No broadcast hint is set: Spark broadcasts the table if it is below the session's auto-broadcast threshold, and
    uses a shuffle join otherwise.
    """
    columns = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in values.items()
    ]
    lookup_df = table.select(col(table_key).alias("_table_key"), *columns)
    joined_df = (
        df.withColumn("_key", join_key)
        .drop(*values)
        .join(lookup_df, col("_key") == col("_table_key"), "left")
    )
    return joined_df.drop("_key", "_table_key")


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per group. Partial aggregation means each task shuffles only one row per group."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*")


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate wide rows, assuming that rows with the same non-null `id_col` are identical.

    Only the IDs are aggregated. Duplicate IDs are materialized so that Spark has accurate size statistics and can
    broadcast them if they are small enough, in which case rows with unique IDs are not shuffled.
    """
    duplicate_ids = materialize(
        df.groupBy(id_col).count().filter("count > 1").select(id_col), "repeated"
    )
    deduplicated_df = df.join(duplicate_ids, id_col, "semi").distinct()
    return (
        df.join(duplicate_ids, id_col, "anti").union(deduplicated_df).select(df.columns)
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with the row number in `position`.

    Spark plans this filter as a partial limit before the shuffle, so each task emits at most `k` rows per group.
    """
    if (
        not 1
        <= k
        <= int(
            df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        )
    ):
        raise ValueError(
            f"k = {k} is outside what spark.sql.optimizer.windowGroupLimitThreshold allows"
        )
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def join_null_safe(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Inner-join on `join_key` using null-safe equality, so null keys match each other."""
    renamed_df = right_df.withColumnRenamed(join_key, "_key")
    return left_df.join(renamed_df, col(join_key).eqNullSafe(col("_key"))).drop("_key")
