"""Buffer recorded deliveries until they reach a minimum age, to avoid ingesting partially written files.

This is unnecessary when watching a live directory, where a file that is too recent is left for a later poll.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    lit,
    sha2,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scanloom.functions.names import is_visible
from scanloom.operators.records import file_records
from scanloom.operators.sequences import (
    assign_blocks_by_rank,
    with_preceding_aggregates,
)
from scanloom.sinks.table import Table
from scanloom.streaming.changes import (
    DAY_MICROS,
    DailyTable,
    epoch_day,
    collect_distinct_days,
)
from scanloom.streaming.copies import deduplicate_stream
from scanloom.streaming.runner import KeepRunning, start_stream

OVERWRITTEN = "overwritten"
TAKEN = "taken"
WAITING = "waiting"
_DELIVERY_COLUMNS = ("arrival_id", "path", "seen_at", "due_at")


def _assign_delivery_status(deliveries: DataFrame) -> DataFrame:
    """Update the `status` of waiting deliveries as of `clock`, the latest `seen_at`. `decided` flags changed rows."""
    desc_keys = {
        "_later": -unix_micros("seen_at"),
        "_higher": bitwise_not("arrival_id"),
    }
    blocks = assign_blocks_by_rank(
        deliveries.withColumns(desc_keys), ["path"], list(desc_keys)
    )
    with_next = with_preceding_aggregates(
        blocks, ["path"], list(desc_keys), {"_next": col("_later")}
    )
    status = (
        when(col("status") != WAITING, col("status"))
        .when(-col("_next") < unix_micros("due_at"), OVERWRITTEN)
        .when(col("due_at") <= col("clock"), TAKEN)
        .otherwise(WAITING)
    )
    return with_next.select(
        *_DELIVERY_COLUMNS,
        "clock",
        status.alias("status"),
        (status != col("status")).alias("decided"),
    )


def stream_settled_files(
    deliveries: DataFrame,
    output: str,
    min_age: timedelta = timedelta(0),
    keep_running: KeepRunning = False,
) -> StreamingQuery:
    """Append each non-hidden delivery to `<output>/files`, with its content, once it is `min_age` old.

    Deliveries must arrive ordered by `seen_at`, which also serves as the clock. If the same path is redelivered before
    a delivery is due, that delivery goes to `<output>/overwritten` instead. Content is buffered once, partitioned by
    due day; each batch rewrites only the pending deliveries' metadata in `<output>/open`.
    """
    spark = deliveries.sparkSession
    buffer = DailyTable(spark, f"{output}/held")
    files, overwritten, pending = (
        Table(spark, f"{output}/{name}") for name in ("files", "overwritten", "open")
    )
    eligible_at = timestamp_micros(
        unix_micros("modification_time") + min_age // timedelta(microseconds=1)
    )

    def write_batch(batch: DataFrame, label: str) -> bool:
        was_read = buffer.table.append(batch, label)
        new_deliveries = buffer.table.read_commit(label)
        clock_micros = new_deliveries.agg(F.max(unix_micros("seen_at"))).first()[0]
        clock = timestamp_micros(lit(clock_micros).cast("bigint"))

        if not pending.has(label):
            rows = new_deliveries.filter(is_visible("path")).select(
                *_DELIVERY_COLUMNS, lit(WAITING).alias("status")
            )
            if pending.exists():
                # Retain deliveries at the batch's latest timestamp: they may supersede one that arrives in a later
                # batch with the same `seen_at`.
                should_retain = (col("status") == WAITING) | coalesce(
                    col("seen_at") == col("clock"), lit(True)
                )
                rows = rows.union(
                    pending.read().filter(should_retain).select(rows.columns)
                )
            pending.replace(
                _assign_delivery_status(rows.withColumn("clock", clock)), label
            )

        resolved = pending.read().filter("decided")
        overwritten.append(
            resolved.filter(col("status") == OVERWRITTEN).select(*_DELIVERY_COLUMNS),
            label,
        )
        due = resolved.filter(col("status") == TAKEN).select(
            "arrival_id", "path", epoch_day("due_at").alias("day")
        )
        records = file_records(
            buffer.read(collect_distinct_days(due))
            .join(due, ["arrival_id", "path"], "semi")
            .drop("day")
        )
        files.append(records.withColumn("content_sha256", sha2("content", 256)), label)
        if clock_micros is not None:
            buffer.retire_before(clock_micros // DAY_MICROS)
        return was_read

    # Hidden files are not ingested, but they still advance the clock.
    derived_columns = {
        "due_at": greatest("seen_at", eligible_at),
        "content": when(is_visible("path"), col("content")),
    }
    deduplicated = deduplicate_stream(
        deliveries.withColumns(derived_columns), ["arrival_id", "path"]
    )
    return start_stream(
        deduplicated.withColumn("day", epoch_day("due_at")),
        output,
        write_batch,
        keep_running,
    )


def read_delivery_status(spark: SparkSession, output: str) -> DataFrame:
    """Return each delivery's `arrival_id`, `path`, `due_at` and `status`, plus `content_sha256` if it was ingested."""

    def read_by_status(table_name: str, status: str, *extra_columns: str) -> DataFrame:
        df = Table(spark, f"{output}/{table_name}").read()
        filtered = df.filter(col("status") == status) if "status" in df.columns else df
        return filtered.select(
            "arrival_id", "path", "due_at", lit(status).alias("status"), *extra_columns
        )

    not_ingested = read_by_status("overwritten", OVERWRITTEN).union(
        read_by_status("open", WAITING)
    )
    return read_by_status("files", TAKEN, "content_sha256").unionByName(
        not_ingested, allowMissingColumns=True
    )
