"""Start streaming queries that write each micro-batch to their tables exactly once."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scanloom.scratch import temporary_tables

# Trigger mode: False processes the available input and stops, True polls again as soon as a batch finishes, and a
# timedelta polls at that interval.
KeepRunning = bool | timedelta


def parse_batch_number(label: str) -> int:
    return int(label.removeprefix("batch"))


def start_stream(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], bool],
    keep_running: KeepRunning = False,
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch, label)` for each micro-batch.

    The query stops after processing the available input unless `keep_running` is set. On restart, Spark retries the
    unfinished batch with the same label, and `Table.append` is idempotent per label. Like `Table.append`,
    `write_batch` must return whether it read the batch.
    The checkpoint is stored with the tables, in `<output>/checkpoint`, since neither is valid without the other.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream.sparkSession):
            was_read = write_batch(batch, f"batch{batch_id}")
        if not was_read:
            # Streaming state only advances when a batch is read, so force a read even if its rows are already stored.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    if isinstance(keep_running, timedelta):
        return writer.trigger(
            processingTime=f"{keep_running // timedelta(milliseconds=1)} milliseconds"
        ).start()
    return (writer if keep_running else writer.trigger(availableNow=True)).start()
