"""Run a streaming job over an archived table, to backfill its output."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scanloom.scratch import new_scratch_path
from scanloom.session import STREAM_SETTINGS, changed_settings
from scanloom.sources.streams import stream_table
from scanloom.sources.tables import count_scan_tasks

MIN_SLICES = 2
SLICE_ROWS = 100_000_000
# A stream's shuffle partition count is fixed at its first start, and AQE can't coalesce empty partitions.
PARTITIONS_PER_SCAN_TASK = 3
# Maximum rows per partition for on-heap state. Above this, the RocksDB state store is used.
MAX_HEAP_STATE_ROWS = 500_000


def _replay_spark_conf(df: DataFrame, row_count: int) -> dict[str, str]:
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max_partitions, PARTITIONS_PER_SCAN_TASK * max(1, count_scan_tasks(df))
    )
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        # The next slice evicts expired state anyway, so no-data micro-batches are unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **(STREAM_SETTINGS if row_count > num_partitions * MAX_HEAP_STATE_ROWS else {}),
    }


def replay(
    df: DataFrame, time_col: str, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay a table's rows, unchanged, through a streaming job in slices of `time_col`, oldest first.

    For each slice, the job resumes from its checkpoint, processes the slice as one micro-batch and stops.
    The job must not rely on a watermark to emit rows, since no data follows the last slice to advance it.
    """
    spark = df.sparkSession
    landing_path = new_scratch_path(spark, "landing")
    row_count, min_ts, max_ts = df.agg(
        count("*"), F.min(unix_micros(time_col)), F.max(unix_micros(time_col))
    ).first()
    num_slices = max(MIN_SLICES, math.ceil(row_count / SLICE_ROWS))
    min_ts, width = min_ts or 0, ((max_ts or 0) - (min_ts or 0)) // num_slices + 1
    settings = _replay_spark_conf(df, row_count)
    for start in range(min_ts, min_ts + num_slices * width, width):
        in_slice = col(time_col).between(
            timestamp_micros(lit(start)), timestamp_micros(lit(start + width - 1))
        )
        df.filter(in_slice).write.mode("append").parquet(landing_path)
        with changed_settings(spark, settings):
            query = start_job(
                stream_table(spark, landing_path, df.schema, max_files=None)
            )
        query.awaitTermination()
