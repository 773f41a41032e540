"""Live views of the routing log and the text archive.

State is stored in tables rather than in the streaming state store. Each micro-batch therefore runs as an ordinary batch
job, in which Spark can split skewed keys at runtime, and no rows are dropped by a watermark.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from scanloom.functions.times import (
    HOUR_SECONDS,
    micros_between,
    millis_between,
    utc_hour,
)
from scanloom.operators.groups import latest_per_group
from scanloom.operators.records import FILES
from scanloom.reports.archive import PAGE_KEYS, document_completion
from scanloom.reports.route_log import is_attempt
from scanloom.scratch import materialize
from scanloom.sinks.table import Table
from scanloom.streaming.changes import (
    MAX_SMALL_FILES,
    ChangeLog,
    DailyTable,
    epoch_day,
    collect_distinct_days,
)
from scanloom.streaming.runner import KeepRunning, parse_batch_number, start_stream

LATE_AFTER_SECONDS = HOUR_SECONDS
# Maximum difference between `event_time` and `logged_at` before a row is quarantined.
MAX_CLOCK_GAP = timedelta(hours=24)
# Join window for attempts, relative to record creation. Clock skew can make an attempt appear to come first.
MIN_WAIT = timedelta(minutes=-5)
MAX_WAIT = timedelta(hours=24)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _ceil_days(duration: timedelta) -> int:
    return math.ceil(duration / timedelta(days=1))


def counts_table(spark: SparkSession, output: str) -> ChangeLog:
    def sum_counts(counts: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("records", "bytes", "late_records")
        ]
        return counts.groupBy("hour_start", "stage", "route").agg(*sums)

    return ChangeLog(spark, f"{output}/count_changes", "hour_start", sum_counts)


def stream_route_counts(
    events: DataFrame, output: str, keep_running: KeepRunning = False
) -> StreamingQuery:
    """Maintain `records`, `bytes` and `late_records` totals per hour, stage and route in `counts_table`.

    Rows are aggregated by event time, even if they arrive late or out of order. Events are deduplicated against
    `<output>/counted`, which is partitioned by `logged_at` day so that a batch reads only the days it contains.
    """
    counted = DailyTable(events.sparkSession, f"{output}/counted")
    counts = counts_table(events.sparkSession, output)
    is_late = micros_between("event_time", "logged_at") > LATE_AFTER_SECONDS * 1_000_000
    event_metrics = events.select(
        "event_id",
        utc_hour("event_time").alias("hour_start"),
        "stage",
        "route",
        coalesce("size_bytes", lit(0)).alias("bytes"),
        when(is_late, 1).otherwise(0).alias("late_records"),
        epoch_day("logged_at").alias("day"),
    )

    def write_batch(batch: DataFrame, label: str) -> bool:
        counted.append_unseen(batch, "event_id", collect_distinct_days(batch), label)
        counts.append(
            counted.table.read_commit(label).withColumn("records", lit(1)), label
        )
        return True

    return start_stream(event_metrics, output, write_batch, keep_running)


def status_table(
    spark: SparkSession, output: str, max_small_files: int = MAX_SMALL_FILES
) -> ChangeLog:
    """Return the change log holding each document's status and the `batch` number that last computed it."""

    def get_latest_statuses(statuses: DataFrame) -> DataFrame:
        return latest_per_group(statuses, ["document_id"], ["batch"])

    return ChangeLog(
        spark,
        f"{output}/status_changes",
        "document_id",
        get_latest_statuses,
        max_small_files,
    )


def _aggregate_by_page(sightings: DataFrame) -> DataFrame:
    aggregates = [
        F.max("page_count").alias("page_count"),
        F.min("finished_at").alias("finished_at"),
    ]
    return sightings.groupBy(*PAGE_KEYS).agg(*aggregates)


def stream_document_completion(
    texts: DataFrame,
    output: str,
    keep_running: KeepRunning = False,
    max_small_files: int = MAX_SMALL_FILES,
) -> StreamingQuery:
    """Maintain each document's `document_completion` result in `status_table`. Pages may arrive in any order.

    Page records are appended to `<output>/sightings`, and each batch recomputes only the affected documents.
    """
    page_log = ChangeLog(
        texts.sparkSession,
        f"{output}/sightings",
        "document_id",
        _aggregate_by_page,
        max_small_files,
    )
    status_log = status_table(texts.sparkSession, output, max_small_files)

    def write_batch(batch: DataFrame, label: str) -> bool:
        page_log.append(batch, label, tidy=False)
        if not status_log.table.has(label):
            statuses = document_completion(page_log.read_touched(label))
            status_log.append(
                statuses.withColumn(
                    "batch", lit(parse_batch_number(label)).cast("bigint")
                ),
                label,
            )
        page_log.tidy(label)
        return True

    pages = texts.dropna(subset=["document_id"]).select(
        *PAGE_KEYS, "page_count", "finished_at"
    )
    return start_stream(pages, output, write_batch, keep_running)


def join_creations_to_attempts(created: DataFrame, attempts: DataFrame) -> DataFrame:
    """Join record creation events to attempts on the same `record_id` that occur `MIN_WAIT` to `MAX_WAIT` later."""
    delay = micros_between("made.event_time", "attempt.event_time")
    condition = expr("made.record_id = attempt.record_id") & delay.between(
        _to_micros(MIN_WAIT), _to_micros(MAX_WAIT)
    )
    created = created.filter(col("route") == FILES).alias("made")
    attempts = attempts.filter(is_attempt()).alias("attempt")
    return created.join(attempts, condition).select(
        col("made.event_id").alias("made_event_id"),
        col("attempt.event_id").alias("attempt_event_id"),
        "made.record_id",
        col("made.stage").alias("from_stage"),
        col("attempt.stage").alias("to_stage"),
        "attempt.route",
        millis_between("made.event_time", "attempt.event_time").alias("delay_ms"),
    )


def _days_in_join_window(days: set[int]) -> set[int]:
    """Return the days that can contain join matches for rows in `days`."""
    window_days = _ceil_days(MAX_WAIT)
    return {
        day + offset for day in days for offset in range(-window_days, window_days + 1)
    }


def _join_pending_rows(
    pending: DailyTable, label: str, existing_days: set[int]
) -> DataFrame:
    """Return the new join matches produced by a batch. `existing_days` must cover all rows from earlier batches."""
    is_new = col("batch") == label
    days = pending.days_added(label)
    pairs = join_creations_to_attempts(
        pending.read(days).filter(is_new), pending.read(_days_in_join_window(days))
    )
    if overlap_days := days & _days_in_join_window(existing_days):
        existing = pending.read(
            existing_days & _days_in_join_window(overlap_days)
        ).filter(~is_new)
        pairs = pairs.union(
            join_creations_to_attempts(
                existing, pending.read(overlap_days).filter(is_new)
            )
        )
    return pairs


def stream_queue_waits(
    events: DataFrame,
    output: str,
    keep_running: KeepRunning = False,
    max_disorder: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Join page and image creation events to their attempts and append them, with `delay_ms`, to `<output>/waits`.

    Rows are buffered in `<output>/pending`, partitioned by event day. A partition expires once no future row can match
    it, assuming rows arrive in `logged_at` order to within `max_disorder`. Rejected rows are quarantined in
    `<output>/set_aside` with a `reason`: `clock_gap` if their timestamps differ by more than `MAX_CLOCK_GAP`, or
    `out_of_order` if they arrive after their matches may have expired.
    """
    spark = events.sparkSession
    waits = Table(spark, f"{output}/waits")
    pending = DailyTable(spark, f"{output}/pending")
    quarantine = DailyTable(spark, f"{output}/set_aside")
    window_days = _ceil_days(MAX_WAIT)
    max_lateness_days = _ceil_days(2 * MAX_CLOCK_GAP + max_disorder)

    def write_batch(batch: DataFrame, label: str) -> bool:
        reason = when(
            F.abs(micros_between("event_time", "logged_at"))
            > _to_micros(MAX_CLOCK_GAP),
            "clock_gap",
        )
        if existing_days := pending.days():
            reason = reason.when(
                epoch_day("event_time") < max(existing_days) - max_lateness_days,
                "out_of_order",
            )
        tagged = batch.withColumn("reason", reason)
        is_valid = col("reason").isNull()
        can_join = is_valid & (is_attempt() | (col("route") == FILES))
        day = epoch_day("event_time")

        # Every action rescans the batch, so collect the joinable rows' days while materializing the rejected rows.
        observation = Observation()
        observed = tagged.observe(
            observation, collect_set(when(can_join, day)).alias("days")
        )
        rejected = materialize(
            observed.filter(~is_valid).withColumn("day", epoch_day("logged_at")),
            "refused",
        )
        days = set(observation.get["days"])
        quarantine.append_unseen(
            rejected, "event_id", collect_distinct_days(rejected), label
        )
        rows = tagged.filter(can_join).select(
            "event_id", "record_id", "stage", "route", "event_time", day.alias("day")
        )
        pending.append_unseen(
            rows.withColumn("batch", lit(label)), "event_id", days, label
        )

        waits.append(_join_pending_rows(pending, label, existing_days), label)
        if days:
            pending.retire_before(max(days) - max_lateness_days - window_days)
        return True

    return start_stream(events, output, write_batch, keep_running)
