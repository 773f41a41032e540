"""Reports on the routing log: volumes, invariant violations, failures and queue backlogs.

A call is one attempt by a stage to process one record. It logs one event for its input and one for each child. Rows
with the same `event_id` are duplicates and are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    try_divide,
    try_sum,
    when,
)

from scanloom.functions.times import HOUR_SECONDS, micros_between, utc_hour
from scanloom.operators.records import (
    CHILD_ROUTES,
    FAILURE,
    FILES,
    INPUT_ROUTES,
    ORIGINAL,
)
from scanloom.operators.sequences import (
    assign_blocks_by_rank,
    with_preceding_aggregates,
)

EVENT_ORDER = ("event_time", "event_id")
# Stages that produce exactly one child per successfully processed input.
ONE_TO_ONE_STAGES = ("rasterize", "ocr")
QUEUE_LIMIT_RECORDS = 10_000
QUEUE_LIMIT_BYTES = 1 << 30


def is_attempt() -> Column:
    return col("route").isin(*INPUT_ROUTES)


def is_failure() -> Column:
    return col("route") == FAILURE


def distinct_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and `columns`, then deduplicate. Duplicates are identical, so a hash aggregate is enough."""
    return events.select("event_id", *columns).distinct()


def attempts(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the deduplicated input events of all calls, with a `failed` flag and the given columns."""
    return distinct_events(
        events.filter(is_attempt()), is_failure().alias("failed"), *columns
    )


def _first_creation_event(*columns: str) -> Column:
    """Build an aggregate that takes `columns` from the earliest event that created a record for a downstream stage."""
    return F.min(when(col("route") == FILES, struct(*EVENT_ORDER, *columns)))


def route_volumes(events: DataFrame) -> DataFrame:
    """Return the record count, call count, total bytes and time range per stage and route."""
    deduplicated = distinct_events(
        events, "stage", "route", "call_id", "size_bytes", "event_time"
    )
    return deduplicated.groupBy("stage", "route").agg(
        count("*").alias("records"),
        count_distinct("call_id").alias("calls"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("bytes"),
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
    )


def unbalanced_calls(events: DataFrame) -> DataFrame:
    """Return calls that lack exactly one input event or have an unexpected child count, with the first `problem`."""
    is_original = col("route") == ORIGINAL
    calls = (
        distinct_events(events, "call_id", "stage", "route", "event_time")
        .groupBy("call_id")
        .agg(
            F.min("stage").alias("stage"),
            F.min("event_time").alias("event_time"),
            count_if(is_attempt()).alias("inputs"),
            count_if(col("route").isin(*CHILD_ROUTES)).alias("children"),
            bool_or(is_original).alias("may_have_children"),
            bool_or(is_original & col("stage").isin(*ONE_TO_ONE_STAGES)).alias(
                "needs_one_child"
            ),
        )
    )
    problem = (
        when(col("inputs") == 0, "no_input")
        .when(col("inputs") > 1, "many_inputs")
        .when((col("children") > 0) & ~col("may_have_children"), "stray_children")
        .when(col("needs_one_child") & (col("children") != 1), "wrong_child_count")
    )
    validated = calls.select(
        "call_id", "stage", "event_time", "inputs", "children", problem.alias("problem")
    )
    return validated.dropna(subset=["problem"])


def open_failures(events: DataFrame) -> DataFrame:
    """Return records whose latest attempt at a stage failed, with that attempt's source, filename and error code."""
    # Details are only reported for failures, so null out the rest to reduce the shuffle.
    details = when(
        is_failure(),
        struct("source", "filename", col("error.code").alias("error_code")),
    )
    failed_at = when(col("failed"), col("event_time"))
    record_stats = (
        attempts(events, "record_id", "stage", "event_time", details.alias("details"))
        .groupBy("record_id", "stage")
        .agg(
            count_if("failed").alias("failures"),
            F.min(failed_at).alias("first_failed_at"),
            F.max(failed_at).alias("last_failed_at"),
            max_by("details", struct(*EVENT_ORDER)).alias("last"),
        )
    )
    return record_stats.filter(col("last").isNotNull()).select(
        *record_stats.columns[:-1], "last.*"
    )


def retry_outcomes(events: DataFrame) -> DataFrame:
    """Count failed `records`, and how many were `retried` and `recovered`, per stage and first `error_code`.

    A record has recovered if its latest attempt at the stage succeeded. `recovery_rate` is `recovered` / `retried`,
    which distinguishes transient errors from permanent ones. `wasted_ms` is the total duration of all `failures`.
    """
    failed = col("failed")
    sort_key = struct(*EVENT_ORDER)
    failed_records = (
        attempts(
            events,
            "record_id",
            "stage",
            "event_time",
            "duration_ms",
            col("error.code").alias("code"),
        )
        .groupBy("record_id", "stage")
        .agg(
            min_by("code", when(failed, sort_key)).alias("error_code"),
            (F.max(sort_key) > F.min(when(failed, sort_key))).alias("retried"),
            max_by(~failed, sort_key).alias("recovered"),
            count_if(failed).alias("failures"),
            try_sum(when(failed, col("duration_ms"))).alias("wasted_ms"),
        )
        .filter(col("failures") > 0)
    )
    outcomes = failed_records.groupBy("stage", "error_code").agg(
        count("*").alias("records"),
        count_if("retried").alias("retried"),
        count_if("recovered").alias("recovered"),
        F.sum("failures").alias("failures"),
        try_sum("wasted_ms").alias("wasted_ms"),
    )
    return outcomes.withColumn("recovery_rate", try_divide("recovered", "retried"))


def failure_hotspots(events: DataFrame) -> DataFrame:
    """Return the `failure_rate`, its `lift` over the stage's overall rate, and the `top_error` per source and stage."""
    error_code = when(is_failure(), col("error.code")).alias("code")
    counts_by_code = (
        attempts(events, "source", "stage", error_code)
        .groupBy("source", "stage", "code")
        .agg(count("*").alias("attempts"), count_if("failed").alias("failures"))
    )
    failure_rate = F.sum("failures") / F.sum("attempts")
    error_sort_key = when(col("code").isNotNull(), struct(-col("failures"), "code"))
    source_stats = counts_by_code.groupBy("source", "stage").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        failure_rate.alias("failure_rate"),
        min_by("code", error_sort_key).alias("top_error"),
    )
    with_baseline = source_stats.join(
        counts_by_code.groupBy("stage").agg(failure_rate.alias("usual_rate")), "stage"
    )
    lift = try_divide("failure_rate", "usual_rate").alias("lift")
    return with_baseline.select(
        "source", "stage", "attempts", "failures", "failure_rate", lift, "top_error"
    )


def failure_streaks(events: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return maximal runs of consecutive failures per source and stage. Only a successful attempt ends a streak.

    Failures are grouped into streaks by the most recent successful attempt that precedes them.
    """
    keys = ["source", "stage"]
    attempt_events = attempts(
        events.dropna(subset=["source"]), *keys, "record_id", "event_time"
    )
    last_success = {"last_good": when(~col("failed"), struct(*EVENT_ORDER))}
    with_last_success = with_preceding_aggregates(
        assign_blocks_by_rank(attempt_events, keys, EVENT_ORDER),
        keys,
        EVENT_ORDER,
        last_success,
    )
    streaks = (
        with_last_success.filter("failed")
        .groupBy(*keys, "last_good")
        .agg(
            min_by("event_id", struct(*EVENT_ORDER)).alias("first_event_id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("failures"),
            count_distinct("record_id").alias("records"),
        )
    )
    long_streaks = streaks.filter(col("failures") >= min_failures)
    return long_streaks.select(
        "first_event_id", *keys, "started_at", "ended_at", "failures", "records"
    )


def waiting_records(events: DataFrame) -> DataFrame:
    """Return pages and images not yet consumed downstream, with their producing `stage` and creation time, `made_at`.

    Each event is exploded into a row for its record and one for its parent, so one aggregation replaces a self-join.
    """
    exploded = events.select(
        "*", posexplode(array("record_id", "parent_id")).alias("as_parent", "id")
    )
    is_parent = col("as_parent") == 1
    detail_columns = ("stage", "source", "filename", "size_bytes")
    records = (
        exploded.dropna(subset=["id"])
        .withColumn("route", when(is_parent, ORIGINAL).otherwise(col("route")))
        .groupBy(col("id").alias("record_id"))
        .agg(
            _first_creation_event(*detail_columns).alias("made"),
            bool_or(is_attempt()).alias("picked_up"),
        )
    )
    waiting = records.filter(col("made").isNotNull() & ~col("picked_up")).select(
        "record_id", "made.*"
    )
    return waiting.select(
        "record_id", *detail_columns, col("event_time").alias("made_at")
    )


def stalled_records(
    events: DataFrame, min_wait_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Return the `waiting_records` whose `waiting_seconds`, as of the latest event, is at least `min_wait_seconds`."""
    waiting = waiting_records(events).drop("size_bytes")
    wait_micros = micros_between("made_at", events.agg(F.max("event_time")).scalar())
    with_wait_time = waiting.withColumn(
        "waiting_seconds", call_function("div", wait_micros, lit(1_000_000))
    )
    return with_wait_time.filter(col("waiting_seconds") >= min_wait_seconds)


def queue_backlog(
    events: DataFrame,
    limit_records: int = QUEUE_LIMIT_RECORDS,
    limit_bytes: int = QUEUE_LIMIT_BYTES,
) -> DataFrame:
    """Count the records that `entered`, `departed` and are `waiting` in each stage's queue, per hour with activity.

    A record is enqueued when first created and dequeued at its first attempt, but no earlier than its enqueue time.
    """
    records = (
        events.filter(is_attempt() | (col("route") == FILES))
        .groupBy("record_id")
        .agg(
            _first_creation_event("stage", "size_bytes").alias("made"),
            F.min(when(is_attempt(), col("event_time"))).alias("taken"),
        )
        .dropna(subset=["made"])
    )
    dequeued_at = when(col("taken").isNotNull(), greatest("taken", "made.event_time"))
    queue_events = records.select(
        "made.stage",
        coalesce("made.size_bytes", lit(0)).alias("size"),
        posexplode(array("made.event_time", dequeued_at)).alias("leaving", "at"),
    ).dropna(subset=["at"])
    is_dequeue = col("leaving") == 1
    hourly_totals = queue_events.groupBy(
        "stage", utc_hour("at").alias("hour_start")
    ).agg(
        count_if(~is_dequeue).alias("entered"),
        count_if(is_dequeue).alias("departed"),
        F.sum(when(is_dequeue, -col("size")).otherwise(col("size"))).alias("net_bytes"),
    )
    # Window partitions are small: each stage has one row per hour, regardless of record volume.
    cumulative_window = (
        Window.partitionBy("stage")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    backlog = hourly_totals.withColumns(
        {
            "waiting": F.sum(col("entered") - col("departed")).over(cumulative_window),
            "waiting_bytes": F.sum("net_bytes").over(cumulative_window),
        }
    )
    at_limit = (col("waiting") >= limit_records) | (col("waiting_bytes") >= limit_bytes)
    return backlog.withColumn("at_limit", at_limit).drop("net_bytes")
