"""Write the routing log for stored records, in the schema that the reports and live views expect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    current_timestamp,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from scanloom.operators.records import (
    CHILD_ROUTES,
    FAILURE,
    FILES,
    ORIGINAL,
    SUCCESS,
    numeric_id,
    record_source,
)
from scanloom.sinks.table import Table


def _column_or_null(records: DataFrame, name: str, data_type: str) -> Column:
    return col(name) if name in records.columns else lit(None).cast(data_type)


def route_events(records: DataFrame) -> DataFrame:
    """Build routing events from each record's `calls` history, which includes the calls on its ancestors.

    Each call yields one event for its input and one for each child. The output has the columns of the `route_events`
    table, plus the input file's `path` and a `page_no`, which is 0 for the input file itself. IDs are hashes: record
    IDs are stable across runs, while a repeated call gets a new call ID.
    """
    size_bytes = coalesce(
        octet_length("content"),
        octet_length(_column_or_null(records, "text", "string")),
    ).cast("bigint")
    calls = records.select(
        struct(
            "file_id", "filename", size_bytes.alias("size_bytes"), "route", "error"
        ).alias("record"),
        record_source(records).alias("source"),
        _column_or_null(records, "path", "string").alias("path"),
        _column_or_null(records, "page_no", "int").alias("page_no"),
        "calls",
        posexplode("calls").alias("step", "call"),
    )
    call = col("call")
    record = col("record")
    next_call = get("calls", col("step") + 1)
    has_child = next_call.isNotNull() | record.route.isin(*CHILD_ROUTES)
    # A step updated the record in place if the next call has the same `file_id`.
    is_in_place = coalesce(next_call.file_id == call.file_id, lit(False))
    child_flags = when(has_child & ~is_in_place, lit([False, True])).otherwise(
        lit([False])
    )
    is_child = col("is_child")

    def get_event_field(field: str) -> Column:
        child_value = when(next_call.isNotNull(), next_call[field]).otherwise(
            record[field]
        )
        return when(is_child, child_value).otherwise(call[field]).alias(field)

    route = (
        when(is_in_place, SUCCESS)
        .when(is_child & next_call.isNotNull(), FILES)
        .when(~is_child & has_child, ORIGINAL)
        .otherwise(record.route)
    )
    call_id = numeric_id(call.file_id, call.stage, call.ended_at)
    events = calls.withColumn("is_child", explode(child_flags)).select(
        numeric_id(call_id, get_event_field("file_id")).alias("event_id"),
        call_id.alias("call_id"),
        call.ended_at.alias("event_time"),
        current_timestamp().alias("logged_at"),
        call.stage.alias("stage"),
        route.alias("route"),
        numeric_id(get_event_field("file_id")).alias("record_id"),
        when(is_child, numeric_id(call.file_id)).alias("parent_id"),
        get_event_field("filename"),
        "source",
        call.worker.alias("worker"),
        get_event_field("size_bytes"),
        when(~is_child, call.duration_ms).alias("duration_ms"),
        when(route == FAILURE, record.error.dropFields("stage")).alias("error"),
        "path",
        coalesce(
            when(get_event_field("file_id") != col("calls")[0].file_id, col("page_no")),
            lit(0),
        ).alias("page_no"),
    )
    # Deduplicate because every page of a document carries the same split call in its history.
    return events.distinct()


def log_routes(records: DataFrame, path: str) -> Table:
    """Append the `route_events` of stored records to the log at `path`, skipping events that are already logged.

    The append is idempotent, so jobs that read each other's output can share a log, and restarts add no duplicates.
    """
    log_table = Table(records.sparkSession, path)
    events = route_events(records)
    if log_table.exists():
        min_event_micros = records.agg(
            F.min(unix_micros(array_min("calls.ended_at")))
        ).first()[0]
        existing_events = log_table.read().filter(
            col("event_time") >= timestamp_micros(lit(min_event_micros or 0))
        )
        events = events.join(existing_events, "event_id", "anti")
    log_table.append(events)
    return log_table
