"""Schema, routing, ids and lineage for file records.

A stage never drops a record; it assigns it a route. The route is just a column, so one pass computes all routes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    posexplode,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from scanloom.functions.names import file_name, top_folder
from scanloom.functions.text import as_column

SUCCESS = "success"
FILES = "files"
OCR = "ocr"
ORIGINAL = "original"
FAILURE = "failure"
# A stage assigns each input record one of INPUT_ROUTES, and each derived record one of CHILD_ROUTES.
INPUT_ROUTES = (SUCCESS, ORIGINAL, FAILURE)
CHILD_ROUTES = (FILES, OCR)

RECORD_COLUMNS = {
    "file_id": "string",
    "filename": "string",
    "content": "binary",
    "mime_type": "string",
    "attributes": "map<string,string>",
    "lineage": "array<struct<stage:string,file_id:string,filename:string>>",
    "stage": "string",
    "route": "string",
    "error": "struct<stage:string,code:string,message:string>",
}
CALLS_TYPE = (
    "array<struct<stage:string,file_id:string,filename:string,size_bytes:bigint,"
    "ended_at:timestamp,duration_ms:bigint,worker:string>>"
)

# Temporary columns in `route_outcomes`: a child's 1-based position and its parent's child count.
ORDINAL, SIBLINGS = "_ordinal", "_siblings"


def as_records(df: DataFrame) -> DataFrame:
    """Add any missing record columns as typed nulls."""
    existing = set(df.columns)
    missing = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in RECORD_COLUMNS.items()
        if name not in existing
    ]
    return df.selectExpr("*", *missing) if missing else df


def stable_id(*parts: Column | str) -> Column:
    """Hash the parts into an id that is stable across retries and reruns. The NUL separator cannot occur in a path."""
    return sha2(concat_ws("\x00", *parts), 256)


def file_records(files: DataFrame) -> DataFrame:
    """Convert files to records, deriving the id from `path` and, for deliveries, `arrival_id`."""
    id_columns = [name for name in ("path", "arrival_id") if name in files.columns]
    return as_records(
        files.withColumns(
            {"file_id": stable_id(*id_columns), "filename": file_name("path")}
        )
    )


def is_in_flight() -> Column:
    """Check whether the next stage should process the record. The `failure` and `original` routes are terminal."""
    return F.expr(f"route IS NULL OR route NOT IN ('{ORIGINAL}', '{FAILURE}')")


def build_error(stage: str, code: Column | str, message: Column | str) -> Column:
    """Build the `error` struct for a failed record, or null if the message is null."""
    message = as_column(message)
    error = struct(
        lit(stage).alias("stage"),
        as_column(code).alias("code"),
        message.alias("message"),
    )
    return when(message.isNotNull(), error)


def derive_lineage(stage: str, ordinal: Column) -> dict[str, Column]:
    """Derive a child's `file_id` and `lineage`, appending the parent to the inherited lineage."""
    parent_entry = struct(lit(stage).alias("stage"), "file_id", "filename")
    return {
        "file_id": stable_id("file_id", lit(stage), ordinal),
        "lineage": array_append(
            coalesce("lineage", array().cast(RECORD_COLUMNS["lineage"])), parent_entry
        ),
    }


def with_call_tracking(records: DataFrame) -> DataFrame:
    """Add a `calls` column in which downstream stages record each call's input, end time, duration and worker.

    Children inherit the array, so a stored record has its full call history. Without tracking, a stage's output
    depends only on its input.
    """
    return (
        records
        if "calls" in records.columns
        else records.withColumn("calls", lit(None).cast(CALLS_TYPE))
    )


def track_call(records: DataFrame, stage: str) -> DataFrame:
    """Append `_call` to `calls` for each in-flight record, if tracking was enabled by `with_call_tracking`."""
    if "calls" not in records.columns:
        return records
    size_bytes = octet_length("content").cast("bigint").alias("size_bytes")
    call_fields = ("_call.ended_at", "_call.duration_ms", "_call.worker")
    call = struct(
        lit(stage).alias("stage"), "file_id", "filename", size_bytes, *call_fields
    )
    previous_calls = coalesce("calls", array().cast(CALLS_TYPE))
    return _update_where(
        records, is_in_flight(), {"calls": array_append(previous_calls, call)}
    )


def numeric_id(*parts: Column | str) -> Column:
    """Return a 63-bit hash for tables with integer ids."""
    return shiftrightunsigned(xxhash64(*parts), 1)


def record_source(records: DataFrame) -> Column:
    """Return the top-level folder of `path` (empty at the root), or the `source` attribute if that column is absent."""
    if "path" in records.columns:
        return coalesce(top_folder("path"), lit(""))
    return try_element_at("attributes", lit("source"))


def parent() -> Column:
    """Return the last `lineage` entry: the stage that produced the record, and its input's id and filename."""
    return try_element_at("lineage", lit(-1))


def ancestor(stage: str) -> Column:
    """Return the last `lineage` entry for `stage`, or null if the record did not pass through it."""
    return try_element_at(
        F.filter("lineage", lambda entry: entry["stage"] == stage), lit(-1)
    )


def _update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    existing = set(df.columns)
    updates = {name: when(condition, value) for name, value in values.items()}
    return df.withColumns(
        {
            name: expr.otherwise(col(name)) if name in existing else expr
            for name, expr in updates.items()
        }
    )


def route_in_place(
    records: DataFrame, stage: str, error: Column, columns: Mapping[str, Column]
) -> DataFrame:
    """Finalize a stage that emits no children: set its columns and route each input to `success` or `failure`."""
    route = when(error.isNull(), SUCCESS).otherwise(FAILURE)
    return _update_where(
        records,
        is_in_flight(),
        {**columns, "stage": lit(stage), "route": route, "error": error},
    )


def route_outcomes(
    records: DataFrame,
    stage: str,
    route: str,
    payloads: Column,
    error: Column,
    child_columns: Mapping[str, Column],
    keep_original: bool = True,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Finalize a stage that emits one child record per element of an input's `payloads`.

    A successful input is routed unchanged to `original`, and its children to `route`. An input with an `error` is
    routed to `failure` and has no children. Children inherit every column except those set by `child_columns`, which
    may reference `ORDINAL` and `SIBLINGS`. The temporary columns in `drop_columns` are dropped before the explode, so
    no child carries its siblings' payloads.
    """
    flagged = records.withColumns({"_taken": is_in_flight(), "_error": error})
    succeeded = col("_taken") & col("_error").isNull()
    children = coalesce(when(succeeded, payloads), array().cast("array<binary>"))
    parent_content = (
        col("content") if keep_original else when(~succeeded, col("content"))
    )
    df = flagged.withColumns(
        {SIBLINGS: size(children), "_payloads": concat(array(parent_content), children)}
    )
    inherited_columns = [
        name
        for name in df.columns
        if name not in {"content", "_payloads", *drop_columns}
    ]
    df = df.select(
        *inherited_columns, posexplode("_payloads").alias(ORDINAL, "content")
    )

    is_child = col(ORDINAL) > 0
    if not keep_original:
        df = df.filter(is_child | ~succeeded)
    df = _update_where(
        df, is_child, {**derive_lineage(stage, col(ORDINAL)), **child_columns}
    )
    output_route = when(is_child, route).when(succeeded, ORIGINAL).otherwise(FAILURE)
    df = _update_where(
        df,
        col("_taken"),
        {"stage": lit(stage), "route": output_route, "error": col("_error")},
    )
    return df.drop("_taken", "_error", ORDINAL, SIBLINGS)


def keep_only_failure_content(records: DataFrame) -> DataFrame:
    """Set `content` to null except on failed records, which need it for debugging and replay."""
    return records.withColumn("content", when(col("route") == FAILURE, col("content")))


def route_counts(records: DataFrame) -> DataFrame:
    """Count `records` per `stage` and `route`."""
    return records.groupBy("stage", "route").agg(count("*").alias("records"))


def lineage_steps(records: DataFrame) -> DataFrame:
    """Explode `lineage` to one row per ancestor, oldest first: `step`, `stage`, `ancestor_filename`, `ancestor_id`."""
    exploded = records.select("*", posexplode("lineage").alias("_index", "_ancestor"))
    columns = {
        "step": col("_index") + 1,
        "stage": col("_ancestor.stage"),
        "ancestor_filename": col("_ancestor.filename"),
        "ancestor_id": col("_ancestor.file_id"),
    }
    return exploded.withColumns(columns).drop("_index", "_ancestor", "lineage")
