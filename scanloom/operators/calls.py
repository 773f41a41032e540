"""Call a backend or a user's script once per record, so that an exception fails only that record."""

import socket
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from scanloom.operators.attributes import merge_attributes
from scanloom.operators.records import (
    as_records,
    build_error,
    is_in_flight,
    track_call,
    route_in_place,
)
from scanloom.session import filter_unset_settings

# Maximum number of backend instances cached per task, such as OCR engines with different language packs.
STARTED_BACKENDS = 8
# A rendered page can be a thousand times the size of its PDF, so results are returned to Spark in chunks of this size.
PORTION_BYTES = 1 << 20
# A Python worker holds several copies of a batch, as input and as output, and retains that memory for later tasks.
CALL_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class _CallResult(NamedTuple):
    """A call's return value or error message, with its timing."""

    value: object
    message: str | None
    ended_micros: int
    duration_ms: int


def _format_exception(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()


def _try_call(function: Callable, inputs: Sequence) -> _CallResult:
    start_ns = time.monotonic_ns()
    try:
        value = function(*inputs)
        message = "TypeError: the call returned nothing" if value is None else None
    except MemoryError:
        raise
    except Exception as exc:
        value, message = None, _format_exception(exc)
    return _CallResult(
        value,
        message,
        time.time_ns() // 1000,
        (time.monotonic_ns() - start_ns) // 1_000_000,
    )


def _call_rows(
    batch: pa.StructArray, start: Callable[..., Callable], setting_count: int
) -> Iterator[_CallResult]:
    """Process rows grouped by their settings, and yield the results in input order as soon as they are available."""
    rows_by_settings, buffered_results, next_row = defaultdict(list), {}, 0
    fields = batch.flatten()
    settings = [field.to_pylist() for field in fields[:setting_count]]
    arguments = fields[setting_count:]
    for row, (should_call, *row_settings) in enumerate(
        zip(batch.is_valid().to_pylist(), *settings, strict=True)
    ):
        if should_call:
            rows_by_settings[tuple(row_settings)].append(row)
        else:
            buffered_results[row] = _CallResult(None, None, time.time_ns() // 1000, 0)
    for row_settings, rows in rows_by_settings.items():
        function = start(*row_settings)
        for row in rows:
            buffered_results[row] = _try_call(
                function,
                [field[row].as_py(maps_as_pydicts="lossy") for field in arguments],
            )
            while next_row in buffered_results:
                yield buffered_results.pop(next_row)
                next_row += 1
    yield from (buffered_results[row] for row in range(next_row, len(batch)))


def _size(value: object) -> int:
    if isinstance(value, (bytes, str)):
        return len(value)
    if isinstance(value, (list, tuple, dict)):
        return sum(map(_size, value.values() if isinstance(value, dict) else value))
    return 0


def _in_portions(results: Iterable[_CallResult]) -> Iterator[list[_CallResult]]:
    chunk, chunk_size = [], 0
    for result in results:
        chunk.append(result)
        chunk_size += _size(result.value)
        if chunk_size >= PORTION_BYTES:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _to_struct_array(
    results: list[_CallResult], value_type: pa.DataType
) -> pa.StructArray:
    values, messages, end_times, durations = map(list, zip(*results, strict=True))
    try:
        array = pa.array(values, value_type)
    except (pa.ArrowException, ValueError, TypeError, OverflowError):
        for row, value in enumerate(values):
            try:
                pa.scalar(value, value_type)
            except (pa.ArrowException, ValueError, TypeError, OverflowError) as exc:
                values[row], messages[row] = None, _format_exception(exc)
        array = pa.array(values, value_type)
    fields = {
        "value": array,
        "message": pa.array(messages, pa.string()),
        "ended_at": pa.array(end_times, pa.timestamp("us", "UTC")),
        "duration_ms": pa.array(durations, pa.int64()),
        "worker": pa.repeat(socket.gethostname(), len(array)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def prepare_for_backend_calls(rows: DataFrame) -> DataFrame:
    """Convert the rows to records for `call_backend`, and apply any `CALL_SETTINGS` not already set on the session."""
    for key, value in filter_unset_settings(rows.sparkSession, CALL_SETTINGS).items():
        rows.sparkSession.conf.set(key, value)
    return as_records(rows)


def call_backend(
    backend: Callable[..., Callable],
    returns: str,
    condition: Column,
    arguments: Sequence[Column | str],
    settings: Sequence[Column | str] = (),
) -> Column:
    """Call `backend(*settings)(*arguments)` once per row matching `condition`, and return `struct<value, message>`.

    `message` describes the exception, or a result that doesn't match `returns`; both fields are null for skipped rows.
    The fields `ended_at`, `duration_ms` and `worker` record when and where each row was processed.
    Only the arguments of matching rows are sent to Python. Rows with equal settings are processed consecutively, to
    minimize backend initializations.
    """
    value_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(value_type)
    setting_count = len(settings)

    def call(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_backend = lru_cache(STARTED_BACKENDS)(backend)
        for batch in batches:
            for chunk in _in_portions(_call_rows(batch, cached_backend, setting_count)):
                yield _to_struct_array(chunk, arrow_type)

    metadata_fields = StructType.fromDDL(
        "message string, ended_at timestamp, duration_ms bigint, worker string"
    )
    result_schema = StructType([StructField("value", value_type), *metadata_fields])
    columns = [
        col(column) if isinstance(column, str) else column
        for column in (*settings, *arguments)
    ]
    inputs = struct(
        *(column.alias(f"input{index}") for index, column in enumerate(columns))
    )
    # Declared non-deterministic so that the optimizer never copies the call into a filter.
    return arrow_udf(call, result_schema).asNondeterministic()(when(condition, inputs))


def apply_script(
    records: DataFrame, script: Callable[[bytes | None, dict], dict], schema: str
) -> DataFrame:
    """Run `script(content, attributes)` on each record, and route it to `success` or, if it raises, to `failure`.

    The script returns a dict with the fields of `schema`, which become columns. A field named `attributes` is merged
    into the record's attributes instead of replacing them. A failed record keeps its attributes and has null fields.
    """
    output_schema = StructType.fromDDL(schema)

    def create_backend():
        return lambda content, attributes: script(content, attributes or {})

    result = call_backend(
        create_backend,
        output_schema.simpleString(),
        is_in_flight(),
        ["content", "attributes"],
    )
    columns = {name: col("_call.value").getField(name) for name in output_schema.names}
    if "attributes" in columns:
        updates = columns["attributes"]
        columns["attributes"] = when(
            updates.isNotNull(), merge_attributes(updates)
        ).otherwise(col("attributes"))
    error = build_error("script", "script_error", col("_call.message"))
    processed = track_call(
        prepare_for_backend_calls(records).withColumn("_call", result), "script"
    )
    return route_in_place(processed, "script", error, columns).drop("_call")
