"""Read a directory tree into a DataFrame with one row per file.

Spark's `binaryFile` source silently skips empty files and names that start with `_` or `.`. Ingestion must account for
every file, so this module lists the tree in Spark tasks, one level at a time, and then reads the files.
"""

import os
import stat
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_valid_utf8, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from scanloom.filesystem import resolve_folder_uri, open_folder
from scanloom.functions.names import file_name, is_visible
from scanloom.scratch import materialize

BATCH_ENTRIES = 10_000
# The task that lists a directory stats this many entries itself. The rest are distributed across all cores.
OWN_NAMES = 10_000
BATCH_BYTES = 64 << 20
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, expressed as additional bytes read.
OPEN_COST_BYTES = 64 << 10

_ENTRY = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "micros": pa.int64(),
        "length": pa.int64(),
        "unknown": pa.binary(),
    }
)
_Entry = tuple[str, bool, int | None, int | None, bytes | None]


def _stat_local_path(path: bytes) -> Iterator[_Entry]:
    """Yield a path's metadata if it still exists. Directory symlinks are skipped to avoid cycles."""
    try:
        file_stat = os.lstat(path)
        is_folder = stat.S_ISDIR(file_stat.st_mode)
        file_stat = os.stat(path) if stat.S_ISLNK(file_stat.st_mode) else file_stat
    except FileNotFoundError:
        return
    if is_folder or stat.S_ISREG(file_stat.st_mode):
        yield path.decode(
            errors="backslashreplace"
        ), is_folder, file_stat.st_mtime_ns // 1000, file_stat.st_size, None


def _list_local_entries(folder: str, stat_limit: int) -> Iterator[_Entry]:
    with os.scandir(folder.encode() or b"/") as entries:
        for entry in islice(entries, stat_limit):
            yield from _stat_local_path(entry.path)
        yield from ((folder, False, None, None, entry.path) for entry in entries)


def _entries(
    filesystem: arrow_fs.FileSystem, folder: str, stat_limit: int
) -> Iterator[_Entry]:
    """Yield a directory's immediate files and subdirectories.

    On a mounted filesystem, entries are listed lazily to bound memory use. Fetching size and modification time costs
    one request per entry, so entries beyond the first `stat_limit` are deferred as `unknown`.
    """
    if isinstance(filesystem, arrow_fs.LocalFileSystem):
        yield from _list_local_entries(folder, stat_limit)
        return
    for info in filesystem.get_file_info(arrow_fs.FileSelector(folder)):
        if info.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory):
            yield info.path, not info.is_file, (
                info.mtime_ns or 0
            ) // 1000, info.size, None


def _list_level(pending: DataFrame, uri: str, stat_limit: int) -> DataFrame:
    """List each pending directory and stat each deferred (`unknown`) path."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)

        def list_or_stat(folder: str, deferred_path: bytes | None) -> Iterator[_Entry]:
            return (
                _stat_local_path(deferred_path)
                if deferred_path
                else _entries(filesystem, f"{root}/{folder}".rstrip("/"), stat_limit)
            )

        entries = (
            (path[len(root) + 1 :], *metadata)
            for batch in batches
            for row in batch.to_pylist()
            for path, *metadata in list_or_stat(row["path"], row["unknown"])
        )
        while rows := list(islice(entries, BATCH_ENTRIES)):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_ENTRY)

    return pending.select("path", "unknown").mapInArrow(
        list_partition, from_arrow_schema(_ENTRY)
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List each file's `path` (relative to `folder`), `modification_time` and `length` without opening it.

    The listing is materialized so that a retried task sees the same files even if the directory has since changed.
    Non-UTF-8 file names are escaped. The escaped paths cannot be read, so those files are reported as failures.
    """
    uri = resolve_folder_uri(spark, folder)
    is_pending = col("unknown").isNotNull() | (col("is_folder") & recursive)
    levels = []
    pending = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "CAST(NULL AS binary) AS unknown"
    )
    while True:
        observation = Observation()
        level = _list_level(pending, uri, OWN_NAMES).observe(
            observation, count_if(is_pending).alias("pending")
        )
        levels.append(materialize(level, "listing"))
        if not observation.get["pending"]:
            break
        num_partitions = min(
            observation.get["pending"], spark.sparkContext.defaultParallelism
        )
        pending = (
            levels[-1].where(is_pending).repartition(num_partitions, "path", "unknown")
        )
    files = reduce(DataFrame.unionByName, levels).where(~col("is_folder") & ~is_pending)
    return files.select(
        "path", timestamp_micros("micros").alias("modification_time"), "length"
    )


def _read_file(filesystem: arrow_fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None


def _has_changed(
    filesystem: arrow_fs.FileSystem, path: str, listing: pa.RecordBatch
) -> bool:
    info = filesystem.get_file_info(path)
    version = listing["modification_time"][0].value, listing["length"][0].as_py()
    # Some stores report second-precision timestamps for a single file, but higher precision in a listing.
    micros = (info.mtime_ns or 0) // 1000
    return info.is_file and (
        info.size != version[1]
        or micros not in (version[0], version[0] - version[0] % 1_000_000)
    )


def with_contents(
    listing: DataFrame, folder: str, num_partitions: int, skip_changed: bool = False
) -> DataFrame:
    """Add `content` to a batch or streaming file listing. It is null if the file is missing or access is denied.

    Other errors, such as unreachable storage, fail the task so that Spark retries it. `skip_changed` drops files
    modified since they were listed, and is intended for callers that will list the directory again.
    """
    uri = resolve_folder_uri(listing.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(uri)
        for batch in batches:
            indices, contents, buffered_bytes = [], [], 0
            for index, path in enumerate(batch["path"].to_pylist()):
                content = _read_file(filesystem, f"{root}/{path}")
                if not (
                    skip_changed
                    and _has_changed(filesystem, f"{root}/{path}", batch[index:])
                ):
                    indices.append(index)
                    contents.append(content)
                    buffered_bytes += len(content or b"")
                if indices and (
                    buffered_bytes >= BATCH_BYTES or index + 1 == batch.num_rows
                ):
                    yield batch.take(indices).append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    indices, contents, buffered_bytes = [], [], 0

    schema = listing.withColumn("content", lit(None).cast("binary")).schema
    return listing.repartition(num_partitions, "path").mapInArrow(
        read_partition, schema
    )


def read_contents(listing: DataFrame, folder: str) -> DataFrame:
    """Call `with_contents` with a partition count based on the total `length`. Filter the listing first."""
    estimated_bytes = (
        listing.agg(F.sum(col("length") + OPEN_COST_BYTES)).first()[0] or 0
    )
    return with_contents(
        listing,
        folder,
        max(
            listing.sparkSession.sparkContext.defaultParallelism,
            estimated_bytes // TASK_BYTES,
        ),
    )


def scan_files(
    spark: SparkSession,
    folder: str,
    recursive: bool = True,
    where: Column | None = None,
) -> DataFrame:
    """List a directory and read only the files that match `where`. By default, hidden files are excluded."""
    listing = list_files(spark, folder, recursive)
    return read_contents(
        listing.where(is_visible("path") if where is None else where), folder
    )


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's top-level files, such as lookups or language profiles, as `file_name` and UTF-8 `body`."""
    body = make_valid_utf8(col("content").cast("string"))
    return scan_files(spark, folder, recursive=False).select(
        file_name("path").alias("file_name"), body.alias("body")
    )
