"""File utilities for any file system that Spark can read and write."""

from collections.abc import Iterable, Iterator, Sequence

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.{class_name}")


def get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _entries(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return (
        fs.listStatus(
            hadoop_path, _get_jvm_class(spark, "hadoop.fs.GlobFilter")(pattern)
        )
        if fs.exists(hadoop_path)
        else []
    )


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names matching a glob in a metadata folder, or an empty list if the folder doesn't exist."""
    return sorted(
        entry.getPath().getName() for entry in _entries(spark, folder, pattern)
    )


def count_folder_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries in a folder without fetching each name from the JVM."""
    return len(_entries(spark, folder, "*"))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_sizes(
    spark: SparkSession, folder: str, subpaths: Sequence[str] = ("",)
) -> dict[str, int]:
    """Return file sizes under `subpaths`, keyed by relative path. Like Spark, skip nested `_*` and `.*` entries."""
    fs, _ = get_fs_and_path(spark, folder)
    path_class = _get_jvm_class(spark, "hadoop.fs.Path")

    def walk(relative_path: str, status) -> Iterator[tuple[str, int]]:
        if status.isFile():
            yield relative_path, status.getLen()
            return
        for child in fs.listStatus(status.getPath()):
            if not (child_name := child.getPath().getName()).startswith(("_", ".")):
                yield from walk(f"{relative_path}/{child_name}".lstrip("/"), child)

    return dict(
        entry
        for subpath in subpaths
        for entry in walk(subpath, fs.getFileStatus(path_class(f"{folder}/{subpath}")))
    )


def move_all(
    spark: SparkSession, folder: str, moves: Iterable[tuple[str, str]]
) -> None:
    """Rename files within a folder, in order. Moves whose target exists are skipped, so the call is idempotent."""
    fs, _ = get_fs_and_path(spark, folder)
    path_class = _get_jvm_class(spark, "hadoop.fs.Path")
    for source_name, target_name in moves:
        target = path_class(f"{folder}/{target_name}")
        if not fs.exists(target):
            fs.mkdirs(target.getParent())
            if not fs.rename(
                path_class(f"{folder}/{source_name}"), target
            ) and not fs.exists(target):
                raise OSError(f"Can't move {source_name} to {target_name} in {folder}")


def create_small_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a new file, raising an error if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return _get_jvm_class(spark, "commons.io.IOUtils").toString(stream, "UTF-8")
    finally:
        stream.close()


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, which resolves to the same location in every task."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def open_folder(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Open a `resolve_folder_uri` result in a task, returning its file system and path without a trailing slash."""
    fs, root = arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs, root.rstrip("/")
