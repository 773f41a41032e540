"""Write rows as plain files directly from the executors."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    encode,
    get,
    left,
    lit,
    octet_length,
    sha2,
    when,
)

from scanloom.filesystem import resolve_folder_uri, open_folder
from scanloom.functions.times import utc_date
from scanloom.operators.records import OCR

MAX_NAME_BYTES = 255


def _write_atomically(fs: arrow_fs.FileSystem, target: str, content: bytes) -> None:
    if fs.get_file_info(target).type != arrow_fs.FileType.NotFound:
        with fs.open_input_file(target) as existing:
            if existing.read() != content:
                raise FileExistsError(f"{target} exists with other content")
        return
    temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, target)


def write_files(files: DataFrame, output_dir: str) -> int:
    """Write each row's `content` to its relative `path` under `output_dir`, and return the row count.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial write. Existing
    files with identical content are skipped, making task retries and reruns idempotent. Different content is an error.
    """
    uri = resolve_folder_uri(files.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(uri)
        for batch in batches:
            paths = batch["path"].to_pylist()
            if any({"", ".", ".."} & set(path.split("/")) for path in paths):
                raise ValueError("A path must be relative and stay inside the folder")
            for parent_dir in set(map(posixpath.dirname, paths)):
                fs.create_dir(posixpath.join(root, parent_dir).rstrip("/"))
            for path, content in zip(paths, batch["content"], strict=True):
                _write_atomically(fs, f"{root}/{path}", content.as_py())
            yield pa.record_batch({"files": [batch.num_rows]})

    fs, root = open_folder(uri)
    fs.create_dir(root)
    batch_counts = files.select("path", "content").mapInArrow(
        write_partition, "files bigint"
    )
    return batch_counts.agg(F.sum("files")).first()[0] or 0


def _safe_filename(name: Column, fallback: Column | str) -> Column:
    """Return `name` if it is a valid filename, otherwise `<fallback>.txt`."""
    is_valid = ~name.rlike(r"[/\x00]") & (octet_length(name) <= MAX_NAME_BYTES)
    return when(is_valid, name).otherwise(concat(fallback, lit(".txt")))


def text_file_path() -> Column:
    """Build the path `<day>/<text_id>_<filename>` for a row of the page archive."""
    return concat_ws(
        "/",
        utc_date("finished_at"),
        _safe_filename(concat_ws("_", "text_id", "filename"), "text_id"),
    )


def page_file_path() -> Column:
    """Build the path `<hash prefix>/<hash>/<filename>` for an OCR record, using the hash of its input file's ID."""
    document_hash = sha2(get("lineage", 0)["file_id"], 256)
    return concat_ws(
        "/",
        left(document_hash, lit(2)),
        document_hash,
        _safe_filename(col("filename"), "file_id"),
    )


def _to_text_files(texts: DataFrame, path: Column) -> DataFrame:
    return texts.filter(col("text").isNotNull()).select(
        path.alias("path"), encode("text", "UTF-8").alias("content")
    )


def export_text_files(texts: DataFrame, output_dir: str) -> int:
    """Write each archived text as a UTF-8 file at its `text_file_path`, skipping null texts and duplicates."""
    return write_files(_to_text_files(texts, text_file_path()).distinct(), output_dir)


def export_page_files(records: DataFrame, output_dir: str) -> int:
    """Write the text of each record on route `ocr` as a UTF-8 file at its `page_file_path`."""
    return write_files(
        _to_text_files(records.filter(col("route") == OCR), page_file_path()),
        output_dir,
    )
