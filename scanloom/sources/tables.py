"""Schemas and readers for the ingestion service's tables, stored as `<name>.parquet` in a data directory."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scanloom.filesystem import open_folder

log = logging.getLogger(__name__)

FILES = "path string, modification_time timestamp, length bigint, content binary"
DELIVERIES_SCHEMA = f"arrival_id bigint, {FILES}, seen_at timestamp"
TEXT_FILES_SCHEMA = "file_name string, body string"

SCHEMAS = {
    "inbox_files": FILES,
    "inbox_arrivals": DELIVERIES_SCHEMA,
    "page_images": (
        "file_id string, filename string, content binary, mime_type string, attributes map<string,string>, "
        "queued_at timestamp"
    ),
    "page_texts": (
        "text_id bigint, document_id bigint, filename string, source string, page_no int, page_count int, "
        "language string, text string, finished_at timestamp"
    ),
    "route_events": (
        "event_id bigint, call_id bigint, event_time timestamp, logged_at timestamp, stage string, route string, "
        "record_id bigint, parent_id bigint, filename string, source string, worker string, size_bytes bigint, "
        "duration_ms bigint, error struct<code:string,message:string>"
    ),
    "language_samples": "sample_id bigint, lang string, text string",
    "profile_files": TEXT_FILES_SCHEMA,
    "lookup_files": TEXT_FILES_SCHEMA,
    "language_codes": "iso1 string, iso3 string, supported boolean",
    "language_packs": "code string",
    "mime_types": "extension string, mime_type string, canonical_extension string",
    "documents": "doc_id bigint, text string",
}

# Below this many uncompressed bytes per task, startup and small-file overhead outweigh the added parallelism.
MIN_TASK_BYTES = 600 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def count_scan_tasks(df: DataFrame) -> int:
    """Return the number of scan tasks, which grows with the table's size, without reading any rows."""
    return df.rdd.getNumPartitions()


def _row_group_sizes(uri: str) -> list[int]:
    filesystem, path = open_folder(uri)
    footer = pq.read_metadata(path, filesystem=filesystem)
    return [
        footer.row_group(index).total_byte_size
        for index in range(footer.num_row_groups)
    ]


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a Parquet table for expensive per-row work, but only if that at least doubles parallelism.

    Each row group is read by one task, however Spark splits the file. Footers are read only if there are few files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = count_scan_tasks(df)
    if num_tasks >= 2 * cores or len(files := df.inputFiles()) > cores // 2:
        return df
    try:
        row_group_sizes = [size for uri in files for size in _row_group_sizes(uri)]
    except (OSError, pa.ArrowException) as exc:
        # Spark supports more filesystems than Arrow, and skipping the repartition doesn't affect the result.
        log.warning(
            "A small table is read without spreading it, since its footers are out of reach: %s",
            exc,
        )
        return df
    active_tasks = min(num_tasks, len(row_group_sizes))
    target_tasks = min(cores, sum(row_group_sizes) // MIN_TASK_BYTES)
    return df.repartition(target_tasks) if 0 < 2 * active_tasks <= target_tasks else df


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, name))
