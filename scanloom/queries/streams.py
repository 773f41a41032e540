"""Queries that replay archived tables through the streaming jobs, with a stop and restart mid-stream."""

import re
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scanloom.backends import stand_ins
from scanloom.operators.options import OcrOptions
from scanloom.operators.records import ORIGINAL
from scanloom.plans.ocr_runs import OcrJob
from scanloom.plans.page_text import PageTextFlow, page_outcomes
from scanloom.queries.pages import PAGE_TEXT_COLUMNS
from scanloom.queries.shared_sql import EVENTS_SQL
from scanloom.queries.site import load_site_languages
from scanloom.scratch import new_scratch_path
from scanloom.sinks.table import Table
from scanloom.sources.tables import read_table
from scanloom.streaming import intake, monitoring, settling
from scanloom.streaming.replay import replay

# Arrival timestamp column for each table.
ARRIVAL_TIMES = {
    "inbox_arrivals": "seen_at",
    "page_images": "queued_at",
    "page_texts": "finished_at",
    "route_events": "logged_at",
}


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[..., StreamingQuery],
    **arguments,
) -> str:
    """Replay a table through a streaming job and return the output directory."""
    output_path = new_scratch_path(spark, "stream")
    replay(
        read_table(spark, data_dir, table),
        ARRIVAL_TIMES[table],
        lambda df: job(df, output_path, **arguments),
    )
    return output_path


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each non-hidden file arrival exactly once."""
    files = Table(
        spark,
        f"{_replay_table(spark, data_dir, 'inbox_arrivals', intake.stream_file_intake)}/files",
    ).read()
    return files.select(
        "arrival_id",
        "path",
        "filename",
        "modification_time",
        "length",
        "content_sha256",
    )


STREAM_FILE_INTAKE_SQL = """
SELECT DISTINCT arrival_id, path, string_split(path, '/')[-1] AS filename, modification_time, length,
       sha256(content) AS content_sha256
FROM inbox_arrivals WHERE left(filename, 1) NOT IN ('', '.')"""


def stream_settled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest non-hidden files once they are 24 hours old, unless overwritten first, and return each arrival's status."""
    output_path = _replay_table(
        spark,
        data_dir,
        "inbox_arrivals",
        settling.stream_settled_files,
        min_age=timedelta(hours=24),
    )
    return settling.read_delivery_status(spark, output_path)


STREAM_SETTLED_FILES_SQL = """
WITH deliveries AS (
    SELECT *, greatest(seen_at, modification_time + INTERVAL 24 HOURS) AS due_at,
           lead(seen_at) OVER (PARTITION BY path ORDER BY seen_at, arrival_id) AS next_seen_at
    FROM (SELECT DISTINCT * FROM inbox_arrivals) WHERE left(string_split(path, '/')[-1], 1) NOT IN ('', '.'))
SELECT arrival_id, path, due_at,
       CASE WHEN next_seen_at < due_at THEN 'overwritten'
            WHEN due_at <= (SELECT max(seen_at) FROM inbox_arrivals) THEN 'taken' ELSE 'waiting' END AS status,
       CASE WHEN next_seen_at < due_at THEN NULL
            WHEN due_at <= (SELECT max(seen_at) FROM inbox_arrivals) THEN sha256(content) END AS content_sha256
FROM deliveries"""


def _describe_revisions(content: bytes | None, _attributes: dict) -> dict:
    header = re.match(rb"%PDF-([0-9]\.[0-9])", content or b"")
    if not header or b"%%EOF" not in content:
        raise ValueError("the content is not a whole PDF")
    return {
        "attributes": {
            "pdf.version": header[1].decode(),
            "pdf.revisions": str(content.count(b"%%EOF")),
        }
    }


def stream_apply_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script that extracts each PDF's version and revision count. Other files fail without stopping the job."""
    script_kwargs = {
        "script": _describe_revisions,
        "schema": "attributes map<string,string>",
    }
    records = Table(
        spark,
        f"{_replay_table(spark, data_dir, 'inbox_arrivals', intake.stream_script, **script_kwargs)}/records",
    )
    return records.read().select(
        "arrival_id",
        "path",
        "route",
        col("attributes")["pdf.version"].alias("version"),
        col("attributes")["pdf.revisions"].cast("int").alias("revisions"),
        col("error.message").alias("error_message"),
    )


def stream_attribute_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the metadata attributes of each PDF as it arrives."""
    log = Table(
        spark,
        f"{_replay_table(spark, data_dir, 'inbox_arrivals', intake.stream_attribute_log)}/log",
    ).read()
    return log.select("arrival_id", "attribute", "path", "route", "value")


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest metadata for each path, handling late, duplicate and out-of-order arrivals."""
    catalog = intake.catalog_table(
        spark, _replay_table(spark, data_dir, "inbox_arrivals", intake.stream_catalog)
    ).read()
    version_columns = ("path", "arrival_id", "modification_time", "length", "route")
    return catalog.select(
        *version_columns,
        col("error.code").alias("error_code"),
        "page_count",
        "title",
        "created_at",
    )


def stream_pdf_to_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, rasterize and OCR each PDF as it arrives."""
    flow = PageTextFlow(stand_ins.STAND_INS, load_site_languages(spark, data_dir))
    pages = Table(
        spark,
        f"{_replay_table(spark, data_dir, 'inbox_arrivals', intake.stream_page_text, flow=flow)}/pages",
    )
    return page_outcomes(pages.read()).select("arrival_id", *PAGE_TEXT_COLUMNS)


def stream_ocr_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on images as they are queued, detecting the language from the filename if it has no language tag."""
    options = OcrOptions(language_mode="regexORtextdetection")
    job = OcrJob(
        stand_ins.recognizer,
        load_site_languages(spark, data_dir, detecting=True),
        options,
    )
    records = Table(
        spark,
        f"{_replay_table(spark, data_dir, 'page_images', intake.stream_ocr, ocr=job)}/records",
    ).read()
    return records.filter(col("route") != ORIGINAL).select(
        "source_id",
        "route",
        col("error.code").alias("error_code"),
        "filename",
        "language",
        "language_origin",
        "text",
    )


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly record counts per stage and route, assigning late rows to their event-time hour."""
    output_path = _replay_table(
        spark, data_dir, "route_events", monitoring.stream_route_counts
    )
    return monitoring.counts_table(spark, output_path).read()


STREAM_ROUTE_COUNTS_SQL = f"""
WITH {EVENTS_SQL}
SELECT to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start, stage, route, count(*) AS records,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(event_time) > 3600000000) AS late_records
FROM events GROUP BY 1, 2, 3"""


def stream_document_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which documents are complete and which are still missing pages."""
    output_path = _replay_table(
        spark, data_dir, "page_texts", monitoring.stream_document_completion
    )
    return monitoring.status_table(spark, output_path).read().drop("batch")


STREAM_DOCUMENT_COMPLETION_SQL = """
WITH pages AS (
    SELECT document_id, page_no, min(finished_at) AS first_seen,
           max(max(page_count)) OVER (PARTITION BY document_id) AS stated
    FROM page_texts WHERE document_id IS NOT NULL GROUP BY document_id, page_no),
documents AS (
    SELECT document_id, stated AS page_count, count(*) FILTER (page_no BETWEEN 1 AND stated) AS pages_seen,
           max(first_seen) FILTER (page_no BETWEEN 1 AND stated) AS last_seen
    FROM pages GROUP BY document_id, stated)
SELECT document_id, page_count, pages_seen,
       if(page_count >= 1 AND pages_seen = page_count, 'complete', 'waiting') AS status,
       if(status = 'complete', last_seen, NULL) AS completed_at
FROM documents"""


def stream_queue_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new page or image to the calls that process it, to measure the delay between stages."""
    output_path = _replay_table(
        spark, data_dir, "route_events", monitoring.stream_queue_waits
    )
    return Table(spark, f"{output_path}/waits").read()


STREAM_QUEUE_WAITS_SQL = f"""
WITH {EVENTS_SQL},
timely AS (SELECT *, epoch_us(event_time) AS micros FROM events WHERE abs(epoch_us(logged_at) - micros) <= 86400e6)
SELECT made.event_id AS made_event_id, attempt.event_id AS attempt_event_id, record_id, made.stage AS from_stage,
       attempt.stage AS to_stage, attempt.route, floor((attempt.micros - made.micros) / 1000)::BIGINT AS delay_ms
FROM timely made JOIN timely attempt USING (record_id)
WHERE made.route = 'files' AND attempt.route IN ('success', 'original', 'failure')
  AND attempt.micros - made.micros BETWEEN -300e6 AND 86400e6"""
