"""Streaming jobs that ingest, log, catalog and run OCR on files as they are delivered.

Rows with the same `arrival_id` are one delivery, however far apart they arrive. Late data is never dropped, so there
is no watermark: the state store holds a small key per delivery and no file content.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2
from pyspark.sql.streaming import StreamingQuery

from scanloom.backends import Parser
from scanloom.functions.names import is_visible
from scanloom.operators.calls import apply_script
from scanloom.operators.catalog import FIELDS, pdf_catalog
from scanloom.operators.groups import latest_per_group
from scanloom.operators.records import file_records
from scanloom.operators.versions import VERSION_COLUMNS
from scanloom.plans.attribute_log import attribute_log, catalog_visible_files
from scanloom.plans.ocr_runs import OcrJob
from scanloom.plans.page_text import PageTextFlow
from scanloom.sinks.routes import routed_table
from scanloom.sinks.table import Table
from scanloom.streaming.changes import ChangeLog
from scanloom.streaming.copies import deduplicate_stream
from scanloom.streaming.runner import KeepRunning, start_stream


def _deduplicate_visible_deliveries(deliveries: DataFrame) -> DataFrame:
    # Include the path in the key so that an `arrival_id` hash collision doesn't merge two different files.
    return deduplicate_stream(
        deliveries.filter(is_visible("path")), ["arrival_id", "path"]
    )


def stream_file_intake(
    deliveries: DataFrame, output: str, keep_running: KeepRunning = False
) -> StreamingQuery:
    """Append a file record with `content_sha256` for each visible delivery to `<output>/files`.

    Source files are left in place. A retention job can use the table to determine which have been safely ingested.
    """
    files_table = Table(deliveries.sparkSession, f"{output}/files")
    records = file_records(_deduplicate_visible_deliveries(deliveries)).withColumn(
        "content_sha256", sha2("content", 256)
    )
    return start_stream(records, output, files_table.append, keep_running)


def stream_attribute_log(
    deliveries: DataFrame,
    output: str,
    parser: Parser | None = None,
    keep_running: KeepRunning = False,
) -> StreamingQuery:
    """Append each visible delivery's attributes to `<output>/log`.

    `<output>/files` lists the deliveries. Its `failure` route quarantines failed files with their content and error.
    """
    files_table = routed_table(deliveries.sparkSession, f"{output}/files")
    log_table = Table(deliveries.sparkSession, f"{output}/log")

    def write_batch(batch: DataFrame, label: str) -> bool:
        batch_consumed = files_table.append(batch, label)
        log_table.append(
            attribute_log(files_table.read_commit(label), ["arrival_id", "path"]), label
        )
        return batch_consumed

    # Catalog before deduplicating to keep the content of readable files out of the shuffle.
    return start_stream(
        _deduplicate_visible_deliveries(catalog_visible_files(deliveries, parser)),
        output,
        write_batch,
        keep_running,
    )


def stream_catalog(
    deliveries: DataFrame,
    output: str,
    parser: Parser | None = None,
    keep_running: KeepRunning = False,
) -> StreamingQuery:
    """Maintain the latest delivery for each path, including hidden files, in `catalog_table`.

    The query is stateless: each micro-batch appends the latest entries for its own paths, independent of earlier ones.
    """
    entries = pdf_catalog(file_records(deliveries), parser).select(
        "path", *VERSION_COLUMNS, "length", "route", "error", *FIELDS
    )
    return start_stream(
        entries,
        output,
        catalog_table(deliveries.sparkSession, output).append,
        keep_running,
    )


def catalog_table(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(
        spark,
        f"{output}/catalog_changes",
        "path",
        lambda entries: latest_per_group(entries, ["path"], VERSION_COLUMNS),
    )


def stream_script(
    deliveries: DataFrame,
    output: str,
    script: Callable[[bytes | None, dict], dict],
    schema: str,
    keep_running: KeepRunning = False,
) -> StreamingQuery:
    """Run `apply_script` on each visible delivery, and append it to `success` or `failure` in `<output>/records`."""
    records_table = routed_table(deliveries.sparkSession, f"{output}/records")
    script_results = apply_script(
        file_records(_deduplicate_visible_deliveries(deliveries)), script, schema
    )
    return start_stream(script_results, output, records_table.append, keep_running)


def stream_page_text(
    deliveries: DataFrame,
    output: str,
    flow: PageTextFlow,
    keep_running: KeepRunning = False,
) -> StreamingQuery:
    """Append page texts and failures to their routes in `<output>/pages`. A delivery's pages are committed together."""
    flow.options.check(flow.languages)
    pages_table = routed_table(deliveries.sparkSession, f"{output}/pages")
    return start_stream(
        _deduplicate_visible_deliveries(deliveries),
        output,
        lambda batch, label: pages_table.append(flow.process(batch), label),
        keep_running,
    )


def stream_ocr(
    images: DataFrame, output: str, ocr: OcrJob, keep_running: KeepRunning = False
) -> StreamingQuery:
    """Append each queued image's records to the routes `ocr`, `original` and `failure` in `<output>/records`."""
    ocr.options.check(ocr.languages)
    records_table = routed_table(images.sparkSession, f"{output}/records")
    return start_stream(
        images,
        output,
        lambda batch, label: records_table.append(ocr.recognize(batch), label),
        keep_running,
    )


def stream_scans(
    deliveries: DataFrame, output: str, ocr: OcrJob, keep_running: KeepRunning = False
) -> StreamingQuery:
    """Deduplicate visible image file deliveries and run `stream_ocr` on them."""
    return stream_ocr(
        file_records(_deduplicate_visible_deliveries(deliveries)),
        output,
        ocr,
        keep_running,
    )
