"""Queries that convert documents to pages, images and page texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from scanloom.backends import stand_ins, tiff
from scanloom.backends.stand_ins import STAND_INS
from scanloom.functions.names import is_visible
from scanloom.operators import pages
from scanloom.operators.attributes import attribute_report, put_page_attributes
from scanloom.operators.calls import call_backend
from scanloom.operators.records import FILES, OCR, file_records, lineage_steps, parent
from scanloom.plans.document_archive import archive_documents
from scanloom.plans.ocr_runs import OcrJob
from scanloom.plans.page_text import PageTextFlow, flow_counts, page_outcomes
from scanloom.queries.site import load_site_languages
from scanloom.reports import catalog as reports
from scanloom.reports.lineage import progress_by_root, build_lineage_tree
from scanloom.reports.route_log import unbalanced_calls
from scanloom.scratch import materialize, new_scratch_path
from scanloom.sinks.files import export_page_files, page_file_path
from scanloom.sinks.route_log import log_routes
from scanloom.sinks.routes import write_routes
from scanloom.sinks.table import Table
from scanloom.sources.folders import read_contents
from scanloom.sources.records import read_stored_records
from scanloom.sources.tables import read_repartitioned, read_table

PAGE_TEXT_COLUMNS = (
    "path",
    "page_no",
    "stage",
    "route",
    "filename",
    "language",
    "text",
)


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_records(read_repartitioned(spark, data_dir, "inbox_files"))


def _build_flow(spark: SparkSession, data_dir: str) -> PageTextFlow:
    return PageTextFlow(STAND_INS, load_site_languages(spark, data_dir))


def _materialize_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full flow and read back its stored records, so downstream actions don't rerun OCR."""
    return (
        _build_flow(spark, data_dir)
        .run(
            read_repartitioned(spark, data_dir, "inbox_files"),
            new_scratch_path(spark, "texts"),
        )
        .read()
    )


def _apply_to_content(function, returns: str) -> Column:
    """Apply a function to the content of each record on route `files`."""
    return call_backend(lambda: function, returns, col("route") == FILES, ["content"])[
        "value"
    ]


def _image_hash() -> Column:
    return sha2(
        _apply_to_content(lambda page: stand_ins.page_images(page)[0], "binary"), 256
    )


def _with_frame_summary(records: DataFrame) -> DataFrame:
    summary = _apply_to_content(
        tiff.describe, "struct<width:int,height:int,frames:int,pixels_sha256:string>"
    )
    return records.withColumn("_tiff", summary).select(*records.columns, "_tiff.*")


def split_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every PDF and write one record per page. Input records, successful or failed, are listed as page 0."""
    page_records = pages.split_pages(_read_inbox(spark, data_dir), stand_ins.splitter)
    stored = (
        write_routes(page_records, new_scratch_path(spark, "pages"))
        .table.read()
        .fillna(0, subset=["page_no"])
    )
    return stored.select(
        "path",
        "route",
        "page_no",
        "page_count",
        "filename",
        _image_hash().alias("image_sha256"),
        "file_id",
    )


def convert_pdfs_to_tiff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and write each PDF as one TIFF, and summarize its frames."""
    rendered = pages.rasterize_pages(_read_inbox(spark, data_dir), stand_ins.renderer)
    stored = _with_frame_summary(
        write_routes(rendered, new_scratch_path(spark, "images")).table.read()
    )
    source_filename = parent()["filename"].alias("source_filename")
    return stored.select(
        "path",
        "route",
        "filename",
        "mime_type",
        source_filename,
        "frames",
        "pixels_sha256",
    )


def pdf_to_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and write page texts from non-hidden PDFs, retaining the failed records from each stage."""
    return page_outcomes(_materialize_flow(spark, data_dir)).select(*PAGE_TEXT_COLUMNS)


def pdf_to_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, rasterize, OCR and export, with each step reading the previous step's stored output; list the files."""
    pages_path, images_path, texts_path, export_dir = (
        new_scratch_path(spark, step) for step in ("split", "images", "texts", "export")
    )
    write_routes(
        pages.split_pages(
            _read_inbox(spark, data_dir).filter(is_visible("path")), stand_ins.splitter
        ),
        pages_path,
    )
    write_routes(
        pages.rasterize_pages(
            read_stored_records(spark, pages_path), stand_ins.renderer
        ),
        images_path,
    )
    OcrJob(stand_ins.recognizer, load_site_languages(spark, data_dir)).run(
        read_stored_records(spark, images_path), texts_path
    )
    ocr_results = read_stored_records(spark, texts_path)
    export_page_files(ocr_results, export_dir)

    page = struct("path", "page_no", "filename", "language").alias("page")
    manifest = ocr_results.select(
        page, page_file_path().alias("path"), octet_length("text").alias("length")
    )
    return read_contents(manifest, export_dir).select(
        "page.*",
        col("path").alias("text_path"),
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("content_sha256"),
    )


def pdf_to_document_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page archive from non-hidden PDFs, and write each document with its metadata, text and status."""
    files = read_repartitioned(spark, data_dir, "inbox_files")
    output_path = new_scratch_path(spark, "archive")
    documents = archive_documents(
        files, output_path, _build_flow(spark, data_dir)
    ).read()
    metadata_cols = ("source", "title", "author", "created_at", "page_count")
    return documents.select(
        "path", "document_id", *metadata_cols, "pages", "status", "language", "text"
    )


def flow_route_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the page flow's routing log, then derive and write each document's progress."""
    output_path = new_scratch_path(spark, "log")
    log = log_routes(
        _materialize_flow(spark, data_dir), f"{output_path}/route_events.parquet"
    ).read()
    if violation := unbalanced_calls(log).first():
        raise RuntimeError(f"The flow's log breaks the routing rule: {violation}")
    lineage = materialize(build_lineage_tree(log), "family")
    Table(spark, f"{output_path}/progress").replace(progress_by_root(lineage))
    return log.join(lineage.selectExpr("id AS record_id", "depth"), "record_id").select(
        *("path", "page_no", "stage", "route", "filename", "source"),
        col("error.code").alias("error_code"),
        *("depth", "event_id", "call_id", "record_id", "parent_id"),
    )


def page_text_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inbox's page texts, then replace the texts of redelivered documents."""
    flow = _build_flow(spark, data_dir)
    output_path = new_scratch_path(spark, "texts")
    flow.run(read_repartitioned(spark, data_dir, "inbox_files"), output_path)
    table = flow.refresh(read_table(spark, data_dir, "inbox_arrivals"), output_path)
    return page_outcomes(table.read()).select(*PAGE_TEXT_COLUMNS, "modification_time")


def page_text_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage (PDF, page and image) of each page text, with IDs that are stable across reruns."""
    texts = _materialize_flow(spark, data_dir).filter(col("route") == OCR)
    return lineage_steps(texts).select(
        "path",
        "page_no",
        "step",
        "stage",
        "ancestor_filename",
        "ancestor_id",
        "file_id",
    )


def page_text_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page text's name, type, language, page numbers and lineage as one row per string attribute."""
    texts = put_page_attributes(
        _materialize_flow(spark, data_dir).filter(col("route") == OCR)
    )
    return attribute_report(texts, identity=["path", "page_no"]).drop("prefix")


def page_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page text flow's records by stage and route."""
    return flow_counts(_materialize_flow(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the page text flow's failures by source, stage and error to help prioritize fixes."""
    return reports.quarantine_summary(_materialize_flow(spark, data_dir))


def language_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and pages that will need each language pack, without rendering or running OCR."""
    return reports.language_demand(
        read_repartitioned(spark, data_dir, "inbox_files"),
        load_site_languages(spark, data_dir),
    )


def output_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text filenames that would collide if pages of different PDFs were exported to one directory."""
    page_records = pages.split_pages(
        _read_inbox(spark, data_dir), stand_ins.splitter, keep_original=False
    )
    return reports.name_collisions(page_records, _image_hash())


def split_tiff_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the queued TIFFs into one image record per frame. A failed image is listed as frame 0."""
    frames = _with_frame_summary(
        pages.split_frames(
            read_repartitioned(spark, data_dir, "page_images"), keep_original=False
        )
    )
    source_id = when(col("route") == FILES, parent()["file_id"]).otherwise(
        col("file_id")
    )
    numbered_frames = frames.fillna(0, subset=["frame_no"])
    return numbered_frames.select(
        source_id.alias("source_id"),
        "frame_no",
        "route",
        "frame_count",
        "filename",
        "pixels_sha256",
    )


def split_text_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every text document into numbered pages of 2,000 characters. A null text is listed as page 0."""
    records = read_table(spark, data_dir, "documents").withColumn(
        "file_id", concat(lit("doc"), "doc_id")
    )
    page_records = pages.split_text_pages(records, keep_original=False).fillna(
        0, subset=["page_no"]
    )
    return page_records.select(
        "doc_id", "page_no", "route", "page_count", "filename", "text"
    )


SPLIT_TEXT_PAGES_SQL = """
SELECT doc_id, page_no::INT AS page_no, 'files' AS route, page_count,
       printf('doc%d_%05d.txt', doc_id, page_no) AS filename, substr(text, (page_no - 1) * 2000 + 1, 2000) AS text
FROM (SELECT *, unnest(range(1, page_count + 1)) AS page_no
      FROM (SELECT *, greatest(1, ceil(length(text) / 2000))::INT AS page_count FROM documents WHERE text IS NOT NULL))
UNION ALL
SELECT doc_id, 0, 'failure', NULL, NULL, NULL FROM documents WHERE text IS NULL"""
