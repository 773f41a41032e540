"""Queries on the input folder: file filtering, content type checks and the PDF catalog."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanloom.backends import Parser, stand_ins
from scanloom.functions.content import PDF, has_mime_type
from scanloom.operators import catalog, files
from scanloom.operators.records import file_records
from scanloom.plans.attribute_log import log_attributes
from scanloom.plans.catalog_store import CatalogStore
from scanloom.queries.shared_sql import STRIP_SQL
from scanloom.reports import catalog as reports
from scanloom.scratch import new_scratch_path
from scanloom.sinks.routes import write_routes
from scanloom.sources.tables import read_repartitioned, read_table

BOXED_PDFS = files.FileFilter(
    name_pattern=r"[^\.].*\.(pdf|PDF)",
    folder_pattern=r"[^/]+/box[0-9]+(/[^._/][^/]*)*",
    min_size=1_000,
    max_size=10_000,
    min_age=timedelta(days=1),
    max_age=timedelta(days=45),
    as_of=datetime(2024, 3, 1, tzinfo=UTC),
)


def _build_catalog(
    spark: SparkSession, data_dir: str, parser: Parser | None = None
) -> DataFrame:
    return catalog.pdf_catalog(
        file_records(read_repartitioned(spark, data_dir, "inbox_files")), parser
    )


def _materialize_catalog(
    spark: SparkSession, data_dir: str, parser: Parser | None = None
) -> DataFrame:
    catalog_df = write_routes(
        _build_catalog(spark, data_dir, parser), new_scratch_path(spark, "catalog")
    ).table.read()
    return catalog_df.withColumn("error_code", col("error.code"))


def folder_to_attribute_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each non-hidden file's name and metadata as attributes, or the error if it can't be read."""
    log = log_attributes(
        read_repartitioned(spark, data_dir, "inbox_files"),
        new_scratch_path(spark, "attributes"),
    )
    return log.read().select("path", "attribute", "route", "value")


def pdf_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the page count and metadata of every file, quarantining unreadable files on route `failure`."""
    return _materialize_catalog(spark, data_dir).select(
        "path", "route", "error_code", *catalog.FIELDS
    )


def pdf_catalog_with_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `pdf_catalog`, but use a parser to also read PDFs with compressed object streams."""
    catalog_df = _materialize_catalog(spark, data_dir, stand_ins.parser)
    return catalog_df.select("path", "reader", "route", "error_code", *catalog.FIELDS)


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the inbox, then upsert later arrivals, keeping the latest version of each path."""
    store = CatalogStore(spark, new_scratch_path(spark, "catalog")).create(
        read_repartitioned(spark, data_dir, "inbox_files")
    )
    merged = store.merge(read_table(spark, data_dir, "inbox_arrivals")).read()
    version_cols = (
        "path",
        "action",
        "deliveries",
        "modification_time",
        "length",
        "route",
    )
    return merged.select(
        *version_cols, col("error.code").alias("error_code"), "page_count", "title"
    )


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, age and metadata completeness by PDF producer, by source and overall."""
    return reports.catalog_summary(_build_catalog(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent PDF keywords per source."""
    return reports.top_keywords(_build_catalog(spark, data_dir))


def filter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listed file with the first `BOXED_PDFS` rule it fails, or `kept` if it passes them all."""
    return read_table(spark, data_dir, "inbox_files").select(
        "path", BOXED_PDFS.verdict().alias("verdict")
    )


FILTER_FILES_SQL = r"""
SELECT path, CASE
    WHEN starts_with(name, '.') THEN 'hidden'
    WHEN NOT regexp_full_match(name, '[^\.].*\.(pdf|PDF)') THEN 'name'
    WHEN NOT regexp_full_match(folder, '[^/]+/box[0-9]+(/[^._/][^/]*)*') THEN 'folder'
    WHEN length < 1000 THEN 'too_small'
    WHEN length > 10000 THEN 'too_large'
    WHEN age < 86400e6 THEN 'too_young'
    WHEN age > 45 * 86400e6 THEN 'too_old'
    ELSE 'kept' END AS verdict
FROM (SELECT *, string_split(path, '/')[-1] AS name, regexp_replace(path, '/?[^/]*$', '') AS folder,
             epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') - epoch_us(modification_time) AS age
      FROM inbox_files)"""


def payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full content of every non-PDF file, decoded as ASCII for manual inspection."""
    return files.payload_report(
        read_table(spark, data_dir, "inbox_files").filter(
            ~has_mime_type("content", PDF)
        )
    )


PAYLOAD_REPORT_SQL = """
SELECT path, string_split(path, '/')[-1] AS filename, octet_length(content) AS size_bytes,
       if(content = '', '', array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
           lambda byte: if(byte < '80', decode(unhex(byte)), chr(65533))), '')) AS payload
FROM inbox_files WHERE content IS NULL OR NOT starts_with(hex(content), hex('%PDF-'))"""


def content_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose extension and magic bytes disagree on whether they are PDF, TIFF or PNG."""
    return files.find_type_mismatches(
        read_table(spark, data_dir, "inbox_files"),
        read_table(spark, data_dir, "mime_types"),
    )


CONTENT_TYPE_MISMATCHES_SQL = rf"""
SELECT path, mime_type AS declared_type, actual_type
FROM (SELECT path, lower({STRIP_SQL.format(r"regexp_extract(path, '\.([^./]*)$', 1)")}) AS ext, CASE
          WHEN starts_with(hex(content), hex('%PDF-')) THEN 'application/pdf'
          WHEN left(hex(content), 8) IN ('49492A00', '4D4D002A') THEN 'image/tiff'
          WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'image/png' END AS actual_type
      FROM inbox_files WHERE content IS NOT NULL)
LEFT JOIN mime_types ON ext = extension
WHERE mime_type IS DISTINCT FROM actual_type
  AND (actual_type IS NOT NULL OR mime_type IN ('application/pdf', 'image/tiff', 'image/png'))"""
