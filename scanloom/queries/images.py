"""Queries on the page image queue: attributes, OCR options and OCR runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from scanloom.backends import stand_ins, tiff
from scanloom.functions.times import utc_date
from scanloom.operators import attributes, calls, files
from scanloom.operators.options import resolve_options
from scanloom.operators.pages import split_frames
from scanloom.operators.records import FAILURE, OCR, ORIGINAL, SUCCESS
from scanloom.plans.ocr_runs import OcrJob
from scanloom.queries.shared_sql import STRIP_SQL
from scanloom.queries.site import load_site_languages
from scanloom.scratch import new_scratch_path
from scanloom.sinks.table import Table
from scanloom.sources.tables import read_repartitioned, read_table

FIRST_RUN_UNTIL = datetime(2024, 3, 15, tzinfo=UTC)
LOGGED_ATTRIBUTES = (
    "source",
    "Source",
    "lang",
    "psm",
    "oem",
    "note",
    "pdf.title",
    "pdf.producer",
    "file.source.split.uuid",
    "file.source.split.filename",
)


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_images")


def _read_image_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page images, repartitioned for content processing."""
    return read_repartitioned(spark, data_dir, "page_images")


def _build_ocr_job(
    spark: SparkSession, data_dir: str, detecting: bool = False
) -> OcrJob:
    return OcrJob(stand_ins.recognizer, load_site_languages(spark, data_dir, detecting))


def _read_outcomes(table: Table) -> DataFrame:
    return table.read().withColumn("error_code", col("error.code"))


def ocr_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on each queued image with its own language and options, and write texts, originals and failures."""
    table = _build_ocr_job(spark, data_dir).run(
        _read_image_queue(spark, data_dir), new_scratch_path(spark, "ocr")
    )
    option_cols = ("language", "page_seg_mode", "engine_mode")
    return _read_outcomes(table).select(
        "source_id",
        "route",
        "error_code",
        "filename",
        "mime_type",
        *option_cols,
        "text",
    )


def ocr_every_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on every frame of the queued TIFFs, not just the first. An image that can't be split is frame 0."""
    frames = split_frames(
        _read_image_queue(spark, data_dir).withColumn("image_id", col("file_id")),
        keep_original=False,
    )
    table = _build_ocr_job(spark, data_dir).run(
        frames.repartition("file_id"), new_scratch_path(spark, "ocr"), drop=[ORIGINAL]
    )
    outcomes = _read_outcomes(table).fillna(0, subset=["frame_no"])
    return outcomes.select(
        "image_id",
        "frame_no",
        "stage",
        "route",
        "error_code",
        "filename",
        "language",
        "text",
    )


def ocr_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on images queued before `FIRST_RUN_UNTIL`, then resume on the full queue to process the rest."""
    job = _build_ocr_job(spark, data_dir)
    images = _read_image_queue(spark, data_dir)
    output_path = new_scratch_path(spark, "ocr")
    job.resume(images.filter(col("queued_at") < FIRST_RUN_UNTIL), output_path, run_no=1)
    table = job.resume(images, output_path, run_no=2)
    return _read_outcomes(table).select(
        "source_id", "run_no", "route", "error_code", "filename", "language", "text"
    )


def retry_failed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on the queue, retry quarantined images once with the default modes, and merge the recovered records."""
    job = _build_ocr_job(spark, data_dir)
    output_path = new_scratch_path(spark, "ocr")
    job.attempt(_read_image_queue(spark, data_dir), output_path)
    last_attempt_cols = ("route", "error_code", "page_seg_mode", "engine_mode", "text")
    return _read_outcomes(job.retry(spark, output_path)).select(
        "source_id", "attempts", "first_error", *last_attempt_cols
    )


def ocr_second_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run OCR on the queue, then rerun it on images whose text is detected as another installed language."""
    table = _build_ocr_job(spark, data_dir, detecting=True).run_twice(
        _read_image_queue(spark, data_dir), new_scratch_path(spark, "ocr")
    )
    texts = table.read().filter(col("route") == OCR)
    return texts.select(
        "source_id", "first_language", "detected", "passes", "language", "text"
    )


def _measure_image(content: bytes | None, _attributes: dict) -> dict:
    dimensions = {
        name: value
        for name, value in tiff.describe(content).items()
        if name in ("width", "height", "frames")
    }
    return dimensions | {
        "attributes": {
            f"image.{name}": str(value) for name, value in dimensions.items()
        }
    }


def apply_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a script that adds each image's dimensions to its attributes. Failures are isolated per record."""
    schema = "width int, height int, frames int, attributes map<string,string>"
    return calls.apply_script(
        _read_image_queue(spark, data_dir), _measure_image, schema
    ).select(
        "file_id",
        "route",
        "width",
        "height",
        "frames",
        size(attributes.attributes_or_empty()).alias("attribute_count"),
        col("error.message").alias("error_message"),
    )


def attribute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each queued image's `LOGGED_ATTRIBUTES` that have lowercase keys, excluding producers and UUIDs."""
    report = attributes.attribute_report(
        _images(spark, data_dir),
        include=LOGGED_ATTRIBUTES,
        include_pattern="[a-z.]+",
        ignore=["pdf.producer"],
        ignore_pattern=r".*\.uuid",
        prefix="queued",
    )
    return Table(spark, new_scratch_path(spark, "report")).replace(report).read()


ATTRIBUTE_REPORT_SQL = """
SELECT file_id, attribute, value, 'queued' AS prefix
FROM (SELECT file_id, unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value
      FROM page_images)
WHERE attribute IN ('source', 'lang', 'psm', 'oem', 'note', 'pdf.title', 'file.source.split.filename')"""


def put_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the segmentation mode, MIME type and queue date attributes on every image, and report the changes."""
    updates = {
        "psm": "6",
        "mime.type": col("mime_type"),
        "queued.date": utc_date("queued_at"),
    }
    return attributes.attribute_changes(_images(spark, data_dir), updates)


PUT_ATTRIBUTES_SQL = """
WITH old AS (
    SELECT file_id, unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value, true AS had
    FROM page_images),
new AS (
    SELECT file_id, unnest(['psm', 'mime.type', 'queued.date']) AS attribute,
           unnest(['6', mime_type, strftime(make_timestamp(epoch_us(queued_at)), '%Y-%m-%d')]) AS put
    FROM page_images)
SELECT file_id, attribute, coalesce(put, value) AS value,
       CASE WHEN put IS NULL THEN 'kept' WHEN had THEN 'overwritten' ELSE 'added' END AS change
FROM old FULL JOIN (SELECT * FROM new WHERE put IS NOT NULL) USING (file_id, attribute)"""


def resolve_ocr_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each image's OCR options from its attributes and validate them."""
    resolved = resolve_options(
        _images(spark, data_dir), read_table(spark, data_dir, "language_packs")
    )
    route = when(col("bad_option").isNull(), SUCCESS).otherwise(FAILURE).alias("route")
    return resolved.select(
        "file_id",
        "default_language",
        "data_dir",
        "page_seg_mode",
        "engine_mode",
        "bad_option",
        route,
    )


RESOLVE_OCR_OPTIONS_SQL = """
WITH given AS (
    SELECT *, coalesce(attributes['psm'], '3') AS psm, coalesce(attributes['oem'], '2') AS oem FROM page_images),
checked AS (
    SELECT file_id, coalesce(code, 'eng') AS default_language, nullif(attributes['data.dir'], '') AS data_dir,
           if(regexp_full_match(psm, '[+]?0*([0-9]|1[0-3])|-0+'), TRY_CAST(psm AS INT), NULL) AS page_seg_mode,
           if(regexp_full_match(oem, '[+]?0*[0-2]|-0+'), TRY_CAST(oem AS INT), NULL) AS engine_mode
    FROM given LEFT JOIN language_packs ON attributes['lang'] = code)
SELECT *, CASE WHEN page_seg_mode IS NULL THEN 'psm' WHEN engine_mode IS NULL THEN 'oem' END AS bad_option,
       if(bad_option IS NULL, 'success', 'failure') AS route
FROM checked"""


def retype_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each image's filename into stem and extension, and look up its MIME type and canonical extension."""
    retyped = files.retype_by_extension(
        _images(spark, data_dir), read_table(spark, data_dir, "mime_types")
    )
    return retyped.select(
        "file_id", "stem", "ext", "new_filename", "mime_type", "mime_extension"
    )


RETYPE_BY_EXTENSION_SQL = rf"""
SELECT file_id, stem, ext, coalesce(stem || '.' || canonical_extension, filename) AS new_filename,
       coalesce(known.mime_type, named.mime_type) AS mime_type, '.' || canonical_extension AS mime_extension
FROM (SELECT *,
             if(contains(filename, '.'), {STRIP_SQL.format(r"regexp_replace(filename, '\.[^.]*$', '')")}, NULL) AS stem,
             if(contains(filename, '.'), {STRIP_SQL.format("string_split(filename, '.')[-1]")}, NULL) AS ext
      FROM page_images) named
LEFT JOIN mime_types known ON lower(ext) = extension"""


def typed_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the page number, lineage and metadata attributes set by upstream steps into typed columns."""
    typed_cols = (
        *attributes.NUMBER_KEYS,
        *attributes.LINEAGE_KEYS,
        *attributes.METADATA_KEYS,
    )
    return attributes.typed_page_columns(_images(spark, data_dir)).select(
        "file_id", *typed_cols, "other_attributes"
    )


TYPED_PAGE_RECORDS_SQL = """
SELECT file_id,
       TRY_CAST(regexp_extract(attributes['file.split.page.count'], '^[0-9]{1,9}$') AS INT) AS page_no,
       TRY_CAST(regexp_extract(attributes['file.source.split.page.count'], '^[0-9]{1,9}$') AS INT) AS page_count,
       attributes['file.source.split.uuid'] AS document_uuid,
       attributes['file.source.split.filename'] AS document_filename,
       attributes['file.source.tiffconvert.uuid'] AS page_uuid,
       attributes['file.source.tiffconvert.filename'] AS page_filename,
       nullif(attributes['pdf.title'], 'null') AS title,
       nullif(attributes['pdf.producer'], 'null') AS producer,
       coalesce(len(list_filter(map_keys(attributes), lambda key: key NOT IN (
           'file.split.page.count', 'file.source.split.page.count', 'file.source.split.uuid',
           'file.source.split.filename', 'file.source.tiffconvert.uuid', 'file.source.tiffconvert.filename',
           'pdf.title', 'pdf.producer'))), 0)::INT AS other_attributes
FROM page_images"""
