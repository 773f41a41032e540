"""Build a page text archive and a document-level table from scanned PDFs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, min_by, when

from scanloom.operators.catalog import FIELDS
from scanloom.operators.pages import SPLIT
from scanloom.operators.records import FAILURE, OCR, ancestor, numeric_id, record_source
from scanloom.plans.attribute_log import catalog_visible_files
from scanloom.plans.page_text import PageTextFlow
from scanloom.reports.archive import reassemble_documents
from scanloom.sinks.table import Table


def to_archive_rows(records: DataFrame) -> DataFrame:
    """Select the recognized pages from a flow's records and project them to the `page_texts` schema."""
    return records.filter(col("route") == OCR).select(
        numeric_id("file_id").alias("text_id"),
        numeric_id(ancestor(SPLIT)["file_id"]).alias("document_id"),
        "filename",
        record_source(records).alias("source"),
        "page_no",
        "page_count",
        "language",
        "text",
        element_at("calls", -1)["ended_at"].alias("finished_at"),
    )


def archive_documents(files: DataFrame, output: str, flow: PageTextFlow) -> Table:
    """Write one row per visible file to `<output>/documents`, with its catalog fields, full `text` and `status`.

    The flow is resumable and stores its records and quarantine in `<output>/pages`. The page archive is written to
    `<output>/page_texts.parquet`, so reports can use `output` as a data folder. A rerun overwrites all of these tables.

    The status is `failed` if splitting failed, `empty` if there are no pages, `complete` if every page was recognized,
    and `incomplete` otherwise. The text excludes failed pages, and the language comes from the first recognized page.
    """
    spark = files.sparkSession
    records = flow.run(files, output).read()
    archive = (
        Table(spark, f"{output}/page_texts.parquet")
        .replace(to_archive_rows(records))
        .read()
    )
    languages = archive.groupBy("document_id").agg(
        min_by("language", "page_no").alias("language")
    )
    texts = (
        reassemble_documents(archive)
        .select("document_id", "pages", "text")
        .join(languages, "document_id")
    )

    inputs = records.filter(col("page_no").isNull()).select(
        "path",
        record_source(records).alias("source"),
        numeric_id("file_id").alias("id"),
        "route",
    )
    # Backends that split PDFs the default catalog parser doesn't support must also supply their metadata.
    parser = None if flow.backends.screen_pdfs else flow.backends.parser
    enriched = inputs.join(
        catalog_visible_files(files, parser).select("path", *FIELDS), "path", "left"
    )
    documents = enriched.join(texts, col("id") == col("document_id"), "left").fillna(
        0, subset=["pages"]
    )
    status = (
        when(col("route") == FAILURE, "failed")
        .when(col("page_count") == 0, "empty")
        .when(col("pages") == col("page_count"), "complete")
        .otherwise("incomplete")
    )
    columns = (
        "path",
        "document_id",
        "source",
        *FIELDS,
        "pages",
        status.alias("status"),
        "language",
        "text",
    )
    return Table(spark, f"{output}/documents").replace(documents.select(*columns))
