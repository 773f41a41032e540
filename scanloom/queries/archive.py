"""Queries on the page text archive: document reassembly, missing pages, OCR yield, reruns and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, octet_length, sha2

from scanloom.queries.shared_sql import CURRENT_PAGES_SQL
from scanloom.reports import archive as reports
from scanloom.scratch import new_scratch_path
from scanloom.sinks import files
from scanloom.sinks.table import Table
from scanloom.sources.folders import read_contents
from scanloom.sources.tables import read_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_texts")


def reassemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the latest text of each page and write one row per document, with a completeness flag."""
    documents = reports.reassemble_documents(_texts(spark, data_dir))
    return Table(spark, new_scratch_path(spark, "documents")).replace(documents).read()


REASSEMBLE_DOCUMENTS_SQL = f"""
WITH {CURRENT_PAGES_SQL}
SELECT document_id, first(source ORDER BY page_no) AS source, count(*) AS pages, max(page_count) AS page_count,
       coalesce(min(page_no) = 1 AND max(page_no) = max(page_count) AND count(*) = max(page_count), false) AS complete,
       max(finished_at) AS finished_at, string_agg(coalesce(text, ''), chr(12) ORDER BY page_no) AS text
FROM current_pages GROUP BY document_id"""


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges of each document that have no OCR result."""
    return reports.missing_page_ranges(_texts(spark, data_dir))


MISSING_PAGE_RANGES_SQL = """
WITH expected AS (
    SELECT document_id, page_count, unnest(range(1, page_count + 1)) AS page_no
    FROM (SELECT document_id, max(page_count) AS page_count FROM page_texts WHERE document_id IS NOT NULL GROUP BY 1)),
absent AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY document_id ORDER BY page_no) AS island
    FROM expected ANTI JOIN page_texts USING (document_id, page_no))
SELECT document_id, min(page_no)::INT AS first_page, max(page_no)::INT AS last_page, count(*)::INT AS missing,
       page_count
FROM absent GROUP BY document_id, page_count, island"""


def ocr_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate text volume and counts of blank or garbled pages by source and language pack."""
    return reports.ocr_yield(_texts(spark, data_dir))


OCR_YIELD_SQL = r"""
SELECT *, letters / nullif(characters, 0) AS letter_share
FROM (SELECT source, language, count(*) AS texts,
             count(*) FILTER (regexp_full_match(body, '[\x00-\x20]*')) AS blank_texts,
             count(*) FILTER (contains(body, chr(65533))) AS garbled_texts, sum(length(body))::BIGINT AS characters,
             sum(len(regexp_extract_all(body, '[\p{L}\p{M}]')))::BIGINT AS letters
      FROM (SELECT DISTINCT *, coalesce(text, '') AS body FROM page_texts) GROUP BY source, language)"""


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each page's text changed on each OCR rerun, and whether the language pack changed."""
    return reports.rerun_changes(_texts(spark, data_dir))


def proofreading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to five non-blank texts per source, with sampling weights."""
    return reports.proofreading_sample(_texts(spark, data_dir))


PROOFREADING_SAMPLE_SQL = r"""
SELECT text_id, source, filename, language,
       (row_number() OVER (PARTITION BY source ORDER BY sha256(text_id::VARCHAR)))::INT AS position,
       count(*) OVER (PARTITION BY source) / least(5, count(*) OVER (PARTITION BY source)) AS weight
FROM (SELECT DISTINCT * FROM page_texts WHERE regexp_matches(text, '[^\x00-\x20]'))
QUALIFY position <= 5"""


def export_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export texts as UTF-8 files in one directory per day, then read them back to list sizes and checksums."""
    export_dir = new_scratch_path(spark, "export")
    texts = _texts(spark, data_dir).dropna(subset=["text"])
    files.export_text_files(texts, export_dir)
    manifest = texts.select(
        "text_id",
        files.text_file_path().alias("path"),
        octet_length("text").alias("length"),
    )
    return read_contents(manifest.distinct(), export_dir).select(
        "text_id",
        "path",
        length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("content_sha256"),
    )


EXPORT_TEXT_FILES_SQL = r"""
SELECT text_id,
       strftime(make_timestamp(epoch_us(finished_at)), '%Y-%m-%d/')
           || if(regexp_matches(name, '[/\x00]') OR strlen(name) > 255, text_id || '.txt', name) AS path,
       strlen(text) AS size_bytes, sha256(text) AS content_sha256
FROM (SELECT DISTINCT *, text_id || '_' || filename AS name FROM page_texts WHERE text IS NOT NULL)"""
