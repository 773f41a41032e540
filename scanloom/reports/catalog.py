"""Reports on inbox contents, based on the catalog and split pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    get,
    grouping_id,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    split,
    transform,
    when,
)

from scanloom.functions.names import file_name, page_filename
from scanloom.functions.text import strip
from scanloom.operators.catalog import inspect_pdfs
from scanloom.operators.groups import top_k
from scanloom.operators.language import LanguageResources, resolve_language
from scanloom.operators.pages import SPLIT
from scanloom.operators.records import FAILURE, FILES, SUCCESS, record_source


def _with_source(records: DataFrame) -> DataFrame:
    return records.withColumn("source", record_source(records))


def _filter_readable(catalog: DataFrame) -> DataFrame:
    return _with_source(catalog.filter(col("route") == SUCCESS))


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Roll up volume, age and metadata completeness of readable PDFs by `level`: `producer`, `source` and `all`."""
    level = get(lit(["producer", "source", None, "all"]), grouping_id().cast("int"))
    summary = (
        _filter_readable(catalog)
        .rollup("source", "producer")
        .agg(
            level.alias("level"),
            count("*").alias("files"),
            F.sum("page_count").alias("pages"),
            F.sum("length").alias("bytes"),
            count_if(col("title") != "").alias("with_title"),
            count_if(col("author") != "").alias("with_author"),
            count("created_at").alias("with_date"),
            F.min("created_at").alias("oldest"),
            F.max("created_at").alias("newest"),
        )
    )
    return summary.select(
        "level", *(name for name in summary.columns if name != "level")
    )


def top_keywords(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return each source's top `k` keywords by number of `files`, with those files' total `pages`.

    Keywords are lowercased and deduplicated within each file.
    """
    keywords = array_distinct(
        transform(split("keywords", "[,;]"), lambda token: lower(strip(token)))
    )
    file_keywords = _filter_readable(catalog).select(
        "source", "page_count", explode(array_remove(keywords, "")).alias("keyword")
    )
    counts = file_keywords.groupBy("source", "keyword").agg(
        count("*").alias("files"), F.sum("page_count").alias("pages")
    )
    ranked = top_k(counts, ["source"], [desc("files"), asc("keyword")], k)
    return ranked.select("source", "position", "keyword", "files", "pages")


def language_demand(files: DataFrame, languages: LanguageResources) -> DataFrame:
    """Count `documents` and `pages` per language and origin (including fallbacks), as resolved from page filenames.

    PDFs are not split, and only scans with one image per page are counted. A PDF's page filenames differ only in page
    number, so two representative names cover all of them: one with a five-digit number and one with a longer number.
    """
    inspected = inspect_pdfs(
        files.select("path", "content"), col("content"), SPLIT, images=True
    )
    page_count = when(
        col("_pdf.images") == col("_pdf.page_count"), col("_pdf.page_count")
    )
    range_sizes = create_map(
        lit(1),
        least(coalesce(page_count, lit(0)), lit(99_999)),
        lit(100_000),
        page_count - 99_999,
    )
    page_ranges = inspected.select(
        "path", explode(range_sizes).alias("first", "pages")
    ).filter(col("pages") > 0)
    filename = page_filename(file_name("path"), col("first"), sha2("path", 256), "pdf")
    resolved = resolve_language(
        page_ranges.withColumn("filename", filename), languages, "regex"
    )
    return resolved.groupBy("language", "language_origin").agg(
        count_distinct("path").alias("documents"), F.sum("pages").alias("pages")
    )


def name_collisions(split_records: DataFrame, image_hash: Column) -> DataFrame:
    """Find output text filenames that would collide across `paths`. No data is lost if `distinct_images` is 1."""
    text_filename = regexp_replace("filename", r"\.[^.]*\z", ".txt").alias(
        "text_filename"
    )
    pages = split_records.filter(col("route") == FILES).select(
        text_filename, "path", image_hash.alias("image")
    )
    # Page filenames are unique within a document, so the row count per filename equals its distinct path count.
    filename_stats = pages.groupBy("text_filename").agg(
        count("*").alias("paths"),
        count_distinct("image").alias("distinct_images"),
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
    )
    return filename_stats.filter(col("paths") > 1)


def quarantine_summary(records: DataFrame) -> DataFrame:
    """Count failed `records`, `documents` and `bytes` per source, stage and `error_code`, with an example path."""
    failures = _with_source(records.filter(col("route") == FAILURE))
    return failures.groupBy(
        "source", "stage", col("error.code").alias("error_code")
    ).agg(
        count("*").alias("records"),
        count_distinct("path").alias("documents"),
        coalesce(F.sum(length("content")), lit(0)).alias("bytes"),
        F.min("path").alias("first_path"),
    )
