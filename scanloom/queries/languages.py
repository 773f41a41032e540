"""Language resolution and detection queries for filenames, pages and documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scanloom.backends import stand_ins
from scanloom.operators import detection, language
from scanloom.operators.ocr import ocr_pages
from scanloom.operators.options import resolve_options
from scanloom.queries.shared_sql import (
    ARCHIVE_LANGUAGES_SQL,
    ARCHIVE_TEXTS_SQL,
    CURRENT_PAGES_SQL,
    INSTALLED_PROFILES_SQL,
    LOOKUPS_SQL,
    detected_sql,
    scores_sql,
)
from scanloom.queries.site import (
    load_installed_profiles,
    build_site_detector,
    load_site_languages,
)
from scanloom.reports import languages as reports
from scanloom.scratch import materialize
from scanloom.sources.lookups import lookup_table, parse_lookups
from scanloom.sources.tables import read_repartitioned, read_table

_TAGGED_IMAGES_SQL = r"""
tagged AS (
    SELECT *, nullif(regexp_extract(filename, '.*[-|_](\w{2,3})[-|_]\d{5}\.\w{3,4}', 1), '') AS raw_code,
           if(attributes['lang'] IN (SELECT code FROM language_packs), attributes['lang'], 'eng') AS fallback
    FROM page_images),
by_name AS (
    SELECT *, if(length(raw_code) = 2, iso3, raw_code) AS mapped_code,
           coalesce(mapped_code IN (SELECT code FROM language_packs), false) AS accepted
    FROM tagged LEFT JOIN language_codes ON raw_code = iso1)"""


def _images_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_options(
        read_table(spark, data_dir, "page_images"),
        read_table(spark, data_dir, "language_packs"),
    )


def load_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the site's `key=value` files into one lookup table."""
    return parse_lookups(read_table(spark, data_dir, "lookup_files"))


LOAD_LOOKUP_FILES_SQL = f"WITH {LOOKUPS_SQL} SELECT * FROM lookups"


def language_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each image's OCR language from its filename tag, using its default if no installed pack matches."""
    images = _images_with_defaults(spark, data_dir)
    languages = load_site_languages(spark, data_dir)
    resolved = language.resolve_language(
        images, languages, "regex", default=col("default_language")
    )
    return resolved.select(
        "file_id", "raw_code", "mapped_code", "language", "language_origin"
    )


LANGUAGE_FROM_FILENAME_SQL = f"""
WITH {_TAGGED_IMAGES_SQL}
SELECT file_id, raw_code, mapped_code, if(accepted, mapped_code, fallback) AS language,
       if(accepted, 'regex', 'default') AS language_origin
FROM by_name"""


def resolve_language_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each image's OCR language from its filename under each of the five resolution modes."""
    images = _images_with_defaults(spark, data_dir)
    languages = load_site_languages(spark, data_dir, detecting=True)
    comparison = language.compare_modes(
        images, languages, default=col("default_language")
    )
    return comparison.select("file_id", "mode", "language", "language_origin")


RESOLVE_LANGUAGE_MODES_SQL = f"""
WITH {INSTALLED_PROFILES_SQL}, {_TAGGED_IMAGES_SQL},
picks AS (
    SELECT file_id, fallback, mode, CASE
        WHEN mode IN ('regex', 'regexORtextdetection') AND raw_code IS NOT NULL THEN 'regex'
        WHEN mode = 'textdetectionORregex' AND detected IS NULL THEN 'regex'
        WHEN mode NOT IN ('none', 'regex') THEN 'detected' END AS origin,
        CASE origin WHEN 'regex' THEN mapped_code WHEN 'detected' THEN detected END AS picked
    FROM (SELECT *, unnest(['none', 'regex', 'textdetection', 'regexORtextdetection', 'textdetectionORregex']) AS mode
          FROM by_name)
    LEFT JOIN ({detected_sql("SELECT file_id AS id, filename AS text FROM page_images")}) ON file_id = id)
SELECT file_id, mode, coalesce(code, fallback) AS language, if(code IS NULL, 'default', origin) AS language_origin
FROM picks LEFT JOIN language_packs ON picked = code"""


def resolve_language_site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each inbox file's language from its case-insensitive tag, site aliases and source default."""
    lookups = load_lookup_files(spark, data_dir)
    return language.resolve_by_site_rules(
        read_table(spark, data_dir, "inbox_files").select("path"),
        load_site_languages(spark, data_dir),
        aliases=lookup_table(lookups, "aliases.properties"),
        source_defaults=lookup_table(lookups, "source_languages.properties"),
    )


RESOLVE_LANGUAGE_SITE_RULES_SQL = rf"""
WITH {LOOKUPS_SQL},
tagged AS (
    SELECT path, nullif(lower(regexp_extract(path, '[-_]([A-Za-z]{{2,3}})\.[A-Za-z]{{3,4}}$', 1)), '') AS tag,
           if(contains(path, '/'), split_part(path, '/', 1), NULL) AS source
    FROM inbox_files)
SELECT path, tag, coalesce(by_tag.code, by_source.code, 'eng') AS language, CASE
    WHEN by_tag.code IS NOT NULL THEN if(aliases.lookup_key IS NULL, 'regex', 'alias')
    WHEN by_source.code IS NOT NULL THEN 'source' ELSE 'default' END AS language_origin
FROM tagged
LEFT JOIN lookups aliases ON aliases.file_name = 'aliases.properties' AND aliases.lookup_key = tag
LEFT JOIN lookups usual ON usual.file_name = 'source_languages.properties' AND usual.lookup_key = source
LEFT JOIN language_codes ON iso1 = tag
LEFT JOIN language_packs by_tag ON by_tag.code = coalesce(aliases.lookup_value, if(length(tag) = 2, iso3, tag))
LEFT JOIN language_packs by_source ON by_source.code = usual.lookup_value"""


def missing_language_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report filename tags that fall back to the default language, to find packs to install and names to fix."""
    return reports.missing_language_packs(
        read_table(spark, data_dir, "page_images"), load_site_languages(spark, data_dir)
    )


MISSING_LANGUAGE_PACKS_SQL = f"""
WITH {_TAGGED_IMAGES_SQL}
SELECT raw_code, CASE
           WHEN if(length(raw_code) = 2, lowered.iso3, lower(raw_code)) IN (SELECT code FROM language_packs)
               THEN 'wrong_case'
           WHEN lower(raw_code) IN (SELECT unnest([iso1, iso3]) FROM language_codes) THEN 'no_pack'
           ELSE 'unknown_code' END AS reason,
       count(*) AS images, count(DISTINCT attributes['source']) AS sources,
       min(queued_at) AS first_queued, max(queued_at) AS last_queued
FROM by_name LEFT JOIN language_codes lowered ON lowered.iso1 = lower(raw_code)
WHERE raw_code IS NOT NULL AND NOT accepted GROUP BY 1, 2"""


def language_method_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per source, how often each filename resolution mode predicts the language of the OCR text."""
    languages = load_site_languages(spark, data_dir, detecting=True)
    images = read_repartitioned(spark, data_dir, "page_images")
    ocr_results = materialize(
        ocr_pages(images, stand_ins.recognizer, languages, keep_original=False), "texts"
    )
    return reports.mode_accuracy(ocr_results, languages)


def score_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each archived text's candidate languages using the installed profiles, with their probabilities."""
    texts = (
        read_table(spark, data_dir, "page_texts").select("text_id", "text").distinct()
    )
    detector = detection.LanguageDetector(load_installed_profiles(spark, data_dir))
    return detection.score_languages(texts, "text", detector).drop("text")


SCORE_LANGUAGES_SQL = f"""
WITH {INSTALLED_PROFILES_SQL}
SELECT id AS text_id, lang, score, if(prob < 1e-12, 0, prob) AS prob, position
FROM ({scores_sql(ARCHIVE_TEXTS_SQL, "installed")})"""


def best_supported_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable OCR-supported language for each archived text."""
    detected = build_site_detector(spark, data_dir).detect(
        read_repartitioned(spark, data_dir, "page_texts"), "text"
    )
    return detected.select("text_id", "detected", "prob", "top_lang").dropDuplicates(
        ["text_id"]
    )


BEST_SUPPORTED_LANGUAGE_SQL = f"""
WITH {ARCHIVE_LANGUAGES_SQL}
SELECT text_id, detected, prob, top_lang
FROM (SELECT DISTINCT text_id FROM page_texts) LEFT JOIN archive_languages ON text_id = id"""


def wrong_language_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages to reprocess because their latest run's language pack differs from the detected language."""
    texts = read_repartitioned(spark, data_dir, "page_texts")
    return reports.wrong_language_pages(
        texts, load_site_languages(spark, data_dir, detecting=True)
    )


WRONG_LANGUAGE_PAGES_SQL = f"""
WITH {ARCHIVE_LANGUAGES_SQL}, {CURRENT_PAGES_SQL}
SELECT text_id, document_id, page_no, source, filename, language AS used_language, detected
FROM (SELECT * FROM current_pages UNION SELECT * FROM page_texts WHERE document_id IS NULL OR page_no IS NULL)
JOIN archive_languages ON text_id = id JOIN language_packs ON detected = code
WHERE detected <> language"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived document's main language and all languages detected in it."""
    return reports.document_languages(
        read_repartitioned(spark, data_dir, "page_texts"),
        build_site_detector(spark, data_dir),
    )


DOCUMENT_LANGUAGES_SQL = f"""
WITH {ARCHIVE_LANGUAGES_SQL}, {CURRENT_PAGES_SQL},
counts AS (
    SELECT document_id, detected, count(*) AS n, count(detected) AS known
    FROM current_pages LEFT JOIN archive_languages ON text_id = id GROUP BY ALL)
SELECT document_id, sum(n)::BIGINT AS pages, sum(known)::BIGINT AS detected_pages,
       first(detected ORDER BY known DESC, detected) AS main_language, max(known) / nullif(sum(known), 0) AS main_share,
       coalesce(string_agg(detected, ',' ORDER BY detected), '') AS languages
FROM counts GROUP BY document_id"""


def language_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived document's single-language page ranges, which each need only one language pack."""
    return reports.language_runs(
        read_repartitioned(spark, data_dir, "page_texts"),
        build_site_detector(spark, data_dir),
    )


LANGUAGE_RUNS_SQL = f"""
WITH {ARCHIVE_LANGUAGES_SQL}, {CURRENT_PAGES_SQL},
changes AS (
    SELECT document_id, page_no, detected,
           detected IS DISTINCT FROM lag(detected) OVER (PARTITION BY document_id ORDER BY page_no) AS starts
    FROM current_pages JOIN archive_languages ON text_id = id WHERE detected IS NOT NULL)
SELECT document_id, run_no, detected AS language, min(page_no) AS first_page, max(page_no) AS last_page,
       count(*) AS pages
FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY document_id ORDER BY page_no))::INT AS run_no FROM changes)
GROUP BY ALL"""


def estimate_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's language distribution from a deterministic sample of at most 20,000 texts."""
    return reports.estimate_language_mix(
        read_table(spark, data_dir, "page_texts"), build_site_detector(spark, data_dir)
    )
