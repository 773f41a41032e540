"""Reports on detected page languages and the coverage of filename tags, language profiles and language packs.

Language detection runs before any aggregation, so only the results are shuffled rather than the full text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scanloom.operators.attributes import get_attribute
from scanloom.operators.detection import LanguageDetector
from scanloom.operators.groups import latest_per_group, join_lookup, deduplicate_by_id
from scanloom.operators.language import (
    DEFAULT,
    UNDETERMINED,
    LanguageResources,
    compare_modes,
    normalize_language,
    resolve_language,
    validate_language,
)
from scanloom.operators.options import resolve_options
from scanloom.operators.profiles import count_trigrams
from scanloom.operators.records import OCR, parent
from scanloom.operators.sequences import (
    BLOCK,
    assign_blocks_by_number,
    with_preceding_aggregates,
)
from scanloom.reports.archive import (
    PAGE_KEYS,
    RUN_ORDER,
    current_pages,
    filter_numbered_pages,
)
from scanloom.scratch import materialize


def detected_pages(
    texts: DataFrame, detector: LanguageDetector, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the `detected` language and `extra_columns` for the latest OCR run of each numbered page."""
    return current_pages(
        detector.detect(filter_numbered_pages(texts), "text").select(
            *PAGE_KEYS, *RUN_ORDER, *extra_columns, "detected"
        )
    )


def wrong_language_pages(texts: DataFrame, languages: LanguageResources) -> DataFrame:
    """Return the latest OCR runs whose detected language differs from `used_language` and has an installed pack.

    Rows with a null document ID or page number are deduplicated by `text_id` instead of by page.
    """
    fallback_id = when(
        col("document_id").isNull() | col("page_no").isNull(), col("text_id")
    )
    runs = languages.detector.detect(texts, "text").select(
        *PAGE_KEYS,
        *RUN_ORDER,
        fallback_id.alias("loose_id"),
        "source",
        "filename",
        "language",
        "detected",
    )
    mismatched = latest_per_group(runs, [*PAGE_KEYS, "loose_id"], RUN_ORDER).filter(
        col("detected") != col("language")
    )
    fixable = mismatched.join(
        languages.packs, col("detected") == col("code"), "left_semi"
    )
    return fixable.select(
        "text_id",
        *PAGE_KEYS,
        "source",
        "filename",
        col("language").alias("used_language"),
        "detected",
    )


def document_languages(texts: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Return each document's `main_language` by page count, its share of detected pages, and all detected languages."""
    counts = detected_pages(texts, detector).groupBy("document_id", "detected").count()
    detected_count = when(col("detected").isNotNull(), col("count"))
    return counts.groupBy("document_id").agg(
        F.sum("count").alias("pages"),
        coalesce(F.sum(detected_count), lit(0)).alias("detected_pages"),
        min_by(
            "detected",
            when(detected_count.isNotNull(), struct(-detected_count, "detected")),
        ).alias("main_language"),
        (F.max(detected_count) / F.sum(detected_count)).alias("main_share"),
        array_join(sort_array(collect_list("detected")), ",").alias("languages"),
    )


def language_runs(texts: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Split each document into maximal runs of same-language pages. Missing and undetected pages don't end a run."""
    detected = detected_pages(texts, detector).dropna(subset=["detected"])
    pages = detected.select(*PAGE_KEYS, col("detected").alias("language"))
    blocks = assign_blocks_by_number(materialize(pages, "pages"), "page_no")
    window_args = {"keys": ["document_id"], "order": ["page_no"]}
    with_previous = with_preceding_aggregates(
        blocks, **window_args, maxima={"previous": struct("page_no", "language")}
    )
    run_start_flag = (~col("language").eqNullSafe(col("previous.language"))).cast("int")
    flagged = with_previous.select(
        *PAGE_KEYS, BLOCK, "language", run_start_flag.alias("starts")
    )
    with_run_counts = with_preceding_aggregates(
        flagged, **window_args, sums={"earlier_runs": col("starts")}
    )
    run_no = (col("earlier_runs") + col("starts")).cast("int")
    return with_run_counts.groupBy(
        "document_id", run_no.alias("run_no"), "language"
    ).agg(
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
        count("*").alias("pages"),
    )


def missing_language_packs(
    images: DataFrame, languages: LanguageResources
) -> DataFrame:
    """Return language tags that fall back to the default, with a `reason`: `wrong_case`, `no_pack` or `unknown_code`."""
    resolved = resolve_language(images, languages, "regex")
    tags = (
        resolved.filter(
            col("raw_code").isNotNull() & (col("language_origin") == DEFAULT)
        )
        .groupBy("raw_code")
        .agg(
            count("*").alias("images"),
            count_distinct(get_attribute("source")).alias("sources"),
            F.min("queued_at").alias("first_queued"),
            F.max("queued_at").alias("last_queued"),
        )
    )
    lowercase_code = lower("raw_code")
    known_codes = languages.codes.select(
        explode(array("iso1", "iso3")).alias("code")
    ).distinct()
    df = normalize_language(tags, lowercase_code, languages.codes, "_mapped")
    df = validate_language(df, col("_mapped"), languages.packs, "_pack_if_lowered")
    df = join_lookup(df, lowercase_code, known_codes, "code", _known="code")
    reason = (
        when(col("_pack_if_lowered").isNotNull(), "wrong_case")
        .when(col("_known").isNotNull(), "no_pack")
        .otherwise("unknown_code")
    )
    return df.select("raw_code", reason.alias("reason"), *tags.columns[1:])


def mode_accuracy(ocr_results: DataFrame, languages: LanguageResources) -> DataFrame:
    """Compute the accuracy of each language `mode` per source, using the detected language as ground truth.

    `ocr_results` is the output of `ocr_pages`. `is_best` marks each source's most accurate mode.
    """
    texts = languages.detector.detect(ocr_results.filter(col("route") == OCR), "text")
    detected = texts.dropna(subset=["detected"])
    images = detected.select(
        parent()["filename"].alias("filename"),
        "attributes",
        col("detected").alias("truth"),
    )
    predictions = compare_modes(
        resolve_options(images, languages.packs),
        languages,
        default=col("default_language"),
    )
    scores = predictions.groupBy(get_attribute("source").alias("source"), "mode").agg(
        count("*").alias("images"),
        count_if(col("language") == col("truth")).alias("correct"),
    )
    # Window partitions are small: each source has only one row per mode.
    rank = row_number().over(
        Window.partitionBy("source").orderBy(desc("correct"), "mode")
    )
    return scores.withColumns(
        {"accuracy": col("correct") / col("images"), "is_best": rank == 1}
    )


def profile_coverage(
    profiles: DataFrame, samples: DataFrame, languages: LanguageResources
) -> DataFrame:
    """Count profile `grams` and training `samples` per label, with the first unmet OCR requirement as `status`."""
    label_occurrences = (
        profiles.select("lang", lit("gram").alias("kind"))
        .unionByName(samples.select("lang", lit("sample").alias("kind")))
        .unionByName(
            languages.codes.filter("supported").select(
                col("iso1").alias("lang"), lit("code").alias("kind")
            )
        )
    )
    labels = (
        label_occurrences.dropna(subset=["lang"])
        .groupBy("lang")
        .agg(
            count_if(col("kind") == "gram").alias("grams"),
            count_if(col("kind") == "sample").alias("samples"),
        )
    )
    df = join_lookup(
        labels, col("lang"), languages.codes, "iso1", iso3="iso3", supported="supported"
    )
    df = validate_language(df, col("iso3"), languages.packs, "pack")
    status = (
        when(col("iso3").isNull(), "unmapped")
        .when(~col("supported"), "unsupported")
        .when(col("pack").isNull(), "no_pack")
        .when(col("grams") == 0, "no_profile")
        .otherwise("ready")
    )
    return df.select("lang", "iso3", "grams", "samples", status.alias("status"))


def frequent_trigrams(
    texts: DataFrame, profiles: DataFrame, codes: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return trigrams with a relative frequency of at least `min_share` per language, flagging those in its profile.

    Counts are computed from the vocabulary, which is so much smaller than the text that exact counting is cheaper
    than adding every occurrence to a sketch.
    """
    counts = count_trigrams(
        deduplicate_by_id(texts.select("text_id", "language", "text"), "text_id"),
        ["language"],
    )
    totals = counts.groupBy("language").agg(F.sum("freq").alias("total"))
    frequent = counts.join(totals, "language").filter(
        col("freq") >= col("total") * min_share
    )
    profile_grams = profiles.join(codes, col("lang") == col("iso1")).select(
        col("iso3").alias("language"), "gram"
    )
    flagged = frequent.join(
        profile_grams.distinct().withColumn("found", lit(True)),
        ["language", "gram"],
        "left",
    )
    return flagged.selectExpr(
        "language",
        "gram",
        "freq AS estimated_freq",
        "total",
        "found IS NOT NULL AS in_profile",
    )


def estimate_language_mix(
    texts: DataFrame, detector: LanguageDetector, sample_size: int = 20_000
) -> DataFrame:
    """Estimate each language's `share` from a uniform sample of the texts. Detection runs only on the sample.

    Selecting the IDs with the lowest hashes makes the sample deterministic and unbiased by duplicate rows.
    """
    id_hash = xxhash64("text_id")
    population_size = texts.agg(approx_count_distinct("text_id")).first()[0]
    # Pre-filter by hash to reduce the shuffle. Keeping about twice the sample size leaves a wide safety margin.
    hash_cutoff = (
        int((2**64 - 1) * min(1.0, (2 * sample_size + 100) / max(population_size, 1)))
        - 2**63
    )
    candidate_ids = (
        texts.select("text_id")
        .filter(id_hash <= min(hash_cutoff, 2**63 - 1))
        .distinct()
    )
    sampled_ids = candidate_ids.orderBy(id_hash, "text_id").limit(sample_size)
    sample = (
        texts.select("text_id", "text")
        .join(sampled_ids, "text_id", "left_semi")
        .distinct()
    )
    language = coalesce("detected", lit(UNDETERMINED)).alias("language")
    counts = (
        detector.detect(sample, "text")
        .groupBy(language)
        .agg(count("*").alias("sampled"))
    )
    # A single-partition window is safe: there is one row per language, bounded by the sample size.
    return counts.withColumn(
        "share", col("sampled") / F.sum("sampled").over(Window.partitionBy(lit(0)))
    )
