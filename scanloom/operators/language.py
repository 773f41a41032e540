"""Resolve the OCR language pack for each record."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    struct,
    when,
)

from scanloom.functions.names import (
    PAGE_TAG_PATTERN,
    file_name,
    filename_language,
    top_folder,
)
from scanloom.functions.text import as_column
from scanloom.operators.detection import LanguageDetector
from scanloom.operators.groups import join_lookup

DEFAULT_LANGUAGE = "eng"
UNDETERMINED = "und"
REGEX = "regex"
DETECTED = "detected"
DEFAULT = "default"

# Maps each mode to its language code origins, in priority order.
MODES = {
    "none": (),
    "regex": (REGEX,),
    "textdetection": (DETECTED,),
    "regexORtextdetection": (REGEX, DETECTED),
    "textdetectionORregex": (DETECTED, REGEX),
}

# Matches a two- or three-letter language tag before the extension, as in report-FR.pdf.
FILE_TAG_PATTERN = r"[-_]([A-Za-z]{2,3})\.[A-Za-z]{3,4}\z"


@dataclass(frozen=True)
class LanguageResources:
    """A site's language reference tables and optional detector.

    `codes` maps `iso1` to `iso3` and flags which languages are `supported` as detection results. `packs` lists the
    `code` of every installed pack and is authoritative. The two sets intentionally differ.
    """

    codes: DataFrame
    packs: DataFrame
    detector: LanguageDetector | None = None


def validate_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(
            f"Unknown language mode {mode!r}; choose one of {', '.join(MODES)}"
        )


def normalize_language(
    df: DataFrame, code: Column, codes: DataFrame, output_col: str
) -> DataFrame:
    """Map two-character codes to three-letter codes, or null if unknown. Other lengths pass through unchanged."""
    mapped_df = join_lookup(
        df.withColumn(output_col, code), col(output_col), codes, "iso1", _iso3="iso3"
    )
    return mapped_df.withColumn(
        output_col,
        when(length(output_col) == 2, col("_iso3")).otherwise(col(output_col)),
    ).drop("_iso3")


def validate_language(
    df: DataFrame,
    code: Column,
    packs: DataFrame,
    output_col: str,
    default: Column | str | None = None,
) -> DataFrame:
    """Set `output_col` to `code` if it matches an installed pack, otherwise to `default`."""
    joined_df = join_lookup(df, code, packs, "code", _pack="code")
    return joined_df.withColumn(output_col, coalesce("_pack", as_column(default))).drop(
        "_pack"
    )


def _select_candidate(mode: str) -> Column:
    """Return `struct<code, origin>` for the first origin with a non-null code. Selection happens before validation."""
    candidates = [
        when(
            col(f"_{origin}").isNotNull(),
            struct(col(f"_{origin}").alias("code"), lit(origin).alias("origin")),
        )
        for origin in MODES[mode]
    ]
    return coalesce(*candidates, lit(None).cast("struct<code:string,origin:string>"))


def _with_candidate_codes(
    df: DataFrame,
    languages: LanguageResources,
    regex_code: Column,
    detect_on: Column | None,
) -> DataFrame:
    df = df.withColumn(f"_{REGEX}", regex_code)
    if detect_on is None:
        return df
    if languages.detector is None:
        raise ValueError("This language mode needs profiles to detect with")
    detected_df = languages.detector.detect(df, detect_on)
    return detected_df.select(*df.columns, col("detected").alias(f"_{DETECTED}"))


def _finalize_language(
    selected_df: DataFrame, languages: LanguageResources, default: Column | str
) -> DataFrame:
    df = selected_df.withColumn("raw_code", col("_pick.code"))
    df = normalize_language(df, col("raw_code"), languages.codes, "mapped_code")
    df = validate_language(df, col("mapped_code"), languages.packs, "_accepted")
    columns = {
        "language": coalesce("_accepted", as_column(default)),
        "language_origin": when(
            col("_accepted").isNotNull(), col("_pick.origin")
        ).otherwise(DEFAULT),
    }
    return df.withColumns(columns).drop(
        "_pick", "_accepted", f"_{REGEX}", f"_{DETECTED}"
    )


def resolve_language(
    records: DataFrame,
    languages: LanguageResources,
    mode: str = "none",
    pattern: str = PAGE_TAG_PATTERN,
    default: Column | str = DEFAULT_LANGUAGE,
    detect_on: str = "filename",
    ignore_case: bool = False,
) -> DataFrame:
    """Add `language` and `language_origin`, along with the intermediate `raw_code` and `mapped_code`.

    `mode` selects a code from the filename tag, from detection on the `detect_on` column, or from neither. If the
    selected code has no installed pack, `default` is used, even if the other method would have found a valid code.
    """
    validate_mode(mode)
    regex_code = filename_language("filename", pattern)
    text = col(detect_on) if DETECTED in MODES[mode] else None
    if MODES[mode] == (REGEX, DETECTED):
        text = when(col(f"_{REGEX}").isNull(), text)
    candidates_df = _with_candidate_codes(
        records, languages, lower(regex_code) if ignore_case else regex_code, text
    )
    return _finalize_language(
        candidates_df.withColumn("_pick", _select_candidate(mode)), languages, default
    )


def compare_modes(
    records: DataFrame,
    languages: LanguageResources,
    pattern: str = PAGE_TAG_PATTERN,
    default: Column | str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Return one `resolve_language` result per record and `mode`. Each filename is matched and scored only once."""
    candidates_df = _with_candidate_codes(
        records, languages, filename_language("filename", pattern), col("filename")
    )
    selections = array(
        *(
            struct(lit(mode).alias("mode"), _select_candidate(mode).alias("_pick"))
            for mode in MODES
        )
    )
    return _finalize_language(
        candidates_df.select("*", inline(selections)), languages, default
    )


def resolve_by_site_rules(
    files: DataFrame,
    languages: LanguageResources,
    aliases: DataFrame,
    source_defaults: DataFrame,
    pattern: str = FILE_TAG_PATTERN,
    default: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Add the lowercased `tag` from each `path`, along with the resolved `language` and `language_origin`.

    Uses the first code with an installed pack: the tag's alias (or its standard code if it has no alias), then the
    default for the file's source. Falls back to `default`. Both lookup tables have `lookup_key` and `lookup_value`
    columns.
    """
    df = files.withColumn("tag", lower(filename_language(file_name("path"), pattern)))
    df = join_lookup(df, col("tag"), aliases, "lookup_key", _alias="lookup_value")
    df = normalize_language(df, col("tag"), languages.codes, "_standard")
    df = validate_language(
        df, coalesce("_alias", "_standard"), languages.packs, "_tagged"
    )
    df = join_lookup(
        df, top_folder("path"), source_defaults, "lookup_key", _usual="lookup_value"
    )
    df = validate_language(df, col("_usual"), languages.packs, "_usual")
    origin = (
        when(
            col("_tagged").isNotNull(),
            when(col("_alias").isNotNull(), "alias").otherwise(REGEX),
        )
        .when(col("_usual").isNotNull(), "source")
        .otherwise(DEFAULT)
    )
    language = coalesce("_tagged", "_usual", lit(default))
    return df.select(
        *files.columns,
        "tag",
        language.alias("language"),
        origin.alias("language_origin"),
    )
