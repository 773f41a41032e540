"""Job-level OCR options with per-record overrides, validated before any expensive processing."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from scanloom.functions.names import PAGE_TAG_PATTERN
from scanloom.functions.text import is_full_match
from scanloom.operators.attributes import get_attribute
from scanloom.operators.language import (
    DEFAULT_LANGUAGE,
    DETECTED,
    MODES,
    LanguageResources,
    validate_mode,
    validate_language,
)

PAGE_SEG_MODES = range(14)
ENGINE_MODES = range(3)

# Maps each option to the record attribute that overrides it.
OPTION_KEYS = {
    "default_language": "lang",
    "data_dir": "data.dir",
    "page_seg_mode": "psm",
    "engine_mode": "oem",
}


@dataclass(frozen=True)
class OcrOptions:
    """Options for an OCR job. If `data_dir` is None, the engine's installed data directory is used."""

    language_mode: str = "regex"
    pattern: str = PAGE_TAG_PATTERN
    ignore_case: bool = False
    default_language: str = DEFAULT_LANGUAGE
    data_dir: str | None = None
    page_seg_mode: int = 3
    engine_mode: int = 2

    def __post_init__(self):
        validate_mode(self.language_mode)
        for name, allowed in (
            ("page_seg_mode", PAGE_SEG_MODES),
            ("engine_mode", ENGINE_MODES),
        ):
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be an integer from {allowed[0]} to {allowed[-1]}"
                )

    def check(self, languages: LanguageResources) -> None:
        """Raise if Spark rejects the pattern, a custom default language has no pack, or detection lacks profiles."""
        packs = languages.packs
        if DETECTED in MODES[self.language_mode] and languages.detector is None:
            raise ValueError(
                f"Language mode {self.language_mode} needs profiles to detect with"
            )
        if self.pattern != PAGE_TAG_PATTERN:
            _validate_pattern(packs.sparkSession, self.pattern)
        language = self.default_language
        if (
            language != DEFAULT_LANGUAGE
            and packs.filter(col("code") == language).isEmpty()
        ):
            raise ValueError(
                f"No pack is installed for the default language {language!r}"
            )


def _validate_pattern(spark: SparkSession, pattern: str) -> None:
    try:
        # Spark only checks the capture group index after a match, so prepend an empty alternative to force one.
        spark.sql(
            "SELECT regexp_extract('', :pattern, 1)", args={"pattern": f"|{pattern}"}
        ).first()
    except PySparkException as exc:
        raise ValueError(
            f"The language pattern {pattern!r} is invalid or has no group for the tag"
        ) from exc


def _resolve_mode(override: Column, default: int, allowed: range) -> Column:
    mode = when(override.isNull(), default).when(
        is_full_match(override, "[+-]?[0-9]+"), override.try_cast("int")
    )
    return when(mode.between(allowed[0], allowed[-1]), mode)


def resolve_options(
    records: DataFrame,
    packs: DataFrame,
    options: OcrOptions = OcrOptions(),
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each record's `default_language`, `data_dir`, `page_seg_mode`, `engine_mode` and `bad_option`.

    Job options are overridden per record by the attributes in `OPTION_KEYS`, or by any Column in `overrides`. A default
    language override with no installed pack is ignored. A non-integer or out-of-range mode becomes null, and
    `bad_option` holds the attribute key of the first invalid mode.
    """
    raw_values = {name: get_attribute(key) for name, key in OPTION_KEYS.items()}
    raw_values |= {
        name: value.cast("string") for name, value in (overrides or {}).items()
    }
    df = validate_language(
        records,
        raw_values["default_language"],
        packs,
        "default_language",
        options.default_language,
    )
    df = df.withColumns(
        {
            "data_dir": coalesce(
                nullif(raw_values["data_dir"], lit("")), lit(options.data_dir)
            ),
            "page_seg_mode": _resolve_mode(
                raw_values["page_seg_mode"], options.page_seg_mode, PAGE_SEG_MODES
            ),
            "engine_mode": _resolve_mode(
                raw_values["engine_mode"], options.engine_mode, ENGINE_MODES
            ),
        }
    )
    invalid_keys = [
        when(col(name).isNull(), OPTION_KEYS[name])
        for name in ("page_seg_mode", "engine_mode")
    ]
    return df.withColumn("bad_option", coalesce(*invalid_keys))
