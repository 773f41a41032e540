"""Run OCR on images with per-record language and options."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    struct,
    when,
)

from scanloom.backends import Recognizer
from scanloom.functions.content import TEXT
from scanloom.functions.names import stem
from scanloom.operators.calls import call_backend, prepare_for_backend_calls
from scanloom.operators.language import (
    LanguageResources,
    resolve_language,
    validate_language,
)
from scanloom.operators.options import OcrOptions, resolve_options
from scanloom.operators.records import (
    OCR,
    RECORD_COLUMNS,
    build_error,
    is_in_flight,
    track_call,
    route_outcomes,
)

STAGE = "ocr"
ENGINE_SETTINGS = ("data_dir", "page_seg_mode", "engine_mode")
# Columns that hold the OCR settings used to produce each text record.
OCR_DETAIL_COLUMNS = ("language", "language_origin", *ENGINE_SETTINGS)


def _temp_column_names(records: DataFrame) -> dict[str, str]:
    """Map the caller's extra columns to temporary names to avoid collisions with this step's intermediate columns."""
    return {
        name: f"_own_{name}"
        for name in records.columns
        if name not in (*RECORD_COLUMNS, "calls")
    }


def _recognize(
    recognizer: Recognizer, should_call: Column, language_col: str
) -> Column:
    return call_backend(
        recognizer, "string", should_call, ["content"], [language_col, *ENGINE_SETTINGS]
    )


def _run_first_pass(
    records: DataFrame,
    recognizer: Recognizer,
    languages: LanguageResources,
    options: OcrOptions,
) -> DataFrame:
    options.check(languages)
    df = resolve_options(
        prepare_for_backend_calls(records).withColumnsRenamed(
            _temp_column_names(records)
        ),
        languages.packs,
        options,
    )
    default = col("default_language")
    df = resolve_language(
        df,
        languages,
        options.language_mode,
        options.pattern,
        default,
        ignore_case=options.ignore_case,
    )
    validation_error = coalesce(
        build_error(
            STAGE,
            "bad_option",
            concat(lit("invalid value of attribute "), "bad_option"),
        ),
        build_error(
            STAGE, "unreadable", when(col("content").isNull(), "the content is missing")
        ),
    )
    df = df.withColumn("_refused", validation_error)
    call = _recognize(recognizer, is_in_flight() & col("_refused").isNull(), "language")
    return track_call(df.withColumn("_call", call), STAGE)


def _route_ocr_results(
    records: DataFrame,
    results_df: DataFrame,
    detail_columns: Sequence[str],
    keep_original: bool,
) -> DataFrame:
    """Route records by the result in `_call`. Only text records get `detail_columns`; inputs pass through unchanged."""
    df = results_df.select(
        *RECORD_COLUMNS,
        *{"calls"}.intersection(records.columns),
        *(
            col(temp_name).alias(name)
            for name, temp_name in _temp_column_names(records).items()
        ),
        struct(col("_call.value").alias("text"), *detail_columns).alias("_result"),
        coalesce(
            "_refused", build_error(STAGE, "unreadable", col("_call.message"))
        ).alias("_failed"),
    )
    base_name = coalesce(stem("filename"), nullif("filename", lit("")), "file_id")
    text_columns = {
        "filename": concat(base_name, lit(".txt")),
        "mime_type": lit(TEXT),
        "mime_extension": lit(".txt"),
        **{field: col(f"_result.{field}") for field in ("text", *detail_columns)},
    }
    null_content = array(lit(None).cast("binary"))
    routed_df = route_outcomes(
        df,
        STAGE,
        OCR,
        null_content,
        col("_failed"),
        text_columns,
        keep_original,
        ["_failed"],
    )
    return routed_df.drop("_result")


def ocr_pages(
    records: DataFrame,
    recognizer: Recognizer,
    languages: LanguageResources,
    options: OcrOptions = OcrOptions(),
    keep_original: bool = True,
) -> DataFrame:
    """Emit one record per image on route `ocr`, named `<stem>.txt`, with its `text` and the `OCR_DETAIL_COLUMNS`.

    Empty text counts as success. Error codes are `bad_option`, which skips the recognizer, and `unreadable`.
    Invalid job options raise before any input is read. OCR runs map-side, with no shuffle.

    The result is lazy: every action reruns OCR, as does the sampling pass of a global sort. `OcrJob` materializes
    the result so that OCR runs only once.
    """
    return _route_ocr_results(
        records,
        _run_first_pass(records, recognizer, languages, options),
        OCR_DETAIL_COLUMNS,
        keep_original,
    )


def ocr_pages_two_pass(
    records: DataFrame,
    recognizer: Recognizer,
    languages: LanguageResources,
    options: OcrOptions = OcrOptions(),
    keep_original: bool = True,
) -> DataFrame:
    """Like `ocr_pages`, but rerun OCR on an image if its text is detected as a different installed language.

    Text records also get `first_language`, `detected` and `passes`. Both passes run in one stage, so images are not
    reread or shuffled. If the second pass fails, the first-pass text is kept.
    """
    if languages.detector is None:
        raise ValueError("A second pass needs profiles to detect with")
    df = languages.detector.detect(
        _run_first_pass(records, recognizer, languages, options), "_call.value"
    )
    df = validate_language(df, col("detected"), languages.packs, "_better")
    needs_second_pass = coalesce(col("_better") != col("language"), lit(False))
    second_pass_succeeded = col("_second.value").isNotNull()
    df = df.withColumn(
        "_second", _recognize(recognizer, needs_second_pass, "_better")
    ).withColumns(
        {
            "first_language": col("language"),
            "passes": when(needs_second_pass, 2).otherwise(1),
            "language": when(second_pass_succeeded, col("_better")).otherwise(
                col("language")
            ),
            "language_origin": when(second_pass_succeeded, "text").otherwise(
                col("language_origin")
            ),
            "_call": when(second_pass_succeeded, col("_second")).otherwise(
                col("_call")
            ),
        }
    )
    return _route_ocr_results(
        records,
        df,
        (*OCR_DETAIL_COLUMNS, "first_language", "detected", "passes"),
        keep_original,
    )
