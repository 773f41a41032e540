"""Split documents into pages and rasterize pages to images. Each document succeeds or fails atomically."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    when,
)

from scanloom.backends import Renderer, Splitter, tiff
from scanloom.functions.content import PDF, TEXT, TIFF
from scanloom.functions.names import page_filename, with_extension
from scanloom.operators.calls import call_backend, prepare_for_backend_calls
from scanloom.operators.catalog import inspect_pdfs
from scanloom.operators.records import (
    FILES,
    ORDINAL,
    SIBLINGS,
    as_records,
    build_error,
    is_in_flight,
    track_call,
    route_outcomes,
)

SPLIT, RASTERIZE = "split", "rasterize"


def _precheck_records(records: DataFrame, stage: str, screen: bool) -> DataFrame:
    """Add `_screened`, any validation error that skips the backend call, and `_expected`, the page count if known."""
    records = prepare_for_backend_calls(records)
    if not screen:
        error = build_error(
            stage, "not_pdf", when(col("content").isNull(), "the content is missing")
        )
        return records.withColumns(
            {"_screened": error, "_expected": lit(None).cast("int")}
        )
    inspected_df = inspect_pdfs(records, when(is_in_flight(), col("content")), stage)
    return inspected_df.selectExpr(
        "* EXCEPT (_pdf, _pdf_error)",
        "_pdf_error AS _screened",
        "_pdf.page_count AS _expected",
    )


def _call_with_precheck(
    records: DataFrame, backend, return_type: str, count_pages
) -> DataFrame:
    """Add the backend result as `_call`. The call fails if its page count differs from the catalog's."""

    def create_converter():
        convert = backend()

        def convert_and_validate(pdf: bytes, expected_pages: int | None):
            result = convert(pdf)
            actual_pages = count_pages(result)
            if expected_pages not in (None, actual_pages):
                raise ValueError(
                    f"found {actual_pages} pages, but the page tree counts {expected_pages}"
                )
            return result

        return convert_and_validate

    should_call = is_in_flight() & col("_screened").isNull()
    return records.withColumn(
        "_call",
        call_backend(
            create_converter, return_type, should_call, ["content", "_expected"]
        ),
    )


def _numbered_child_columns(
    filename: Column,
    mime_type: str,
    number_col: str = "page_no",
    count_col: str = "page_count",
) -> dict:
    return {
        "filename": filename,
        "mime_type": lit(mime_type),
        number_col: col(ORDINAL),
        count_col: col(SIBLINGS),
    }


def split_pages(
    records: DataFrame,
    splitter: Splitter,
    keep_original: bool = True,
    screen: bool = True,
) -> DataFrame:
    """Emit one record per page on route `files`, with its content, `page_no`, `page_count` and a numbered filename.

    A filename without a dot is replaced by the hash of the record's `path`, or by its ID if there is no `path` column.
    See `Backends` for `screen`.
    """
    results_df = track_call(
        _call_with_precheck(
            _precheck_records(records, SPLIT, screen), splitter, "array<binary>", len
        ),
        SPLIT,
    )
    error = coalesce(
        "_screened", build_error(SPLIT, "split_error", col("_call.message"))
    )
    fallback_name = sha2("path", 256) if "path" in records.columns else col("file_id")
    page_columns = _numbered_child_columns(
        page_filename("filename", col(ORDINAL), fallback_name, "pdf"), PDF
    )
    temp_columns = ("_screened", "_expected", "_call")
    return route_outcomes(
        results_df,
        SPLIT,
        FILES,
        col("_call.value"),
        error,
        page_columns,
        keep_original,
        temp_columns,
    )


def rasterize_pages(
    records: DataFrame,
    renderer: Renderer,
    keep_original: bool = True,
    screen: bool = True,
) -> DataFrame:
    """Emit one TIFF record per PDF record on route `files`, with an updated extension and MIME type.

    See `Backends` for `screen`.
    """

    def count_frames(image: bytes) -> int:
        return sum(1 for _ in tiff.read_frames(image))

    results_df = track_call(
        _call_with_precheck(
            _precheck_records(records, RASTERIZE, screen),
            renderer,
            "binary",
            count_frames,
        ),
        RASTERIZE,
    )
    error = coalesce(
        "_screened", build_error(RASTERIZE, "render_error", col("_call.message"))
    )
    image_columns = {
        "filename": with_extension("filename", "tif"),
        "mime_type": lit(TIFF),
    }
    temp_columns = ("_screened", "_expected", "_call")
    return route_outcomes(
        results_df,
        RASTERIZE,
        FILES,
        array("_call.value"),
        error,
        image_columns,
        keep_original,
        temp_columns,
    )


def split_frames(records: DataFrame, keep_original: bool = True) -> DataFrame:
    """Emit one single-frame TIFF per frame on route `files`, since OCR reads only an image's first frame.

    Adds `frame_no` and `frame_count`. Single-frame images keep their filename; other frames are numbered like pages.
    """
    call = call_backend(
        tiff.frame_splitter, "array<binary>", is_in_flight(), ["content"]
    )
    results_df = track_call(
        prepare_for_backend_calls(records).withColumn("_call", call), SPLIT
    )
    error = build_error(SPLIT, "unreadable", col("_call.message"))
    numbered_name = page_filename("filename", col(ORDINAL), col("file_id"), "tif")
    frame_columns = _numbered_child_columns(
        when(col(SIBLINGS) > 1, numbered_name).otherwise(col("filename")),
        TIFF,
        "frame_no",
        "frame_count",
    )
    return route_outcomes(
        results_df,
        SPLIT,
        FILES,
        col("_call.value"),
        error,
        frame_columns,
        keep_original,
        ["_call"],
    )


def split_text_pages(
    records: DataFrame, page_length: int = 2000, keep_original: bool = True
) -> DataFrame:
    """Split each record's `text` into pages of up to `page_length` characters that concatenate to the original.

    Empty text produces one empty page, and records with null text are routed to `failure`.
    """
    if page_length < 1:
        raise ValueError("A page holds at least one character")
    chunks = regexp_extract_all(
        "text", lit(rf"(?s).{{1,{page_length}}}+|\A\z"), 0
    ).cast("array<binary>")
    error = build_error(
        SPLIT, "no_text", when(col("text").isNull(), "the text is missing")
    )
    page_columns = _numbered_child_columns(
        page_filename("filename", col(ORDINAL), col("file_id"), "txt"), TEXT
    )
    # Move the text into `content` so that the full text isn't duplicated on every page row.
    encoded_df = as_records(records).withColumn("content", col("text").cast("binary"))
    routed_df = route_outcomes(
        encoded_df, SPLIT, FILES, chunks, error, page_columns, keep_original, ["text"]
    )
    return routed_df.withColumns(
        {"text": col("content").cast("string"), "content": lit(None).cast("binary")}
    )
