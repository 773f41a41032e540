"""Read each PDF's page count and metadata.

PDFs with uncompressed objects are parsed with column expressions, in the same stage as the scan. PDFs that use
compressed object streams require a caller-supplied parser.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    expr,
    inline,
    struct,
    when,
)

from scanloom.backends import Parser
from scanloom.functions import pdf
from scanloom.functions.content import PDF, has_mime_type
from scanloom.functions.times import utc_text
from scanloom.operators.calls import call_backend, prepare_for_backend_calls
from scanloom.operators.records import (
    as_records,
    build_error,
    is_in_flight,
    route_in_place,
)

STAGE = "catalog"

# Maps catalog columns to keys in the PDF's Info dictionary.
TEXT_KEYS = {
    "title": "Title",
    "author": "Author",
    "subject": "Subject",
    "keywords": "Keywords",
    "creator": "Creator",
    "producer": "Producer",
}
DATE_KEYS = {"created_at": "CreationDate", "modified_at": "ModDate"}
FIELDS = ("page_count", *TEXT_KEYS, *DATE_KEYS, "trapped")

# Maps catalog columns to attribute keys.
ATTRIBUTE_KEYS = {
    "page_count": "pdf.page.count",
    **{name: f"pdf.{name}" for name in TEXT_KEYS},
    "created_at": "pdf.date.creation",
    "modified_at": "pdf.date.modified",
    "trapped": "pdf.trapped",
}

# Maps each failure condition to its error code and message. The first match takes precedence.
_ERROR_CHECKS = {
    "_not_pdf": ("not_pdf", "the content is missing or doesn't start with %PDF-"),
    "_encrypted": ("unsupported_pdf", "the PDF is encrypted"),
    "_packed": ("unsupported_pdf", "the PDF uses object streams, which need a parser"),
    "_count IS NULL": ("damaged_pdf", "no trailer leads to the root page tree's count"),
}


def _pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator so that predicate pushdown can't duplicate and re-evaluate their expressions."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


@cache
def _object_index() -> Column:
    return pdf.index_objects(col("_bytes"))


def _with_object_index(df: DataFrame, content: Column) -> DataFrame:
    """Add `_objects` and `_trailer`, both null unless the content starts with the PDF signature."""
    df = df.withColumn("_bytes", when(has_mime_type(content, PDF), content))
    df = df.withColumn("_objects", _object_index()).drop("_bytes")
    return df.withColumn("_trailer", pdf.find_trailer(col("_objects")))


@cache
def _build_projections(metadata: bool, images: bool) -> list[list[Column | str]]:
    """Build the projections that parse an indexed PDF. Cached because they are large and identical across batches."""
    objects = col("_objects")
    trailer = col("_trailer")
    structure = {
        "_not_pdf": objects.isNull(),
        "_encrypted": pdf.is_encrypted(trailer),
        "_packed": pdf.has_object_streams(objects),
        "_count": pdf.parse_non_negative_int(
            pdf.resolve_key_path(trailer, ("Root", "Pages", "Count"), objects)
        ),
    }
    if not metadata:
        return [
            [
                _pushdown_barrier(
                    **structure,
                    **({"_images": pdf.count_images(objects)} if images else {}),
                )
            ]
        ]
    info = pdf.index_entries(pdf.resolve_key_path(trailer, ("Info",), objects))
    raw_values = pdf.values(
        col("_info"), (*TEXT_KEYS.values(), *DATE_KEYS.values(), "Trapped"), objects
    )
    dates = pdf.parse_dates(F.slice("_texts", len(TEXT_KEYS) + 1, len(DATE_KEYS)))
    return [
        ["_objects", "_trailer", info.alias("_info")],
        [_pushdown_barrier(**structure, _written=raw_values)],
        [*structure, "_written", pdf.decode_strings(col("_written")).alias("_texts")],
        [
            *structure,
            "_texts",
            _pushdown_barrier(
                _dates=dates, _trapped=pdf.parse_name(element_at("_written", -1))
            ),
        ],
    ]


@cache
def _inspection_result(stage: str, metadata: bool, images: bool) -> Column:
    error = coalesce(
        *(
            when(expr(check), build_error(stage, *details))
            for check, details in _ERROR_CHECKS.items()
        )
    )
    fields = ["_count AS page_count"]
    if metadata:
        fields += [
            f"get(_texts, {index}) AS {name}" for index, name in enumerate(TEXT_KEYS)
        ]
        fields += [
            f"get(_dates, {index}) AS {name}" for index, name in enumerate(DATE_KEYS)
        ]
        fields += ["_trapped AS trapped"]
    elif images:
        fields += ["_images AS images"]
    return _pushdown_barrier(
        _pdf_error=error, _pdf=when(error.isNull(), struct(*map(expr, fields)))
    )


def inspect_pdfs(
    df: DataFrame,
    content: Column,
    stage: str,
    metadata: bool = False,
    images: bool = False,
) -> DataFrame:
    """Parse each PDF, populating `_pdf` on success or `_pdf_error` on failure.

    `_pdf` is a struct of `page_count` and, optionally, either the `metadata` fields or the number of `images`.
    The last trailer and the last definition of each object take precedence.
    """
    columns = df.columns
    df = _with_object_index(df, content)
    for projection in _build_projections(metadata, images):
        df = df.select(*columns, *projection)
    return df.select(*columns, _inspection_result(stage, metadata, images))


def _call_parser(records: DataFrame, parser: Parser) -> DataFrame:
    content = col("content")
    indexed_df = _with_object_index(
        records, when(is_in_flight() & content.contains(b"/ObjStm"), content)
    )
    needs_parser = pdf.has_object_streams(col("_objects")) & ~pdf.is_encrypted(
        col("_trailer")
    )
    flagged_df = indexed_df.select(*records.columns, needs_parser.alias("_parsed"))
    return flagged_df.withColumn(
        "_call", call_backend(parser, "binary", col("_parsed"), [content])
    )


def pdf_catalog(records: DataFrame, parser: Parser | None = None) -> DataFrame:
    """Add the ten `FIELDS`, and route each record to `success` or `failure`. Content passes through unchanged.

    Error codes are `not_pdf`, `unsupported_pdf` (encrypted, or object streams without a parser) and `damaged_pdf`.
    If a parser is given, it receives only unencrypted PDFs with object streams, and a `reader` column records how
    each file was read: `parser` or `plain`.
    """
    records = as_records(records)
    content = when(is_in_flight(), col("content"))
    error = col("_pdf_error")
    columns = {name: col(f"_pdf.{name}") for name in FIELDS}
    if parser:
        records = _call_parser(prepare_for_backend_calls(records), parser)
        used_parser = col("_parsed")
        content = when(used_parser, col("_call.value")).otherwise(content)
        parser_error = build_error(
            STAGE, "damaged_pdf", coalesce("_call.message", "_pdf_error.message")
        )
        error = when(used_parser, parser_error).otherwise(error)
        columns["reader"] = when(used_parser, "parser").otherwise("plain")
    inspected_df = inspect_pdfs(records, content, STAGE, metadata=True)
    return route_in_place(inspected_df, STAGE, error, columns).drop(
        "_pdf", "_pdf_error", "_parsed", "_call"
    )


def metadata_attributes() -> dict[str, Column]:
    """Map attribute keys to catalog columns, with dates formatted as UTC strings."""
    return {
        key: utc_text(name) if name in DATE_KEYS else col(name)
        for name, key in ATTRIBUTE_KEYS.items()
    }
