"""MIME type detection from a file's magic bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

PDF = "application/pdf"
TIFF = "image/tiff"
PNG = "image/png"
TEXT = "text/plain"

# Magic bytes for each format; TIFF has one signature per byte order.
MIME_SIGNATURES = {
    PDF: (b"%PDF-",),
    TIFF: (b"II*\x00", b"MM\x00*"),
    PNG: (b"\x89PNG\r\n\x1a\n",),
}


def has_mime_type(content: Column | str, mime_type: str) -> Column:
    """Return whether the content starts with a signature of the MIME type; false for null content."""
    signatures = MIME_SIGNATURES[mime_type]
    return coalesce(
        substring(content, 1, len(signatures[0])).isin(*signatures), lit(False)
    )


def detect_mime_type(content: Column | str) -> Column:
    """Return the MIME type detected from the magic bytes, or null if none matches."""
    return coalesce(
        *(
            when(has_mime_type(content, mime_type), mime_type)
            for mime_type in MIME_SIGNATURES
        )
    )
