"""Builders for small test PDFs, TIFFs and tables. All content is synthetic."""

import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanloom.sources.tables import SCHEMAS
from tests.support import at

IMAGE_WIDTH = 8


def pixels(text: str | bytes) -> bytes:
    """Encode text as rows of pixels, padded with 0xFF bytes."""
    raw = text.encode() if isinstance(text, str) else text
    return raw.ljust((len(raw) // IMAGE_WIDTH + 1) * IMAGE_WIDTH, b"\xff")


def stream(entries: bytes, data: bytes) -> bytes:
    return b"<< %s /Length %d >>\nstream\n%s\nendstream" % (entries, len(data), data)


def build_pdf_image(text: str | bytes, missing: int = 0) -> bytes:
    data = pixels(text)
    entries = b"/Type /XObject /Subtype /Image /Width %d /Height %d" % (
        IMAGE_WIDTH,
        len(data) // IMAGE_WIDTH,
    )
    return stream(entries, data[: len(data) - missing])


def build_pdf_revision(
    objects: dict[int, bytes], trailer: bytes | None = b"/Root 1 0 R /Info 3 0 R"
) -> bytes:
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    footer_template = (
        b"xref\n0 1\n0000000000 65535 f \ntrailer\n<< %s >>\nstartxref\n0\n%%%%EOF\n"
    )
    return body + (b"" if trailer is None else footer_template % trailer)


def _build_pdf_objects(pages, info: bytes, count: int | None) -> dict[int, bytes]:
    page_tree = b"<< /Type /Pages /Kids [] /Count %d >>" % (
        len(pages) if count is None else count
    )
    images = {
        10 + index: page if page[:2] == b"<<" else build_pdf_image(page)
        for index, page in enumerate(pages)
    }
    return {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: page_tree,
        3: b"<<%s>>" % info,
        **images,
    }


def build_pdf(
    *pages: str | bytes,
    info: bytes = b"",
    count: int | None = None,
    extra: dict | None = None,
    **trailer,
) -> bytes:
    """Build a PDF with one page image per text. Objects 1, 2 and 3 are the catalog, page tree and Info dictionary."""
    return b"%PDF-1.4\n" + build_pdf_revision(
        _build_pdf_objects(pages, info, count) | (extra or {}), **trailer
    )


def build_object_stream_pdf(
    *pages: str, info: bytes = b"", xref: bytes = b"", compress=zlib.compress
) -> bytes:
    """Like `build_pdf`, but with objects 1 to 3 in an object stream and an xref stream instead of a trailer."""
    objects = _build_pdf_objects(pages, info, None)
    index = b""
    data = b""
    for number in (1, 2, 3):
        index += b"%d %d " % (number, len(data))
        data += objects.pop(number) + b" "
    objects[4] = stream(
        b"/Type /ObjStm /N 3 /First %d /Filter /FlateDecode" % len(index),
        compress(index + data),
    )
    objects[5] = stream(b"/Type /XRef /Root 1 0 R /Info 3 0 R " + xref, b"\x00\x01")
    return b"%PDF-1.5\n" + build_pdf_revision(objects, None) + b"startxref\n0\n%%EOF\n"


def build_tiff(*frames: str | bytes, order: str = "<") -> bytes:
    """Build a TIFF with one frame per text. Each image file directory (IFD) precedes its pixel data."""
    out = (b"II*\x00" if order == "<" else b"MM\x00*") + struct.pack(f"{order}I", 8)
    for index, text in enumerate(frames, start=1):
        data = pixels(text)
        data_offset = len(out) + 2 + 4 * 12 + 4
        tags = {
            256: IMAGE_WIDTH,
            257: len(data) // IMAGE_WIDTH,
            273: data_offset,
            279: len(data),
        }
        out += struct.pack(f"{order}H", 4) + b"".join(
            struct.pack(f"{order}HHII", tag, 4, 1, value) for tag, value in tags.items()
        )
        out += (
            struct.pack(
                f"{order}I", 0 if index == len(frames) else data_offset + len(data)
            )
            + data
        )
    return out


def file_row(
    path: str, content: bytes | None, modified: str = "2024-02-10 08:00", **extra
) -> dict:
    return {
        "path": path,
        "modification_time": at(modified),
        "length": len(content or b""),
        "content": content,
        **extra,
    }


def delivery_row(
    arrival_id: int,
    path: str,
    content: bytes | None,
    modified: str = "2024-03-05 08:00",
) -> dict:
    return file_row(
        path,
        content,
        modified,
        arrival_id=arrival_id,
        seen_at=at(f"2024-03-{1 + arrival_id % 28:02d} 12:00"),
    )


def image_row(
    file_id: str,
    filename: str | None,
    content: bytes | None,
    day: int = 3,
    **attributes,
) -> dict:
    dotted_attributes = {
        key.replace("_", "."): value for key, value in attributes.items()
    }
    queued_at = at(f"2024-03-{day:02d} 23:30")
    return {
        "file_id": file_id,
        "filename": filename,
        "content": content,
        "mime_type": "image/tiff",
        "attributes": dotted_attributes,
        "queued_at": queued_at,
    }


def create_arrow_table(name: str, table_rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        table_rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_dataframe(
    spark: SparkSession, name: str, table_rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, table_rows), SCHEMAS[name])


def write_table(path: Path, name: str, table_rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, table_rows), path)


def write_tree(root_dir: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(content)
    return str(root_dir)
