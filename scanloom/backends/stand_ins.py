"""Fake splitter, renderer, OCR engine and PDF parser backends. They do no real rendering or OCR.

They operate on synthetic scans, where each page is one uncompressed grayscale image whose pixel bytes are the page's
UTF-8 text, padded with 0xFF. This lets every job run and be verified exactly without the real tools installed.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from scanloom.backends import Backends, tiff

_STREAM_START = re.compile(rb">>\s*stream\r?\n")
_IMAGE = re.compile(rb"/Subtype\s*/Image\b")
_OBJECT_STREAM = re.compile(rb"/Type\s*/ObjStm\b")


class _Stream(NamedTuple):
    start: int
    end: int
    dictionary: bytes
    data: bytes


def _get_int_entry(dictionary: bytes, key: bytes) -> int:
    match = re.search(rb"/%s\s+(\d+)" % key, dictionary)
    if not match:
        raise ValueError(f"a stream has no /{key.decode()}")
    return int(match[1])


def _iter_streams(pdf: bytes, type_pattern: re.Pattern) -> Iterator[_Stream]:
    position = 0
    while match := _STREAM_START.search(pdf, position):
        start = pdf.rindex(b"obj", position, match.start()) + len(b"obj")
        dictionary = pdf[start : match.start() + 2]
        position = match.end() + _get_int_entry(dictionary, b"Length")
        if type_pattern.search(dictionary):
            yield _Stream(start, position, dictionary, pdf[match.end() : position])
        position = pdf.index(b"endstream", position) + len(b"endstream")


def page_images(pdf: bytes) -> list[bytes]:
    """Return the pixel bytes of each page."""
    return [image.data for image in _iter_streams(pdf, _IMAGE)]


def _build_single_page_pdf(image: _Stream) -> bytes:
    objects = [
        b"<</Type/Catalog/Pages 2 0 R>>",
        b"<</Type/Pages/Kids[3 0 R]/Count 1>>",
        b"<</Type/Page/Parent 2 0 R/MediaBox[0 0 595 842]/Contents 4 0 R/Resources<</XObject<</Im0 5 0 R>>>>>>",
        b"<</Length 30>>\nstream\nq 595 0 0 842 0 0 cm /Im0 Do Q\nendstream",
        b"%s\nstream\n%s\nendstream" % (image.dictionary.strip(), image.data),
    ]
    pdf = b"%PDF-1.4\n"
    xref = b"xref\n0 6\n0000000000 65535 f \n"
    for object_number, body in enumerate(objects, start=1):
        xref += b"%010d 00000 n \n" % len(pdf)
        pdf += b"%d 0 obj\n%s\nendobj\n" % (object_number, body)
    return (
        pdf
        + xref
        + b"trailer\n<</Size 6/Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % len(pdf)
    )


def _render_to_tiff(pdf: bytes) -> bytes:
    frames = [
        tiff.make_grayscale_frame(
            _get_int_entry(image.dictionary, b"Width"),
            _get_int_entry(image.dictionary, b"Height"),
            image.data,
        )
        for image in _iter_streams(pdf, _IMAGE)
    ]
    if not frames:
        raise ValueError("the PDF has no pages")
    return tiff.write_frames(frames)


def _decompress_object_streams(pdf: bytes) -> bytes:
    chunks, position = [], 0
    for stream in _iter_streams(pdf, _OBJECT_STREAM):
        data, first_offset = zlib.decompress(stream.data), _get_int_entry(
            stream.dictionary, b"First"
        )
        index = [int(token) for token in data[:first_offset].split()]
        starts = [first_offset + offset for offset in index[1::2]]
        chunks += [pdf[position : stream.start], b" null\nendobj\n"]
        for object_number, start, end in zip(
            index[::2], starts, [*starts[1:], len(data)], strict=True
        ):
            chunks.append(b"%d 0 obj\n%s\nendobj\n" % (object_number, data[start:end]))
        position = pdf.index(b"endobj", stream.end) + len(b"endobj")
    return b"".join([*chunks, pdf[position:]])


def splitter():
    """Return a function that wraps each page image in its own single-page PDF, in order."""
    return lambda pdf: [
        _build_single_page_pdf(image) for image in _iter_streams(pdf, _IMAGE)
    ]


def renderer():
    """Return a function that builds a TIFF with one frame per page image."""
    return _render_to_tiff


def recognizer(
    language: str, data_dir: str | None, page_seg_mode: int, engine_mode: int
):
    """Return a function that decodes the first frame's pixels as text, ignoring the language and modes."""
    return lambda image: next(tiff.read_frames(image)).pixels.rstrip(b"\xff").decode()


def parser():
    """Return a function that replaces Flate-compressed object streams with the objects they contain."""
    return _decompress_object_streams


STAND_INS = Backends(splitter, renderer, recognizer, parser, task_pages=50_000)
