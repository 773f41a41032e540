"""Pluggable backends that process the binary content of each record.

A backend is a picklable factory. Each task calls it to get a function, then calls that function once per record.
An exception in the function fails only that record. An exception in the factory fails the job, so a missing
tool fails fast instead of marking every record in the corpus as failed.
"""

from collections.abc import Callable
from dataclasses import dataclass

# Rewrites a PDF with object streams as a PDF with plain objects.
Parser = Callable[[], Callable[[bytes], bytes]]
# Splits a PDF into single-page PDFs.
Splitter = Callable[[], Callable[[bytes], list[bytes]]]
# Renders a PDF as a TIFF with one frame per page.
Renderer = Callable[[], Callable[[bytes], bytes]]
# Runs OCR on an image. The factory takes the language, data directory, page segmentation mode and engine mode.
Recognizer = Callable[[str, str | None, int, int], Callable[[bytes], str]]


@dataclass(frozen=True)
class Backends:
    """The set of backends used to extract page text from a PDF.

    With `screen_pdfs`, only files the catalog can parse are passed to the splitter, and its page count must match
    the catalog's. Disable it for tools that support more PDF variants than the catalog. `task_pages` is the target
    number of pages to render and OCR per task; the default is a few minutes of work for a real engine.
    """

    splitter: Splitter
    renderer: Renderer
    recognizer: Recognizer
    parser: Parser | None = None
    screen_pdfs: bool = True
    task_pages: int = 200
