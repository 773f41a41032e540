"""Backends that run the tools installed on Linux executors: qpdf, Ghostscript and Tesseract.

The PDF tools require seekable files. In-memory files are used so nothing is left on the executor's disk.
"""

import os
import shutil
import subprocess
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

from scanloom.backends import Backends, tiff

DOTS_PER_INCH = 300
# Each qpdf invocation opens its entire input, so long PDFs are split recursively into at most this many parts.
SPLIT_PARTS = 16
# Page segmentation mode that treats the image as a single text block, so it does not fail on a blank image.
SINGLE_BLOCK = 6

# Magic bytes for TIFF (both byte orders), PNG, JPEG and GIF.
_IMAGE_SIGNATURES = (
    b"II*\x00",
    b"MM\x00*",
    b"\x89PNG\r\n\x1a\n",
    b"\xff\xd8\xff",
    b"GIF87a",
    b"GIF89a",
)


def _require_executable(program: str) -> None:
    if not shutil.which(program):
        raise FileNotFoundError(f"{program} is not installed on this executor")


@contextmanager
def _open_memory_file(content: bytes = b"") -> Iterator[BinaryIO]:
    with open(os.memfd_create("record"), "w+b") as file:
        file.write(content)
        file.seek(0)
        yield file


def _run(
    *command: str | BinaryIO, stdin: bytes = b"", timeout: float | None = None
) -> bytes:
    """Run a command and return its stdout. Arguments may be strings or open files."""
    result = subprocess.run(
        [arg if isinstance(arg, str) else f"/dev/fd/{arg.fileno()}" for arg in command],
        pass_fds=[arg.fileno() for arg in command if not isinstance(arg, str)],
        input=stdin,
        # Spark already runs one task per core, so the tools must stay single-threaded.
        env=os.environ | {"OMP_THREAD_LIMIT": "1"},
        capture_output=True,
        timeout=timeout,
    )
    if result.returncode:
        raise RuntimeError(
            f"{command[0]} ended with {result.returncode}: {result.stderr.decode(errors='replace').strip()}"
        )
    return result.stdout


def splitter(timeout: float | None = None):
    _require_executable("qpdf")

    def iter_pages(source: BinaryIO, page_count: int) -> Iterator[bytes]:
        base_command = (
            "qpdf",
            "--warning-exit-0",
            "--deterministic-id",
            "--empty",
            "--pages",
            source,
        )
        step = 1
        while step * SPLIT_PARTS < page_count:
            step *= SPLIT_PARTS
        for offset in range(0, page_count, step):
            part_page_count = min(step, page_count - offset)
            part = _run(
                *base_command,
                f"{offset + 1}-{offset + part_page_count}",
                "--",
                "-",
                timeout=timeout,
            )
            if part_page_count == 1:
                yield part
            else:
                with _open_memory_file(part) as part_file:
                    yield from iter_pages(part_file, part_page_count)

    def split(pdf: bytes) -> list[bytes]:
        with _open_memory_file(pdf) as source:
            page_count = int(
                _run(
                    "qpdf", "--warning-exit-0", "--show-npages", source, timeout=timeout
                )
            )
            return list(iter_pages(source, page_count))

    return split


def parser(timeout: float | None = None):
    _require_executable("qpdf")

    def decompress_object_streams(pdf: bytes) -> bytes:
        with _open_memory_file(pdf) as source:
            return _run(
                "qpdf",
                "--warning-exit-0",
                "--object-streams=disable",
                source,
                "-",
                timeout=timeout,
            )

    return decompress_object_streams


def renderer(dots_per_inch: int = DOTS_PER_INCH, timeout: float | None = None):
    _require_executable("gs")

    def render(pdf: bytes) -> bytes:
        with _open_memory_file(pdf) as source, _open_memory_file() as target:
            device_args = (
                "-sDEVICE=tiffgray",
                "-sCompression=lzw",
                f"-r{dots_per_inch}",
            )
            _run(
                "gs",
                "-q",
                "-dSAFER",
                *device_args,
                "-o",
                target,
                source,
                timeout=timeout,
            )
            return target.read()

    return render


def recognizer(
    language: str,
    data_dir: str | None,
    page_seg_mode: int,
    engine_mode: int,
    timeout: float | None = None,
):
    _require_executable("tesseract")

    def run_tesseract(image: bytes, seg_mode: int) -> bytes:
        # A language pack installed as chi-sim is loaded as chi_sim.
        options = [
            "-l",
            language.replace("-", "_"),
            "--psm",
            str(seg_mode),
            "--oem",
            str(engine_mode),
        ]
        options += ["--tessdata-dir", data_dir] if data_dir else []
        return _run(
            "tesseract", "stdin", "stdout", *options, stdin=image, timeout=timeout
        )

    # Fail the job early if the language pack can't be loaded, instead of failing every image.
    run_tesseract(
        tiff.write_frames([tiff.make_grayscale_frame(64, 64, b"\xff" * 64 * 64)]),
        SINGLE_BLOCK,
    )

    def recognize(image: bytes) -> str:
        # Tesseract would interpret any other input as a list of local files to read.
        if not image.startswith(_IMAGE_SIGNATURES):
            raise ValueError("the content is not a TIFF, PNG, JPEG or GIF image")
        return run_tesseract(image, page_seg_mode).decode().removesuffix("\f")

    return recognize


def build_tool_backends(timeout: float | None = None) -> Backends:
    """Build the external tool backends. A call exceeding `timeout` seconds (default: no limit) fails its record."""
    factories = (
        partial(factory, timeout=timeout)
        for factory in (splitter, renderer, recognizer, parser)
    )
    return Backends(*factories, screen_pdfs=False)


TOOLS = build_tool_backends()
