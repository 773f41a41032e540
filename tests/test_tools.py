"""Tests for the external tool backends, using fake scripts that only mimic each tool's command-line interface."""

import os
import subprocess
import sys
from unittest import mock

import pytest
from pyspark.errors import PythonException

from scanloom.backends import tools
from scanloom.plans.ocr_runs import OcrJob
from scanloom.sinks.table import Table
from tests.builders import create_dataframe, image_row, build_tiff

FAKE_TOOL_SCRIPTS = {
    "qpdf": """
source = open(next(part for part in arguments if part.startswith("/dev/fd/")), "rb").read()
if source == b"broken":
    sys.exit("not a PDF")
if "--show-npages" in arguments:
    print(source.count(b"|") + 1)
elif "--pages" in arguments:
    first, last = map(int, arguments[-3].split("-"))
    sys.stdout.buffer.write(b"|".join(source.split(b"|")[first - 1 : last]))
else:
    sys.stdout.buffer.write(source.upper())
""",
    "gs": 'open(arguments[-2], "wb").write(arguments[-4].encode() + open(arguments[-1], "rb").read())',
    "tesseract": """
if "fra" in arguments:
    sys.exit("no such pack")
print(len(sys.stdin.buffer.read()), *arguments[2:], end="\\f")
""",
}


@pytest.fixture
def fake_tools(tmp_path, monkeypatch):
    for name, body in FAKE_TOOL_SCRIPTS.items():
        (tmp_path / name).write_text(
            f"#!{sys.executable}\nimport sys\narguments = sys.argv[1:]\n{body}"
        )
        (tmp_path / name).chmod(0o755)
    monkeypatch.setenv("PATH", f"{tmp_path}{os.pathsep}{os.environ['PATH']}")


def test_pdf_backends_pass_input_file_and_return_tool_output(fake_tools):
    assert tools.splitter()(b"one|two|three") == [b"one", b"two", b"three"]
    assert tools.parser()(b"packed") == b"PACKED"
    assert tools.renderer(150)(b" page") == b"-r150 page"
    with pytest.raises(RuntimeError, match="qpdf ended with 1: not a PDF"):
        tools.splitter()(b"broken")


@pytest.mark.parametrize("count", [4, 5, 17, 30])
def test_splitter_does_not_reopen_large_pdf_for_each_page(
    fake_tools, monkeypatch, count
):
    pages = [b"%03d" % page for page in range(count)]
    input_sizes = []
    original_run = tools._run

    def spy_run(*command, **options):
        input_sizes.extend(
            os.fstat(arg.fileno()).st_size
            for arg in command
            if not isinstance(arg, str)
        )
        return original_run(*command, **options)

    monkeypatch.setattr(tools, "SPLIT_PARTS", 4)
    monkeypatch.setattr(tools, "_run", spy_run)
    assert tools.splitter()(b"|".join(pages)) == pages
    assert input_sizes.count(max(input_sizes)) <= 1 + 4


def test_ocr_engine_receives_image_and_options(fake_tools):
    image = build_tiff("x")
    recognize = tools.recognizer("chi-sim", "/best", 6, 1)
    assert (
        recognize(image)
        == f"{len(image)} -l chi_sim --psm 6 --oem 1 --tessdata-dir /best"
    )
    with pytest.raises(ValueError, match="not a TIFF"):
        tools.recognizer("eng", None, 3, 2)(b"/some/local/file")


def test_missing_tool_raises_on_initialization(tmp_path, monkeypatch):
    monkeypatch.setenv("PATH", str(tmp_path))
    for backend_factory in (
        tools.splitter,
        tools.parser,
        tools.renderer,
        lambda: tools.recognizer("eng", None, 3, 2),
    ):
        with pytest.raises(FileNotFoundError):
            backend_factory()


def test_missing_language_pack_fails_ocr_job(spark, languages, fake_tools, tmp_path):
    def create_recognizer(*args):
        with mock.patch.dict(os.environ, PATH=str(tmp_path)):
            return tools.recognizer(*args)

    images_df = create_dataframe(
        spark, "page_images", [image_row("a", "a_fra_00001.tif", build_tiff("x"))]
    )
    with pytest.raises(PythonException, match="no such pack"):
        OcrJob(create_recognizer, languages).resume(images_df, str(tmp_path / "out"))
    assert not Table(spark, str(tmp_path / "out")).exists()


def test_timeout_applies_only_when_configured(fake_tools):
    assert tools.TOOLS.splitter()(b"one") == [b"one"]
    with pytest.raises(subprocess.TimeoutExpired):
        tools.build_tool_backends(timeout=1e-4).splitter()(b"one")
