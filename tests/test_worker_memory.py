"""Tests that a Python worker buffers only a few megabytes of file content, regardless of task input size."""

import gc
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import broadcast, concat_ws, sha2

from scanloom.backends import stand_ins
from scanloom.backends.stand_ins import STAND_INS
from scanloom.operators.pages import split_pages
from scanloom.operators.records import file_records
from scanloom.plans.document_archive import archive_documents
from scanloom.plans.page_text import PageTextFlow, page_outcomes
from scanloom.queries.site import load_site_languages
from scanloom.reports.catalog import name_collisions
from tests.builders import delivery_row, file_row, create_dataframe, build_pdf
from tests.support import collect_sorted_tuples

MAX_HELD_BYTES = 5 << 20
# Synthetic padding that makes each page as large as a small scanned image.
PAGE_TEXT = "x" * 100_000


@pytest.fixture
def own_session(spark):
    """Return an isolated SparkSession that no other job has modified."""
    return spark.newSession()


def with_memory_check(backend_factory):
    """Wrap a backend factory to fail the job if the worker holds an oversized Arrow batch at initialization."""

    def create_backend(*args):
        gc.collect()
        max_array_bytes = max(
            obj.nbytes for obj in gc.get_objects() if issubclass(type(obj), pa.Array)
        )
        if max_array_bytes > MAX_HELD_BYTES:
            raise MemoryError(f"The worker holds a batch of {max_array_bytes} bytes")
        return backend_factory(*args)

    return create_backend


def replicate_file_row(spark, table: str, row: dict, num_files: int):
    """Return a single-partition DataFrame of copies of a file row, each with a unique directory prefix."""
    replicated_df = spark.range(num_files, numPartitions=1).crossJoin(
        broadcast(create_dataframe(spark, table, [row]))
    )
    return replicated_df.withColumn("path", concat_ws("/", "id", "path")).drop("id")


def test_name_collision_detection_uses_bounded_worker_memory(own_session):
    files_df = file_records(
        replicate_file_row(
            own_session, "inbox_files", file_row("a.pdf", build_pdf(PAGE_TEXT)), 200
        )
    )
    pages_df = split_pages(
        files_df, with_memory_check(stand_ins.splitter), keep_original=False
    )
    assert collect_sorted_tuples(
        name_collisions(pages_df, sha2("content", 256)), "paths", "distinct_images"
    ) == [(200, 1)]


@pytest.fixture
def flow(own_session, odd_dir) -> PageTextFlow:
    backends = {
        name: with_memory_check(getattr(STAND_INS, name))
        for name in ("splitter", "renderer", "recognizer")
    }
    return PageTextFlow(
        replace(STAND_INS, **backends), load_site_languages(own_session, odd_dir)
    )


def test_page_text_refresh_uses_bounded_worker_memory(own_session, flow, tmp_path):
    num_files = 8 * own_session.sparkContext.defaultParallelism
    flow.run(
        create_dataframe(
            own_session, "inbox_files", [file_row("0/a.pdf", build_pdf("old"))]
        ),
        str(tmp_path),
    )
    deliveries_df = replicate_file_row(
        own_session,
        "inbox_arrivals",
        delivery_row(1, "a.pdf", build_pdf(*[PAGE_TEXT] * 10)),
        num_files,
    )
    texts_df = page_outcomes(flow.refresh(deliveries_df, str(tmp_path)).read())
    assert collect_sorted_tuples(texts_df.groupBy("route", "text").count()) == [
        ("ocr", PAGE_TEXT, 10 * num_files)
    ]


def test_document_archiving_uses_bounded_worker_memory(own_session, flow, tmp_path):
    num_files = 40 * own_session.sparkContext.defaultParallelism
    files_df = replicate_file_row(
        own_session,
        "inbox_files",
        file_row("a.pdf", build_pdf(PAGE_TEXT, PAGE_TEXT)),
        num_files,
    )
    documents_df = archive_documents(files_df, str(tmp_path), flow).read()
    assert collect_sorted_tuples(documents_df.groupBy("status", "text").count()) == [
        ("complete", f"{PAGE_TEXT}\f{PAGE_TEXT}", num_files)
    ]
