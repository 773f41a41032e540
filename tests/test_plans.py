"""End-to-end job tests covering outputs, backend call counts and failure recovery."""

import socket
import time
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from scanloom.backends import stand_ins
from scanloom.backends.stand_ins import STAND_INS
from scanloom.plans.attribute_log import log_attributes
from scanloom.plans.catalog_store import CatalogStore
from scanloom.plans.document_archive import archive_documents
from scanloom.plans.ocr_runs import OcrJob
from scanloom.plans.page_text import PageTextFlow, page_outcomes, page_table
from scanloom.plans.retention import classify_for_removal
from scanloom.reports.archive import missing_page_ranges
from scanloom.sinks.route_log import log_routes
from scanloom.sinks.table import Table
from scanloom.sources.folders import scan_files
from scanloom.sources.tables import read_table
from tests.builders import (
    delivery_row,
    file_row,
    create_dataframe,
    build_pdf_image,
    image_row,
    build_object_stream_pdf,
    build_pdf,
    build_tiff,
    write_tree,
)
from tests.support import SpyBackend, missing_tool, rows, collect_sorted_tuples


def test_attribute_log_from_directory_is_idempotent(spark, tmp_path):
    input_dir = write_tree(
        tmp_path / "in",
        {
            "_a.pdf": build_pdf("x"),
            ".old/empty.pdf": b"",
            "note": b"hi",
            ".hidden": b"",
        },
    )
    for _ in range(2):
        log = log_attributes(scan_files(spark, input_dir), str(tmp_path / "out"))
    assert collect_sorted_tuples(log.read().groupBy("path", "route").count()) == [
        (".old/empty.pdf", "failure", 1),
        ("_a.pdf", "success", 11),
        ("note", "failure", 1),
    ]
    quarantine = (
        Table(spark, str(tmp_path / "out/files"))
        .read()
        .filter("route = 'failure' AND error.message IS NOT NULL")
    )
    assert collect_sorted_tuples(quarantine, "content", "error.stage") == [
        (b"", "catalog"),
        (b"hi", "catalog"),
    ]
    assert (tmp_path / "in/_a.pdf").exists()


def test_page_flow_quarantines_failures_per_stage_and_counts_routes(
    spark, languages, tmp_path
):
    files = {
        "a_fr.pdf": build_pdf(
            "good", build_pdf_image("short", missing=1), b"\xc3\x28", "fine"
        ),
        "none.pdf": build_pdf(),
        "note": b"hi",
    }
    renderer = SpyBackend(stand_ins.renderer, tmp_path, "render")
    recognizer = SpyBackend(stand_ins.recognizer, tmp_path, "ocr")
    flow = PageTextFlow(
        replace(STAND_INS, renderer=renderer, recognizer=recognizer), languages
    )
    pages = flow.run(
        scan_files(spark, write_tree(tmp_path / "in", files)), str(tmp_path / "out")
    ).read()
    assert (len(renderer.calls), recognizer.calls) == (4, ["fra|None|3|2"] * 3)
    quarantine = pages.filter("route = 'failure' AND error.message IS NOT NULL")
    assert collect_sorted_tuples(
        quarantine.selectExpr("error.stage", "error.code", "substr(content, 1, 2)")
    ) == [
        ("ocr", "unreadable", b"II"),
        ("rasterize", "render_error", b"%P"),
        ("split", "not_pdf", b"hi"),
    ]
    assert collect_sorted_tuples(Table(spark, str(tmp_path / "out/counts")).read()) == [
        ("ocr", "failure", 1),
        ("ocr", "ocr", 2),
        ("ocr", "original", 2),
        ("rasterize", "failure", 1),
        ("rasterize", "files", 3),
        ("rasterize", "original", 3),
        ("split", "failure", 1),
        ("split", "files", 4),
        ("split", "original", 2),
    ]


def test_refresh_processes_only_new_versions_and_recovers_from_failure(
    spark, languages, tmp_path
):
    output_dir = str(tmp_path / "out")
    recognizer = SpyBackend(stand_ins.recognizer, tmp_path)
    files = [
        file_row("a.pdf", build_pdf("a1", "a2")),
        file_row("b.pdf", build_pdf("b1")),
        file_row("c.pdf", build_pdf()),
    ]
    arrivals = [
        delivery_row(1, "a.pdf", build_pdf("outdated")),
        delivery_row(2, "a.pdf", build_pdf("new")),
        delivery_row(3, "c.pdf", build_pdf("old"), "2020-01-01"),
    ]
    arrivals = create_dataframe(spark, "inbox_arrivals", arrivals * 2)
    PageTextFlow(STAND_INS, languages).run(
        create_dataframe(spark, "inbox_files", files), output_dir
    )

    with pytest.raises(PythonException):
        PageTextFlow(replace(STAND_INS, recognizer=missing_tool), languages).refresh(
            arrivals, output_dir
        )
    assert collect_sorted_tuples(
        page_outcomes(page_table(spark, output_dir).read()), "text"
    ) == [("a1",), ("a2",), ("b1",)]

    for _ in range(2):
        pages = PageTextFlow(
            replace(STAND_INS, recognizer=recognizer), languages
        ).refresh(arrivals, output_dir)
        assert collect_sorted_tuples(page_outcomes(pages.read()), "text") == [
            ("b1",),
            ("new",),
        ]
    assert len(recognizer.calls) == 1


def test_merge_parses_only_new_versions_and_recovers_from_failure(spark, tmp_path):
    def build_pdf_with_title(title: bytes) -> bytes:
        return build_object_stream_pdf("x", info=b"/Title(%s)" % title)

    output_dir = str(tmp_path / "out")
    parser = SpyBackend(stand_ins.parser, tmp_path)
    files = create_dataframe(
        spark,
        "inbox_files",
        [
            file_row("a", build_pdf_with_title(b"A")),
            file_row("b", build_pdf_with_title(b"B")),
        ],
    )
    arrivals = create_dataframe(
        spark,
        "inbox_arrivals",
        [
            delivery_row(1, "a", build_pdf_with_title(b"A2")),
            delivery_row(2, "c", build_pdf_with_title(b"C")),
        ]
        * 2,
    )
    store = CatalogStore(spark, output_dir, parser).create(files)

    with pytest.raises(PythonException):
        CatalogStore(spark, output_dir, missing_tool).merge(arrivals)
    assert collect_sorted_tuples(store.read(), "title", "deliveries") == [
        ("A", 0),
        ("B", 0),
    ]

    for _ in range(2):
        assert collect_sorted_tuples(
            store.merge(arrivals).read(), "title", "action", "deliveries"
        ) == [
            ("A2", "updated", 1),
            ("B", "kept", 0),
            ("C", "inserted", 1),
        ]
    assert len(parser.calls) == 4


def test_sorting_and_rereading_stored_results_does_not_rerun_ocr(
    spark, languages, tmp_path
):
    images = create_dataframe(
        spark,
        "page_images",
        [image_row(name, f"{name}.tif", build_tiff(name)) for name in "ba"],
    )
    recognizer = SpyBackend(stand_ins.recognizer, tmp_path)
    records = OcrJob(recognizer, languages).run(images, str(tmp_path / "out")).read()
    assert [
        row.text
        for row in records.filter("route = 'ocr'").orderBy("filename").collect()
    ] == ["a", "b"]
    assert (records.count(), len(recognizer.calls)) == (4, 2)


def test_resume_processes_only_uncommitted_images(spark, languages, tmp_path):
    output_dir = tmp_path / "out"
    images = [
        image_row(f"i{index}", "a.tif", build_tiff(str(index)) if index else None)
        for index in range(12)
    ]
    images = create_dataframe(spark, "page_images", images)

    def fail_after_first_commit(*settings):
        return (
            missing_tool()
            if (output_dir / "_commits").exists()
            else stand_ins.recognizer(*settings)
        )

    with pytest.raises(PythonException):
        OcrJob(fail_after_first_commit, languages).resume(
            images, str(output_dir), portion_images=4
        )
    partial_result = Table(spark, str(output_dir)).read()
    assert 0 < partial_result.count() < 12

    recognizer = SpyBackend(stand_ins.recognizer, tmp_path)
    final_result = (
        OcrJob(recognizer, languages)
        .resume(images, str(output_dir), portion_images=6)
        .read()
    )
    assert collect_sorted_tuples(final_result, "source_id") == collect_sorted_tuples(
        images, "file_id"
    )
    added_count = final_result.filter("run_no = 2 AND route = 'ocr'").count()
    assert (
        len(recognizer.calls)
        == added_count
        == 11 - partial_result.filter("route = 'ocr'").count()
    )

    written_paths = set(output_dir.rglob("*"))
    OcrJob(missing_tool, languages).resume(images, str(output_dir))
    assert set(output_dir.rglob("*")) == written_paths


def test_retry_reprocesses_only_quarantined_images_and_is_idempotent(
    spark, languages, tmp_path
):
    images = [
        image_row("good", "a.tif", build_tiff("a")),
        image_row("mode", "b.tif", build_tiff("b"), psm="x"),
        image_row("bad", "c.tif", b"?", note="n"),
    ]
    output_dir = str(tmp_path / "out")
    recognizer = SpyBackend(stand_ins.recognizer, tmp_path)
    OcrJob(stand_ins.recognizer, languages).attempt(
        create_dataframe(spark, "page_images", images), output_dir
    )
    for _ in range(2):
        outcomes = OcrJob(recognizer, languages).retry(spark, output_dir).read()
    assert len(recognizer.calls) == 2
    assert collect_sorted_tuples(
        outcomes.filter("route = 'ocr'"), "source_id", "attempts"
    ) == [("good", 1), ("mode", 2)]
    assert collect_sorted_tuples(
        outcomes.filter("route = 'failure'"), "source_id", "content", "attributes"
    ) == [("bad", b"?", {"note": "n"})]


@pytest.mark.parametrize("stopped_after", ["deliveries", "catalog"])
def test_merge_interrupted_after_either_commit_leaves_catalog_consistent(
    spark, tmp_path, monkeypatch, stopped_after
):
    original_append = Table.append

    def append_then_interrupt(table, changes):
        original_append(table, changes)
        if table.path.endswith(stopped_after):
            raise InterruptedError

    files = create_dataframe(
        spark, "inbox_files", [file_row("a", build_pdf()), file_row("b", build_pdf())]
    )
    arrivals = [
        delivery_row(1, "a", build_pdf()),
        delivery_row(2, "b", build_pdf(), "2020-01-01"),
        delivery_row(3, "c", build_pdf()),
    ]
    store = CatalogStore(spark, str(tmp_path)).create(files)
    arrivals = create_dataframe(spark, "inbox_arrivals", arrivals)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_then_interrupt)
        store.merge(arrivals)
    before_merge = [("kept", 0), ("kept", 0)]
    after_merge = [("inserted", 1), ("kept", 1), ("updated", 1)]
    assert collect_sorted_tuples(store.read(), "action", "deliveries") == (
        before_merge if stopped_after == "deliveries" else after_merge
    )
    assert (
        collect_sorted_tuples(store.merge(arrivals).read(), "action", "deliveries")
        == after_merge
    )


def test_interrupted_page_flow_skips_committed_pages_on_restart(
    spark, languages, tmp_path
):
    output_dir = tmp_path / "out"
    files = create_dataframe(
        spark,
        "inbox_files",
        [file_row(f"{name}.pdf", build_pdf(name, name * 2)) for name in "abcd"],
    )
    files = files.repartitionByRange(2, "path")

    def fail_after_first_commit(*settings):
        return (
            missing_tool()
            if (output_dir / "pages/_commits").exists()
            else stand_ins.recognizer(*settings)
        )

    with pytest.raises(PythonException):
        PageTextFlow(
            replace(STAND_INS, recognizer=fail_after_first_commit), languages
        ).run(files, str(output_dir), 1)
    assert collect_sorted_tuples(
        page_outcomes(page_table(spark, output_dir).read()), "text"
    ) == [("a",), ("aa",), ("b",), ("bb",)]

    recognizer = SpyBackend(stand_ins.recognizer, tmp_path)
    flow = PageTextFlow(replace(STAND_INS, recognizer=recognizer), languages)
    for expected_total_calls in (4, 12):
        flow.run(files, str(output_dir))
        assert spark.read.parquet(str(output_dir / "pages/route=ocr")).count() == 8
        assert len(recognizer.calls) == expected_total_calls


def test_task_count_scales_with_document_page_count(spark, languages, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    files = create_dataframe(
        spark,
        "inbox_files",
        [file_row("long.pdf", build_pdf(*["x"] * 40 * parallelism))],
    )
    PageTextFlow(replace(STAND_INS, task_pages=20), languages).run(files, str(tmp_path))
    assert len(list(tmp_path.glob("pages/route=ocr/part-*"))) == 2 * parallelism


def test_unread_file_is_not_removable(spark, tmp_path):
    ingested_files = [
        file_row("good", build_pdf()),
        file_row("broken", b"?"),
        file_row("empty", b""),
        file_row("locked", None),
    ]
    log_attributes(
        create_dataframe(
            spark, "inbox_files", [*ingested_files, file_row("grown", b"1")]
        ),
        str(tmp_path),
    )
    listing = create_dataframe(
        spark,
        "inbox_files",
        [*ingested_files, file_row("grown", b"12"), file_row("new", b"")],
    )
    assert dict(
        collect_sorted_tuples(
            classify_for_removal(listing, Table(spark, f"{tmp_path}/files").read()),
            "path",
            "verdict",
        )
    ) == {
        **dict.fromkeys(("good", "broken", "empty"), "removable"),
        **{"locked": "unread", "grown": "changed", "new": "not_taken"},
    }


def test_flow_writes_archive_and_route_log_readable_by_reports(
    spark, languages, tmp_path
):
    def slow_renderer():
        return lambda page: time.sleep(0.2) or stand_ins.renderer()(page)

    content = build_pdf("one", b"\xc3\x28", "é")
    output_dir = str(tmp_path)
    started_at = datetime.now(UTC)
    flow = PageTextFlow(replace(STAND_INS, renderer=slow_renderer), languages)
    documents = archive_documents(
        create_dataframe(spark, "inbox_files", [file_row("desk/a.pdf", content)]),
        output_dir,
        flow,
    )
    assert collect_sorted_tuples(documents.read(), "status", "text") == [
        ("incomplete", "one\fé")
    ]
    assert collect_sorted_tuples(
        missing_page_ranges(read_table(spark, output_dir, "page_texts")),
        "first_page",
        "last_page",
    ) == [(2, 2)]

    for _ in range(2):
        log_routes(
            page_table(spark, output_dir).read(), f"{output_dir}/route_events.parquet"
        )
    log = read_table(spark, output_dir, "route_events")
    assert collect_sorted_tuples(log.groupBy("worker", "source").count()) == [
        (socket.gethostname(), "desk", 15)
    ]
    assert all(started_at < row["event_time"] < row["logged_at"] for row in rows(log))
    assert log.filter("stage = 'rasterize' AND duration_ms >= 200").count() == 3
    assert collect_sorted_tuples(
        log.filter("filename = 'a.pdf' OR route = 'ocr'"), "filename", "size_bytes"
    ) == [
        ("a.pdf", len(content)),
        ("a_00001.txt", 3),
        ("a_00003.txt", 2),
    ]
