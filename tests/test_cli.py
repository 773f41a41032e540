"""End-to-end tests for each CLI command, from arguments to output tables."""

import os
from pathlib import Path

import pytest

from scanloom.cli import main
from scanloom.plans.catalog_store import CatalogStore
from scanloom.plans.ocr_runs import attempt_table
from scanloom.plans.page_text import page_table
from scanloom.queries.registry import named_queries
from scanloom.reports.lineage import document_progress
from scanloom.reports.route_log import unbalanced_calls
from scanloom.session import STREAM_SETTINGS
from scanloom.sinks.table import Table
from scanloom.sources.profiles import load_profiles
from scanloom.sources.tables import read_table
from tests.builders import (
    image_row,
    build_object_stream_pdf,
    build_pdf,
    build_tiff,
    write_table,
    write_tree,
)
from tests.support import at, collect_sorted_tuples

STAND_INS = ("--backends", "stand-ins")


@pytest.fixture
def inbox(tmp_path):
    return write_tree(
        tmp_path / "in",
        {
            "a_FR.pdf": build_pdf("un", "deux"),
            "sub/packed.pdf": build_object_stream_pdf("x"),
        },
    )


@pytest.fixture
def run(spark, settings, tmp_path):
    """Run a command that writes to `out`, restore the streaming settings and return the requested output table."""

    def run_command(*args, table: str = ""):
        with settings(STREAM_SETTINGS):
            main([str(tmp_path / "out") if arg == "OUT" else str(arg) for arg in args])
        return Table(spark, str(tmp_path / "out" / table)).read()

    return run_command


def test_log_attributes(run, inbox):
    assert (
        run(
            "log-attributes", inbox, "OUT", "--parse-packed", *STAND_INS, table="log"
        ).count()
        == 22
    )
    assert (
        run("log-attributes", inbox, "OUT", "--no-recursive", table="log").count() == 11
    )


def test_log_attributes_filters_files_and_attributes(run, inbox):
    filter_options = [
        "--name-pattern",
        r".*_FR\.pdf",
        "--min-size",
        10,
        "--include-pattern",
        r"pdf\.p.*",
    ]
    log_df = run(
        "log-attributes",
        inbox,
        "OUT",
        *filter_options,
        "--ignore",
        "pdf.producer",
        table="log",
    )
    assert collect_sorted_tuples(log_df, "path", "attribute", "value") == [
        ("a_FR.pdf", "pdf.page.count", "2")
    ]


@pytest.mark.parametrize(
    ("command", "made"),
    [("split", ["a_FR_00001.pdf", "a_FR_00002.pdf"]), ("rasterize", ["a_FR.tif"])],
)
def test_single_stage_commands_omit_dropped_routes(run, inbox, command, made):
    records_df = run(command, inbox, "OUT", "--drop-route", "original", *STAND_INS)
    assert collect_sorted_tuples(records_df, "route", "filename") == [
        ("failure", "packed.pdf"),
        *(("files", name) for name in made),
    ]


def read_as_ascii(content: bytes, _attributes: dict) -> dict:
    return {"attributes": {"note": content.decode("ascii")}}


def test_script(run, tmp_path):
    input_dir = write_tree(tmp_path / "in", {"good": b"hello", "bad": b"\xff"})
    records_df = run("script", f"{__name__}:read_as_ascii", input_dir, "OUT")
    assert collect_sorted_tuples(records_df, "route", "attributes") == [
        ("failure", None),
        ("success", {"note": "hello"}),
    ]


def test_ocr_from_folder_processes_every_frame(spark, tmp_path):
    input_dir = write_tree(
        tmp_path / "in", {"a_de.tif": build_tiff("eins", "zwei"), "b.tif": b""}
    )
    output_dir = tmp_path / "out"
    main(
        [
            "ocr",
            input_dir,
            str(output_dir),
            "--from-folder",
            "--every-frame",
            "--how",
            "retry",
            *STAND_INS,
        ]
    )
    assert collect_sorted_tuples(
        attempt_table(spark, str(output_dir)).read(),
        "filename",
        "language",
        "text",
        "attempts",
    ) == [
        ("a_de_00001.txt", "deu", "eins", 1),
        ("a_de_00002.txt", "deu", "zwei", 1),
        ("b.tif", None, None, 2),
    ]


def test_landed_files_update_catalog_and_page_text_after_min_age(spark, tmp_path):
    inbox, landing_dir, catalog_dir, texts_dir = (
        str(tmp_path / name) for name in ("in", "landing", "catalog", "texts")
    )
    os.utime(
        write_tree(tmp_path / "in", {"a.pdf": build_pdf("one", "two")}) + "/a.pdf",
        (1000, 1000),
    )
    main(["catalog", inbox, catalog_dir])
    main(["page-text", inbox, texts_dir, *STAND_INS])

    os.utime(
        write_tree(
            tmp_path / "in", {"a.pdf": build_pdf("new"), "young.pdf": build_pdf("x")}
        )
        + "/a.pdf",
        (2000, 2000),
    )
    main(["land", inbox, landing_dir, "--min-age", "3600"])
    main(["merge-catalog", landing_dir, catalog_dir])
    main(["refresh-page-text", landing_dir, texts_dir, *STAND_INS])
    assert collect_sorted_tuples(
        CatalogStore(spark, catalog_dir).read(), "path", "action", "page_count"
    ) == [("a.pdf", "updated", 1)]
    assert collect_sorted_tuples(
        page_table(spark, texts_dir).read().filter("route = 'ocr'"), "text"
    ) == [("new",)]


def test_export_texts_and_monitor_completion(run, tmp_path):
    page = {
        "text_id": 7,
        "document_id": 1,
        "page_no": 1,
        "page_count": 1,
        "filename": "a.txt",
        "text": "é",
    }
    write_table(
        tmp_path / "archive/part.parquet",
        "page_texts",
        [page | {"finished_at": at("2024-03-05")}],
    )
    main(["export-texts", str(tmp_path / "archive"), str(tmp_path / "files")])
    assert (tmp_path / "files/2024-03-05/7_a.txt").read_bytes() == "é".encode()
    status_df = run(
        "monitor", "completion", tmp_path / "archive", "OUT", table="status_changes"
    )
    assert collect_sorted_tuples(status_df, "document_id", "status") == [
        (1, "complete")
    ]


def test_monitor_queue_waits(run, tmp_path):
    def build_event(event_id: int, route: str, timestamp: str) -> dict:
        return {
            "event_id": event_id,
            "record_id": 5,
            "route": route,
            "event_time": at(timestamp),
            "logged_at": at(timestamp),
        }

    events = [
        build_event(1, "files", "2024-03-05 08:00"),
        build_event(2, "original", "2024-03-05 08:01"),
    ]
    write_table(tmp_path / "log/part.parquet", "route_events", events)
    options = ["--max-disorder", 7200]
    waits_df = run(
        "monitor", "queue-waits", tmp_path / "log", "OUT", *options, table="waits"
    )
    assert collect_sorted_tuples(waits_df, "record_id", "delay_ms") == [(5, 60_000)]


def test_profiles_can_be_extended(spark, tmp_path):
    corpus_path, base_dir, extended_dir = (
        str(tmp_path / name) for name in ("corpus.parquet", "first", "second")
    )
    write_table(
        Path(corpus_path),
        "language_samples",
        [{"sample_id": 1, "lang": "en", "text": "a"}],
    )
    main(["train-profiles", corpus_path, base_dir])
    main(["train-profiles", corpus_path, extended_dir, "--extend", base_dir])
    assert dict(
        collect_sorted_tuples(load_profiles(spark, extended_dir), "gram", "freq")
    ) == {" a ": 2, " a": 2, "a ": 2, "a": 2}


def test_page_text(run, inbox, capsys):
    pages_df = run(
        "page-text",
        inbox,
        "OUT",
        "--ignore-case",
        "--backends",
        "scanloom.backends.stand_ins:STAND_INS",
        table="pages",
    )
    assert collect_sorted_tuples(
        pages_df.filter("route = 'ocr'"), "text", "language"
    ) == [("deux", "fra"), ("un", "fra")]
    assert "|rasterize|files   |2" in capsys.readouterr().out


def test_train_profiles_then_ocr_with_detection(run, odd_dir, tmp_path):
    main(
        [
            "train-profiles",
            f"{odd_dir}/language_samples.parquet",
            str(tmp_path / "profiles"),
            "--min-share",
            "0.001",
        ]
    )
    images = [
        image_row("a", "queoument leeau.tif", build_tiff("a")),
        image_row("b", "b.es.tif", build_tiff("b")),
        image_row("c", "1.2", build_tiff("c")),
    ]
    write_table(tmp_path / "queue.parquet", "page_images", images)
    options = [
        "--language-mode",
        "regexORtextdetection",
        "--pattern",
        r"\.(\w\w)\.",
        "--default-language",
        "deu",
    ]
    options += [
        "--data-dir",
        "/best",
        "--page-seg-mode",
        6,
        "--engine-mode",
        1,
        "--profiles",
        tmp_path / "profiles",
    ]
    texts_df = run(
        "ocr",
        tmp_path / "queue.parquet",
        "OUT",
        "--how",
        "resume",
        *options,
        *STAND_INS,
    )
    assert collect_sorted_tuples(
        texts_df, "text", "language", "data_dir", "page_seg_mode", "engine_mode"
    ) == [
        (text, language, "/best", 6, 1)
        for text, language in zip("abc", ("fra", "spa", "deu"), strict=True)
    ]


def test_invalid_options_fail_before_reading_input(tmp_path):
    with pytest.raises(ValueError, match="needs profiles"):
        main(
            [
                "page-text",
                str(tmp_path / "nowhere"),
                str(tmp_path),
                "--language-mode",
                "textdetection",
            ]
        )
    with pytest.raises(SystemExit):
        main(["ocr", str(tmp_path / "nowhere"), str(tmp_path), "--page-seg-mode", "14"])


def test_watch_processes_all_available_files(run, inbox):
    assert run("watch", "attributes", inbox, "OUT", table="log").count() == 12


def test_watch_ocr_applies_file_filters(run, tmp_path):
    input_dir = write_tree(
        tmp_path / "in",
        {
            "a.tif": build_tiff("top"),
            "sub/b.tif": build_tiff("below"),
            "c.txt": b"note",
        },
    )
    filter_options = ["--no-recursive", "--name-pattern", r".*\.tif", "--max-age", 3600]
    records_df = run(
        "watch", "ocr", input_dir, "OUT", *filter_options, *STAND_INS, table="records"
    )
    assert collect_sorted_tuples(records_df, "route", "text") == [
        ("ocr", "top"),
        ("original", None),
    ]


def test_watch_ingests_file_once_it_reaches_min_age(run, inbox):
    os.utime(f"{inbox}/a_FR.pdf", (1000, 1000))
    assert collect_sorted_tuples(
        run("watch", "intake", inbox, "OUT", "--min-age", 3600, table="files"), "path"
    ) == [("a_FR.pdf",)]
    assert (
        run("watch", "intake", inbox, "OUT", "--min-age", 0.1, table="files").count()
        == 2
    )


def test_watch_runs_a_script(run, tmp_path):
    input_dir = write_tree(tmp_path / "in", {"good": b"hello", "bad": b"\xff"})
    records_df = run(
        "watch",
        "script",
        input_dir,
        "OUT",
        "--function",
        f"{__name__}:read_as_ascii",
        table="records",
    )
    assert collect_sorted_tuples(records_df, "route", "content", "error.code") == [
        ("failure", b"\xff", "script_error"),
        ("success", b"hello", None),
    ]


def test_chained_stages_are_idempotent_and_write_one_file_per_page(spark, tmp_path):
    files = {
        "x/a_fr.pdf": build_pdf("un", ""),
        "y/a_fr.pdf": build_pdf("trois", b"\xc3\x28"),
        "note": b"hi",
    }
    inbox = write_tree(tmp_path / "in", files)
    log_path = str(tmp_path / "route_events.parquet")
    stage_dirs = [
        inbox,
        *(str(tmp_path / name) for name in ("split", "images", "texts", "files")),
    ]
    for stage, input_dir, output_dir in zip(
        ("split", "rasterize", "ocr", "export-texts"), stage_dirs, stage_dirs[1:]
    ):
        for _ in range(2):
            main(
                [
                    stage,
                    input_dir,
                    output_dir,
                    *(
                        [*STAND_INS, "--log", log_path]
                        if stage != "export-texts"
                        else []
                    ),
                ]
            )
    main(["archive", inbox, str(tmp_path / "whole"), *STAND_INS])
    main(["export-texts", str(tmp_path / "whole"), stage_dirs[-1]])

    exported_files = sorted(
        (path.name, path.read_text())
        for path in Path(stage_dirs[-1]).rglob("*")
        if path.is_file()
    )
    assert exported_files == [
        ("a_fr_00001.txt", "trois"),
        ("a_fr_00001.txt", "un"),
        ("a_fr_00002.txt", ""),
    ]
    texts_df = spark.read.parquet(f"{stage_dirs[-2]}/route=ocr").filter(
        "text = 'trois'"
    )
    expected_stages = ["split", "rasterize", "ocr"]
    assert collect_sorted_tuples(
        texts_df, "path", "page_count", "language", "lineage.stage"
    ) == [("y/a_fr.pdf", 2, "fra", expected_stages)]
    events_df = read_table(spark, str(tmp_path), "route_events")
    assert unbalanced_calls(events_df).isEmpty()
    assert collect_sorted_tuples(
        document_progress(events_df), "texts", "failed_records"
    ) == [(0, 1), (1, 1), (2, 0)]


def test_only_committed_versions_are_removable(run, inbox, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("removable-files", inbox, "OUT")
    run("watch", "intake", inbox, "OUT", table="files")
    write_tree(
        tmp_path / "in", {"sub/packed.pdf": b"overwritten", "new.pdf": build_pdf()}
    )
    assert collect_sorted_tuples(
        run("removable-files", inbox, "OUT", table="removable"), "path"
    ) == [("a_FR.pdf",)]
    assert (tmp_path / "in/a_FR.pdf").exists()


def test_land_then_watch(run, inbox, tmp_path):
    main(["land", inbox, str(tmp_path / "landing")])
    pages_df = run(
        "watch",
        "page-text",
        tmp_path / "landing",
        "OUT",
        "--landed",
        "--max-bytes",
        1 << 20,
        *STAND_INS,
        table="pages",
    )
    assert collect_sorted_tuples(pages_df.filter("route = 'ocr'"), "text") == [
        ("deux",),
        ("un",),
    ]


def test_query(run, odd_dir):
    assert run("query", "filter_files", odd_dir, "OUT").columns == ["path", "verdict"]


def test_queries_md_documents_every_query():
    queries_md = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    for name, query in named_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in queries_md
