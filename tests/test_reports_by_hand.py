"""Report tests for ties, nulls and boundaries, with hand-computed results. Every event and page run is duplicated."""

from datetime import timedelta

import pytest

from scanloom.operators.detection import LanguageDetector
from scanloom.operators.language import LanguageResources
from scanloom.operators.profiles import train_profiles
from scanloom.reports import archive, languages, lineage, route_log
from tests.builders import create_dataframe
from tests.support import at, collect_sorted_tuples


def timestamp_after(seconds: float):
    return at("2024-03-05") + timedelta(seconds=seconds)


def event_row(
    record: int,
    route: str,
    seconds: float = 0,
    stage: str = "ocr",
    code: str | None = None,
    **overrides,
) -> dict:
    error = {"code": code, "message": ""} if code else None
    return {
        "record_id": record,
        "route": route,
        "event_time": timestamp_after(seconds),
        "stage": stage,
        "error": error,
        **overrides,
    }


def log(spark, *events: dict):
    """Build a route log with `event_id` in argument order, `logged_at` in reverse order and every row duplicated."""
    event_rows = [
        row | {"event_id": event_id, "logged_at": timestamp_after(-event_id)}
        for event_id, row in enumerate(events)
    ]
    return create_dataframe(spark, "route_events", event_rows * 2)


def page_run_row(
    document_id: int | None,
    page_no: int | None,
    text: str | None = "",
    seconds: float = 0,
    **overrides,
) -> dict:
    run = {
        "document_id": document_id,
        "page_no": page_no,
        "text": text,
        "finished_at": timestamp_after(seconds),
        "language": "eng",
    }
    return run | overrides


def create_archived_runs_df(spark, *runs: dict):
    """Build a `page_texts` DataFrame with `text_id` in argument order and every row duplicated."""
    return create_dataframe(
        spark,
        "page_texts",
        [row | {"text_id": text_id} for text_id, row in enumerate(runs)] * 2,
    )


def test_route_volumes_count_all_attempts_and_distinct_calls(spark):
    events_df = log(
        spark,
        *(event_row(1, "failure", 7, call_id=1), event_row(1, "failure", 2, call_id=2)),
        *(
            event_row(2, "files", 3, "split", call_id=3, size_bytes=5),
            event_row(3, "files", 3, "split", call_id=3),
        ),
    )
    assert collect_sorted_tuples(route_log.route_volumes(events_df)) == [
        ("ocr", "failure", 2, 2, 0, timestamp_after(2), timestamp_after(7)),
        ("split", "files", 2, 1, 5, timestamp_after(3), timestamp_after(3)),
    ]


def test_hotspots_keep_the_null_source_and_break_ties_by_the_smallest_code(spark):
    events_df = log(
        spark,
        *(
            event_row(1, "failure", code=code, source="desk")
            for code in ("b", "a", None, None)
        ),
        *(
            event_row(2, "failure"),
            event_row(2, "original", code="a"),
            event_row(3, "original"),
            event_row(4, "success"),
        ),
        *(event_row(5, "ocr"), event_row(6, "success", stage="script", source="desk")),
    )
    assert collect_sorted_tuples(route_log.failure_hotspots(events_df)) == [
        ("desk", "ocr", 4, 4, 1.0, 1.6, "a"),
        ("desk", "script", 1, 0, 0.0, None, None),
        (None, "ocr", 4, 1, 0.25, 0.4, None),
    ]


def test_failure_streak_ends_only_on_success_for_same_source_and_stage(spark):
    week_seconds = 7 * 86_400
    desk_events = [
        *(
            event_row(1, "failure", 1),
            event_row(9, "ocr", 2),
            event_row(9, "success", 2, "script"),
            event_row(1, "failure", 1),
        ),
        *(
            event_row(2, "failure", week_seconds),
            event_row(3, "original", week_seconds),
            event_row(4, "failure", week_seconds),
            event_row(5, "failure", week_seconds),
        ),
    ]
    other_events = [
        event_row(6, "original", 2, source="other"),
        *[event_row(7, "failure")] * 3,
    ]
    events_df = log(
        spark, *(row | {"source": "desk"} for row in desk_events), *other_events
    )
    assert collect_sorted_tuples(route_log.failure_streaks(events_df)) == [
        (0, "desk", "ocr", timestamp_after(1), timestamp_after(week_seconds), 3, 2)
    ]


def test_record_is_stalled_after_one_hour_unless_any_event_shows_it_was_consumed(spark):
    events_df = log(
        spark,
        *(
            event_row(1, "files", 10, "split", filename="first"),
            event_row(1, "files", 10, "rasterize", filename="again"),
        ),
        *(event_row(2, "files", 10.000001), event_row(3, "files", 8.000001, "split")),
        *(event_row(4, "files", 5), event_row(4, "failure", 1)),
        *(
            event_row(5, "files", 5),
            event_row(6, "ocr", 3610, parent_id=5),
            event_row(7, "ocr", 0),
        ),
    )
    assert collect_sorted_tuples(route_log.stalled_records(events_df)) == [
        (1, "split", None, "first", timestamp_after(10), 3600),
        (3, "split", None, None, timestamp_after(8.000001), 3601),
    ]


def test_root_filename_comes_from_earliest_event_even_if_null(spark):
    events_df = log(
        spark,
        *(
            event_row(1, "failure", 1, filename="z"),
            event_row(1, "original", 1, filename="a"),
            event_row(2, "files", parent_id=1),
        ),
        *(event_row(3, "original", 2, filename="late"), event_row(3, "failure", 1)),
        event_row(4, "files", parent_id=99, filename="orphan"),
        *(
            event_row(5, "files", parent_id=5, filename="loop"),
            event_row(6, "ocr", parent_id=5),
        ),
    )
    assert collect_sorted_tuples(lineage.lineage_roots(events_df)) == [
        (1, 1, 0, "z"),
        (2, 1, 1, "z"),
        (3, 3, 0, None),
        (4, 99, 1, None),
        (5, None, None, None),
        (6, None, None, None),
    ]


def test_unbalanced_calls_report_first_matching_problem(spark):
    calls = [
        [event_row(0, "files", 9, "split"), event_row(0, "files", 5, "rasterize")],
        [event_row(0, "original"), event_row(0, "failure"), event_row(0, "ocr")],
        [event_row(0, "failure"), event_row(0, "ocr")],
        [event_row(0, "original", stage="rasterize")],
        [event_row(0, "original"), event_row(0, "ocr"), event_row(0, "ocr")],
        [event_row(0, "original"), event_row(0, "ocr")],
        [event_row(0, "original", stage="split")],
        [event_row(0, "success", stage="catalog")],
    ]
    events_df = log(
        spark,
        *(
            row | {"call_id": call_id}
            for call_id, call_events in enumerate(calls)
            for row in call_events
        ),
    )
    assert collect_sorted_tuples(route_log.unbalanced_calls(events_df)) == [
        (0, "rasterize", timestamp_after(5), 0, 2, "no_input"),
        (1, "ocr", timestamp_after(0), 2, 1, "many_inputs"),
        (2, "ocr", timestamp_after(0), 1, 1, "stray_children"),
        (3, "rasterize", timestamp_after(0), 1, 0, "wrong_child_count"),
        (4, "ocr", timestamp_after(0), 1, 2, "wrong_child_count"),
    ]


def test_only_latest_attempt_at_same_stage_resolves_a_failure(spark):
    events_df = log(
        spark,
        *(
            event_row(1, "failure", 5, code="a", duration_ms=10),
            event_row(1, "original", 5, duration_ms=1000),
        ),
        *(
            event_row(2, "original", 5),
            event_row(2, "failure", 5, code="a", source="desk"),
        ),
        *(
            event_row(3, "failure", 9),
            event_row(3, "failure", 1, code="a", source="desk", duration_ms=7),
        ),
        *(
            event_row(4, "failure", 1, code="b"),
            event_row(4, "success", 2, "script"),
            event_row(4, "files", 3),
        ),
    )
    assert collect_sorted_tuples(route_log.open_failures(events_df)) == [
        (2, "ocr", 1, timestamp_after(5), timestamp_after(5), "desk", None, "a"),
        (3, "ocr", 2, timestamp_after(1), timestamp_after(9), None, None, None),
        (4, "ocr", 1, timestamp_after(1), timestamp_after(1), None, None, "b"),
    ]
    assert collect_sorted_tuples(route_log.retry_outcomes(events_df)) == [
        ("ocr", "a", 3, 2, 1, 4, 17, 0.5),
        ("ocr", "b", 1, 0, 0, 1, None, None),
    ]


def test_backlog_uses_first_queue_and_never_dequeues_before_enqueue(spark):
    events_df = log(
        spark,
        *(
            event_row(1, "files", 0, "split", size_bytes=2**30 - 1),
            event_row(1, "files", 0, "rasterize", size_bytes=5),
        ),
        *(
            event_row(2, "files", 3599.999999, "split", size_bytes=1),
            event_row(2, "failure", 3600),
            event_row(2, "original", 7200),
        ),
        *(event_row(3, "original", 0), event_row(3, "files", 14_400, "split")),
    )
    assert collect_sorted_tuples(route_log.queue_backlog(events_df)) == [
        ("split", timestamp_after(0), 2, 0, 2, 2**30, True),
        ("split", timestamp_after(3600), 0, 1, 1, 2**30 - 1, False),
        ("split", timestamp_after(14_400), 1, 1, 1, 2**30 - 1, False),
    ]


def test_lineage_uses_smallest_parent_id_and_handles_missing_roots_and_cycles(spark):
    events_df = log(
        spark,
        *(
            event_row(1, "original", 1, "split", worker="bad"),
            event_row(2, "files", 1, parent_id=1, worker="bad"),
        ),
        *(
            event_row(3, "files", 2, parent_id=2),
            event_row(3, "files", 2, parent_id=50),
        ),
        *(
            event_row(4, "ocr", 3.0019, parent_id=3),
            event_row(5, "ocr", 2, parent_id=3, worker="bad"),
        ),
        *(
            event_row(6, "files", 1, parent_id=1),
            event_row(6, "failure", 8),
            event_row(6, "failure", 9, "script"),
        ),
        event_row(11, "files", 4, parent_id=10),
        *(
            event_row(20, "files", parent_id=21, worker="bad"),
            event_row(21, "files", parent_id=20),
        ),
    )
    assert collect_sorted_tuples(lineage.document_progress(events_df)) == [
        (1, 5, 3, 2, 1, timestamp_after(1), timestamp_after(9), 2001),
        (10, 1, 1, 0, 0, timestamp_after(4), timestamp_after(4), None),
    ]
    assert sorted(
        collect_sorted_tuples(lineage.recall_descendants(events_df, "bad"))
    ) == [
        (2, 2, 0, False),
        (3, 2, 1, False),
        (4, 2, 2, True),
        (5, 5, 0, True),
        (20, 20, 0, False),
        (21, 20, 1, False),
    ]


def test_reassembled_document_uses_latest_runs_and_is_complete_only_with_full_page_range(
    spark,
):
    texts_df = create_archived_runs_df(
        spark,
        *(
            page_run_row(1, 2, "old", 5, page_count=9),
            page_run_row(1, 2, " new ", 5, page_count=2, source="desk"),
        ),
        *(
            page_run_row(1, 1, None, 3),
            page_run_row(1, 1, "earlier", 2, source="desk"),
            page_run_row(1, None, "loose", 9),
        ),
        *(
            page_run_row(2, 0, "a", page_count=2, source="desk"),
            page_run_row(2, 2, "b"),
        ),
        *(
            page_run_row(3, 10, "ten"),
            page_run_row(3, 9, "nine"),
            page_run_row(4, 1, "uncounted"),
            page_run_row(None, 1, "loose"),
        ),
    )
    assert collect_sorted_tuples(archive.reassemble_documents(texts_df)) == [
        (1, None, 2, 2, True, timestamp_after(5), "\f new "),
        (2, "desk", 2, 2, False, timestamp_after(0), "a\fb"),
        (3, None, 2, None, False, timestamp_after(0), "nine\ften"),
        (4, None, 1, None, False, timestamp_after(0), "uncounted"),
    ]


def test_missing_page_ranges_use_max_page_count_and_ignore_out_of_range_pages(spark):
    max_int32 = 2**31 - 1
    texts_df = create_archived_runs_df(
        spark,
        *(
            page_run_row(1, 2, None, page_count=3),
            page_run_row(1, 5),
            page_run_row(1, 9),
            page_run_row(1, -1),
            page_run_row(1, None, page_count=7),
        ),
        *(
            page_run_row(2, 1, page_count=1),
            page_run_row(3, 2, page_count=0),
            page_run_row(4, 2),
            page_run_row(None, 2, page_count=3),
        ),
        page_run_row(5, None, page_count=max_int32),
    )
    assert collect_sorted_tuples(archive.missing_page_ranges(texts_df)) == [
        (1, 1, 1, 1, 7),
        (1, 3, 4, 2, 7),
        (1, 6, 7, 2, 7),
        (5, 1, max_int32, max_int32, max_int32),
    ]


def test_ocr_yield_counts_code_points_and_treats_combining_marks_as_letters(spark):
    # The garbled text is synthetic test data.
    texts = [None, "\x00 \f", "\u00a0", "e\u0301\U00020013\ufffd"]
    pages_df = create_archived_runs_df(
        spark,
        *(page_run_row(1, 1, text, source="desk") for text in texts),
        page_run_row(None, None, ""),
    )
    assert collect_sorted_tuples(archive.ocr_yield(pages_df)) == [
        ("desk", "eng", 4, 2, 1, 8, 3, 0.375),
        (None, "eng", 1, 1, 0, 0, 0, None),
    ]


def test_proofreading_sample_skips_blank_texts_and_assigns_weights(spark):
    """The hashes of IDs 0 to 4 start with 5f, 6b, d4, 4e and 4b, which determines the sample order."""
    desk_runs = [
        page_run_row(1, 1, text, source="desk") for text in ("a", "b", "c", "d", " \n")
    ]
    sample_df = archive.proofreading_sample(
        create_archived_runs_df(
            spark, *desk_runs, page_run_row(2, 1, "e"), page_run_row(2, 2, None)
        ),
        per_source=2,
    )
    assert collect_sorted_tuples(
        sample_df, "text_id", "source", "position", "weight"
    ) == [
        (0, "desk", 2, 2.0),
        (3, "desk", 1, 2.0),
        (5, None, 1, 1.0),
    ]


@pytest.fixture(scope="module")
def three_languages(spark) -> LanguageResources:
    """Return resources that detect "e" as English, "f" as French and "d" as German. German has no language pack."""
    samples = spark.createDataFrame(
        [("en", "e"), ("fr", "f"), ("de", "d")], "lang string, text string"
    )
    codes = [("en", "eng", True), ("fr", "fra", True), ("de", "deu", True)]
    codes = spark.createDataFrame(codes, "iso1 string, iso3 string, supported boolean")
    packs = spark.createDataFrame([("eng",), ("fra",)], "code string")
    return LanguageResources(
        codes, packs, LanguageDetector(train_profiles(samples), codes)
    )


def test_language_reports_use_only_latest_run_per_page(spark, three_languages):
    runs = [
        (1, "e", 0),
        (2, "12", 0),
        (4, "f", 0),
        (4, "e", 0),
        (5, "f", 9),
        (5, "e", 0),
        (6, "d", 0),
        (7, "e", 0),
    ]
    runs += [(None, "f", 0), (None, "f", 1), (8, None, 0)]
    page_texts = [
        {
            "text_id": text_id,
            "document_id": 1,
            "page_no": page_no,
            "text": text,
            "finished_at": timestamp_after(seconds),
        }
        for text_id, (page_no, text, seconds) in enumerate(runs)
    ]
    page_texts = create_dataframe(
        spark, "page_texts", [row | {"language": "eng"} for row in page_texts] * 2
    )
    assert collect_sorted_tuples(
        languages.language_runs(page_texts, three_languages.detector)
    ) == [
        (1, 1, "eng", 1, 4, 2),
        (1, 2, "fra", 5, 5, 1),
        (1, 3, "deu", 6, 6, 1),
        (1, 4, "eng", 7, 7, 1),
    ]
    mismatched_df = languages.wrong_language_pages(page_texts, three_languages)
    assert collect_sorted_tuples(
        mismatched_df, "text_id", "used_language", "detected"
    ) == [(text_id, "eng", "fra") for text_id in (4, 8, 9)]


def test_main_language_ignores_undetected_pages_and_breaks_ties_by_smallest_code(
    spark, three_languages
):
    texts_df = create_archived_runs_df(
        spark,
        page_run_row(1, 1, "f"),
        page_run_row(1, 2, "e"),
        page_run_row(1, 3, "1"),
        page_run_row(1, 4, None),
        page_run_row(2, 1, "2"),
    )
    assert collect_sorted_tuples(
        languages.document_languages(texts_df, three_languages.detector)
    ) == [
        (1, 4, 2, "eng", 0.5, "eng,fra"),
        (2, 1, 0, None, None, ""),
    ]


def test_profile_coverage_reports_first_failed_check_per_label(spark):
    codes = [
        ("en", "eng", True),
        ("fr", "fra", True),
        ("de", "deu", True),
        ("la", "lat", False),
        ("eo", "epo", False),
    ]
    codes = spark.createDataFrame(codes, "iso1 string, iso3 string, supported boolean")
    resources = LanguageResources(
        codes, spark.createDataFrame([("eng",), ("fra",)], "code string")
    )
    profiles_df = spark.createDataFrame([("en",), ("en",), ("la",)], "lang string")
    samples_df = spark.createDataFrame([("EN",), ("fr",), (None,)], "lang string")
    assert collect_sorted_tuples(
        languages.profile_coverage(profiles_df, samples_df, resources)
    ) == [
        ("EN", None, 0, 1, "unmapped"),
        ("de", "deu", 0, 0, "no_pack"),
        ("en", "eng", 2, 0, "ready"),
        ("fr", "fra", 0, 1, "no_profile"),
        ("la", "lat", 1, 0, "unsupported"),
    ]
