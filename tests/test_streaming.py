"""Tests for exactly-once stream processing across micro-batch boundaries, failures and restarts."""

import os
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from scanloom.operators.files import FileFilter
from scanloom.session import STREAM_SETTINGS
from scanloom.sinks.table import Table
from scanloom.sources.streams import WatchedFolder, land_new_files, stream_table
from scanloom.sources.tables import DELIVERIES_SCHEMA, SCHEMAS
from scanloom.streaming import intake, monitoring, settling
from scanloom.streaming.changes import ChangeLog, DailyTable
from scanloom.streaming.runner import start_stream
from tests.builders import delivery_row, build_pdf, write_table, write_tree
from tests.support import (
    at,
    get_executed_plan,
    noting_scans,
    count_shuffles,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def small_state(settings):
    with settings({"spark.sql.shuffle.partitions": "2", **STREAM_SETTINGS}):
        yield


class FileStreamFeeder:
    """Writes one file to the landing directory per call, then runs a new streaming query to completion."""

    def __init__(self, spark, base_dir, table: str, job, **job_kwargs):
        self.spark = spark
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "out")
        self.table = table
        self.job = job
        self.arguments = job_kwargs

    def drain(self):
        query = self.job(
            stream_table(self.spark, self.landing, SCHEMAS[self.table], 1),
            self.output,
            **self.arguments,
        )
        query.awaitTermination()
        return query

    def __call__(self, *table_rows: dict):
        write_table(
            self.landing / f"{time.time_ns()}.parquet", self.table, list(table_rows)
        )
        return self.drain()

    def read(self, name: str):
        return Table(self.spark, f"{self.output}/{name}").read()


def event_row(
    event_id: int,
    route: str,
    event_time: str,
    logged: str | None = None,
    record: int = 1,
) -> dict:
    timestamps = {
        "event_time": at(f"2024-03-{event_time}"),
        "logged_at": at(f"2024-03-{logged or event_time}"),
    }
    return {
        "event_id": event_id,
        "call_id": event_id,
        "stage": "ocr",
        "route": route,
        "record_id": record,
        **timestamps,
    }


def run_watched_intake(spark, input_dir: str, tmp_path, **options):
    watcher = WatchedFolder(spark, input_dir, str(tmp_path / "out/polls"), **options)
    return watcher.run(
        lambda deliveries_df: intake.stream_file_intake(
            deliveries_df, str(tmp_path / "out")
        )
    )


def test_watcher_ingests_edge_case_and_overwritten_files_once_and_respects_min_age(
    spark, tmp_path
):
    def ingest_and_collect(**options) -> list[tuple]:
        run_watched_intake(spark, input_dir, tmp_path, **options)
        return collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "out/files")), "path", "content"
        )

    initial_files = {"_b.pdf": b"b", "_box/c.pdf": b"c", "a.pdf": b"one", "empty": b""}
    input_dir = write_tree(tmp_path / "in", initial_files | {".hidden": b"h"})
    assert ingest_and_collect() == list(initial_files.items())
    write_tree(tmp_path / "in", {"a.pdf": b"two", "young": b"y"})
    os.utime(tmp_path / "in/a.pdf", (1000, 1000))
    assert ingest_and_collect(rules=FileFilter(min_age=timedelta(hours=1))) == sorted(
        [*initial_files.items(), ("a.pdf", b"two")]
    )
    hour_later_filter = FileFilter(
        min_age=timedelta(hours=1), as_of=datetime.now(UTC) + timedelta(hours=1)
    )
    assert ingest_and_collect(rules=hour_later_filter) == sorted(
        [*initial_files.items(), ("a.pdf", b"two"), ("young", b"y")]
    )


def test_ingests_new_version_of_file_modified_between_listing_and_read(spark, tmp_path):
    input_dir = write_tree(tmp_path / "in", {"a.pdf": b"half"})
    assert WatchedFolder(spark, input_dir, str(tmp_path / "out/polls")).poll() == 1
    run_watched_intake(
        spark, write_tree(tmp_path / "in", {"a.pdf": b"the whole"}), tmp_path
    )
    assert collect_sorted_tuples(
        Table(spark, str(tmp_path / "out/files")).read(), "length", "content"
    ) == [(9, b"the whole")]


@pytest.mark.parametrize(
    "job", [intake.stream_file_intake, intake.stream_attribute_log]
)
def test_deduplicates_file_polled_twice_without_shuffling_content(
    spark, tmp_path, monkeypatch, job
):
    watcher = WatchedFolder(
        spark, write_tree(tmp_path / "in", {"a.pdf": b"a"}), str(tmp_path / "polls")
    )
    with monkeypatch.context() as patch:
        patch.setattr(ChangeLog, "append", lambda *_: False)
        assert watcher.poll() == 1
    query = watcher.run(lambda deliveries_df: job(deliveries_df, str(tmp_path / "out")))
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert collect_sorted_tuples(
        Table(spark, str(tmp_path / "out/files")).read(), "path", "content"
    ) == [("a.pdf", b"a")]
    plan = query._jsq.explainInternal(False)
    assert count_shuffles(plan[: plan.index("MapInArrow")]) == 0


def test_polls_empty_directory_until_file_arrives(spark, tmp_path):
    def raise_on_first_file(batch_df, _label):
        raise InterruptedError(f"took {batch_df.first().path}")

    def start_query(deliveries_df):
        write_tree(tmp_path / "in", {"later.pdf": b""})
        return start_stream(
            deliveries_df, str(tmp_path / "out"), raise_on_first_file, keep_running=True
        )

    (tmp_path / "in").mkdir()
    with pytest.raises(StreamingQueryException, match="took later.pdf"):
        WatchedFolder(spark, str(tmp_path / "in"), str(tmp_path / "polls")).run(
            start_query, every=timedelta(seconds=1)
        )


def test_watcher_ingests_each_file_once_in_bounded_batches(spark, tmp_path):
    def run_and_get_batch_sizes(**limits) -> list[int]:
        query = run_watched_intake(spark, input_dir, tmp_path, **limits)
        files_table = Table(spark, str(tmp_path / "out/files"))
        return sorted(
            (
                files_table.read_commit(f"batch{progress.batchId}").count()
                for progress in query.recentProgress
            )
        )[::-1]

    initial_files, new_files = (
        {f"desk/{index} é%20+.pdf": b"%04d" % index for index in indices}
        for indices in (range(25), range(25, 30))
    )
    input_dir = write_tree(tmp_path / "in box", initial_files)
    assert run_and_get_batch_sizes() == [10, 10, 5]
    write_tree(tmp_path / "in box", new_files)
    assert run_and_get_batch_sizes(max_bytes=12) == [3, 2]
    ingested_df = Table(spark, str(tmp_path / "out/files")).read()
    assert collect_sorted_tuples(ingested_df, "path", "content") == sorted(
        (initial_files | new_files).items(), key=repr
    )


def test_land_new_files_handles_edge_case_and_overwritten_files(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    for files in (
        {"_a.pdf": b"one", "empty": b"", ".hidden": b"h"},
        {"_a.pdf": b"second"},
        {},
    ):
        land_new_files(spark, write_tree(tmp_path / "in", files), landing_dir)
    intake.stream_file_intake(
        stream_table(spark, landing_dir, DELIVERIES_SCHEMA), output_dir
    ).awaitTermination()
    assert spark.read.parquet(landing_dir).count() == 3
    assert collect_sorted_tuples(
        Table(spark, f"{output_dir}/files").read(), "path", "content"
    ) == [("_a.pdf", b"one"), ("_a.pdf", b"second"), ("empty", b"")]


@pytest.mark.parametrize("pace", [True, timedelta(seconds=0.5)])
def test_long_running_stream_stays_active_after_processing_input(spark, tmp_path, pace):
    write_table(
        tmp_path / "in/part.parquet",
        "inbox_arrivals",
        [delivery_row(1, "a.pdf", build_pdf())],
    )
    query = intake.stream_file_intake(
        stream_table(spark, tmp_path / "in", DELIVERIES_SCHEMA),
        str(tmp_path / "out"),
        pace,
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()


@pytest.mark.parametrize("stopped_after", ["files", "log"])
def test_failure_between_table_commit_and_checkpoint_writes_no_duplicates(
    spark, tmp_path, monkeypatch, stopped_after
):
    original_append = Table.append

    def append_then_fail(table, df, label=""):
        original_append(table, df, label)
        if table.path.endswith(stopped_after):
            raise RuntimeError("stopped")

    feed = FileStreamFeeder(
        spark, tmp_path, "inbox_arrivals", intake.stream_attribute_log
    )
    first_delivery = delivery_row(1, "a.pdf", build_pdf("x"))
    second_delivery = delivery_row(2, "a.pdf", b"broken")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_fail)
        feed(first_delivery)
    feed(first_delivery, second_delivery)
    assert collect_sorted_tuples(feed.read("log").groupBy("arrival_id").count()) == [
        (1, 11),
        (2, 1),
    ]
    assert collect_sorted_tuples(
        feed.read("files"), "arrival_id", "content", "error.code"
    ) == [(1, None, None), (2, b"broken", "not_pdf")]


def test_older_version_never_overwrites_newer_version(spark, tmp_path):
    feed = FileStreamFeeder(spark, tmp_path, "inbox_arrivals", intake.stream_catalog)
    feed(delivery_row(5, "a", build_pdf("x")), delivery_row(6, "b", build_pdf("x")))
    feed(
        delivery_row(9, "a", build_pdf(), "2024-01-01"),
        delivery_row(4, "a", build_pdf()),
        delivery_row(7, "b", b"broken"),
    )
    assert collect_sorted_tuples(
        intake.catalog_table(spark, feed.output).read(),
        "path",
        "arrival_id",
        "page_count",
    ) == [("a", 5, 1), ("b", 7, None)]


def test_counts_late_duplicate_and_out_of_order_events_once_by_event_hour(
    spark, tmp_path
):
    feed = FileStreamFeeder(
        spark, tmp_path, "route_events", monitoring.stream_route_counts
    )
    feed(event_row(1, "ocr", "01 10:00"), event_row(2, "ocr", "20 10:00"))
    feed(
        event_row(1, "ocr", "01 10:00"),
        event_row(3, "ocr", "01 10:59", logged="21 00:00"),
        event_row(4, "ocr", "01 10:30"),
    )
    counts_df = monitoring.counts_table(spark, feed.output).read().orderBy("hour_start")
    assert [(row.records, row.late_records) for row in counts_df.collect()] == [
        (3, 1),
        (1, 0),
    ]


@pytest.mark.parametrize("max_small_files", [2, 50])
def test_complete_document_reverts_to_waiting_when_page_count_increases(
    spark, tmp_path, max_small_files
):
    def build_page_row(page_no: int, page_count: int, day: int) -> dict:
        return {
            "document_id": 1,
            "page_no": page_no,
            "page_count": page_count,
            "finished_at": at(f"2024-03-0{day}"),
        }

    feed = FileStreamFeeder(
        spark,
        tmp_path,
        "page_texts",
        monitoring.stream_document_completion,
        max_small_files=max_small_files,
    )
    for page_row, expected in (
        (build_page_row(1, 1, 5), (1, "complete", at("2024-03-05"))),
        (build_page_row(1, 2, 2), (1, "waiting", None)),
        (build_page_row(2, 1, 3), (2, "complete", at("2024-03-03"))),
    ):
        feed(page_row)
        status_df = monitoring.status_table(spark, feed.output).read()
        assert collect_sorted_tuples(
            status_df, "pages_seen", "status", "completed_at"
        ) == [expected]


def test_queue_waits_join_across_restarts_and_evict_expired_state(spark, tmp_path):
    feed = FileStreamFeeder(
        spark, tmp_path, "route_events", monitoring.stream_queue_waits
    )
    creation = event_row(1, "files", "02 00:00", logged="01 00:00")
    clock_gap_event = event_row(9, "failure", "01 00:00", logged="03 23:00")
    feed(
        creation,
        creation,
        clock_gap_event,
        event_row(4, "original", "03 23:00", record=2),
    )
    feed(
        clock_gap_event,
        event_row(2, "failure", "03 00:00", logged="04 00:00"),
        event_row(3, "files", "03 23:05", record=2),
    )
    feed(event_row(5, "files", "25 00:00", record=3))
    feed(event_row(6, "original", "02 00:01"))
    waits = collect_sorted_tuples(
        feed.read("waits"), "made_event_id", "attempt_event_id", "delay_ms"
    )
    assert waits == [(1, 2, 86_400_000), (3, 4, -300_000)]
    assert collect_sorted_tuples(feed.read("set_aside"), "event_id", "reason") == [
        (6, "out_of_order"),
        (9, "clock_gap"),
    ]
    assert collect_sorted_tuples(feed.read("pending"), "event_id") == [(5,)]


def test_queue_waits_scan_batch_twice_and_prune_pending_partitions(spark, tmp_path):
    def count_scanned_partitions(scans: list[str]) -> list[int]:
        return [
            scan.count("/pending/day=") for scan in scans if "/pending/day=" in scan
        ]

    feed = FileStreamFeeder(
        spark, tmp_path, "route_events", monitoring.stream_queue_waits
    )
    with noting_scans(spark) as first_scans:
        feed(event_row(1, "files", "10 23:00"))
    with noting_scans(spark) as second_scans:
        query = feed(
            *(event_row(day, "original", f"{day} 01:00") for day in range(11, 21))
        )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 10
    assert (
        count_scanned_partitions(first_scans),
        count_scanned_partitions(second_scans),
    ) == ([1, 1], [10, 11, 1, 1])
    assert collect_sorted_tuples(
        feed.read("waits"), "made_event_id", "attempt_event_id"
    ) == [(1, 11)]


def test_queue_waits_handle_empty_batches_duplicates_and_nulls(spark, tmp_path):
    creation = event_row(1, "files", "02 00:02") | {"stage": None}
    attempt = event_row(2, "success", "01 23:58")
    null_key_events = [
        event_row(3, "files", "02 00:00", record=None),
        event_row(4, "failure", "02 00:01", record=None),
    ]
    null_route_events = [
        event_row(5, None, "02 00:03"),
        event_row(6, None, "01 00:00", logged="02 00:03"),
    ]
    feed = FileStreamFeeder(
        spark, tmp_path, "route_events", monitoring.stream_queue_waits
    )
    for batch in (
        [],
        null_route_events * 2,
        [creation, creation, *null_key_events],
        [creation, *null_route_events],
        [attempt, attempt],
    ):
        feed(*batch)
    assert collect_sorted_tuples(feed.read("waits")) == [
        (1, 2, 1, None, "ocr", "success", -240_000)
    ]
    assert collect_sorted_tuples(feed.read("set_aside"), "event_id", "reason") == [
        (6, "clock_gap")
    ]


@pytest.mark.parametrize("stopped_after", ["append_unseen", "retire_before"])
def test_interrupted_multi_day_batch_emits_each_pair_exactly_once(
    spark, tmp_path, monkeypatch, stopped_after
):
    original_method = getattr(DailyTable, stopped_after)

    def call_then_fail(table, *args):
        original_method(table, *args)
        if table.path.endswith("pending"):
            raise InterruptedError

    creations = [event_row(day, "files", f"{day} 00:00") for day in (10, 20)]
    attempts = [event_row(day + 1, "original", f"{day} 01:00") for day in (10, 20)]
    feed = FileStreamFeeder(
        spark, tmp_path, "route_events", monitoring.stream_queue_waits
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DailyTable, stopped_after, call_then_fail)
        feed(*creations, *attempts)
    feed.drain()
    assert collect_sorted_tuples(
        feed.read("waits"), "made_event_id", "attempt_event_id"
    ) == [(10, 11), (20, 21)]
    assert feed.read("set_aside").isEmpty()


def test_hot_key_join_emits_each_pair_exactly_once(spark, tmp_path):
    creations = [event_row(event_id, "files", "02 00:00") for event_id in range(5)]
    attempts = [
        event_row(event_id, "failure", "02 01:00") for event_id in range(5, 105)
    ]
    other_key_events = [
        event_row(200, "files", "02 00:30", record=2),
        event_row(201, "original", "02 01:00", record=2),
    ]
    feed = FileStreamFeeder(
        spark, tmp_path, "route_events", monitoring.stream_queue_waits
    )
    feed(*creations, *attempts[:50])
    feed(*attempts[50:], *other_key_events)
    expected = [
        (creation["event_id"], attempt["event_id"])
        for creation in creations
        for attempt in attempts
    ] + [(200, 201)]
    assert (
        sorted(
            collect_sorted_tuples(
                feed.read("waits"), "made_event_id", "attempt_event_id"
            )
        )
        == expected
    )


def test_aqe_splits_skewed_join_partition_without_hints(spark, settings):
    events_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id AS event_id",
        "if(id % 2 = 0, 0, id) AS record_id",
        "'ocr' AS stage",
        "if(id < 3, 'files', 'failure') AS route",
        "timestamp_micros(id) AS event_time",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(skew_join_conf):
        assert "skew=true" in get_executed_plan(
            monitoring.join_creations_to_attempts(events_df, events_df)
        )


def test_compacting_small_batches_does_not_rewrite_large_batch(spark, tmp_path):
    change_log = ChangeLog(
        spark,
        str(tmp_path),
        "key",
        lambda changes_df: changes_df.distinct(),
        max_small_files=3,
    )
    change_log.append(spark.range(100_000).selectExpr("id AS key"), "large")
    large_batch_files = set(change_log.table.read().inputFiles())
    for batch_id in range(5):
        change_log.append(spark.range(1).selectExpr("-1L AS key"), f"small{batch_id}")
    all_files = set(change_log.table.read().inputFiles())
    assert large_batch_files < all_files and len(all_files - large_batch_files) == 1
    assert change_log.read().count() == 100_001


def test_delivery_status_is_independent_of_batch_boundaries(spark, tmp_path):
    def build_arrival(
        arrival_id: int, path: str, modified_at: str, seen_at: str
    ) -> dict:
        row = delivery_row(
            arrival_id, path, b"%d" % arrival_id, f"2024-03-{modified_at}"
        )
        return row | {"seen_at": at(f"2024-03-{seen_at}")}

    feed = FileStreamFeeder(
        spark,
        tmp_path,
        "inbox_arrivals",
        settling.stream_settled_files,
        min_age=timedelta(days=1),
    )
    boundary_row = build_arrival(5, "tie", "01 00:00", "05 00:00")
    feed(
        build_arrival(1, "a", "04 12:00", "04 12:00"),
        build_arrival(2, "b", "04 12:00", "04 13:00"),
        boundary_row,
    )
    feed(
        boundary_row,
        build_arrival(4, "tie", "05 00:00", "05 00:00"),
        build_arrival(6, "a", "05 11:00", "05 11:59"),
    )
    feed(
        build_arrival(7, "b", "05 11:01", "05 12:00"),
        build_arrival(8, ".hidden", "01 00:00", "06 11:00"),
    )
    assert dict(
        collect_sorted_tuples(
            settling.read_delivery_status(spark, feed.output), "arrival_id", "status"
        )
    ) == {
        **{1: "overwritten", 4: "overwritten", 7: "waiting"},
        **dict.fromkeys((2, 5, 6), "taken"),
    }
    assert collect_sorted_tuples(feed.read("files"), "content") == [
        (b"2",),
        (b"5",),
        (b"6",),
    ]
