"""Tests that jobs avoid redundant table scans and remain correct on edge-case rows."""

import random

import pytest

from scanloom.backends.stand_ins import STAND_INS
from scanloom.operators.ancestry import trace_roots
from scanloom.plans.page_text import PageTextFlow, page_outcomes
from scanloom.queries import pages
from scanloom.reports import lineage
from scanloom.scratch import materialize
from scanloom.sinks.table import Table
from tests.builders import delivery_row, file_row, create_dataframe, build_pdf
from tests.support import at, noting_scans, collect_sorted_tuples


def count(scans: list[str], path_fragment: str) -> int:
    return sum(path_fragment in scan for scan in scans)


def test_flow_route_log_is_traced_once_with_one_join_per_iteration(spark, odd_dir):
    with noting_scans(spark) as scans:
        pages.flow_route_log(spark, odd_dir).collect()
    assert count(scans, "/nodes-") == 2
    # Two iterations each scan both sides of the join, plus one scan of the completed walks.
    assert count(scans, "/ancestry-") == 5


@pytest.mark.parametrize("families", [0, 300])
def test_trace_roots_matches_reference_with_or_without_pruning_completed_walks(
    spark, families
):
    rng = random.Random(5)
    parents = {0: None} | {
        node: max(0, node - rng.randint(1, 2)) for node in range(1, 40)
    }
    parents |= {50: 51, 51: 52, 52: 50, 53: 52, 54: 54}
    parents |= {
        node: node - 1 if node % 3 else None for node in range(300, 300 + 3 * families)
    }

    def compute_expected_row(node: int) -> tuple:
        path = [node]
        while (parent := parents.get(path[-1])) is not None:
            if parent in path:
                return node, None, None, None
            path.append(parent)
        return node, path[-1], len(path) - 1, path[-1]

    nodes_df = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    roots_df = trace_roots(nodes_df, "id")
    assert collect_sorted_tuples(
        roots_df, "id", "root_id", "depth", "root_value"
    ) == sorted(map(compute_expected_row, parents), key=repr)


def test_lineage_trees_use_missing_parents_as_roots_and_exclude_null_ids(spark):
    edges = [(1, 9), (2, 1), (2, 8), (None, 2), (None, 7), (3, None)]
    base_event = {
        "stage": "split",
        "route": "files",
        "worker": "w",
        "filename": "a.pdf",
        "event_time": at("2024-03-01"),
    }
    events = [
        base_event
        | {"event_id": event_id, "record_id": record_id, "parent_id": parent_id}
        for event_id, (record_id, parent_id) in enumerate(edges)
    ]
    events_df = create_dataframe(spark, "route_events", events * 2)
    assert collect_sorted_tuples(lineage.lineage_roots(events_df)) == [
        (1, 9, 1, None),
        (2, 9, 2, None),
        (3, 3, 0, "a.pdf"),
    ]
    assert collect_sorted_tuples(
        lineage.document_progress(events_df), "root_id", "descendants", "max_depth"
    ) == [(3, 0, 0), (9, 2, 2)]
    assert collect_sorted_tuples(
        lineage.recall_descendants(events_df, "w"), "record_id"
    ) == [(1,), (2,), (3,), (None,)]
    assert collect_sorted_tuples(lineage.recall_descendants(events_df, "other")) == []
    assert (
        collect_sorted_tuples(
            lineage.document_progress(materialize(events_df.limit(0), "empty"))
        )
        == []
    )


def test_refresh_scans_split_pages_and_new_rows_once(spark, languages, tmp_path):
    flow = PageTextFlow(STAND_INS, languages)
    with noting_scans(spark) as initial_scans:
        flow.run(
            create_dataframe(
                spark, "inbox_files", [file_row("a.pdf", build_pdf("a1", "a2"))]
            ),
            str(tmp_path),
        )
    with noting_scans(spark) as refresh_scans:
        flow.refresh(
            create_dataframe(
                spark, "inbox_arrivals", [delivery_row(1, "a.pdf", build_pdf("new"))]
            ),
            str(tmp_path),
        )
    assert (
        count(initial_scans, "/pages-"),
        count(refresh_scans, "/pages-"),
        count(refresh_scans, "/new]"),
    ) == (1, 1, 1)


def test_refresh_handles_empty_input_duplicate_paths_and_null_content(
    spark, languages, tmp_path
):
    def refresh_and_collect(*arrivals: dict) -> list[tuple]:
        table = flow.refresh(
            create_dataframe(spark, "inbox_arrivals", list(arrivals)), str(tmp_path)
        )
        return collect_sorted_tuples(
            page_outcomes(table.read()), "path", "route", "text"
        )

    flow = PageTextFlow(STAND_INS, languages)
    unchanged_rows = [("c", "ocr", "old")] * 2
    files = [
        file_row(path, build_pdf("old")) for path in ("a", "b", "b", "c", "c", None)
    ]
    flow.run(create_dataframe(spark, "inbox_files", files), str(tmp_path))
    assert refresh_and_collect() == [
        ("a", "ocr", "old"),
        *[("b", "ocr", "old")] * 2,
        *unchanged_rows,
    ]
    arrivals = [
        delivery_row(1, "a", None),
        delivery_row(2, "b", build_pdf()),
        delivery_row(3, None, build_pdf("new")),
    ]
    assert refresh_and_collect(*arrivals * 2) == [
        ("a", "failure", None),
        *unchanged_rows,
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_handles_duplicate_and_null_keys_with_or_without_broadcast(
    spark, settings, tmp_path, threshold
):
    table = Table(spark, str(tmp_path), key=("desk", "number"), partition_by=("desk",))
    initial_rows = [("a", 1, 0), ("a", None, 0), (None, None, 0), (None, 1, 0)]
    updated_rows = [("a", None, 1), (None, None, 1)] * 2
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        for batch in (initial_rows, updated_rows, []):
            table.append(
                spark.createDataFrame(batch, "desk string, number int, version int")
            )
    assert collect_sorted_tuples(table.read()) == sorted(
        [("a", 1, 0), (None, 1, 0), *updated_rows], key=repr
    )
    assert spark.read.parquet(table.path).count() == 6
