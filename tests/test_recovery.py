"""Tests that results are unchanged when shuffle output is lost mid-stage and recomputed."""

import os

import pytest

from scanloom.queries import archive, inbox, pages, route_log, streams
from tests.support import assert_survives_lost_shuffles


@pytest.mark.parametrize(
    "query",
    [
        pages.pdf_to_page_text,
        inbox.catalog_upsert,
        archive.export_text_files,
        archive.rerun_changes,
        route_log.failure_streaks,
        route_log.lineage_roots,
        streams.stream_document_completion,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    assert_survives_lost_shuffles(
        spark, query, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    )
