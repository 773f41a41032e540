"""Test that query results are unchanged when shuffle output is lost mid-stage and recomputed."""

import os

import pytest

from scanloom.llm import frames, queries
from tests.support import assert_survives_lost_shuffles


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.benchmark_leaks,
        queries.exact_copies,
        queries.language_model_scores,
        queries.similar_documents,
        queries.predicted_languages,
        queries.shuffled_shards,
        queries.packed_sequences,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, monkeypatch, query):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    assert_survives_lost_shuffles(
        spark, query, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    )
