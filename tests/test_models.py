"""Tests for model accuracy on held-out data and behaviour on edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from scanloom.models.calls import DurationModel, RiskModel
from scanloom.operators.detection import LanguageDetector
from scanloom.operators.profiles import train_profiles
from scanloom.queries import profiles
from scanloom.reports.route_log import attempts
from scanloom.reports.sketches import clock_offsets
from scanloom.sources.tables import read_table
from tests.builders import write_table
from tests.support import at, rows, collect_sorted_tuples

CALLS_SCHEMA = "stage string, size_bytes bigint, source string, worker string, duration_ms bigint, failed boolean"


@pytest.fixture(scope="module")
def training_calls(spark, large_dir):
    events = read_table(spark, large_dir, "route_events").where("record_id % 5 <> 0")
    return attempts(events, "stage", "duration_ms").toPandas()


def test_detects_clock_skew_on_busiest_worker(spark):
    events = spark.range(3_000).selectExpr(
        "id AS event_id",
        "elt(int(id % 5) + 1, 'a', 'b', 'slow', 'slow', 'slow') AS worker",
        "timestamp_seconds(id - if(worker = 'slow', 120, 0)) AS event_time",
        "timestamp_seconds(id + if(id % 7 = 0, 86400, 1)) AS logged_at",
    )
    offsets = collect_sorted_tuples(
        clock_offsets(events.union(events)), "worker", "events", "behind_ms"
    )
    assert offsets == [("a", 600, 0), ("b", 600, 0), ("slow", 1_800, 120_000)]


def test_models_learn_per_source_effects_at_high_cardinality(spark):
    calls = spark.range(60_000).selectExpr(
        "'ocr' AS stage",
        "9L AS size_bytes",
        "string(id % 3000) AS source",
        "'w' AS worker",
        "id % 2 = 0 AS failed",
    )
    calls = calls.withColumn("duration_ms", when(col("failed"), 10_000).otherwise(100))
    predictions = RiskModel.train(calls).predict(
        DurationModel.train(calls).predict(calls)
    )
    assert predictions.where(
        "failed <> (predicted_ms > 5000) OR failed <> (risk > 0.7)"
    ).isEmpty()


def test_join_and_broadcast_scoring_agree_on_recently_added_unicode_letter(spark):
    samples = spark.createDataFrame(
        [("en", "the\u0870and"), ("pt", "hean")], "lang string, text string"
    )
    detectors = [
        LanguageDetector(train_profiles(samples), max_broadcast_rows=limit)
        for limit in (0, 1_000)
    ]
    join_scores, broadcast_scores = (
        collect_sorted_tuples(detector.best(samples, "text"), "lang", "best.score")
        for detector in detectors
    )
    assert join_scores == broadcast_scores
