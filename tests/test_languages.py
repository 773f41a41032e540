"""Tests for language profiles, detection and resolution."""

import json
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, least, lit, when

from scanloom.operators.detection import LanguageDetector, score_languages
from scanloom.operators.language import LanguageResources, resolve_language
from scanloom.operators.profiles import PROFILE_COLUMNS, train_profiles
from scanloom.plans.profile_training import train_and_publish, update_and_publish
from scanloom.queries.site import load_installed_profiles
from scanloom.reports.languages import estimate_language_mix
from scanloom.sources.folders import read_text_files
from scanloom.sources.languages import standard_codes, standard_packs
from scanloom.sources.profiles import load_profiles, skipped_profile_files
from scanloom.sources.tables import read_table
from tests.support import assert_rows_equal, rows, collect_sorted_tuples


def test_published_profiles_round_trip_and_are_not_overwritten(
    spark, odd_dir, tmp_path
):
    samples = read_table(spark, odd_dir, "language_samples")
    trained_dir = str(tmp_path / "1")
    updated_dir = str(tmp_path / "2")
    trained = train_and_publish(samples, trained_dir, Fraction(1, 500))
    published_files = {path: path.read_text() for path in (tmp_path / "1").iterdir()}
    assert all(
        "\n" not in content and list(json.loads(content)) == ["freq", "n_words", "name"]
        for content in published_files.values()
    )

    updated = update_and_publish(
        read_text_files(spark, trained_dir), samples, updated_dir
    )
    assert collect_sorted_tuples(
        load_profiles(spark, updated_dir), *PROFILE_COLUMNS
    ) == collect_sorted_tuples(updated, *PROFILE_COLUMNS)
    with pytest.raises(PySparkException, match="exists with other content"):
        train_and_publish(samples, trained_dir)
    assert collect_sorted_tuples(
        load_profiles(spark, trained_dir), *PROFILE_COLUMNS
    ) == collect_sorted_tuples(trained, *PROFILE_COLUMNS)


def test_skipped_profile_files_are_reported_with_reason(spark, odd_dir):
    assert dict(
        collect_sorted_tuples(
            skipped_profile_files(read_table(spark, odd_dir, "profile_files")),
            "file_name",
            "reason",
        )
    ) == {
        "fr.bak": "superseded",
        "cut": "not_json",
        "list": "not_json",
        "note": "not_json",
        "trailing": "not_json",
        "numbered": "bad_name",
        "two-totals": "bad_totals",
        "zero-total": "bad_totals",
    }


def test_ngram_at_pruning_threshold_is_dropped(spark):
    samples = spark.createDataFrame([("x", "a b b c")], "lang string, text string")
    assert collect_sorted_tuples(train_profiles(samples, Fraction(1, 4)), "gram") == [
        (" b ",),
        (" b",),
        ("b ",),
        ("b",),
    ]


def test_join_scoring_matches_broadcast_scoring(spark, odd_dir):
    profiles = load_installed_profiles(spark, odd_dir)
    texts = read_table(spark, odd_dir, "page_texts").select("text_id", "text")
    codes = read_table(spark, odd_dir, "language_codes")
    broadcast_detector = LanguageDetector(profiles, codes)
    join_detector = LanguageDetector(profiles, codes, max_broadcast_rows=10)
    assert (
        "EvalPython"
        not in join_detector.detect(texts, "text")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert_rows_equal(
        rows(score_languages(texts, "text", join_detector)),
        rows(score_languages(texts, "text", broadcast_detector)),
    )
    assert_rows_equal(
        rows(join_detector.detect(texts, "text")),
        rows(broadcast_detector.detect(texts, "text")),
    )


def test_detection_returns_nulls_without_profiles(spark, odd_dir):
    detector = LanguageDetector(load_installed_profiles(spark, odd_dir).limit(0))
    assert collect_sorted_tuples(
        detector.detect(spark.createDataFrame([("le",)], "text string"), "text")
    ) == [("le", None, None, None)]


def test_standard_tables_resolve_common_tags(spark):
    cases = {
        "fr": "fra",
        "fra": "fra",
        "dev": "dev",
        "FR": "eng",
        "zh": "eng",
        "fa": "eng",
        "fre": "eng",
    }
    resources = LanguageResources(standard_codes(spark), standard_packs(spark))
    assert (
        resources.codes.count(),
        resources.codes.filter("supported").count(),
        resources.packs.count(),
    ) == (184, 54, 68)
    filenames = spark.createDataFrame(
        [(tag, f"scan_{tag}_00001.tif") for tag in cases], "tag string, filename string"
    )
    assert (
        dict(
            collect_sorted_tuples(
                resolve_language(filenames, resources, "regex"), "tag", "language"
            )
        )
        == cases
    )
    case_insensitive = resolve_language(filenames, resources, "regex", ignore_case=True)
    assert dict(collect_sorted_tuples(case_insensitive, "tag", "language")) == cases | {
        "FR": "fra"
    }
    for mode in ("guess", "textdetection"):
        with pytest.raises(ValueError):
            resolve_language(filenames, resources, mode)


def test_detection_can_read_any_column(spark, languages):
    records = spark.createDataFrame(
        [("1.tif", "Schüein geßung ichzu")], "filename string, title string"
    )
    resolved = resolve_language(records, languages, "textdetection", detect_on="title")
    assert collect_sorted_tuples(resolved, "language", "language_origin") == [
        ("dan", "detected")
    ]


def test_language_sampling_is_uniform_and_deterministic(spark, languages):
    texts = spark.range(60_000).select(
        least("id", lit(40_000)).alias("text_id"),
        when(col("id") < 10_000, "queoument leeau").alias("text"),
    )
    distribution = collect_sorted_tuples(
        estimate_language_mix(texts, languages.detector, sample_size=8_000)
    )
    assert sum(sampled for _, sampled, _ in distribution) == 8_000
    assert {language: share for language, _, share in distribution} == pytest.approx(
        {"fra": 0.25, "und": 0.75}, abs=0.02
    )
    assert (
        collect_sorted_tuples(
            estimate_language_mix(
                texts.repartition(3), languages.detector, sample_size=8_000
            )
        )
        == distribution
    )
