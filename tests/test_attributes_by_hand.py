"""Tests for attributes, options and language tags against hand-computed results. All records are synthetic."""

import pytest
from pyspark.sql.functions import col

from scanloom.operators import attributes
from scanloom.operators.language import LanguageResources, resolve_by_site_rules
from scanloom.operators.options import resolve_options
from scanloom.reports.languages import frequent_trigrams, missing_language_packs
from scanloom.sources.lookups import lookup_table, parse_lookups
from scanloom.sources.tables import SCHEMAS
from tests.builders import create_dataframe, image_row
from tests.support import at, collect_sorted_tuples


@pytest.fixture(scope="module")
def three_packs(spark):
    codes = [
        ("de", "deu", True),
        ("en", "eng", True),
        ("fr", "fra", True),
        ("sw", "swa", False),
    ]
    packs_df = spark.createDataFrame(
        [("deu",), ("eng",), ("fra",)], SCHEMAS["language_packs"]
    )
    return LanguageResources(
        spark.createDataFrame(codes, SCHEMAS["language_codes"]), packs_df
    )


def create_queued_records_df(spark, *attribute_maps: dict | None):
    """Create one `page_images` record per attribute map, using its index as the `file_id`."""
    return create_dataframe(
        spark,
        "page_images",
        [
            {"file_id": str(index), "attributes": attrs}
            for index, attrs in enumerate(attribute_maps)
        ],
    )


def test_page_numbers_accept_up_to_nine_ascii_digits_and_only_metadata_parses_null_strings(
    spark,
):
    page_key, count_key = attributes.NUMBER_KEYS.values()
    records_df = create_queued_records_df(
        spark,
        {
            page_key: "007",
            count_key: "999999999",
            "pdf.title": "null",
            "file.source.split.uuid": "null",
        },
        {
            page_key: "+1",
            count_key: "1000000000",
            "pdf.title": " null",
            "PDF.title": "other",
            "note": None,
        },
        {page_key: "1\n", count_key: "٣"},
        None,
    )
    columns = (
        "file_id",
        "page_no",
        "page_count",
        "title",
        "document_uuid",
        "other_attributes",
    )
    assert collect_sorted_tuples(
        attributes.typed_page_columns(records_df), *columns
    ) == [
        ("0", 7, 999_999_999, None, "null", 0),
        ("1", None, None, " null", None, 2),
        ("2", None, None, None, None, 0),
        ("3", None, None, None, None, 0),
    ]


def test_attribute_changes_overwrites_equal_values_and_skips_null_updates(spark):
    records_df = create_queued_records_df(
        spark,
        {"psm": "6", "PSM": "1", "kind": "old", "note": None},
        {"psm": None},
        None,
    )
    assert collect_sorted_tuples(
        attributes.attribute_changes(records_df, {"psm": "6", "kind": col("mime_type")})
    ) == [
        ("0", "PSM", "1", "kept"),
        ("0", "kind", "old", "kept"),
        ("0", "note", None, "kept"),
        ("0", "psm", "6", "overwritten"),
        ("1", "psm", "6", "overwritten"),
        ("2", "psm", "6", "added"),
    ]


def test_reported_keys_must_match_list_and_pattern_and_ignore_rules_take_precedence(
    spark,
):
    include_keys = ["a", "B", "c.id", "c.idle", "d", "e\n"]
    records_df = create_queued_records_df(
        spark, dict.fromkeys([*include_keys, "unlisted"], "x") | {"a": None}, {}, None
    )
    report_df = attributes.attribute_report(
        records_df, include_keys, "[a-z.]+", ["d"], r".*\.id", "queued"
    )
    assert collect_sorted_tuples(report_df) == [
        ("0", "a", None, "queued"),
        ("0", "c.idle", "x", "queued"),
    ]


def test_modes_must_be_signed_integers_in_range_and_first_invalid_option_is_reported(
    spark, three_packs
):
    records_df = create_queued_records_df(
        spark,
        {"lang": "fra", "data.dir": "/best", "psm": "+13", "oem": "-0"},
        {"lang": "fr", "data.dir": "", "psm": "14", "oem": "3"},
        {"lang": "FRA", "psm": "0" * 30 + "3", "oem": " 1"},
        {"psm": "3.0", "oem": None},
        None,
    )
    columns = (
        "file_id",
        "default_language",
        "data_dir",
        "page_seg_mode",
        "engine_mode",
        "bad_option",
    )
    assert collect_sorted_tuples(
        resolve_options(records_df, three_packs.packs), *columns
    ) == [
        ("0", "fra", "/best", 13, 0, None),
        ("1", "eng", None, None, None, "psm"),
        ("2", "eng", None, 3, None, "oem"),
        ("3", "eng", None, None, 2, "psm"),
        ("4", "eng", None, 3, 2, None),
    ]


def test_rejected_language_tag_reports_first_matching_reason(spark, three_packs):
    tags = [
        ("FR", "a"),
        ("FR", "a"),
        ("FR", None),
        ("SW", "a"),
        ("swa", None),
        ("xx", "b"),
        ("fr", "a"),
        ("", "a"),
    ]
    images = [
        image_row(str(day), f"scan_{tag}_00001.tif", None, day, source=source)
        for day, (tag, source) in enumerate(tags, start=1)
    ]
    time_by_day = {day: at(f"2024-03-0{day} 23:30") for day in range(1, 7)}
    assert collect_sorted_tuples(
        missing_language_packs(
            create_dataframe(spark, "page_images", images), three_packs
        )
    ) == [
        ("FR", "wrong_case", 3, 1, time_by_day[1], time_by_day[3]),
        ("SW", "no_pack", 1, 1, time_by_day[4], time_by_day[4]),
        ("swa", "no_pack", 1, 0, time_by_day[5], time_by_day[5]),
        ("xx", "unknown_code", 1, 1, time_by_day[6], time_by_day[6]),
    ]


def test_alias_without_pack_falls_back_to_source_default_instead_of_code_map(
    spark, three_packs
):
    lookup_files = {"aliases": "ger=deu\nde=missing", "sources": "paris=fra\nlamu=swa"}
    lookups_df = parse_lookups(
        spark.createDataFrame(list(lookup_files.items()), SCHEMAS["lookup_files"])
    )
    expected = [
        ("a-GER.pdf", "ger", "deu", "alias"),
        ("b_Fr.tiff", "fr", "fra", "regex"),
        ("lamu/c_sw.pdf", "sw", "eng", "default"),
        ("paris", None, "eng", "default"),
        ("paris/d_de.pdf", "de", "fra", "source"),
        ("paris/e_en.pdf\n", None, "fra", "source"),
    ]
    files_df = spark.createDataFrame([row[:1] for row in expected], "path string")
    aliases, source_defaults = (lookup_table(lookups_df, name) for name in lookup_files)
    assert (
        collect_sorted_tuples(
            resolve_by_site_rules(
                files_df, three_packs, aliases=aliases, source_defaults=source_defaults
            )
        )
        == expected
    )


def test_frequent_trigrams_deduplicates_rows_but_counts_equal_texts_with_distinct_ids(
    spark, three_packs
):
    texts = [
        (1, "eng", "a a"),
        (1, "eng", "a a"),
        (2, "eng", "a a"),
        (3, "eng", "b b b c"),
        (4, "fra", "12"),
    ]
    archive_df = spark.createDataFrame(
        texts, "text_id bigint, language string, text string"
    )
    profiles_df = spark.createDataFrame(
        [("en", " a "), ("fr", " b ")], "lang string, gram string"
    )
    assert collect_sorted_tuples(
        frequent_trigrams(archive_df, profiles_df, three_packs.codes, min_share=0.375)
    ) == [
        ("eng", " a ", 4, 8, True),
        ("eng", " b ", 3, 8, False),
    ]
