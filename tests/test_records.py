"""Tests for record routing, lineage and backend handling."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import length, lit, raise_error

from scanloom.backends import stand_ins, tiff
from scanloom.operators.attributes import attribute_report, put_attributes
from scanloom.operators.calls import apply_script
from scanloom.operators.catalog import metadata_attributes, pdf_catalog
from scanloom.operators.ocr import ocr_pages, ocr_pages_two_pass
from scanloom.operators.options import OcrOptions, resolve_options
from scanloom.operators.pages import (
    rasterize_pages,
    split_frames,
    split_pages,
    split_text_pages,
)
from scanloom.operators.records import file_records, route_counts
from tests import builders
from tests.builders import (
    file_row,
    create_dataframe,
    image_row,
    build_object_stream_pdf,
    build_pdf,
)
from tests.support import SpyBackend, missing_tool, rows, collect_sorted_tuples

FRENCH_TEXT = "Leeau queoument çéai mentque leou eauç"


@pytest.fixture
def documents(spark):
    contents = {
        "three.pdf": build_pdf("a", "b", "c"),
        "none.pdf": build_pdf(),
        "short.pdf": build_pdf("a", count=2),
        "note": b"hi",
    }
    files_df = create_dataframe(
        spark, "inbox_files", [file_row(*item) for item in contents.items()]
    )
    return put_attributes(file_records(files_df), {"desk": "north"}).withColumn(
        "batch", lit(7)
    )


def create_page_images_df(spark, *image_rows):
    return create_dataframe(spark, "page_images", list(image_rows))


def test_split_emits_each_input_once_and_unchanged(documents):
    split_df = split_pages(documents, stand_ins.splitter)
    passthrough_columns = [
        name for name in documents.columns if name not in ("stage", "route", "error")
    ]
    routed_inputs_df = split_df.filter("route <> 'files'")
    assert rows(routed_inputs_df.select(passthrough_columns).orderBy("path")) == rows(
        documents.select(passthrough_columns).orderBy("path")
    )
    assert collect_sorted_tuples(route_counts(split_df)) == [
        ("split", "failure", 2),
        ("split", "files", 3),
        ("split", "original", 2),
    ]
    assert collect_sorted_tuples(
        split_df.filter("route = 'failure'"), "path", "error.stage", "error.code"
    ) == [
        ("note", "split", "not_pdf"),
        ("short.pdf", "split", "split_error"),
    ]


def test_pages_are_standalone_pdfs_with_parent_lineage(documents):
    parent_id = documents.filter("path = 'three.pdf'").first().file_id
    pages_df = split_pages(documents, stand_ins.splitter, keep_original=False).filter(
        "route = 'files'"
    )
    for page, text in zip(rows(pages_df.orderBy("page_no")), "abc", strict=True):
        assert stand_ins.page_images(page["content"]) == [builders.pixels(text)]
        assert page["lineage"] == [
            {"stage": "split", "file_id": parent_id, "filename": "three.pdf"}
        ]
        assert (page["attributes"], page["batch"]) == ({"desk": "north"}, 7)
    assert (
        collect_sorted_tuples(pdf_catalog(pages_df), "route", "page_count")
        == [("success", 1)] * 3
    )


def test_pages_inherit_document_metadata_attributes(spark):
    files_df = create_dataframe(
        spark,
        "inbox_files",
        [file_row("a.pdf", build_pdf("x", "y", info=b"/Title (Minutes)"))],
    )
    enriched_df = put_attributes(
        pdf_catalog(file_records(files_df)), metadata_attributes()
    )
    pages_df = split_pages(enriched_df, stand_ins.splitter, keep_original=False)
    expected_attributes = {"pdf.page.count": "2", "pdf.title": "Minutes"}
    assert collect_sorted_tuples(pages_df, "page_no", "attributes") == [
        (1, expected_attributes),
        (2, expected_attributes),
    ]


def test_failures_and_originals_pass_through_downstream_stages(documents, tmp_path):
    renderer = SpyBackend(stand_ins.renderer, tmp_path)
    split_df = split_pages(documents, stand_ins.splitter)
    images_df = rasterize_pages(split_df, renderer)
    assert collect_sorted_tuples(
        images_df.filter("stage = 'split'"), *split_df.columns
    ) == collect_sorted_tuples(split_df.filter("route <> 'files'"))
    assert len(renderer.calls) == 3


def test_ids_do_not_depend_on_partitioning_or_other_files(documents):
    def collect_ids(df):
        return collect_sorted_tuples(
            split_pages(df, stand_ins.splitter).filter("path = 'three.pdf'"),
            "page_no",
            "file_id",
        )

    assert collect_ids(documents.repartition(3)) == collect_ids(
        documents.filter("path = 'three.pdf'")
    )


def test_empty_input_returns_no_rows(documents, languages):
    pages_df = rasterize_pages(
        split_pages(documents.limit(0), stand_ins.splitter), stand_ins.renderer
    )
    assert ocr_pages(pages_df, stand_ins.recognizer, languages).isEmpty()


def test_backend_initialization_error_fails_the_job(spark, documents, languages):
    object_stream_df = file_records(
        create_dataframe(
            spark, "inbox_files", [file_row("a.pdf", build_object_stream_pdf("x"))]
        )
    )
    for result_df in (
        split_pages(documents, missing_tool),
        rasterize_pages(documents, missing_tool),
        pdf_catalog(object_stream_df, missing_tool),
        ocr_pages(
            create_page_images_df(
                spark, image_row("a", "a.tif", builders.build_tiff("x"))
            ),
            missing_tool,
            languages,
        ),
    ):
        with pytest.raises(PythonException, match="not installed"):
            result_df.collect()


def test_parser_runs_once_and_only_for_object_stream_pdfs(spark, tmp_path):
    contents = [
        build_object_stream_pdf("x"),
        build_object_stream_pdf("x", xref=b"/Encrypt 9 0 R"),
        build_pdf("x", info=b"/Title(/Type /ObjStm)"),
        None,
    ]
    parser = SpyBackend(stand_ins.parser, tmp_path)
    files_df = create_dataframe(
        spark,
        "inbox_files",
        [file_row(str(index), content) for index, content in enumerate(contents)],
    )
    catalog_df = pdf_catalog(file_records(files_df), parser).filter("error IS NULL")
    assert collect_sorted_tuples(catalog_df, "path", "reader", "content") == [
        ("0", "parser", contents[0]),
        ("2", "plain", contents[2]),
    ]
    assert len(parser.calls) == 1


def test_ocr_runs_once_per_image_with_per_record_options(spark, languages, tmp_path):
    content = builders.build_tiff("text")
    images_df = create_page_images_df(
        spark,
        image_row("a", "a_fr_00001.tif", content, psm="6", data_dir="/best"),
        image_row("b", "b.tif", content, lang="deu", oem="0"),
        image_row("c", "c.tif", content, psm="14"),
        image_row("d", "d.tif", None),
    )
    recognizer = SpyBackend(stand_ins.recognizer, tmp_path)
    options = OcrOptions(data_dir="/fast", page_seg_mode=4)
    ocr_df = ocr_pages(images_df, recognizer, languages, options).filter(
        "route = 'ocr' AND text <> ''"
    )
    ocr_rows = sorted(rows(ocr_df), key=lambda row: row["filename"])
    assert recognizer.calls == ["deu|/fast|4|0", "fra|/best|6|2"]
    assert [(row["filename"], row["mime_extension"]) for row in ocr_rows] == [
        ("a_fr_00001.txt", ".txt"),
        ("b.txt", ".txt"),
    ]
    assert ocr_rows[1]["lineage"] == [
        {"stage": "ocr", "file_id": "b", "filename": "b.tif"}
    ]
    assert ocr_rows[1]["attributes"] == {"lang": "deu", "oem": "0"}


def test_ocr_does_not_overwrite_columns_on_original_records(spark, languages):
    images_df = create_page_images_df(
        spark, image_row("a", "a_fr_00001.tif", builders.build_tiff("x"))
    ).withColumn("language", lit("mine"))
    assert collect_sorted_tuples(
        ocr_pages(images_df, stand_ins.recognizer, languages), "route", "language"
    ) == [("ocr", "fra"), ("original", "mine")]


def test_second_pass_runs_only_on_language_mismatch(spark, languages, tmp_path):
    images_df = create_page_images_df(
        spark,
        image_row("right", "a_fr_00001.tif", builders.build_tiff(FRENCH_TEXT)),
        image_row("wrong", "b.tif", builders.build_tiff(FRENCH_TEXT), psm="6"),
        image_row("blank", "c.tif", builders.build_tiff("")),
    )
    recognizer = SpyBackend(stand_ins.recognizer, tmp_path)
    ocr_df = ocr_pages_two_pass(images_df, recognizer, languages, keep_original=False)
    assert collect_sorted_tuples(ocr_df, "filename", "passes", "language") == [
        ("a_fr_00001.txt", 1, "fra"),
        ("b.txt", 2, "fra"),
        ("c.txt", 1, "eng"),
    ]
    assert recognizer.calls == [
        "eng|None|3|2",
        "eng|None|6|2",
        "fra|None|3|2",
        "fra|None|6|2",
    ]


def test_failed_second_pass_falls_back_to_first_pass_text(spark, languages):
    def recognizer_failing_on_french(language, *args):
        return (
            stand_ins.recognizer(language, *args)
            if language != "fra"
            else lambda image: 1 / 0
        )

    ocr_df = ocr_pages_two_pass(
        create_page_images_df(
            spark, image_row("a", "a.tif", builders.build_tiff(FRENCH_TEXT))
        ),
        recognizer_failing_on_french,
        languages,
        keep_original=False,
    )
    assert collect_sorted_tuples(ocr_df, "route", "passes", "language", "text") == [
        ("ocr", 2, "eng", FRENCH_TEXT)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"language_mode": "guess"},
        {"page_seg_mode": 14},
        {"engine_mode": "2"},
        {"pattern": "("},
        {"pattern": "x"},
        {"default_language": "xx"},
    ],
)
def test_invalid_job_options_raise_before_reading_input(spark, languages, options):
    unreadable_df = create_page_images_df(
        spark, image_row("a", "a.tif", b"")
    ).withColumn("content", raise_error("read").cast("binary"))
    with pytest.raises(ValueError):
        ocr_pages(unreadable_df, stand_ins.recognizer, languages, OcrOptions(**options))


def test_any_column_can_override_an_option(spark, languages):
    images_df = create_page_images_df(
        spark,
        image_row("a", "a.tif", b"", psm="6"),
        image_row("b", "a-very-long-name.tif", b""),
    )
    resolved_df = resolve_options(
        images_df, languages.packs, overrides={"page_seg_mode": length("filename")}
    )
    assert collect_sorted_tuples(resolved_df, "page_seg_mode", "bad_option") == [
        (5, None),
        (None, "psm"),
    ]


def test_split_frames_produces_valid_ocr_input(spark, languages):
    images_df = create_page_images_df(
        spark,
        image_row(
            "a", "fax.tif", builders.build_tiff("one", "two", order=">"), source="desk"
        ),
    )
    ocr_rows = rows(
        ocr_pages(
            split_frames(images_df, False),
            stand_ins.recognizer,
            languages,
            keep_original=False,
        ).orderBy("frame_no")
    )
    assert [(row["filename"], row["text"]) for row in ocr_rows] == [
        ("fax_00001.txt", "one"),
        ("fax_00002.txt", "two"),
    ]
    assert all(
        row["lineage"][0]["file_id"] == "a" and row["attributes"] == {"source": "desk"}
        for row in ocr_rows
    )


def test_rejects_tiff_with_cyclic_frame_chain():
    content = builders.build_tiff("x")
    with pytest.raises(ValueError, match="chain"):
        list(tiff.read_frames(content[:58] + content[4:8] + content[62:]))


def test_script_errors_are_isolated_per_record(spark, tmp_path):
    def script(content, attributes):
        size = {"wrong": "no number", "raise": None}.get(
            attributes.get("do"), len(content)
        )
        return {"size": size + size, "attributes": {"seen": "yes", "do": None}}

    spy = SpyBackend(lambda: script, tmp_path)
    images_df = create_page_images_df(
        spark,
        *(
            image_row(action, None, b"abc", do=action)
            for action in ("fine", "raise", "wrong")
        )
    )
    result_df = apply_script(
        images_df.withColumn("batch", lit(7)),
        spy(),
        "size int, attributes map<string,string>",
    )
    routed_df = result_df.filter("route IS NOT NULL")
    assert collect_sorted_tuples(
        routed_df, "file_id", "size", "attributes", "content", "batch", "error.code"
    ) == [
        ("fine", 6, {"do": "fine", "seen": "yes"}, b"abc", 7, None),
        ("raise", None, {"do": "raise"}, b"abc", 7, "script_error"),
        ("wrong", None, {"do": "wrong"}, b"abc", 7, "script_error"),
    ]
    assert len(spy.calls) == 3


def test_every_attribute_is_reported_by_default(spark):
    images_df = create_page_images_df(
        spark, image_row("a", None, None, one="1", Two=None)
    )
    assert collect_sorted_tuples(attribute_report(images_df)) == [
        ("a", "Two", None, None),
        ("a", "one", "1", None),
    ]


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.text("ab \r\n\f𠀓"), min_size=10, max_size=30), st.integers(1, 5))
def test_split_text_pages_preserves_document_text(spark, texts, page_length):
    records_df = spark.createDataFrame(
        list(enumerate(texts)), "doc int, text string"
    ).withColumn("file_id", lit("d"))
    pages = rows(
        split_text_pages(records_df, page_length, keep_original=False).orderBy(
            "doc", "page_no"
        )
    )
    expected = [
        text[start : start + page_length]
        for text in texts
        for start in range(0, len(text) or 1, page_length)
    ]
    assert [page["text"] for page in pages] == expected
