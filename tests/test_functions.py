"""Tests for column expressions that handle filenames, text, timestamps and PDF syntax."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, flatten, lit, transform

from scanloom.functions import distance, names, text, times
from scanloom.operators.catalog import pdf_catalog
from scanloom.operators.files import decode_payload
from scanloom.operators.records import file_records
from tests import brute_force
from tests.builders import file_row, create_dataframe, build_pdf, build_pdf_revision
from tests.support import at, rows, collect_sorted_tuples


def evaluate_expression(spark, expression, values, dtype="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [
        row["result"]
        for row in rows(df.select(expression(col("value")).alias("result")))
    ]


def test_filenames_split_at_last_dot(spark):
    cases = {
        "a.b.pdf": {"stem": "a.b", "ext": "pdf"},
        " a\t. pdf\n": {"stem": "a", "ext": "pdf"},
        ".env": {"stem": "", "ext": "env"},
        "a.": {"stem": "a", "ext": ""},
        "README": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, names.split_filename, cases) == list(
        cases.values()
    )


def test_page_filename_pads_to_five_digits_without_truncating(spark):
    def make_filename_expr(page_no):
        return lambda value: names.page_filename(value, lit(page_no), lit("7"), "pdf")

    assert evaluate_expression(
        spark, make_filename_expr(1), ["a.b.tif", "README", None]
    ) == ["a.b_00001.tif", "7_00001.pdf", "7_00001.pdf"]
    assert evaluate_expression(spark, make_filename_expr(100_000), ["a.pdf"]) == [
        "a_100000.pdf"
    ]


def test_filename_language_extracts_last_tag_before_page_number(spark):
    cases = {
        "scan-de-00012.tiff": "de",
        "scan|es|00003.png": "es",
        "a_de_00001.pdf_fr_00002.tif": "fr",
        "scan_fra_00001.tif.bak": "fra",
        "scan_chi-sim_00001.tif": "sim",
        "scan_FR_00001.tif": "FR",
        "fra_00001.tif": None,
        "scan_fra_100000.tif": None,
        "scan_fra_00001_00001.pdf": None,
    }
    assert evaluate_expression(spark, names.filename_language, cases) == list(
        cases.values()
    )


def test_time_functions_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        at("2024-03-10 02:30:00.999"),
        at("2024-11-03 04:00"),
        at("1969-12-31 23:59:59.5"),
    ]
    expected_strings = [
        "2024-03-10T02:30:00Z",
        "2024-11-03T04:00:00Z",
        "1969-12-31T23:59:59Z",
    ]
    assert (
        evaluate_expression(spark, times.utc_text, timestamps, "timestamp")
        == expected_strings
    )
    assert evaluate_expression(spark, times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert (
        evaluate_expression(spark, times.utc_hour, timestamps, "timestamp")
        == expected_hours
    )


def test_decode_payload_replaces_invalid_bytes_in_each_charset(spark):
    payloads = [b"caf\xc3\xa9\x00", b"\xff\x81a", b"", None]
    for charset in ("US-ASCII", "ISO-8859-1", "UTF-8", "windows-1252", "UTF-16BE"):
        expected = [
            payload if payload is None else payload.decode(charset, "replace")
            for payload in payloads
        ]
        actual = evaluate_expression(
            spark,
            lambda value, charset=charset: decode_payload(value, charset),
            payloads,
            "binary",
        )
        assert actual == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aB é́中𠀓1-\n"), min_size=20, max_size=40))
def test_char_ngrams_are_substrings_of_padded_words(spark, texts):
    actual = evaluate_expression(
        spark,
        lambda value: flatten(
            transform(text.words(value), lambda word: text.char_ngrams(word))
        ),
        texts,
    )
    assert list(map(Counter, actual)) == list(map(brute_force.grams, texts))


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=20, max_size=40))
def test_titles_round_trip_through_literal_hex_and_octal_encodings(spark, titles):
    def build_info(title: str) -> bytes:
        raw = b"\xfe\xff" + title.encode("utf-16-be")
        escaped = b"".join(
            (
                b"\\" + bytes([byte])
                if byte in b"()\\"
                else b"\\r" if byte == 13 else bytes([byte])
            )
            for byte in raw
        )
        return b"/Title(%s)/Author<%s>/Subject(%s)" % (
            escaped,
            raw.hex().encode(),
            b"".join(b"\\%03o" % byte for byte in raw),
        )

    files_df = create_dataframe(
        spark,
        "inbox_files",
        [
            file_row(f"{index:03d}", build_pdf(info=build_info(title)))
            for index, title in enumerate(titles)
        ],
    )
    actual = collect_sorted_tuples(
        pdf_catalog(file_records(files_df)), "path", "title", "author", "subject"
    )
    assert [row[1:] for row in actual] == [(title,) * 3 for title in titles]


def test_linearized_pdfs_use_first_trailer(spark):
    linearized_header = b"%PDF-1.4\n" + build_pdf_revision(
        {9: b"<< /Linearized 1 /N 1 >>"}
    )
    files_df = create_dataframe(
        spark,
        "inbox_files",
        [
            file_row(
                "a.pdf",
                linearized_header
                + build_pdf("x", info=b"/Title(Web)", trailer=b"/Size 4"),
            )
        ],
    )
    assert collect_sorted_tuples(
        pdf_catalog(file_records(files_df)), "route", "page_count", "title"
    ) == [("success", 1, "Web")]


def test_pdf_catalog_handles_comments_and_zero_padded_object_numbers(spark):
    content = build_pdf(
        "x",
        info=b"/Author(A) % (not /Title\n/Title 007 0 R",
        extra={7: b"(Seven)", 17: b"(Seventeen)"},
    )
    files_df = create_dataframe(spark, "inbox_files", [file_row("a.pdf", content)])
    assert collect_sorted_tuples(
        pdf_catalog(file_records(files_df)), "author", "title"
    ) == [("A", "Seven")]


def test_pdf_catalog_parses_large_streams_and_strings_without_truncation(spark):
    # The pixel data is synthetic and deliberately resembles PDF syntax.
    pixels = b"3 0 obj <</Title(no)>> endobj trailer <<>> end " * 100_000
    files_df = create_dataframe(
        spark,
        "inbox_files",
        [
            file_row(
                "a.pdf", build_pdf(pixels, info=b"/Title(%s)" % (b"(e)\\n" * 200_000))
            )
        ],
    )
    assert collect_sorted_tuples(
        pdf_catalog(file_records(files_df)), "page_count", "title"
    ) == [(1, "(e)\n" * 200_000)]


@pytest.mark.parametrize("built_in_cells", [0, distance.MAX_BUILT_IN_CELLS])
def test_both_edit_distance_implementations_match_brute_force(
    spark, monkeypatch, built_in_cells
):
    monkeypatch.setattr(distance, "MAX_BUILT_IN_CELLS", built_in_cells)
    rng = random.Random(5)
    pairs = [
        ["".join(rng.choices("ab𠀓", k=rng.randrange(80))) for _ in range(2)]
        for _ in range(200)
    ]
    actual = evaluate_expression(
        spark,
        lambda pair: distance.edit_distance(pair[0], pair[1]),
        pairs,
        "array<string>",
    )
    assert actual == [brute_force.edit_distance(*pair) for pair in pairs]


def test_filename_language_uses_first_tagged_line_and_handles_long_names(spark):
    cases = {
        "x" * 1_000_000: None,
        "a_de_00001.tif_fr_00002.tif": "fr",
        "plain\r\nb_fra_00001.tif\nc_deu_00001.tif": "fra",
        "plain\u2028_es_00001.tif": "es",
        "": None,
    }
    assert evaluate_expression(spark, names.filename_language, list(cases)) == list(
        cases.values()
    )


def test_pdf_catalog_handles_deep_nesting_and_embedded_endstream_markers(spark):
    # The corrupt files, and the pixel data and comments that resemble PDF syntax, are synthetic.
    nested_title = "(" * 100 + "deep" + ")" * 100
    nested_value = b"/X" + b"[<</Title(no)/Y" * 10 + b"<AB>" + b">>]" * 10
    pdf_like_pixels = b"endstream endobj 3 0 obj <</Title(fake)>> endobj ((( stream\n"
    nested_title_pdf = build_pdf(
        "x", info=b"/Title(%s\\)\\\\) %% (\n/Author(A)" % nested_title.encode()
    )
    nested_length_stream = (
        b"<</P<</Length 1>>/Length %% n\n%d>>stream\r\n%s\r\nendstream"
        % (len(pdf_like_pixels), pdf_like_pixels)
    )
    cases = [
        (nested_title_pdf, nested_title + ")\\", "A"),
        (nested_title_pdf + b"9 0 obj (cut (short", nested_title + ")\\", "A"),
        (
            build_pdf(
                "x", info=b"/Title(T)", extra={1: b"<<%s/Pages 2 0 R>>" % nested_value}
            ),
            "T",
            None,
        ),
        (
            build_pdf("x", info=b"/Title(old)")
            + build_pdf_revision({3: b"<</Title(new)%s/Author(A)>>" % nested_value}),
            "new",
            "A",
        ),
        (build_pdf(pdf_like_pixels, info=b"/Title(real)"), "real", None),
        (
            build_pdf(pdf_like_pixels * 200, info=b"/Title(%s)" % (b"(e)" * 2_000)),
            "(e)" * 2_000,
            None,
        ),
        (
            build_pdf("x", info=b"/Title(real)", extra={9: nested_length_stream}),
            "real",
            None,
        ),
        (
            build_pdf("x", extra={9: b"<</Length 99>>stream\nab\nendstream"})
            + build_pdf_revision({3: b"<</Title(T)>>"}),
            "T",
            None,
        ),
        (
            build_pdf("x", info=b"/Title(never closed")
            + build_pdf_revision({3: b"<</Title(a(b))>>"}),
            "a(b)",
            None,
        ),
    ]
    files_df = create_dataframe(
        spark,
        "inbox_files",
        [file_row(str(index), case[0]) for index, case in enumerate(cases)],
    )
    actual = collect_sorted_tuples(
        pdf_catalog(file_records(files_df)), "path", "page_count", "title", "author"
    )
    assert actual == [(str(index), 1, *case[1:]) for index, case in enumerate(cases)]
