"""A small edge-case dataset: nulls, duplicates, ties, cycles, hot keys, unusual filenames and corrupt files.

All data is synthetic, including the languages and the deliberately corrupted files.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests import brute_force
from tests.builders import (
    delivery_row,
    file_row,
    build_pdf_image,
    image_row,
    build_object_stream_pdf,
    build_pdf,
    build_pdf_revision,
    build_tiff,
    write_table,
)
from tests.support import at

SYLLABLES = {
    "en": "the ing and er on th ed ly",
    "fr": "le eau ç é que ou ment ai",
    "de": "sch ü ein ge ß ung ich zu",
    "fa": "خو مو يا غا ذم شا",
    "ja": "か 𠀓 の 語 す 𠀒",
    "zh-cn": "中 文 字 𠀕 国 人",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34",
    "é �",
    "a\fb\r\nc",
    "📎",
    "x" * 3000,
    "The",
]


def generate_text(rng: random.Random, lang: str, word_count: int) -> str:
    syllables = SYLLABLES[lang].split()
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(word_count)
        ).capitalize()
        + "."
    )


def build_edge_case_pdfs() -> dict[str, bytes | None]:
    bookmark = b"<< /Title (bookmark) /Count 9 >>"
    return {
        "a/box1/plain_fr.pdf": build_pdf(
            "un",
            "",
            "trois",
            info=b"/Title(Plain)/Producer(P 1)/Keywords( A;b , a,,\tB )",
        ),
        "b/box2/plain_fr.pdf": build_pdf(
            "un", "deux", info=b"/Title()/Author( )/Producer(P 1)/Trapped/True"
        ),
        "a/box1/escapes-DE.PDF": build_pdf(
            "x",
            info=rb"/Title(a\(b\)\\ \n\t\101\7\0053\400 \q)/Author(one (two (three)) end)",
        ),
        "a/box1/lines.pdf": build_pdf(
            "x", info=b"/Title(a\\\nb\\\r\nc\rd\r\ne\nf)/Subject <4 869\n7>/Creator<>"
        ),
        "a/box1/wide_deu.pdf": build_pdf(
            "x",
            info=rb"/Title<feff00e9d840dc13>/Author(\376\377\000A\001\()/Keywords<FEFF0130003B03A303A3>",
        ),
        "a/box1/broken-wide.pdf": build_pdf(
            "x",
            info=b"/Title<FEFFD8000041>/Author<FEFF004100>/Subject<FEFFDC00FFFE>/Creator<FEFF>",
        ),
        "a/box1/decoys.pdf": build_pdf(
            "3 0 obj << /Title (pixels) >> endobj trailer << /Root 9 0 R /Encrypt 1 0 R >>",
            info=b"/Subject(/Title (inside) >> endobj /Type /ObjStm)/Extra<</Title(nested)>>/TitleX(no)/Title(Real)",
            extra={7: bookmark, 13: bookmark, 21: bookmark},
        ),
        "a/box1/indirect.pdf": build_pdf(
            "x",
            info=b"/Title 8 0 R/Author 9 0 R/Subject null/Trapped(True)",
            extra={8: b"(Far)"},
        ),
        "a/box1/updated|es.pdf": build_pdf("uno", info=b"/Title(Old)/Author(Gone)")
        + build_pdf_revision(
            {
                3: b"<</Title(New)>>",
                2: b"<</Type/Pages/Count 2>>",
                30: build_pdf_image("dos"),
            }
        ),
        "a/box1/no-info.pdf": build_pdf(
            "x", info=b"/Title(Unused)", trailer=b"/Root 1 0 R"
        ),
        "a/box1/dates1.pdf": build_pdf(
            "x", info=b"/CreationDate(D:2023)/ModDate(D:20240131235959-03'30')"
        ),
        "a/box1/dates2.pdf": build_pdf(
            "x", info=b"/CreationDate(D:20230230)/ModDate(D:20230611120060Z)"
        ),
        "a/box1/dates3.pdf": build_pdf(
            "x", info=b"/CreationDate(D:2024031002+05'45')/ModDate(D:20231)"
        ),
        "a/box1/dates4.pdf": build_pdf(
            "x", info=b"/CreationDate(D:00000101)/ModDate(D:15001231235959Z)"
        ),
        "a/box1/dates5.pdf": build_pdf(
            "x",
            info=b"/CreationDate(D:99991231235959-01'00')/ModDate(D:20230101240000)",
        ),
        "a/box1/long.pdf": build_pdf(
            "x", info=b"/Title(%s)" % (b"long \\(title\\) " * 5000)
        ),
        "a/box1/no-pages.pdf": build_pdf(),
        "a/box1/miscounted.pdf": build_pdf("x", count=2),
        "a/box1/negative.pdf": build_pdf(count=-1),
        "a/box1/bad-pages_en.pdf": build_pdf(
            "good", build_pdf_image("short", missing=3), b"\xc3\x28", "good too"
        ),
        "a/box1/encrypted.pdf": build_pdf(
            "x", trailer=b"/Root 1 0 R /Encrypt 9 0 R /ID [<ab><cd>]"
        ),
        "a/box1/packed.pdf": build_object_stream_pdf(
            "x", info=b"/Title(Packed)/CreationDate(D:202401)"
        ),
        "a/box1/packed-encrypted.pdf": build_object_stream_pdf(
            "x", xref=b"/Encrypt 9 0 R"
        ),
        "a/box1/packed-corrupt.pdf": build_object_stream_pdf("x", compress=bytes),
        "a/box1/cut.pdf": build_pdf("x", "y")[:260],
        "a/box1/rootless.pdf": build_pdf("x", trailer=b"/Root 99 0 R"),
        "a/box1/header.pdf": b"%PDF-",
        "a/box1/empty.pdf": b"",
        "a/box1/unread.pdf": None,
        "a/box1/image.pdf": build_tiff("x"),
        "a/box1/note.TIFF ": b"caf\xc3\xa9\x00\x7f\xff",
        "a/box1/really.png": b"\x89PNG\r\n\x1a\n",
        "a/box1/.hidden.pdf": build_pdf("x"),
        "a/box1/.old/_under-ger.pdf": build_pdf("x"),
        "a/box1/ spaced _zh\t. pdf ": build_pdf("x"),
        "a/box1/dot.": build_pdf("x"),
        "a/box1/": build_pdf("x"),
        "a/box1/two\nlines_fa.pdf": build_pdf("x"),
        "top": build_pdf("x", "y", info=b"/Keywords(top)"),
        "c/many %+#[]=_xyz.pdf": build_pdf(*map(str, range(120))),
    }


def _inbox_files() -> list[dict]:
    times = [
        "2024-02-29 00:00",
        "2024-02-29 00:00:00.000001",
        "2024-01-16 00:00",
        "2024-01-15 23:59:59",
        "2024-04-01 00:00",
    ]
    files = [
        file_row(path, content) for path, content in build_edge_case_pdfs().items()
    ]
    boundary_cases = zip(
        [*times, times[0], times[0]], [1000, 10000, 5000, 5000, 5000, 999, 10001]
    )
    return files + [
        file_row(f"d/box{index}/e.pdf", build_pdf("e"), time) | {"length": size}
        for index, (time, size) in enumerate(boundary_cases)
    ]


def _inbox_arrivals() -> list[dict]:
    arrivals = [
        delivery_row(
            1, "a/box1/plain_fr.pdf", build_pdf("shorter", info=b"/Title(Second)")
        ),
        delivery_row(2, "b/box2/plain_fr.pdf", b"broken"),
        delivery_row(3, "top", build_pdf()),
        delivery_row(4, "a/box1/no-pages.pdf", build_pdf("older"), "2024-01-01 00:00"),
        delivery_row(5, "a/box1/lines.pdf", build_pdf("tie"), "2024-02-10 08:00"),
        delivery_row(-6, "a/box1/cut.pdf", build_pdf("mended"), "2024-02-10 08:00"),
        delivery_row(7, "new/.hidden.pdf", build_pdf("x")),
        delivery_row(8, "new/", None),
        delivery_row(9, "new/dotless", build_pdf("a", b"\xff\x00\xfe")),
        delivery_row(27, "new/dotless", build_pdf("b"), "2024-03-01 00:00"),
        delivery_row(28, "new/unread.pdf", None),
    ]
    hot_key_rows = [
        delivery_row(
            100 + index,
            "new/hot_de.pdf",
            build_pdf(f"v{index}"),
            f"2024-03-0{1 + index % 3} 00:00",
        )
        for index in range(12)
    ]
    return arrivals + hot_key_rows + arrivals[:3] + [hot_key_rows[0]] * 10


def _page_images(rng: random.Random) -> list[dict]:
    filenames = [
        None,
        "",
        "dotless",
        ".env",
        "a.",
        " a . TIFF ",
        "s_FR_00001.tif",
        "s|de|00003.png",
        "s_xyz_00001.tif",
        "s_fa_00001.jpeg",
    ]
    filenames += [
        "a_de_00001.pdf_fr_00002.tif",
        "s_fra_100000.tif",
        "s_zh_00001.tif",
        "x_de_00001.tif\ny_fr_00001.tif",
        "s_ру_00001.tif",
    ]
    filenames += [
        f"{generate_text(rng, lang, 3)}{tag}_00001.tif"
        for lang in SYLLABLES
        for tag in ("", "_fr", "_qq")
    ]
    contents = [
        None,
        b"",
        b"II*\x00",
        build_tiff("cut")[:-3],
        build_tiff("first", "second is cut")[:-2],
        build_tiff(b"\xc3\x28"),
        build_tiff(""),
    ]
    contents += [build_tiff("one", b"\xfe", "three", order=">")] + [
        build_tiff(generate_text(rng, lang, 12)) for lang in SYLLABLES
    ] * 3
    attribute_values = {
        "psm": [
            None,
            "+6",
            "03",
            "-0",
            "13",
            "14",
            "3.0",
            "",
            " 3",
            "٣",
            "99999999999",
            "4\n",
            *["6"] * 20,
        ],
        "oem": [None, "0", "3", "x", *["1"] * 12],
        "lang": [None, "deu", "DEU", "xxx"],
        "source": [None, "hot", "hot", "cold"],
        "PSM": ["x"],
        "data_dir": ["", "/models"],
        "pdf_title": ["null", " null", None],
        "pdf_producer": ["P"],
        "queued_date": ["then"],
        "image_width": ["0"],
        "file_split_page_count": ["007", "-1", "1234567890", "2\n"],
        "file_source_split_uuid": ["u"],
    }
    images = []
    for index in range(130):
        attributes = {
            key: rng.choice(options)
            for key, options in attribute_values.items()
            if rng.random() < 0.5
        }
        row = image_row(
            f"image{index}",
            filenames[index % len(filenames)],
            rng.choice(contents),
            13 + index % 3,
            **attributes,
        )
        images.append(
            row | ({"attributes": None, "mime_type": None} if index % 13 == 0 else {})
        )
    return images


def _page_texts(rng: random.Random) -> list[dict]:
    texts = []
    for text_id in range(-3, 300):
        lang = rng.choice(list(SYLLABLES))
        document_id = (
            rng.choice([None, 0, 0, 0, 0, *range(-2, 6)])
            if text_id < 220
            else text_id // 2
        )
        is_small_document = text_id >= 220
        texts.append(
            {
                "text_id": text_id,
                "document_id": document_id,
                "filename": rng.choice(
                    [
                        f"{generate_text(rng, lang, 2)}_00001.txt",
                        "a/b.txt",
                        "é" * 130,
                        "50% #1.txt",
                        "",
                    ]
                ),
                "source": rng.choice([None, "", "hot", "hot", "cold"]),
                "page_no": (
                    1 + text_id % 2
                    if is_small_document
                    else rng.choice([None, -1, 0, 65535, 65536, 65538, *range(1, 12)])
                ),
                "page_count": (
                    rng.choice([None, 2, 2, 1, 0])
                    if is_small_document
                    else {0: 65540, 1: None, 2: -4}.get(document_id, rng.randint(5, 9))
                ),
                "language": rng.choice(["eng", "eng", "fra", "num"]),
                "text": (
                    rng.choice(EDGE_CASE_TEXTS[:-2])
                    if rng.random() < 0.2
                    else generate_text(rng, lang, rng.randint(1, 60))
                ),
                "finished_at": at("2024-03-04 23:00")
                + timedelta(hours=rng.randint(0, 3)),
            }
        )
    return texts + rng.choices(texts, k=30) + [texts[10]] * 100


def _route_events(rng: random.Random) -> list[dict]:
    def build_event(
        record_id: int, route: str, parent_id: int | None = None, **overrides
    ) -> dict:
        event_time = at("2024-03-04 22:00") + timedelta(
            minutes=5 * rng.randint(0, 900), microseconds=rng.choice([0, 0, 1, 1500])
        )
        lag_seconds = rng.choice(
            [0, 0, 0, 1, 3600, 3601, -300, 86400, 86401, -86400, -90000]
        )
        return {
            "call_id": rng.randint(0, 500),
            "event_time": event_time,
            "logged_at": event_time + timedelta(seconds=lag_seconds),
            "stage": rng.choice(["split", "rasterize", "ocr", "ocr"]),
            "route": route,
            "record_id": record_id,
            "parent_id": parent_id,
            "filename": rng.choice([None, "", f"f{record_id}", "g"]),
            "source": rng.choice([None, "", "hot", "hot", "hot", "cold"]),
            "worker": rng.choice(
                [None, "worker-01", "worker-02", "worker-02", "worker-02", "worker-03"]
            ),
            "size_bytes": rng.choice([None, 0, 700, 1 << 29]),
            "duration_ms": rng.choice([None, -1, 0, rng.randint(1, 9000)]),
            "error": rng.choice(
                [None, *({"code": code, "message": "m"} for code in (None, "a", "b"))]
            ),
        } | overrides

    events = [
        build_event(
            rng.randint(-5, 150),
            rng.choice(["success", "original", "failure", "failure"]),
        )
        for _ in range(500)
    ]
    events += [build_event(7, "failure") for _ in range(150)]
    for _ in range(300):
        record_id = rng.randint(0, 260)
        events.append(
            build_event(
                record_id,
                rng.choice(["files", "files", "ocr"]),
                rng.choice([None, 3, 999, rng.randint(-5, 260)]),
            )
        )
    events += [
        build_event(
            1001 + depth,
            "files",
            1000 + depth,
            worker="worker-03" if depth in (2, 9) else None,
        )
        for depth in range(45)
    ]
    events += [
        build_event(2000, "files", 2000),
        build_event(2001, "ocr", 2000),
        build_event(3000, "", 3001),
        build_event(3001, "FILES", 3000),
    ]
    events += [build_event(4000, "success", stage="script")]
    events = [row | {"event_id": event_id} for event_id, row in enumerate(events)]
    events += rng.choices(events, k=40) + [events[600]] * 300
    rng.shuffle(events)
    return events


def _language_samples(rng: random.Random) -> list[dict]:
    samples = [
        (lang, generate_text(rng, lang, rng.randint(1, 40)))
        for lang in [*SYLLABLES, "en", "en"] * 15
    ]
    samples += [
        (label, text) for text in EDGE_CASE_TEXTS for label in (None, "en", "EN")
    ]
    samples += [("a/..", "odd label"), ("mute", "12")] * 2
    rng.shuffle(samples)
    return [
        {"sample_id": index - 20, "lang": lang, "text": text}
        for index, (lang, text) in enumerate(samples)
    ]


def _profile_files(rng: random.Random) -> list[dict]:
    def build_profile_json(name, n_words=(90, 99, 90), **freq) -> str:
        return json.dumps({"freq": freq, "n_words": n_words, "name": name})

    files = {}
    for lang in SYLLABLES:
        profile = brute_force.train([(lang, generate_text(rng, lang, 400))])
        totals = {len(gram): total for (_, gram), (_, total) in profile.items()}
        files[lang] = build_profile_json(
            lang,
            [totals[n] for n in (1, 2, 3)],
            **{gram: freq for (_, gram), (freq, _) in profile.items()},
        )
    files |= {
        "fr.bak": build_profile_json("fr", a=1),
        "a-twin": files["de"].replace('"name": "de"', '"name": "da"'),
        "edge": build_profile_json(
            "xx",
            **{"A": 3, "a": 2, "": 5, "four": 5, "z": 0, "y": -1, " ": 9, "e t": 9},
        ),
        "faint": build_profile_json("yy", [10**13] * 3, x=1),
        "hollow": build_profile_json("EN"),
        "cut": files["en"][:200],
        "numbered": build_profile_json(7, a=1),
        "two-totals": build_profile_json("t1", [1, 2], a=1),
        "zero-total": build_profile_json("t2", [1, 0, 2], a=1),
        "list": f"[{build_profile_json('t3', a=1)}]",
        "trailing": build_profile_json("t4", a=1) + " more",
        "note": "Rebuilt every spring.",
    }
    return [{"file_name": name, "body": text} for name, text in files.items()]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    lookups = {
        "aliases.properties": "# tags\r\n\r\n  ger =\tdeu\rzh=zho-hans\nfr=old\n!x=y\nde=xxx\nde=fra",
        "source_languages.properties": "a=fra \nb=deu\nc=fra\ntop=deu\n",
        "odd.properties": "flag\n=value\nk = a=b # c \nK=\n \t\n\x0c=form feed",
        "empty.properties": "",
    }
    iso1_to_iso3 = {
        "en": "eng",
        "fr": "fra",
        "de": "deu",
        "da": "dan",
        "ja": "jpn",
        "es": "spa",
        "fa": "fas",
        "zh": "zho",
        "eu": "eus",
    }
    mime_types = [
        ("pdf", "application/pdf", "pdf"),
        ("tif", "image/tiff", "tif"),
        ("tiff", "image/tiff", "tif"),
    ]
    mime_types += [("png", "image/png", "png"), ("jpeg", "image/jpeg", "jpg")]
    documents = [None, "", "a" * 2000, "a" * 2001, "𠀓\r\n" * 1500, "a" * 2001]
    tables = {
        "inbox_files": _inbox_files(),
        "inbox_arrivals": _inbox_arrivals(),
        "page_images": _page_images(rng),
        "page_texts": _page_texts(rng),
        "route_events": _route_events(rng),
        "language_samples": _language_samples(rng),
        "profile_files": _profile_files(rng),
        "lookup_files": [
            {"file_name": name, "body": text} for name, text in lookups.items()
        ],
        "language_codes": [
            {"iso1": iso1, "iso3": iso3, "supported": iso1 not in ("fa", "zh")}
            for iso1, iso3 in iso1_to_iso3.items()
        ],
        "language_packs": [
            {"code": code}
            for code in ("eng", "fra", "deu", "dan", "spa", "zho-hans", "num")
        ],
        "mime_types": [
            dict(zip(("extension", "mime_type", "canonical_extension"), row))
            for row in mime_types
        ],
        "documents": [
            {"doc_id": index - 1, "text": text} for index, text in enumerate(documents)
        ],
    }
    for name, table_rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, table_rows)
    return str(data_dir)
