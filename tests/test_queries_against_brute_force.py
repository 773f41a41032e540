"""Compare queries that have no SQL equivalent against a row-by-row Python reference implementation."""

from collections import Counter
from itertools import pairwise

import pytest

from scanloom.queries import (
    archive,
    images,
    inbox,
    languages,
    pages,
    profiles,
    route_log,
    streams,
)
from tests import brute_force as plain
from tests.brute_force import group_by, basename, select_fields, sha256
from tests.builders import build_tiff
from tests.support import assert_rows_equal, at, rows


def assert_result_matches(result, expected, ignore=()):
    assert_rows_equal(
        rows(result),
        [{name: row.get(name) for name in result.columns} for row in expected],
        ignore,
    )


def readable_files(site):
    files = (
        file | plain.catalog(file["content"]) for file in site.table("inbox_files")
    )
    return [
        file | {"source": file["path"].split("/")[0] if "/" in file["path"] else ""}
        for file in files
        if not file["error_code"]
    ]


def all_pages(site):
    return [
        page for file in site.table("inbox_files") for page in plain.split(file) or []
    ]


def all_page_outcomes(site):
    return [row for file in site.table("inbox_files") for row in site.page_texts(file)]


def test_pdf_catalog(spark, site):
    expected = [
        file | plain.catalog(file["content"]) for file in site.table("inbox_files")
    ]
    assert_result_matches(inbox.pdf_catalog(spark, site.folder), expected)


def test_pdf_catalog_with_parser(spark, site):
    expected = [
        file | plain.catalog(file["content"], unpack=True)
        for file in site.table("inbox_files")
    ]
    assert_result_matches(inbox.pdf_catalog_with_parser(spark, site.folder), expected)


def test_folder_to_attribute_log(spark, site):
    expected = [
        row
        for file in site.table("inbox_files")
        for row in plain.logged_attributes(file)
    ]
    assert_result_matches(inbox.folder_to_attribute_log(spark, site.folder), expected)


def test_catalog_upsert(spark, site):
    initial_paths = {file["path"] for file in site.table("inbox_files")}
    delivery_counts = Counter(
        row["path"] for row in site.table("inbox_arrivals", "arrival_id")
    )
    expected = []
    for file in site.current_versions("inbox_files", "inbox_arrivals"):
        action = (
            "inserted"
            if file["path"] not in initial_paths
            else "updated" if "arrival_id" in file else "kept"
        )
        expected.append(
            file
            | plain.catalog(file["content"])
            | {"action": action, "deliveries": delivery_counts[file["path"]]}
        )
    assert_result_matches(inbox.catalog_upsert(spark, site.folder), expected)


def test_catalog_summary(spark, site):
    expected = []
    for level, keys in {
        "producer": "source producer",
        "source": "source",
        "all": "",
    }.items():
        for files in group_by(
            readable_files(site),
            lambda file, keys=keys: tuple(select_fields(file, keys).values()),
        ).values():
            dates = [file["created_at"] for file in files if file["created_at"]]
            metrics = {
                "files": len(files),
                "pages": sum(file["page_count"] for file in files),
                "bytes": sum(file["length"] for file in files),
                "with_title": sum(bool(file["title"]) for file in files),
                "with_author": sum(bool(file["author"]) for file in files),
                "with_date": len(dates),
                "oldest": min(dates, default=None),
                "newest": max(dates, default=None),
            }
            expected.append({"level": level} | select_fields(files[0], keys) | metrics)
    assert_result_matches(inbox.catalog_summary(spark, site.folder), expected)


def test_top_keywords(spark, site):
    expected = []
    for source, files in group_by(
        readable_files(site), lambda file: file["source"]
    ).items():
        file_counts, page_counts = Counter(), Counter()
        for file in files:
            tokens = (file["keywords"] or "").replace(";", ",").split(",")
            for keyword in {
                token.strip(plain.TRIM_CHARS).lower() for token in tokens
            } - {""}:
                file_counts[keyword] += 1
                page_counts[keyword] += file["page_count"]
        for position, (keyword, count) in enumerate(
            sorted(file_counts.items(), key=lambda item: (-item[1], item[0]))[:10],
            start=1,
        ):
            expected.append(
                {
                    "source": source,
                    "position": position,
                    "keyword": keyword,
                    "files": count,
                    "pages": page_counts[keyword],
                }
            )
    assert_result_matches(inbox.top_keywords(spark, site.folder), expected)


def test_split_pdf_pages(spark, site):
    expected = [
        page | {"route": "files", "image_sha256": sha256(page["pixels"])}
        for page in all_pages(site)
    ]
    for file in site.table("inbox_files"):
        route = "failure" if plain.split(file) is None else "original"
        expected.append(
            {
                "path": file["path"],
                "route": route,
                "page_no": 0,
                "filename": basename(file["path"]),
            }
        )
    result = pages.split_pdf_pages(spark, site.folder)
    assert_result_matches(result, expected, ignore=["file_id"])
    assert result.dropna(subset=["file_id"]).select(
        "file_id"
    ).distinct().count() == len(expected)


def test_convert_pdfs_to_tiff(spark, site):
    expected = []
    for file in site.table("inbox_files"):
        frames, name = plain.split(file), basename(file["path"])
        is_convertible = bool(frames) and all(page["whole"] for page in frames)
        expected.append(
            {
                "path": file["path"],
                "route": "original" if is_convertible else "failure",
                "filename": name,
            }
        )
        if is_convertible:
            output_fields = {
                "filename": plain.replace_extension(name, "tif"),
                "mime_type": "image/tiff",
                "source_filename": name,
            }
            content_fields = {
                "frames": len(frames),
                "pixels_sha256": sha256(b"".join(page["pixels"] for page in frames)),
            }
            expected.append(
                {"path": file["path"], "route": "files"}
                | output_fields
                | content_fields
            )
    assert_result_matches(pages.convert_pdfs_to_tiff(spark, site.folder), expected)


def test_pdf_to_page_text(spark, site):
    assert_result_matches(
        pages.pdf_to_page_text(spark, site.folder), all_page_outcomes(site)
    )


def test_page_text_refresh_matches_full_recompute(spark, site):
    versions = site.current_versions("inbox_files", "inbox_arrivals")
    assert_result_matches(
        pages.page_text_refresh(spark, site.folder),
        [file | row for file in versions for row in site.page_texts(file)],
    )


def test_page_text_lineage(spark, site):
    expected = []
    for page in all_pages(site):
        if (
            plain.is_visible(page["path"])
            and page["whole"]
            and plain.decode_pixel_text(page["pixels"]) is not None
        ):
            filenames_by_stage = {
                "split": basename(page["path"]),
                "rasterize": page["filename"],
                "ocr": plain.replace_extension(page["filename"], "tif"),
            }
            expected += [
                page
                | {
                    "step": step,
                    "stage": stage,
                    "ancestor_filename": filenames_by_stage[stage],
                }
                for step, stage in enumerate(filenames_by_stage, 1)
            ]
    result = pages.page_text_lineage(spark, site.folder).cache()
    assert_result_matches(result, expected, ignore=["ancestor_id", "file_id"])
    key_id_pairs = set()
    for row in rows(result):
        key_id_pairs.add(
            (
                (row["path"], row["step"], row["page_no"] if row["step"] > 1 else 0),
                row["ancestor_id"],
            )
        )
        key_id_pairs.add(((row["path"], "text", row["page_no"]), row["file_id"]))
    assert (
        len(key_id_pairs)
        == len({key for key, _ in key_id_pairs})
        == len({record_id for _, record_id in key_id_pairs} - {None})
    )


def test_page_text_attributes(spark, site):
    ocr_rows_by_page = {
        (row["path"], row["page_no"]): row
        for row in all_page_outcomes(site)
        if row["route"] == "ocr"
    }
    expected = []
    for page in all_pages(site):
        if ocr_row := ocr_rows_by_page.get((page["path"], page["page_no"])):
            attributes = {
                "filename": ocr_row["filename"],
                "mime.type": "text/plain",
                "mime.extension": ".txt",
                "output.ocr.language": ocr_row["language"],
                "file.split.page.count": str(page["page_no"]),
                "file.source.split.page.count": str(page["page_count"]),
                "file.source.split.filename": basename(page["path"]),
                "file.source.tiffconvert.filename": page["filename"],
                "file.source.ocr.filename": plain.replace_extension(
                    page["filename"], "tif"
                ),
            }
            expected += [
                page | {"attribute": key, "value": value}
                for key, value in attributes.items()
            ]
    result = pages.page_text_attributes(spark, site.folder).cache()
    assert_result_matches(result.filter("attribute NOT LIKE '%.uuid'"), expected)
    assert result.filter(
        "attribute LIKE '%.uuid' AND value IS NOT NULL"
    ).count() == 3 * len(ocr_rows_by_page)


def test_page_flow_counts(spark, site):
    outcome_counts = Counter(
        (row["stage"], row["route"]) for row in all_page_outcomes(site)
    )
    file_count = sum(
        plain.is_visible(file["path"]) for file in site.table("inbox_files")
    )
    rendered_count = outcome_counts["ocr", "ocr"] + outcome_counts["ocr", "failure"]
    success_counts = {
        ("split", "original"): file_count - outcome_counts["split", "failure"],
        ("split", "files"): rendered_count + outcome_counts["rasterize", "failure"],
        ("rasterize", "original"): rendered_count,
        ("rasterize", "files"): rendered_count,
        ("ocr", "original"): outcome_counts["ocr", "ocr"],
    }
    result = rows(pages.page_flow_counts(spark, site.folder))
    assert {
        (row["stage"], row["route"]): row["records"] for row in result
    } == outcome_counts + Counter(success_counts)


def test_quarantine_summary(spark, site):
    failures = (row for row in all_page_outcomes(site) if row["route"] == "failure")
    expected = Counter(
        (row["path"].split("/")[0] if "/" in row["path"] else "", row["stage"])
        for row in failures
    )
    actual = Counter()
    for row in rows(pages.quarantine_summary(spark, site.folder)):
        assert row["error_code"] and 1 <= row["documents"] <= row["records"]
        actual[row["source"], row["stage"]] += row["records"]
    assert actual == expected


def test_language_demand(spark, site):
    expected = [
        {
            "language": language,
            "language_origin": origin,
            "documents": len({page["path"] for page in group}),
            "pages": len(group),
        }
        for (language, origin), group in group_by(
            all_pages(site), lambda page: site.language(page["filename"])
        ).items()
    ]
    assert_result_matches(pages.language_demand(spark, site.folder), expected)


def test_output_name_collisions(spark, site):
    expected = []
    for name, group in group_by(
        all_pages(site), lambda page: page["filename"].rpartition(".")[0] + ".txt"
    ).items():
        paths = sorted({page["path"] for page in group})
        counts = {
            "paths": len(paths),
            "distinct_images": len({page["pixels"] for page in group}),
        }
        if len(paths) > 1:
            expected.append(
                {"text_filename": name, "first_path": paths[0], "last_path": paths[-1]}
                | counts
            )
    assert_result_matches(pages.output_name_collisions(spark, site.folder), expected)


def test_split_tiff_frames(spark, site):
    expected = []
    for image in site.table("page_images"):
        frames, is_complete = plain.parse_tiff_frames(image["content"])
        row = {
            "source_id": image["file_id"],
            "filename": image["filename"],
            "frame_no": 0,
            "route": "failure",
        }
        stem, extension = plain.split_extension(image["filename"]) or (
            image["file_id"],
            "tif",
        )
        expected += [row] * (not is_complete)
        for frame_no, (_, _, pixels) in enumerate(frames * is_complete, start=1):
            name = (
                f"{stem}_{frame_no:05d}.{extension}"
                if len(frames) > 1
                else image["filename"]
            )
            output_fields = {
                "route": "files",
                "frame_no": frame_no,
                "frame_count": len(frames),
                "filename": name,
            }
            expected.append(row | output_fields | {"pixels_sha256": sha256(pixels)})
    assert_result_matches(pages.split_tiff_frames(spark, site.folder), expected)


def test_ocr_every_frame(spark, site):
    expected = []
    for image in site.table("page_images"):
        frames, is_complete = plain.parse_tiff_frames(image["content"])
        row = {"image_id": image["file_id"], "filename": image["filename"]}
        if not is_complete:
            expected.append(
                row
                | {
                    "frame_no": 0,
                    "stage": "split",
                    "route": "failure",
                    "error_code": "unreadable",
                }
            )
            continue
        stem, extension = plain.split_extension(image["filename"]) or (
            image["file_id"],
            "tif",
        )
        for frame_no, (_, _, pixels) in enumerate(frames, start=1):
            frame_fields = {
                "file_id": sha256(f"{image['file_id']}\x00split\x00{frame_no}"),
                "filename": (
                    f"{stem}_{frame_no:05d}.{extension}"
                    if len(frames) > 1
                    else image["filename"]
                ),
                "content": build_tiff(pixels),
            }
            expected.append(
                row
                | site.recognize(image | frame_fields)
                | {"frame_no": frame_no, "stage": "ocr"}
            )
    assert_result_matches(images.ocr_every_frame(spark, site.folder), expected)


def test_apply_script(spark, site):
    expected = []
    for image in site.table("page_images"):
        frames, is_complete = plain.parse_tiff_frames(image["content"])
        keys = set(image["attributes"] or {}) | (
            {"image.width", "image.height", "image.frames"} if is_complete else set()
        )
        row = {
            "file_id": image["file_id"],
            "route": "failure",
            "attribute_count": len(keys),
        }
        if is_complete:
            row |= {
                "route": "success",
                "width": frames[0][0],
                "height": frames[0][1],
                "frames": len(frames),
            }
        expected.append(row)
    result = images.apply_script(spark, site.folder)
    assert_result_matches(result, expected, ignore=["error_message"])
    assert result.filter("(route = 'failure') <> (error_message IS NOT NULL)").isEmpty()


def test_ocr_images(spark, site):
    expected = []
    for image in site.table("page_images"):
        expected.append(site.recognize(image))
        if expected[-1]["route"] == "ocr":
            expected.append(
                {"source_id": image["file_id"], "route": "original"}
                | select_fields(image, "filename mime_type")
            )
    assert_result_matches(images.ocr_images(spark, site.folder), expected)


def test_ocr_resume(spark, site):
    queued_images = site.table("page_images")
    expected = [
        site.recognize(image)
        | {"run_no": 1 if image["queued_at"] < at("2024-03-15") else 2}
        for image in queued_images
    ]
    assert_result_matches(images.ocr_resume(spark, site.folder), expected)


def test_retry_failed_images(spark, site):
    expected = []
    for image in site.table("page_images"):
        error = site.recognize(image).get("error_code")
        expected.append(
            site.recognize(image, own_modes=not error)
            | {"attempts": 2 if error else 1, "first_error": error}
        )
    assert_result_matches(images.retry_failed_images(spark, site.folder), expected)


def test_ocr_second_pass(spark, site):
    expected = []
    for first_pass in map(site.recognize, site.table("page_images")):
        if first_pass["route"] == "ocr":
            detected = site.detect(first_pass["text"])
            final_language = (
                detected if detected in site.packs else first_pass["language"]
            )
            passes = 1 + (final_language != first_pass["language"])
            expected.append(
                first_pass
                | {
                    "first_language": first_pass["language"],
                    "detected": detected,
                    "passes": passes,
                    "language": final_language,
                }
            )
    assert_result_matches(images.ocr_second_pass(spark, site.folder), expected)


def test_language_method_accuracy(spark, site):
    annotated_images = [
        image | {"truth": site.detect(site.recognize(image).get("text"))}
        for image in site.table("page_images")
    ]
    expected = []
    labeled_images = [image for image in annotated_images if image["truth"]]
    for source, group in group_by(
        labeled_images, lambda image: (image["attributes"] or {}).get("source")
    ).items():
        correct_by_mode = {
            mode: sum(
                site.language(image["filename"], image["attributes"], mode)[0]
                == image["truth"]
                for image in group
            )
            for mode in sorted(plain.MODES)
        }
        for mode, correct_count in correct_by_mode.items():
            metrics = {
                "images": len(group),
                "correct": correct_count,
                "accuracy": correct_count / len(group),
            }
            expected.append(
                {
                    "source": source,
                    "mode": mode,
                    "is_best": mode == max(correct_by_mode, key=correct_by_mode.get),
                }
                | metrics
            )
    assert_result_matches(
        languages.language_method_accuracy(spark, site.folder), expected
    )


def test_estimate_language_mix_is_exact_for_small_archives(spark, site):
    counts = Counter(
        site.detect(row["text"]) or "und" for row in site.table("page_texts", "text_id")
    )
    expected = [
        {"language": language, "sampled": count, "share": count / counts.total()}
        for language, count in counts.items()
    ]
    assert_result_matches(languages.estimate_language_mix(spark, site.folder), expected)


def test_rerun_changes(spark, site):
    runs = [
        row
        for row in site.table("page_texts", "text_id")
        if None not in (row["document_id"], row["page_no"])
    ]
    expected = []
    for group in group_by(
        runs, lambda row: (row["document_id"], row["page_no"])
    ).values():
        for previous, current in pairwise(
            sorted(group, key=lambda row: (row["finished_at"], row["text_id"]))
        ):
            previous_text = previous["text"] or ""
            current_text = current["text"] or ""
            distance = (
                0
                if previous_text == current_text
                else plain.edit_distance(previous_text, current_text)
            )
            metrics = {
                "edit_distance": distance,
                "change_rate": distance / max(len(previous_text), len(current_text), 1),
            }
            expected.append(
                current
                | metrics
                | {
                    "previous_id": previous["text_id"],
                    "language_changed": previous["language"] != current["language"],
                }
            )
    assert_result_matches(archive.rerun_changes(spark, site.folder), expected)


def test_tune_profile_pruning(spark, site):
    samples = [row for row in site.table("language_samples") if row["lang"] is not None]
    expected = []
    for fold, test_samples in group_by(
        samples, lambda row: row["sample_id"] % 5
    ).items():
        for divisor in (100, 1_000, 10_000, 100_000):
            trained = plain.train(
                [
                    (row["lang"], row["text"])
                    for row in samples
                    if row["sample_id"] % 5 != fold
                ],
                divisor,
            )
            ranker = plain.build_language_ranker(trained)
            correct_count = sum(
                best[0] == row["lang"]
                for row in test_samples
                for best in ranker(row["text"])[:1]
            )
            metrics = {
                "tested": len(test_samples),
                "correct": correct_count,
                "accuracy": correct_count / len(test_samples),
            }
            expected.append(
                {"divisor": divisor, "fold": fold, "profile_rows": len(trained)}
                | metrics
            )
    assert_result_matches(profiles.tune_profile_pruning(spark, site.folder), expected)


def test_adapt_profiles(spark, site):
    samples = [(row["lang"], row["text"]) for row in site.table("language_samples")]
    texts = site.table("page_texts", "text_id")
    initial_ranker = adapted_ranker = plain.build_language_ranker(plain.train(samples))
    for _ in range(3):
        pseudo_labeled = [
            (lang, row["text"])
            for row in texts
            for lang, _, prob in adapted_ranker(row["text"])[:1]
            if prob >= 0.9
        ]
        adapted_ranker = plain.build_language_ranker(
            plain.train(samples + pseudo_labeled)
        )
    expected = []
    for row in texts:
        initial_prediction, final_prediction = (
            [*ranker(row["text"]), (None, None, None)][0]
            for ranker in (initial_ranker, adapted_ranker)
        )
        expected.append(
            {
                "text_id": row["text_id"],
                "first_lang": initial_prediction[0],
                "final_lang": final_prediction[0],
                "final_prob": final_prediction[2],
            }
        )
    assert_result_matches(profiles.adapt_profiles(spark, site.folder), expected)


def test_approx_stage_latency_is_within_rank_error(spark, site):
    timed_attempts = group_by(
        (row for row in site.attempts() if row["duration_ms"] is not None),
        lambda row: (row["stage"], row["source"]),
    )
    result = rows(route_log.approx_stage_latency(spark, site.folder))
    assert len(result) == len(timed_attempts)
    for row in result:
        durations = [
            attempt["duration_ms"]
            for attempt in timed_attempts[row["stage"], row["source"]]
        ]
        assert (row["attempts"], row["max_ms"]) == (len(durations), max(durations))
        for quantile, estimate in (
            (0.5, row["p50_ms"]),
            (0.95, row["p95_ms"]),
            (0.99, row["p99_ms"]),
        ):
            assert estimate in durations
            assert sum(duration < estimate for duration in durations) <= (
                quantile + 0.005
            ) * len(durations)
            assert sum(duration <= estimate for duration in durations) >= (
                quantile - 0.005
            ) * len(durations)


def test_approx_distinct_inputs_is_within_tolerance(spark, site):
    distinct_inputs = {
        (row["source"], period, row["record_id"])
        for row in site.attempts()
        for period in (str(row["event_time"].date()), "all")
    }
    result = {
        (row["source"], row["period"]): row["distinct_inputs"]
        for row in rows(route_log.approx_distinct_inputs(spark, site.folder))
    }
    assert result == pytest.approx(
        dict(Counter(key[:2] for key in distinct_inputs)), rel=0.05, abs=1
    )


def test_stream_attribute_log(spark, site):
    expected = [
        file | row
        for file in site.table("inbox_arrivals", "arrival_id")
        for row in plain.logged_attributes(file)
    ]
    assert_result_matches(streams.stream_attribute_log(spark, site.folder), expected)


def test_stream_catalog_upsert(spark, site):
    expected = [
        file | plain.catalog(file["content"])
        for file in site.current_versions("inbox_arrivals")
    ]
    assert_result_matches(streams.stream_catalog_upsert(spark, site.folder), expected)


def test_stream_pdf_to_page_text(spark, site):
    expected = [
        file | row
        for file in site.table("inbox_arrivals", "arrival_id")
        for row in site.page_texts(file)
    ]
    assert_result_matches(streams.stream_pdf_to_page_text(spark, site.folder), expected)


def test_stream_ocr_images(spark, site):
    expected = [
        site.recognize(image, "regexORtextdetection")
        for image in site.table("page_images")
    ]
    assert_result_matches(streams.stream_ocr_images(spark, site.folder), expected)


def test_pdf_to_text_files(spark, site):
    ocr_rows = [row for row in all_page_outcomes(site) if row["route"] == "ocr"]
    expected = [
        row
        | {
            "size_bytes": len(row["text"].encode()),
            "content_sha256": sha256(row["text"]),
        }
        for row in ocr_rows
    ]
    result = pages.pdf_to_text_files(spark, site.folder)
    assert_result_matches(result, expected, ignore=["text_path"])
    written_files = rows(result)
    assert len({row["text_path"] for row in written_files}) == len(expected)
    assert all(
        row["text_path"].endswith(row["filename"])
        or len(row["filename"].encode()) > 255
        for row in written_files
    )


def accepted_files(site):
    files = (
        file for file in site.table("inbox_files") if plain.is_visible(file["path"])
    )
    return [
        file | {"source": file["path"].split("/")[0] if "/" in file["path"] else ""}
        for file in files
    ]


def test_pdf_to_document_archive(spark, site):
    expected = []
    for file in accepted_files(site):
        split_pages, ocr_rows = plain.split(file), [
            row for row in site.page_texts(file) if row["route"] == "ocr"
        ]
        completion_status = (
            "complete"
            if split_pages and len(ocr_rows) == len(split_pages)
            else "incomplete"
        )
        document = {
            "pages": len(ocr_rows),
            "status": (
                "failed"
                if split_pages is None
                else completion_status if split_pages else "empty"
            ),
        }
        if ocr_rows:
            document |= {
                "language": ocr_rows[0]["language"],
                "text": "\f".join(row["text"] for row in ocr_rows),
            }
        expected.append(file | plain.catalog(file["content"]) | document)
    result = pages.pdf_to_document_archive(spark, site.folder)
    assert_result_matches(result, expected, ignore=["document_id"])
    assert len({row["document_id"] for row in rows(result)} - {None}) == sum(
        row["pages"] > 0 for row in expected
    )


def test_flow_route_log(spark, site):
    expected = []
    for file in accepted_files(site):
        split_pages = plain.split(file)
        events = [
            (
                0,
                "split",
                "failure" if split_pages is None else "original",
                basename(file["path"]),
                0,
            )
        ]
        for page in split_pages or []:
            page_no = page["page_no"]
            name = page["filename"]
            is_readable = plain.decode_pixel_text(page["pixels"]) is not None
            events.append((page_no, "split", "files", name, 1))
            events.append(
                (
                    page_no,
                    "rasterize",
                    "original" if page["whole"] else "failure",
                    name,
                    1,
                )
            )
            if page["whole"]:
                events.append(
                    (
                        page_no,
                        "rasterize",
                        "files",
                        plain.replace_extension(name, "tif"),
                        2,
                    )
                )
                events.append(
                    (
                        page_no,
                        "ocr",
                        "original" if is_readable else "failure",
                        plain.replace_extension(name, "tif"),
                        2,
                    )
                )
                events += [
                    (page_no, "ocr", "ocr", plain.replace_extension(name, "txt"), 3)
                ] * is_readable
        expected += [
            file | dict(zip(("page_no", "stage", "route", "filename", "depth"), event))
            for event in events
        ]
    result = pages.flow_route_log(spark, site.folder)
    assert_result_matches(
        result,
        expected,
        ignore=["error_code", "event_id", "call_id", "record_id", "parent_id"],
    )

    log = rows(result)
    input_ids_by_call = {
        row["call_id"]: row["record_id"] for row in log if row["parent_id"] is None
    }
    assert len({row["event_id"] for row in log}) == len(log)
    assert len({row["record_id"] for row in log}) == len(
        {(row["path"], row["page_no"], row["depth"]) for row in log}
    )
    assert all(
        row["parent_id"] == input_ids_by_call[row["call_id"]]
        for row in log
        if row["route"] in ("files", "ocr")
    )
    assert all(
        (row["error_code"] is None) == (row["route"] != "failure") for row in log
    )


def test_stream_apply_script(spark, site):
    expected = []
    for row in site.table("inbox_arrivals", "arrival_id"):
        content = row["content"] or b""
        header = content[:8].translate(bytes.maketrans(b"123456789", b"0" * 9))
        revisions = content.count(b"%%EOF")
        success_fields = {
            "route": "success",
            "version": content[5:8].decode("latin-1"),
            "revisions": revisions,
        }
        if plain.is_visible(row["path"]):
            expected.append(
                row
                | (
                    success_fields
                    if header == b"%PDF-0.0" and revisions
                    else {"route": "failure"}
                )
            )
    result = streams.stream_apply_script(spark, site.folder)
    assert_result_matches(result, expected, ignore=["error_message"])
    assert result.filter("(route = 'failure') = (error_message IS NULL)").isEmpty()
