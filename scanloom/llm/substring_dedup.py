"""Remove duplicate paragraphs, lines or sentences from a corpus, keeping the first occurrence of each."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lit, struct

from scanloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    mix_hash64,
    split_batches,
    count_values,
)
from scanloom.llm.frames import text_key, select_texts
from scanloom.llm.words import tokenize_by_category

# Each pattern splits a text into contiguous units. A unit includes its trailing whitespace.
UNIT_PATTERNS = {
    "paragraph": re.compile(r"(?=.)(?:[^\n]++|\n(?![^\S\n]*+\n))*+\s*", re.DOTALL),
    "line": re.compile(r"[^\n]++\n?|\n"),
    "sentence": re.compile(r"(?=.)(?:[^.!?\n。！？]++|[.!?](?!\s))*+.?\s*", re.DOTALL),
}
# This many consecutive short units form a window regardless of their length, so that duplicate menus and lists are
# still detected when their punctuation differs.
WINDOW_UNITS = 6
UNIT_SCHEMA = "digest_high bigint, digest_low bigint, rank bigint, doc_id bigint, text_key bigint, unit bigint"
RESULT_SCHEMA = "doc_id bigint, text string, removed_chars bigint, removed_spans array<struct<start:bigint,end:bigint>>"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _compute_digests(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 128-bit digest for each segment of hashes, as two 64-bit halves."""
    positional_hashes = mix_hash64(hashes + concat_ranges(0, sizes).view(np.uint64))
    return np.stack(
        [
            segment_sums(values, sizes_to_offsets(sizes))
            for values in (positional_hashes, mix_hash64(positional_hashes))
        ]
    )


def _normalised_length(text: str) -> int:
    return len(" ".join(text.split()))


def _build_windows(units: list[str], min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each window of consecutive short units to hash together.

    These include the shortest runs reaching `min_chars` that start or end at each unit, so they cover any longer run.
    """
    lengths = np.fromiter(map(_normalised_length, units), np.int64) + 1
    offsets = sizes_to_offsets(lengths)
    long_prefix_counts = sizes_to_offsets(lengths > min_chars)
    indices = np.arange(len(units))
    starts = np.concatenate(
        [indices, indices, np.searchsorted(offsets, offsets[1:] - min_chars) - 1]
    )
    stops = np.concatenate(
        [
            indices + WINDOW_UNITS,
            np.searchsorted(offsets, offsets[:-1] + min_chars, "right"),
            indices + 1,
        ]
    )
    is_valid = (starts >= 0) & (starts + 1 < stops) & (stops <= len(units))
    starts, stops = starts[is_valid], stops[is_valid]
    windows, _ = count_values(
        (starts << 32 | stops - starts)[
            long_prefix_counts[starts] == long_prefix_counts[stops]
        ]
    )
    return windows >> 32, windows & 0xFFFFFFFF


def _find_line_offsets(
    sentences: list[str], text_offsets: np.ndarray | list[int]
) -> np.ndarray:
    """Return the index of each sentence that starts a line, followed by the end offset of the last line."""
    is_line_start = np.array([True, *("\n" in sentence for sentence in sentences)])
    is_line_start[text_offsets] = True
    return np.flatnonzero(is_line_start)


def _compute_unit_digests(
    unit: str, min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a digest of the normalised words of each unit, each window and, in sentence mode, each line.

    In a text of `n` units, unit `i` has ID `i`. A line starting there has ID `n + i`, and a window `size * n + i`.
    """
    for batch in split_batches(batches):
        units_by_text = [
            UNIT_PATTERNS[unit].findall(text) for text in batch["text"].to_pylist()
        ]
        units = list(chain.from_iterable(units_by_text))
        unit_counts = np.fromiter(map(len, units_by_text), np.int64)
        text_indices = sizes_to_segment_ids(unit_counts)
        words = tokenize_by_category(pa.array(units, pa.string()))
        hashes = words.hashes()
        digests = _compute_digests(hashes, words.sizes)

        starts, sizes = _build_windows(units, min_chars)
        in_same_text = text_indices[starts] == text_indices[starts + sizes - 1]
        starts = starts[in_same_text]
        sizes = sizes[in_same_text]
        digest_groups = [
            (digests, np.arange(len(units)), np.zeros(len(units), np.int64)),
            (
                _compute_digests(digests[0, concat_ranges(starts, sizes)], sizes),
                starts,
                sizes,
            ),
        ]
        if unit == "sentence":
            line_offsets = _find_line_offsets(units, sizes_to_offsets(unit_counts))
            # Invert line digests so that a single-sentence line isn't treated as a duplicate of that sentence.
            digest_groups.append(
                (
                    ~_compute_digests(hashes, np.diff(words.borders[line_offsets])),
                    line_offsets[:-1],
                    np.ones_like(line_offsets[:-1]),
                )
            )
        digests, starts, type_codes = map(np.hstack, zip(*digest_groups))
        unit_ids = (
            type_codes * unit_counts[text_indices[starts]]
            + concat_ranges(0, unit_counts)[starts]
        )

        doc_keys = batch.select(["rank", "doc_id", "text_key"]).take(
            text_indices[starts]
        )
        columns = [*digests.view(np.int64), *doc_keys.columns, unit_ids]
        yield pa.record_batch(
            columns, names=["digest_high", "digest_low", *doc_keys.column_names, "unit"]
        )


def _find_true_runs(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _find_duplicate_spans(
    units: list[str], first_occurrences: list[int], min_chars: int, include_lines: bool
) -> list[tuple[int, int]]:
    """Return the spans of duplicate runs too long to be coincidental, plus duplicate lines if `include_lines`."""

    def has_words(text: str) -> bool:
        return any(map(str.isalnum, text))

    def is_long(text: str) -> bool:
        return _normalised_length(text) >= min_chars and has_words(text)

    num_units = len(units)
    first_ids = set(first_occurrences)
    is_duplicate = np.array([i not in first_ids for i in range(num_units)], bool)
    should_remove = np.zeros(num_units, bool)
    for start, stop in _find_true_runs(is_duplicate):
        run = units[start:stop]
        if any(map(is_long, run)):
            should_remove[start:stop] = True
        elif len(run) > 1 and is_long("".join(run)):
            in_duplicate_window = np.zeros(len(run), bool)
            for i, size in np.transpose(_build_windows(run, min_chars)).tolist():
                in_duplicate_window[i : i + size] |= (
                    size * num_units + start + i not in first_ids
                )
            for match_start, match_stop in _find_true_runs(in_duplicate_window):
                should_remove[start + match_start : start + match_stop] = is_long(
                    "".join(run[match_start:match_stop])
                )
    if include_lines:
        for start, stop in pairwise(_find_line_offsets(units, [num_units]).tolist()):
            if num_units + start not in first_ids and any(
                map(has_words, units[start:stop])
            ):
                should_remove[start:stop] = True
    offsets = sizes_to_offsets(list(map(len, units))).tolist()
    return [
        (offsets[start], offsets[stop])
        for start, stop in _find_true_runs(should_remove)
    ]


def _remove_duplicate_spans(
    unit: str, min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        deduped_texts = []
        removed_chars = []
        removed_spans = []
        for text, first_occurrences in zip(
            batch["text"].to_pylist(), batch["firsts"].to_pylist()
        ):
            spans = _find_duplicate_spans(
                UNIT_PATTERNS[unit].findall(text),
                first_occurrences or [],
                min_chars,
                unit == "sentence",
            )
            offsets = [0, *(offset for span in spans for offset in span), len(text)]
            deduped_texts.append(
                "".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
            removed_chars.append(len(text) - len(deduped_texts[-1]))
            removed_spans.append(spans)
        columns = {
            "text": deduped_texts,
            "removed_chars": removed_chars,
            "removed_spans": pa.array(removed_spans, SPANS_TYPE),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)


def deduplicate_text_units(
    docs_df: DataFrame,
    unit: str = "sentence",
    min_chars: int = 30,
    rank: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `removed_chars` and `removed_spans` for every row.

    Texts are split into units using `UNIT_PATTERNS`. Sentences also end at line breaks, and sentence mode detects
    passages pasted into the middle of a line. Units match if they have the same words, ignoring case, whitespace and
    punctuation. The first occurrence is the one with the lowest integer `rank`, then `doc_id`, then offset. Later
    occurrences of at least `min_chars` characters are removed, along with adjacent shorter duplicates; an isolated
    "Yes." within a line is kept. A run of shorter units is removed if it appeared earlier in the same order and totals
    at least `min_chars`. Sentence mode also compares whole lines, and removes every duplicate line that contains a
    word, regardless of length. Spans are half-open and measured in code points of the original text.

    First occurrences are found with an aggregation, so even a line present in a third of the corpus shuffles only one
    row per task. Only first occurrences are joined back to their documents, so the join has no hot keys.

    Null text is treated as empty. Null ranks and IDs sort last. Different texts with the same ID are ordered by hash.
    Rows with the same ID and text are treated as one document, and each receives its result. Other columns are ignored.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(
            f"The unit must be one of {', '.join(UNIT_PATTERNS)}, not {unit!r}"
        )
    texts_df = select_texts(
        docs_df, (lit(0) if rank is None else rank).cast("bigint").alias("rank")
    )
    texts_df = texts_df.withColumn("text_key", text_key())
    units_df = texts_df.mapInArrow(
        partial(_compute_unit_digests, unit, min_chars), UNIT_SCHEMA
    )

    max_int64 = lit(np.iinfo(np.int64).max)
    doc_order = coalesce("doc_id", max_int64).alias("order")
    sort_key = struct(
        coalesce("rank", max_int64).alias("rank"), doc_order, "text_key", "unit"
    )
    first_occurrences_df = (
        units_df.groupBy("digest_high", "digest_low")
        .agg(F.min(sort_key).alias("place"))
        .select("place.*")
    )
    first_units_by_doc_df = first_occurrences_df.groupBy("order", "text_key").agg(
        collect_list("unit").alias("firsts")
    )

    joined_df = texts_df.select("doc_id", "text", "text_key", doc_order).join(
        first_units_by_doc_df, ["order", "text_key"], "left"
    )
    return joined_df.select("doc_id", "text", "firsts").mapInArrow(
        partial(_remove_duplicate_spans, unit, min_chars), RESULT_SCHEMA
    )
