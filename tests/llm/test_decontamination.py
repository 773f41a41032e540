"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
from random import Random

import numpy as np
import pytest

from scanloom.llm.arrays import sizes_to_offsets
from scanloom.llm.block_max_wand import BlockMaxIndex
from scanloom.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_contamination,
    split_items,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import rows, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.01, 1.0, 2.5, 99.0])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    impacts = rng.random((60, 203)) * (
        rng.random((60, 203)) < 1 / np.arange(1, 61)[:, None]
    )
    terms, entries = np.nonzero(impacts)
    index = BlockMaxIndex.build(terms, entries, impacts[terms, entries])
    queries = rng.random((900, len(index.terms))) < rng.random((900, 1)) ** 2
    actual = zip(
        *index.search(
            np.nonzero(queries)[1], sizes_to_offsets(queries.sum(axis=1)), threshold
        )
    )
    scores = queries @ impacts[index.terms]
    expected = [
        (*indices, scores[tuple(indices)])
        for indices in np.argwhere(scores >= threshold)
    ]
    np.testing.assert_allclose(sorted(actual), expected)


@pytest.mark.parametrize("shard_words", [1_000_000, 500])
def test_detects_items_at_any_offset_and_ignores_vocabulary_only_overlap(
    spark, shard_words
):
    items = [
        (
            item_id,
            generate_text(item_id, 10 + 4 * item_id),
            generate_text(100 + item_id, 9),
        )
        for item_id in range(20)
    ]
    docs, expected = [], []
    for offset in range(130):
        item_id, question, answer = items[offset % 20]
        reformatted_item = f"{question.upper()}?\n{answer.replace(' ', ', ')}."
        docs.append(
            (
                offset,
                f"{generate_text(200, offset)} {reformatted_item} {generate_text(201, 50)}",
            )
        )
        expected.append((offset, True, [item_id], [1.0], [1.0]))
    _, question, answer = items[5]
    docs += [
        (200, question),
        (201, " ".join(reversed(f"{question} {answer}".split()))),
        (202, question[:30]),
    ]
    expected += [
        (200, True, [5], [1.0], [0.0]),
        (201, False, [], [], []),
        (202, False, [], [], []),
    ]
    expected += [(doc_id, False, [], [], []) for doc_id, _ in edge_case_rows()]

    benchmark_df = create_documents_df(
        spark, [*items, items[0], (30, None, None), (31, "?!", "")], BENCHMARK_SCHEMA
    )
    result_df = find_contamination(
        create_documents_df(spark, docs + edge_case_rows()),
        benchmark_df,
        LeakSettings(shard_words=shard_words),
    )
    overlap_cols = ("leaks.question_overlap", "leaks.answer_overlap")
    assert collect_sorted_tuples(
        result_df, "doc_id", "contaminated", "leaks.item_id", *overlap_cols
    ) == sort_rows(expected)


def verified_overlaps(text: str, question: str, answer: str) -> list[float] | None:
    doc_words = text.split()
    question_len = len(question.split())
    item_words = f"{question} {answer}".split()
    doc_ngrams = {tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)}
    covered = {
        i + offset
        for i in range(len(item_words) - 4)
        if tuple(item_words[i : i + 5]) in doc_ngrams
        for offset in range(5)
    }
    overlaps = [
        len(covered.intersection(span)) / len(span)
        for span in (range(question_len), range(question_len, len(item_words)))
    ]
    return (
        overlaps
        if len(covered) >= min(8, len(item_words)) and max(overlaps) >= 0.5
        else None
    )


@pytest.mark.parametrize(
    "leak_settings",
    [LeakSettings(), LeakSettings(entry_words=3, stride=7, shard_words=500)],
)
def test_retrieval_matches_brute_force_verification(spark, leak_settings):
    rng = Random(1)
    vocabulary = generate_text(1, 300).split()

    def sample_words(count: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=count)
        )

    sizes = [(8, 24), (10, 22), (3, 60), (8, 150), (70, 8), (20, 20), (4, 2)] * 2
    items = [(item_id, *map(sample_words, size)) for item_id, size in enumerate(sizes)]
    texts = []
    for _, question, answer in items:
        item_words = f"{question} {answer}".split()
        split_excerpt = f" {generate_text(2, 100)} ".join(
            " ".join(item_words[i : i + 5]) for i in (0, 5)
        )
        slices = [
            " ".join(item_words[rng.randrange(len(item_words)) :][: rng.randint(5, 20)])
            for _ in range(6)
        ]
        for excerpt in (
            question,
            answer,
            " ".join(item_words[:8]),
            split_excerpt,
            *slices,
        ):
            texts.append(
                f"{generate_text(3, rng.randrange(130))} {excerpt} {generate_text(4, 40)} {sample_words(30)}"
            )
    pairs = [
        (doc_id, item_id, verified_overlaps(text, *parts))
        for doc_id, text in enumerate(texts)
        for item_id, *parts in items
    ]
    expected = {
        (doc_id, item_id, *overlaps) for doc_id, item_id, overlaps in pairs if overlaps
    }

    result_df = find_contamination(
        create_documents_df(spark, list(enumerate(texts))),
        create_documents_df(spark, items, BENCHMARK_SCHEMA),
        leak_settings,
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)").drop("score")
    assert set(collect_sorted_tuples(leaks_df)) == expected and len(expected) > 50


def test_score_is_matched_fraction_of_bm25_weight(spark):
    benchmark_df = create_documents_df(
        spark, [(1, "a a b c d e f g", "h i"), (2, "a z", None)], BENCHMARK_SCHEMA
    )
    (row,) = rows(
        find_contamination(
            create_documents_df(spark, [(7, "a a b c d e f g x")]), benchmark_df
        )
    )
    length_norm = 1.2 * (0.25 + 0.75 * 10 / 6)
    common_weight = math.log(1.2) * 2 / (2 + length_norm)
    rare_weight = math.log(2) / (1 + length_norm)
    assert [leak["score"] for leak in row["leaks"]] == [
        pytest.approx(
            (common_weight + 6 * rare_weight) / (common_weight + 8 * rare_weight)
        )
    ]


def test_drops_rows_by_text_not_id_and_short_items_require_full_match(spark):
    leaked_text = generate_text(1, 20)
    docs_df = create_documents_df(
        spark,
        [
            (1, leaked_text),
            (1, "clean"),
            (None, leaked_text),
            (None, "yes we can"),
            (2, "Yes!"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df,
        create_documents_df(
            spark, [(None, leaked_text, None), (5, "yes", None)], BENCHMARK_SCHEMA
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (3, None),
        (None, "yes we can"),
    ]


def test_splits_items_at_last_question_mark_or_midpoint(spark):
    items = [(1, "Why? And how? So."), (2, " a b\nc d e "), (3, None)]
    split_df = split_items(
        create_documents_df(spark, items, "item_id int, text string")
    )
    assert collect_sorted_tuples(split_df) == [
        (1, "Why? And how?", " So."),
        (2, " a b\nc", " d e "),
        (3, "", ""),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert not rows(
        find_contamination(
            create_documents_df(spark, []),
            create_documents_df(spark, [(1, "a", "b")], BENCHMARK_SCHEMA),
        )
    )
    assert collect_sorted_tuples(
        find_contamination(
            create_documents_df(spark, [(1, "a")]),
            create_documents_df(spark, [], BENCHMARK_SCHEMA),
        )
    ) == [(1, False, [])]
