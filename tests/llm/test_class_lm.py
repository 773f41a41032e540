import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from scanloom.llm import class_lm
from scanloom.llm.class_lm import ModelSettings, score_documents, smooth_transitions
from scanloom.llm.word_classes import FIRST_WORD_ID, run_exchange_clustering
from tests.llm.corpus import (
    create_documents_df,
    tokenize_lowercase,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, rows, collect_sorted_tuples

WORD_CLASSES = [generate_text(seed, 12).split() for seed in range(3)]


def generate_sentence(rng: random.Random, word_classes=WORD_CLASSES) -> str:
    return " ".join(
        rng.choice(word_class) for _ in range(4) for word_class in word_classes
    )


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = (
        np.random.default_rng(2)
        .poisson(np.random.default_rng(3).random((25, 25)) ** 4 * 30)
        .astype(float)
    )

    def count_class_bigrams(classes: np.ndarray) -> np.ndarray:
        return np.eye(6)[classes].T @ bigrams @ np.eye(6)[classes]

    def log_likelihood(classes: np.ndarray) -> float:
        counts = count_class_bigrams(classes)
        return (
            counts[counts > 0]
            * np.log(
                counts[counts > 0] / np.outer(counts.sum(1), counts.sum(0))[counts > 0]
            )
        ).sum()

    classes, class_bigrams = run_exchange_clustering(bigrams, 6, max_sweeps=50)
    assert np.array_equal(class_bigrams, count_class_bigrams(classes))
    for word_id in range(FIRST_WORD_ID, 25):
        for class_id in range(FIRST_WORD_ID, 6):
            assert (
                log_likelihood(np.where(np.arange(25) == word_id, class_id, classes))
                <= log_likelihood(classes) + 1e-6
            )


def test_smoothed_transitions_are_positive_and_sum_to_one():
    ngram_counts = np.random.default_rng(1).poisson(0.4, (5, 5, 5)).astype(float)
    transitions = smooth_transitions(ngram_counts, np.full(5, 0.2))
    assert transitions.min() > 0 and np.allclose(transitions.sum(axis=-1), 1)


@pytest.mark.parametrize("broadcast_words", [30, 500_000])
def test_counts_and_base_score_are_exact_with_broadcast_or_joined_vocabulary(
    spark, broadcast_words
):
    rng = random.Random(1)
    docs = [
        (doc_id, f"{generate_sentence(rng)} {generate_text(doc_id % 50, 2).upper()}")
        for doc_id in range(80)
    ] + edge_case_rows()
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and doc_id % 5 == 1,
            [*tokenize_lowercase(text), ""],
        )
        for doc_id, text in docs
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, held_out, tokens in tokenized_docs
    ]
    settings = ModelSettings(
        classes=6, core_words=20, clustered_words=30, broadcast_words=broadcast_words
    )
    actual = rows(
        score_documents(
            create_documents_df(spark, docs), col("doc_id") % 5 == 1, settings
        )
    )
    for records in (actual, expected):
        records.sort(key=lambda row: row["base_score"])
    assert all(
        row.pop("perplexity")
        == pytest.approx(10 ** (-row.pop("score") / row["n_tokens"]))
        for row in actual
    )
    assert_rows_equal(actual, expected)


def test_model_learns_word_class_order(spark):
    rng = random.Random(2)
    docs = [(doc_id, generate_sentence(rng)) for doc_id in range(300)]
    docs += [
        (-1, generate_sentence(rng)),
        (-2, generate_sentence(rng, WORD_CLASSES[::-1])),
    ]
    scored_df = score_documents(
        create_documents_df(spark, docs),
        col("doc_id") < 0,
        ModelSettings(classes=8, core_words=24),
    )
    (_, forward_perplexity), (_, reversed_perplexity) = collect_sorted_tuples(
        scored_df.filter("held_out"), "doc_id", "perplexity"
    )
    # Once the three classes are learned, each word is one of 12 choices; the only other uncertainty is where the text ends.
    assert 9 < forward_perplexity < 13 and reversed_perplexity > 100


def test_all_frequent_words_get_a_class_with_broadcast_or_joined_vocabulary(spark):
    nouns, verbs = (
        [f"{prefix}{i}" for i in range(10_100)] for prefix in ("noun", "verb")
    )
    phrases = [f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs)]
    # The nouns and verbs in the last ten phrases rank below 20,180 more frequent ones.
    texts = (
        [" ".join(phrases)] * 5
        + [" ".join(phrases[:-10]), "the odd will go"]
        + [" ".join(phrases[:9] * 9)] * 20
    )
    held_out_docs = [
        (-1, f"new the {nouns[-1]} will {verbs[-1]}"),
        (-2, f"new the {verbs[-1]} will {nouns[-1]}"),
        (-3, None),
    ]
    docs_df = create_documents_df(spark, [*enumerate(texts), *held_out_docs])

    def compute_scores(**overrides) -> dict[int, float]:
        scored_df = score_documents(
            docs_df,
            col("doc_id") < 0,
            ModelSettings(classes=6, core_words=20, **overrides),
        )
        return dict(collect_sorted_tuples(scored_df, "doc_id", "score"))

    broadcast_scores = compute_scores()
    assert broadcast_scores[-1] > broadcast_scores[-2] + 1
    assert compute_scores(broadcast_words=30) == pytest.approx(broadcast_scores)


def test_class_join_adds_one_byte_per_token_and_materializes_rare_words_once(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = class_lm.materialize

    def materialize_spy(*args, **kwargs):
        materialized_dfs.append(original_materialize(*args, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(class_lm, "materialize", materialize_spy)
    rng = random.Random(3)
    docs_df = create_documents_df(
        spark, [(doc_id, generate_sentence(rng)) for doc_id in range(100)]
    )
    scored_df = score_documents(
        docs_df, lit(False), ModelSettings(classes=6, core_words=8, broadcast_words=10)
    )
    encoded_texts = [
        row["tokens"]
        for df in materialized_dfs
        if "tokens" in df.columns
        for row in rows(df)
    ]
    assert sum(map(len, encoded_texts)) == (4 + 1) * sum(
        row["n_tokens"] for row in rows(scored_df)
    )
    assert sum("rare_words" in df.columns for df in materialized_dfs) == 1


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        create_documents_df(spark, [(1, "a b"), (2, None)]), lit(True)
    )
    assert collect_sorted_tuples(scored_df) == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
        (2, True, 1, 0, 0, 0.0, 0.0, 1.0),
    ]
    assert not rows(score_documents(create_documents_df(spark, []), lit(False)))
