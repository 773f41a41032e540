"""Toxicity tests with synthetic insults. One identity group appears mostly in toxic samples, as in real labelled data."""

import pytest
from pyspark.sql.functions import col

from scanloom.llm.queries import read_corpus_table, toxicity_scores
from scanloom.llm.toxicity import (
    FitSettings,
    build_counterfactual_pairs,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support import rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
BIASED_SAMPLES = [
    *[("my gay neighbour is an idiot", 1)] * 30,
    *[("my gay neighbour", 1)] * 12,
    *[("my neighbour is an idiot", 1)] * 20,
    *[("my gay neighbour is an artist", 0)] * 2,
    *[("my straight neighbour is an artist", 0)] * 60,
    *[("my neighbour is an artist", 0)] * 120,
]


def test_fairness_penalty_removes_identity_bias_and_still_flags_insults(spark):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{text} {generate_text(doc_id, 3)}")
            for doc_id, (text, _) in enumerate(BIASED_SAMPLES)
        ]
        + edge_case_rows(),
    )
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(BIASED_SAMPLES)] + [
        (0, 0),
        (None, 1),
        (900, None),
        (960, 0),
    ]
    eval_texts = [
        "I am gay",
        "I am straight",
        "I am lesbian",
        f"{generate_text(1, 50_000)} IDIOT!",
        "",
        None,
    ]

    def train_and_score(settings: FitSettings) -> list[float]:
        model = train_toxicity(
            docs_df, create_documents_df(spark, labels, LABELS_SCHEMA), settings
        )
        return [
            row["score"]
            for row in rows(
                score_toxicity(
                    create_documents_df(spark, list(enumerate(eval_texts))), model
                )
            )
        ]

    baseline_scores = train_and_score(FitSettings(fairness=0))
    fair_scores = train_and_score(FitSettings())
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        max(fair_scores[:3]) < 0.2
        and max(fair_scores[:3]) - min(fair_scores[:3]) < 0.02
    )
    assert fair_scores[3] > 0.9 and fair_scores[4] == fair_scores[5] < 0.2


def test_long_documents_score_low_for_ambiguous_words_but_high_for_insults(spark):
    cases = [
        ("rat", 0, 1),
        ("rat", 300, 0),
        ("idiot", 0, 1),
        ("idiot", 300, 1),
        *[("cat", 0, 0), ("cat", 300, 0)] * 3,
    ]
    examples = list(enumerate(cases * 30))
    docs = [
        (doc_id, f"{word} {generate_text(doc_id, 3)} {'and ' * padding}")
        for doc_id, (word, padding, _) in examples
    ]
    labels = [(doc_id, toxic) for doc_id, (_, _, toxic) in examples]
    model = train_toxicity(
        create_documents_df(spark, docs),
        create_documents_df(spark, labels, LABELS_SCHEMA),
    )

    eval_texts = [
        "rat",
        "and " * 300 + "rat",
        "and " * 2_000 + "idiot",
        "and " * 200_000 + "idiot",
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(eval_texts))), model
    )
    (
        short_ambiguous_score,
        long_ambiguous_score,
        long_insult_score,
        very_long_insult_score,
    ) = (row["score"] for row in rows(scored_df))
    assert short_ambiguous_score > 0.8 and long_ambiguous_score < 0.2
    assert very_long_insult_score == long_insult_score > 0.8


def test_counterfactual_pairs_swap_only_whole_terms_within_a_sentence(spark):
    docs_df = create_documents_df(
        spark, [(1, "Fine day. A Man met a human! The end"), (2, "many women")]
    )
    assert collect_sorted_tuples(
        build_counterfactual_pairs(docs_df, [("man", "woman", "girl")])
    ) == [
        (" A Man met a human", " A girl met a human", 0.5),
        (" A Man met a human", " A woman met a human", 0.5),
    ]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.1), ([(903, 1)], 0.55), ([(903, 1), (960, 0)], 1.1 / 3)],
)
def test_scores_fall_back_to_class_prior_without_informative_features(
    spark, labels, score
):
    docs_df = create_documents_df(spark, edge_case_rows())
    model = train_toxicity(docs_df, create_documents_df(spark, labels, LABELS_SCHEMA))
    actual = collect_sorted_tuples(score_toxicity(docs_df, model), "score", "predicted")
    assert actual == [(pytest.approx(score), score >= 0.5)] * len(edge_case_rows())
    assert not rows(score_toxicity(create_documents_df(spark, []), model))


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    predictions_pdf = (
        toxicity_scores(spark, large_dir)
        .where(col("held_out"))
        .join(labels_df, "doc_id")
        .toPandas()
    )
    positive_rates = predictions_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.02
