"""A toxicity classifier trained for counterfactual fairness across identity terms (Garg et al., 2019)."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    log,
    size,
    struct,
    udf,
    when,
)

from scanloom.llm.arrays import (
    MAX_BATCH_BYTES,
    to_list_array,
    sizes_to_segment_ids,
    lookup_sorted,
    slice_by_weight,
    concat_ranges,
    split_batches,
    count_values,
)
from scanloom.llm.frames import (
    materialize_table,
    materialize_with_metrics,
    select_texts,
)
from scanloom.llm.words import hash_strings, tokenize_by_category

# Identity terms grouped by category. Terms in the same category can be swapped to build counterfactuals.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    ("blind", "deaf", "disabled", "elderly", "teenage", "young"),
)
FEATURE_BITS = 24
STEM_LETTERS = 5
# Longer texts contain more toxicity-associated words by chance, so reaching each of these word counts is also a
# feature. The thresholds are capped so that no amount of benign text can outweigh an insult.
LENGTH_THRESHOLDS = (32, 64, 128, 256, 512, 1024)
LENGTH_FEATURES = np.arange(len(LENGTH_THRESHOLDS))
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
FEATURES_PER_TASK = 4_000_000


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for training the toxicity classifier.

    A word or stem is selected if it is associated with toxic texts with a likelihood-ratio statistic of at least
    `min_evidence`. `penalty` is the elastic net regularisation strength, relative to the loss summed over all texts.
    `fairness` is the weight, measured in texts, that each labelled sentence with an identity term has in the
    counterfactual penalty; 0 disables that penalty.
    """

    min_evidence: float = 10.83
    penalty: float = 0.3
    fairness: float = 10.0
    max_iterations: int = 50
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


def _extract_features(
    texts: pa.Array, selected_features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs. A feature is a length threshold, word hash or prefix hash.

    If `selected_features` is given, only those features are returned, as indices into that array.
    """
    words = tokenize_by_category(texts)
    stems = pc.utf8_slice_codeunits(
        words.vocabulary, 0, STEM_LETTERS
    ).dictionary_encode()
    length_buckets = np.searchsorted(LENGTH_THRESHOLDS, words.sizes, "right")
    word_text_indices = words.owners
    feature_groups = [
        (
            sizes_to_segment_ids(length_buckets),
            LENGTH_FEATURES,
            concat_ranges(0, length_buckets),
        )
    ]
    pairs = []
    for hashes in (
        hash_strings(words.vocabulary),
        ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
    ):
        hashed_features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        feature_groups.append(
            (
                word_text_indices,
                np.maximum(hashed_features, len(LENGTH_FEATURES)),
                words.codes,
            )
        )
    for text_indices, features, codes in feature_groups:
        feature_ids = (
            features
            if selected_features is None
            else lookup_sorted(selected_features, features)
        )[codes]
        pairs.append(
            text_indices[feature_ids >= 0] << FEATURE_BITS
            | feature_ids[feature_ids >= 0]
        )
    return np.divmod(count_values(np.concatenate(pairs))[0], 1 << FEATURE_BITS)


def _feature_indices(selected_features: np.ndarray, text_col: str) -> Column:
    @arrow_udf("array<bigint>")
    def extract_feature_indices(texts: pa.Array) -> pa.Array:
        index_arrays = []
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES
        ):
            text_indices, feature_indices = _extract_features(
                texts[row_slice], selected_features
            )
            index_arrays.append(
                to_list_array(
                    feature_indices,
                    np.searchsorted(
                        text_indices, np.arange(row_slice.stop - row_slice.start + 1)
                    ),
                )
            )
        return pa.concat_arrays(index_arrays)

    return extract_feature_indices(text_col)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights for at most 2^24 binary features.

    Features encode presence rather than relative frequency, so a slur isn't diluted in a long text.
    """

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored by the intercept alone."""

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            margins = np.full(len(texts), self.intercept)
            for row_slice in slice_by_weight(
                pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES
            ):
                text_indices, feature_indices = _extract_features(
                    texts[row_slice], self.features
                )
                margins[row_slice] += np.bincount(
                    text_indices,
                    self.weights[feature_indices],
                    row_slice.stop - row_slice.start,
                )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        # Mark the UDF nondeterministic so that Spark doesn't duplicate the call in filters on its result.
        return predict_toxicity.asNondeterministic()(
            coalesce(text.cast("string"), lit(""))
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text_indices, features = _extract_features(batch["text"])
        keys, counts = count_values(
            features << 1 | batch["label"].to_numpy()[text_indices]
        )
        yield pa.record_batch(
            {"feature": keys >> 1, "texts": counts, "toxic": counts * (keys & 1)}
        )


def _select_features(
    labelled_df: DataFrame, num_texts: int, num_toxic: int, min_evidence: float
) -> np.ndarray:
    counts_df = labelled_df.mapInArrow(
        _count_features, "feature bigint, texts bigint, toxic bigint"
    )
    counts_df = counts_df.filter(col("feature") >= len(LENGTH_FEATURES))
    counts_df = counts_df.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )

    def log_likelihood(positives: Column, trials: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0)
            for count in (positives, trials - positives)
        )

    positives, trials = col("toxic"), col("texts")
    alt_log_likelihood = log_likelihood(positives, trials) + log_likelihood(
        num_toxic - positives, num_texts - trials
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(lit(num_toxic), lit(num_texts))
    )
    selected_df = counts_df.filter(
        (positives / trials > num_toxic / num_texts) & (g_statistic >= min_evidence)
    )
    return np.sort(selected_df.select("feature").toArrow()["feature"].to_numpy())


def _swap_identity_terms(
    kinds: Sequence[Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    replacements_by_term = {
        term.casefold(): [other for other in category if other != term]
        for category in kinds
        for term in category
    }
    term_alternation = "|".join(
        re.escape(term) for category in kinds for term in category
    )
    term_pattern = re.compile(rf"\b(?:{term_alternation})\b", re.IGNORECASE)
    for batch in split_batches(batches):
        has_identity_term = pc.match_substring_regex(
            batch["text"], rf"(?:^|\W)(?:{term_alternation})(?:\W|$)", ignore_case=True
        )
        pairs = [
            {
                "text": sentence,
                "swapped": re.sub(rf"\b{re.escape(term)}\b", replacement, sentence),
                "weight": 1 / len(replacements),
            }
            for text in batch["text"].filter(has_identity_term).to_pylist()
            for sentence in SENTENCE_PATTERN.findall(text)
            for term in set(term_pattern.findall(sentence))
            if (replacements := replacements_by_term.get(term.casefold()))
            for replacement in replacements
        ]
        if pairs:
            yield pa.RecordBatch.from_pylist(pairs)


def build_counterfactual_pairs(
    texts_df: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each sentence containing an identity term (`text`) with its counterfactuals (`swapped`).

    The term is replaced with every other term in its category, and the `weight` values of those pairs sum to 1.
    """
    schema = "text string, swapped string, weight double"
    return texts_df.select("text").mapInArrow(
        partial(_swap_identity_terms, identity_terms), schema
    )


def _build_penalty_rows(
    labelled_df: DataFrame, features: np.ndarray, settings: FitSettings
) -> DataFrame:
    """Build training rows whose logistic loss is the counterfactual fairness penalty.

    Let d be a sentence's margin minus that of its counterfactual. The difference of their feature vectors, labelled
    once as 0 and once as 1, has the loss 2 log(2 cosh(d / 2)), a smooth approximation of |d|. Rows are emitted in both
    directions and include an extra feature, absent from real texts, whose weight cancels the intercept.
    """
    pairs_df = build_counterfactual_pairs(labelled_df, settings.identity_terms)
    pairs_df = pairs_df.withColumns(
        {name: _feature_indices(features, name) for name in ("text", "swapped")}
    )
    removed_features = array_except("text", "swapped")
    added_features = array_except("swapped", "text")
    row_structs = [
        struct(
            array_append(plus, len(features)).alias("plus"),
            minus.alias("minus"),
            lit(label).alias("label"),
        )
        for plus, minus in (
            (removed_features, added_features),
            (added_features, removed_features),
        )
        for label in (0, 1)
    ]
    penalty_rows = when(col("text") != col("swapped"), array(*row_structs))
    return pairs_df.select(
        inline(penalty_rows), (col("weight") * settings.fairness / 2).alias("weight")
    )


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, settings: FitSettings = FitSettings()
) -> ToxicityModel:
    """Fit a distributed logistic regression on the full text of documents labelled in `labels_df` (`doc_id`, `toxic`).

    Rows with a null ID or label are dropped. An ID with multiple labels is toxic if any of them is. Examples are
    deduplicated on text and label, so heavily duplicated texts can't dominate. If the labels are missing, all the same
    or not associated with any word, the model predicts the smoothed base rate for every text. Other columns are ignored.
    """
    valid_labels_df = labels_df.select(
        col("doc_id").cast("bigint").alias("doc_id"), "toxic"
    ).dropna()
    label = F.max(col("toxic").cast("boolean").cast("int")).alias("label")
    examples_df = select_texts(docs_df).join(
        materialize_table(
            valid_labels_df.groupBy("doc_id").agg(label), "labels"
        ).lookup,
        "doc_id",
    )
    labelled_df, label_metrics = materialize_with_metrics(
        examples_df.select("text", "label").distinct(),
        "labelled",
        texts=F.count("*"),
        toxic=F.sum("label"),
    )
    num_texts = label_metrics["texts"]
    num_toxic = label_metrics["toxic"]
    features = (
        _select_features(labelled_df, num_texts, num_toxic, settings.min_evidence)
        if 0 < num_toxic < num_texts
        else []
    )
    if not len(features):
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            np.log((num_toxic + 0.1) / (num_texts - num_toxic + 0.9)),
        )

    features = np.append(LENGTH_FEATURES, features)
    feature_indices = _feature_indices(features, "text")
    empty_array = array().cast("array<bigint>")
    train_df = labelled_df.select(
        feature_indices.alias("plus"),
        empty_array.alias("minus"),
        "label",
        lit(1.0).alias("weight"),
    )
    if settings.fairness and settings.identity_terms:
        train_df = train_df.unionByName(
            _build_penalty_rows(labelled_df, features, settings)
        )
    train_df = train_df.groupBy("plus", "minus", "label").agg(
        F.sum("weight").alias("weight")
    )
    train_df, size_metrics = materialize_with_metrics(
        train_df, "examples", features=F.sum(size("plus") + size("minus") + 1)
    )

    vector_size = len(features) + 1

    @udf(VectorUDT(), useArrow=False)
    def to_sparse_vector(plus, minus):
        return SparseVector(
            vector_size, dict.fromkeys(plus, 1.0) | dict.fromkeys(minus, -1.0)
        )

    # Each iteration runs a Spark job, so coalesce to as few partitions as the data size allows.
    vectors_df = train_df.coalesce(
        size_metrics["features"] // FEATURES_PER_TASK + 1
    ).withColumn("features", to_sparse_vector("plus", "minus"))
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=settings.penalty / num_texts,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=settings.max_iterations,
    ).fit(vectors_df)
    weights = lr_model.coefficients.toArray()[:-1]
    return ToxicityModel(
        features[weights != 0], weights[weights != 0], lr_model.intercept
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`), overwriting any existing columns with those names."""
    scored_df = docs_df.withColumn("score", model.score(col("text")))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
