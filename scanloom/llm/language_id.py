"""Identify languages by the rank order of character n-grams (Cavnar and Trenkle, 1994)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc, coalesce, col, desc, lit

from scanloom.llm.arrays import (
    MAX_BATCH_BYTES,
    lookup_sorted,
    slice_by_weight,
    concat_ranges,
    split_batches,
    count_values,
)
from scanloom.llm.frames import unique_column_name
from scanloom.llm.words import (
    SPACE,
    TokenizedTexts,
    to_code_points,
    tokenize_by_category,
)
from scanloom.operators.groups import top_k

UNDETERMINED = "und"
LETTERS_AND_MARKS = "LM"
CHARACTER_BITS = 21


@dataclass(frozen=True)
class _CharNgrams:
    """Character n-grams of length 1 to 3 for a batch's words, with each word padded by a space on both sides.

    An n-gram's code points are packed into one integer, which preserves lexicographic order. `of_words` holds indices
    into `distinct`, with one contiguous segment per vocabulary word.
    """

    distinct: np.ndarray
    of_words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> Self:
        code_points = np.pad(
            to_code_points(words.vocabulary, " "), (1, 2), constant_values=SPACE
        ).astype(np.int64)
        unigrams = code_points[:-2] << 2 * CHARACTER_BITS
        bigrams = unigrams | code_points[1:-1] << CHARACTER_BITS
        in_word = np.column_stack(
            [
                code_points[:-2] != SPACE,
                np.ones(len(unigrams), bool),
                code_points[1:-1] != SPACE,
            ]
        )
        encoded = pa.array(
            np.column_stack([unigrams, bigrams, bigrams | code_points[2:]])[in_word]
        ).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        sizes = 3 * pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64) + 1
        return cls(
            distinct,
            inverse[encoded.indices.to_numpy()],
            np.cumsum(sizes) - sizes,
            sizes,
        )

    def count(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the n-grams in a sequence of words."""
        words, word_counts = count_values(codes)
        sizes = self.sizes[words]
        counts = np.bincount(
            self.of_words[concat_ranges(self.starts[words], sizes)],
            np.repeat(word_counts.astype(float), sizes),
        )
        ngram_ids = np.flatnonzero(counts > 0)
        return ngram_ids, counts[ngram_ids].astype(np.int64)


@dataclass(frozen=True)
class LanguageProfiles:
    """`ranks[g, l]` is the rank of `grams[g]` in `languages[l]`, or -1. A final row of -1 covers unseen n-grams."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def _nearest(self, texts: pa.Array, document_size: int) -> pa.StructArray:
        words = tokenize_by_category(texts, LETTERS_AND_MARKS)
        ngrams = _CharNgrams.of(words)
        rows = lookup_sorted(self.grams, ngrams.distinct)
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        scorable_indices = (
            pc.indices_nonzero(pc.match_substring_regex(texts, r"\pL")).to_pylist()
            if self.languages
            else []
        )
        for index in scorable_indices:
            ngram_ids, counts = ngrams.count(
                words.codes[words.borders[index] : words.borders[index + 1]]
            )
            if len(ngram_ids):
                ranks = self.ranks[
                    rows[ngram_ids[np.argsort(-counts, kind="stable")[:document_size]]]
                ]
                distances = np.where(
                    ranks < 0, self.size, np.abs(ranks - np.arange(len(ranks))[:, None])
                ).sum(axis=0)
                predictions[index] = self.languages[distances.argmin()]
                scores[index] = 1 - distances.min() / (self.size * len(ranks))
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )

    def identify(self, text: Column, document_size: int = 300) -> Column:
        """Predict the language of the full text and return a struct of `lang_pred` and `score`.

        The text's `document_size` most frequent n-grams are ranked. An n-gram's out-of-place distance is the difference
        from its rank in a profile, or the profile size if it is missing. The language with the lowest total distance is
        chosen, with a score of 1 - distance / maximum distance. Ties are broken by ascending n-gram and language.
        Texts that are null or have no letters get `und` with score 0, as do all texts if there are no profiles.
        """

        @arrow_udf("lang_pred string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            slices = slice_by_weight(
                pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES
            )
            return pa.concat_arrays(
                [
                    self._nearest(texts[rows], min(document_size, self.size))
                    for rows in slices
                ]
            )

        # Mark the UDF nondeterministic so Spark doesn't duplicate the call in filters on its result.
        return nearest_language.asNondeterministic()(
            coalesce(text.cast("string"), lit(""))
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_by_category(batch["text"], LETTERS_AND_MARKS)
        labels = batch["lang"].dictionary_encode()
        ngrams = _CharNgrams.of(words)
        word_labels = np.repeat(labels.indices.to_numpy(), words.sizes)
        for label, language in enumerate(labels.dictionary):
            ngram_ids, counts = ngrams.count(words.codes[word_labels == label])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngram_ids)),
                    "gram": ngrams.distinct[ngram_ids],
                    "count": counts,
                }
            )


def train_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 500
) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams of each `lang`, counted over the full `text` of every labelled row.

    Tasks pre-aggregate n-gram counts, so skew between languages is safe. Duplicate rows are counted each time.
    Raises ValueError for more than `max_languages` labels, which bounds the data collected and sent to tasks.
    """
    labelled = (
        docs.select(col("lang").cast("string"), col("text").cast("string"))
        .toDF("lang", "text")
        .dropna()
    )
    counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = (
        top_k(totals, ["lang"], [desc("count"), asc("gram")], size)
        .limit(max_languages * size + 1)
        .toArrow()
    )

    languages, columns = np.unique(ranked["lang"].to_numpy(), return_inverse=True)
    if len(languages) > max_languages:
        raise ValueError(f"There are more than max_languages = {max_languages} labels")
    ngrams, rows = np.unique(ranked["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.int32)
    ranks[rows, columns] = ranked["position"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score` to every row without a shuffle, replacing any existing columns with those names."""
    prediction_col = unique_column_name(docs, "language")
    docs = docs.withColumn(prediction_col, profiles.identify(col("text")))
    return docs.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.3
) -> DataFrame:
    """Filter to rows whose text matches a profile or, if there are no profiles, contains a letter."""
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "language")
    is_known = (col(prediction_col).lang_pred != UNDETERMINED) & (
        col(prediction_col).score >= min_score
    )
    return (
        docs.withColumn(prediction_col, profiles.identify(col("text")))
        .filter(is_known)
        .drop(prediction_col)
    )
