"""Build character n-gram language profiles (Cavnar and Trenkle, 1994).

A profile table has one row per `lang` and `gram`, with the n-gram length `n`, its count `freq`, the `total` count of
n-grams of that length before pruning, and `n_words`, the language's totals for all three lengths.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    get,
    length,
    lit,
    substring,
    try_element_at,
    when,
)

from scanloom.functions.text import GRAM_LENGTHS, as_column, char_ngrams, words

PROFILE_COLUMNS = ("lang", "gram", "n", "freq", "total")
# Pruning threshold: an n-gram is kept if its count exceeds this fraction of its language's unigram total.
MIN_SHARE = Fraction(1, 10_000)


def count_trigrams(
    texts: DataFrame, keys: Sequence[str] = ("lang",), times: Column | int = 1
) -> DataFrame:
    """Count character trigrams over the full `text` column, returning `gram` and `freq` per group.

    Each text is weighted by `times`; -1 subtracts its counts. Words are aggregated first, so trigrams are extracted
    once per distinct word instead of once per occurrence.
    """
    occurrences = texts.select(
        *keys, as_column(times).alias("freq"), explode(words("text")).alias("word")
    )
    word_counts = occurrences.groupBy(*keys, "word").agg(F.sum("freq").alias("freq"))
    return sum_counts(
        word_counts.select(
            *keys, "freq", explode(char_ngrams("word", (3,))).alias("gram")
        ),
        keys,
    )


def count_grams(
    texts: DataFrame, keys: Sequence[str] = ("lang",), times: Column | int = 1
) -> DataFrame:
    """Count unigrams, bigrams and trigrams, with the same grouping and weighting as `count_trigrams`.

    The shorter n-grams are derived from the trigram counts. Each unigram is the middle of one trigram, and each bigram
    is the suffix of one, except for the leading bigram of a word.
    """
    leading_bigram = when(col("gram").startswith(" "), substring("gram", 1, 2))
    derived_grams = array(
        "gram", substring("gram", 2, 1), substring("gram", 2, 2), leading_bigram
    )
    grams = count_trigrams(texts, keys, times).withColumn(
        "gram", explode(derived_grams)
    )
    return sum_counts(grams.dropna(subset=["gram"]), keys)


def sum_counts(counts: DataFrame, keys: Sequence[str] = ("lang",)) -> DataFrame:
    return counts.groupBy(*keys, "gram").agg(F.sum("freq").alias("freq"))


def gram_totals(counts: DataFrame, keys: Sequence[str] = ("lang",)) -> DataFrame:
    """Compute `n_words`, the total count for each n-gram length, per group."""
    totals = [
        F.sum(when(length("gram") == n, col("freq")).otherwise(0)) for n in GRAM_LENGTHS
    ]
    return counts.groupBy(*keys).agg(array(*totals).alias("n_words"))


def profile_rows(counts: DataFrame) -> DataFrame:
    """Add the `n` and `total` columns to counts that already include `n_words`."""
    return counts.withColumns(
        {"n": length("gram"), "total": try_element_at("n_words", length("gram"))}
    )


def exceeds_share(numerator: Column | int, denominator: Column | int) -> Column:
    """Check whether `freq` exceeds the given fraction of the unigram total, using exact decimals to avoid overflow."""
    return (
        col("freq").cast("decimal(19,0)") * denominator
        > get("n_words", 0).cast("decimal(19,0)") * numerator
    )


def prune_grams(
    counts: DataFrame, totals: DataFrame, min_share: Fraction = MIN_SHARE
) -> DataFrame:
    """Build a profile table from the n-grams above the `min_share` threshold."""
    if not 0 < min_share < 1:
        raise ValueError("The pruning share must lie between 0 and 1")
    return profile_rows(
        counts.join(totals, "lang").filter(
            exceeds_share(min_share.numerator, min_share.denominator)
        )
    )


def labelled(samples: DataFrame) -> DataFrame:
    return samples.filter(col("lang").isNotNull())


def train_profiles(samples: DataFrame, min_share: Fraction = MIN_SHARE) -> DataFrame:
    """Train profiles on `lang` and `text`, skipping unlabelled rows. Text is neither case-folded nor normalized."""
    counts = count_grams(labelled(samples))
    return prune_grams(counts, gram_totals(counts), min_share)


def extend_profiles(
    profiles: DataFrame,
    totals: DataFrame,
    samples: DataFrame,
    min_share: Fraction = MIN_SHARE,
) -> DataFrame:
    """Merge a corpus into existing profiles and prune again. `totals` holds the existing `n_words` per `lang`.

    `is_new` flags the n-grams that were not in the existing profiles.
    """
    new_counts = count_grams(labelled(samples))
    existing_counts = profiles.select(
        "lang", "gram", "freq", lit(False).alias("is_new")
    )
    counts = (
        existing_counts.unionByName(new_counts.withColumn("is_new", lit(True)))
        .groupBy("lang", "gram")
        .agg(F.sum("freq").alias("freq"), bool_and("is_new").alias("is_new"))
    )
    all_totals = totals.select("lang", "n_words").unionByName(gram_totals(new_counts))
    summed_totals = array(*(F.sum(get("n_words", n - 1)) for n in GRAM_LENGTHS))
    return prune_grams(
        counts,
        all_totals.groupBy("lang").agg(summed_totals.alias("n_words")),
        min_share,
    )
