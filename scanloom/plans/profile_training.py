"""Train, update, adapt and evaluate language profiles."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    pmod,
    when,
)

from scanloom.operators.detection import LanguageDetector
from scanloom.operators.groups import deduplicate_by_id
from scanloom.operators.language import UNDETERMINED
from scanloom.operators.profiles import (
    MIN_SHARE,
    sum_counts,
    count_grams,
    exceeds_share,
    extend_profiles,
    gram_totals,
    labelled,
    profile_rows,
    prune_grams,
    train_profiles,
)
from scanloom.scratch import materialize
from scanloom.sinks.profiles import publish_profiles
from scanloom.sources.profiles import parse_profiles, usable_profile_files

FOLDS = 5
DIVISORS = (100, 1_000, 10_000, 100_000)


def assign_fold(id_column: str) -> Column:
    """Assign each sample to a test fold. A single holdout split uses fold 0 as the test set."""
    return pmod(id_column, lit(FOLDS)).cast("int")


def _publish(profiles: DataFrame, output: str) -> DataFrame:
    materialized = materialize(profiles, "profiles")
    publish_profiles(materialized, output)
    return materialized


def train_and_publish(
    samples: DataFrame, output: str, min_share: Fraction = MIN_SHARE
) -> DataFrame:
    """Train profiles on a labelled corpus, publish them to a new folder and return their rows."""
    return _publish(train_profiles(samples, min_share), output)


def update_and_publish(
    profile_files: DataFrame,
    samples: DataFrame,
    output: str,
    min_share: Fraction = MIN_SHARE,
) -> DataFrame:
    """Extend the installed profiles with a corpus, publish them to a new folder and return their rows.

    The original training text is not required, and the installed profile files are not modified.
    """
    installed = parse_profiles(profile_files)
    totals = usable_profile_files(profile_files)
    return _publish(extend_profiles(installed, totals, samples, min_share), output)


def _prune_counts(counts: DataFrame) -> DataFrame:
    return prune_grams(counts, gram_totals(counts))


def _apply_label_changes(counts: DataFrame, texts: DataFrame) -> DataFrame:
    """Move each relabelled text's n-gram counts from its `old` language to its `new` one. Either may be null."""
    deltas = texts.filter("new IS DISTINCT FROM old").selectExpr(
        "text", "stack(2, new, 1, old, -1) AS (lang, times)"
    )
    return sum_counts(
        counts.unionByName(count_grams(labelled(deltas), times=col("times")))
    ).filter("freq > 0")


def adapt_and_publish(
    samples: DataFrame,
    texts: DataFrame,
    output: str,
    passes: int = 3,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Adapt profiles to unlabelled texts by self-training, and publish the final profiles to a new folder.

    Each pass relabels all texts and trains on the samples plus the confidently labelled texts. The texts are
    materialized once. Few labels change after the first pass, so later passes materialize only labels and update the
    counts incrementally for relabelled texts. Returns each `text_id` with its `first_lang` (before adaptation),
    `final_lang` and `final_prob`.
    """

    def predict(df: DataFrame, counts: DataFrame, *extra_columns: str) -> DataFrame:
        pseudo_label = when(col("best.prob") >= min_confidence, col("best.lang")).alias(
            "new"
        )
        scored = LanguageDetector(_prune_counts(counts)).best(
            df.select("text_id", "text"), "text"
        )
        return materialize(
            scored.select(
                "text_id", *extra_columns, "best.lang", "best.prob", pseudo_label
            ),
            "labels",
        )

    counts = materialize(count_grams(labelled(samples)), "counts")
    labels = initial_labels = predict(
        deduplicate_by_id(texts.select("text_id", "text"), "text_id"), counts, "text"
    )
    relabelled = initial_labels.withColumn("old", lit(None).cast("string"))
    for _ in range(passes):
        counts = materialize(_apply_label_changes(counts, relabelled), "counts")
        previous_labels = labels.selectExpr("text_id", "new AS old")
        labels = predict(initial_labels, counts)
        changes = (
            labels.select("text_id", "new")
            .join(previous_labels, "text_id")
            .filter("new IS DISTINCT FROM old")
        )
        relabelled = initial_labels.select("text_id", "text").join(
            materialize(changes, "changes"), "text_id"
        )
    publish_profiles(_prune_counts(counts), output)
    final_labels = labels.selectExpr(
        "text_id", "lang AS final_lang", "prob AS final_prob"
    )
    return initial_labels.selectExpr("text_id", "lang AS first_lang").join(
        final_labels, "text_id"
    )


def confusion_matrix(samples: DataFrame) -> DataFrame:
    """Train on four folds and test on the fifth, returning `samples` and `share` per true `lang` and `predicted`."""
    samples = labelled(samples)
    is_test = assign_fold("sample_id") == 0
    predictions = LanguageDetector(train_profiles(samples.filter(~is_test))).best(
        samples.filter(is_test), "text"
    )
    cells = predictions.groupBy(
        "lang", coalesce("best.lang", lit(UNDETERMINED)).alias("predicted")
    ).count()
    test_counts = (
        samples.filter(is_test).groupBy("lang").agg(count("*").alias("tested"))
    )
    return cells.join(test_counts, "lang").select(
        "lang",
        "predicted",
        col("count").alias("samples"),
        (col("count") / col("tested")).alias("share"),
    )


def cross_validate_pruning(
    samples: DataFrame, divisors: Sequence[int] = DIVISORS
) -> DataFrame:
    """Return `profile_rows`, `tested`, `correct` and `accuracy` per `fold` and pruning threshold (1 / `divisor`).

    N-grams are counted once, grouped by fold. Each profile set is a sum of those counts, and all sets are evaluated in
    a single pass.
    """
    samples = labelled(samples).withColumn("fold", assign_fold("sample_id"))
    fold_counts = count_grams(samples, ["fold", "lang"])
    other_folds = explode(array_remove(lit(list(range(FOLDS))), col("fold")))
    counts = materialize(
        sum_counts(fold_counts.withColumn("fold", other_folds), ["fold", "lang"]),
        "counts",
    )

    divisor = explode(lit(list(divisors)))
    variant = concat_ws("/", "divisor", "fold")
    candidates = counts.join(
        gram_totals(counts, ["fold", "lang"]), ["fold", "lang"]
    ).withColumn("divisor", divisor)
    profiles = profile_rows(
        candidates.filter(exceeds_share(1, col("divisor")))
    ).withColumn("variant", variant)

    predictions = LanguageDetector(profiles).best(
        samples.withColumn("divisor", divisor), "text", variant=variant
    )
    results = predictions.groupBy("divisor", "fold").agg(
        count("*").alias("tested"),
        count_if(col("best.lang") == col("lang")).alias("correct"),
    )
    profile_sizes = profiles.groupBy("divisor", "fold").agg(
        count("*").alias("profile_rows")
    )
    accuracy = (col("correct") / col("tested")).alias("accuracy")
    joined = results.join(profile_sizes, ["divisor", "fold"], "left").fillna(
        0, subset=["profile_rows"]
    )
    return joined.select(
        "divisor", "fold", "profile_rows", "tested", "correct", accuracy
    )
