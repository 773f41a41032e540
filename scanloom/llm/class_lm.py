"""Score documents with a class-based n-gram language model (Brown et al., 1992) trained on the corpus."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    log10,
    posexplode,
    struct,
    udf,
    when,
)

from scanloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    sizes_to_segment_ids,
    lookup_sorted,
    segment_sums,
    split_batches,
    count_values,
)
from scanloom.llm.frames import materialize, materialize_with_metrics, select_texts
from scanloom.llm.word_classes import (
    END,
    FIRST_WORD_ID,
    RARE,
    compute_class_gains,
    run_exchange_clustering,
)
from scanloom.llm.words import hash_strings, tokenize_lowercase

# Additive smoothing constant, applied to every token including the unknown-word token.
PSEUDO_COUNT = 0.5
MAX_CELLS = 1 << 24
ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, tokens binary, rare_words array<bigint>"
)
SUMS_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, bonus double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. All counts are computed over the full training set.

    Exchange clustering assigns the `core_words` most frequent words to `classes` classes in up to `max_sweeps` sweeps.
    Every other word seen at least `min_count` times is assigned its best class in parallel, unless `clustered_words`
    caps the total. The remaining words share one class but keep their own counts. Counts and classes are broadcast for
    up to `broadcast_words` words and joined for the rest; this only affects the query plan.
    """

    order: int = 3
    classes: int = 48
    core_words: int = 1_000
    clustered_words: int | None = None
    min_count: int = 5
    max_sweeps: int = 6
    broadcast_words: int = 500_000

    def __post_init__(self):
        if self.order < 1 or self.classes <= FIRST_WORD_ID:
            raise ValueError(
                f"The order must be at least 1, and there must be more than {FIRST_WORD_ID} classes"
            )
        num_clustered = (
            self.core_words if self.clustered_words is None else self.clustered_words
        )
        if not self.core_words <= num_clustered <= self.broadcast_words:
            raise ValueError(
                "Core words must be among the clustered words, and those among the broadcast ones"
            )
        if max(self.classes**self.order, self.core_words**2) > MAX_CELLS:
            raise ValueError(
                f"These settings need a table of more than {MAX_CELLS} counts in each task"
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words by 64-bit hash. End-of-text tokens are counted under a null word."""
    for batch in split_batches(batches, limit=8 << 20):
        words = tokenize_lowercase(batch["text"])
        hashes = hash_strings(words.vocabulary).view(np.int64)
        yield pa.record_batch({"word": hashes, "count": np.bincount(words.codes)})
        yield pa.record_batch(
            {"word": pa.nulls(1, pa.int64()), "count": [batch.num_rows]}
        )


def _split_vocabulary(vocabulary: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Split the vocabulary into at most `limit` top words, by descending count, and a DataFrame of the rest.

    The count histogram is safe to collect because N tokens have fewer than sqrt(2N) distinct counts.
    """
    words = vocabulary.filter(col("word").isNotNull())
    histogram = (
        words.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    tail_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    is_frequent = col("count") > int(tail_counts.max(initial=0))
    head = (
        words.filter(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return head, words.filter(~is_frequent)


def _encode_texts(texts: DataFrame, frequent_words: np.ndarray) -> DataFrame:
    """Materialize texts as token ids to avoid retokenizing. Tail words become `RARE` and are listed in `rare_words`."""
    order = np.argsort(frequent_words)
    sorted_words = frequent_words[order]
    token_ids = np.append(FIRST_WORD_ID + order, RARE).astype(np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_lowercase(batch["text"])
            hashes = hash_strings(words.vocabulary).view(np.int64)
            tokens = token_ids[lookup_sorted(sorted_words, hashes)][words.codes]
            is_rare = tokens == RARE
            encoded = to_binary_array(
                np.insert(tokens, words.borders[1:], END),
                sizes_to_offsets(words.sizes + 1),
            )
            rare_words = to_list_array(
                hashes[words.codes[is_rare]],
                sizes_to_offsets(segment_sums(is_rare, words.borders)),
            )
            yield batch.drop_columns("text").append_column(
                "tokens", encoded
            ).append_column("rare_words", rare_words)

    return materialize(texts.mapInArrow(encode, ENCODED_SCHEMA), "tokens", number="row")


def _grams(symbols: np.ndarray, base: int, order: int) -> np.ndarray:
    """Encode the n-gram ending at each symbol as an integer in `base`. Context resets to `END` at text boundaries."""
    ngrams = symbols.astype(np.int64)
    previous = symbols
    has_context = np.roll(symbols, 1) != END
    for distance in range(1, order):
        previous = np.roll(previous, 1) * has_context
        ngrams += previous * base**distance
    return ngrams


def _count_cells(
    train_df: DataFrame, size: int, tokens_to_cells: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Map tokens to cell indices below `size` and count each cell, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in split_batches(batches, "tokens"):
            np.add.at(counts, tokens_to_cells(batch["tokens"]), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = train_df.select("tokens").mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    return partial_counts.groupBy("cell").agg(F.sum("count").alias("count"))


def _count_ngrams(
    train_df: DataFrame, kind: np.dtype, symbols: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Map the training tokens to `symbols` and return their n-gram counts as an array with `order` dimensions."""

    def encode_ngrams(tokens: pa.Array) -> np.ndarray:
        return _grams(symbols[from_binary_array(tokens, kind)[0]], base, order)

    cells = _count_cells(train_df, base**order, encode_ngrams).toArrow()
    return np.bincount(
        cells["cell"].to_numpy(), cells["count"].to_numpy(), base**order
    ).reshape((base,) * order)


def _find_best_class(class_bigrams: np.ndarray, neighbour_counts: np.ndarray) -> int:
    """Return the best class for a word currently in `RARE`, given its left and then right neighbour class counts."""
    left_counts, right_counts = neighbour_counts.reshape(2, len(class_bigrams))
    remaining_bigrams = class_bigrams.copy()
    remaining_bigrams[:, RARE] -= left_counts
    remaining_bigrams[RARE] -= right_counts
    return int(
        compute_class_gains(remaining_bigrams, left_counts, right_counts).argmax()
    )


def _assign_frequent_word_classes(
    train_df: DataFrame,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    token_range: range,
) -> DataFrame:
    """Return the best `class` for each `word` in a range of token ids."""
    num_classes = len(class_bigrams)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens", limit=8 << 20):
            tokens, _ = from_binary_array(batch["tokens"], np.int32)
            idx = np.flatnonzero(
                (tokens >= token_range.start) & (tokens < token_range.stop)
            )
            offsets = tokens[idx].astype(np.int64) * (2 * num_classes)
            cells, counts = count_values(
                np.append(
                    offsets + classes[tokens[idx - 1]],
                    offsets + num_classes + classes[tokens[idx + 1]],
                )
            )
            words, bins = np.divmod(cells, 2 * num_classes)
            yield pa.record_batch({"word": words, "place": bins, "count": counts})

    @udf("int", useArrow=True)
    def best_class_udf(bins, counts):
        return _find_best_class(
            class_bigrams, np.bincount(bins, counts, 2 * num_classes)
        )

    cells = train_df.select("tokens").mapInArrow(
        count_neighbours, "word bigint, place bigint, count bigint"
    )
    cells = cells.groupBy("word", "place").agg(F.sum("count").alias("count"))
    contexts = cells.groupBy("word").agg(
        collect_list(struct("place", "count")).alias("seen")
    )
    return contexts.withColumn(
        "class", best_class_udf("seen.place", "seen.count")
    ).drop("seen")


def _assign_tail_word_classes(
    train_df: DataFrame,
    classes: np.ndarray,
    class_bigrams: np.ndarray,
    tail_words: DataFrame,
) -> DataFrame:
    """Add a `class` column with the best class for each tail word.

    These words are too rare to benefit from pre-aggregation, so each occurrence is one row with both its neighbours.
    """
    num_classes = len(class_bigrams)

    def extract_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens"):
            tokens, _ = from_binary_array(batch["tokens"], np.int32)
            idx = np.flatnonzero(tokens == RARE)
            neighbour_pairs = (
                classes[tokens[idx - 1]] * num_classes + classes[tokens[idx + 1]]
            )
            yield pa.record_batch(
                {
                    "word": from_list_array(batch["rare_words"])[0],
                    "around": neighbour_pairs,
                }
            )

    @udf("int", useArrow=True)
    def best_class_udf(neighbour_pairs):
        left, right = np.divmod(neighbour_pairs, num_classes)
        return _find_best_class(
            class_bigrams,
            np.bincount(
                np.append(left, num_classes + right), minlength=2 * num_classes
            ),
        )

    occurrences = train_df.select("tokens", "rare_words").mapInArrow(
        extract_neighbours, "word bigint, around int"
    )
    contexts = (
        occurrences.join(tail_words, "word")
        .groupBy(*tail_words.columns)
        .agg(collect_list("around").alias("around"))
    )
    return contexts.withColumn("class", best_class_udf("around")).drop("around")


def _cluster_words(
    train_df: DataFrame,
    counts: np.ndarray,
    tail: DataFrame,
    eligible: int,
    settings: ModelSettings,
) -> tuple[np.ndarray, DataFrame]:
    """Return the class of each token id, and `tail` with `class` set for any of the `eligible` words it contains."""
    num_words = (
        eligible
        if settings.clustered_words is None
        else min(eligible, settings.clustered_words)
    )
    clustered_end = min(FIRST_WORD_ID + num_words, len(counts))
    core_end = min(clustered_end, FIRST_WORD_ID + settings.core_words)
    classes = np.full(len(counts), RARE, np.int32)
    tail_classes = tail.withColumn("class", lit(None).cast("int"))
    classes[:core_end] = np.arange(core_end)
    bigrams = _count_ngrams(train_df, np.int32, classes, core_end, 2)
    classes[:core_end], class_bigrams = run_exchange_clustering(
        bigrams, settings.classes, settings.max_sweeps
    )
    if settings.clustered_words is None and FIRST_WORD_ID + eligible > clustered_end:
        is_eligible = col("count") >= settings.min_count
        assigned_tail = materialize(
            _assign_tail_word_classes(
                train_df, classes, class_bigrams, tail.filter(is_eligible)
            ),
            "classes",
        )
        tail_classes = tail_classes.filter(~is_eligible).unionByName(assigned_tail)
    if core_end < clustered_end:
        assignments = _assign_frequent_word_classes(
            train_df, classes, class_bigrams, range(core_end, clustered_end)
        ).toArrow()
        classes[assignments["word"].to_numpy()] = assignments["class"].to_numpy()
    return classes, tail_classes


def _map_tokens_to_classes(
    encoded: DataFrame, classes: np.ndarray, counts: np.ndarray, tail: DataFrame
) -> DataFrame:
    """Materialize each text's unigram sums, with its `tokens` replaced by class ids in the dtype of `classes`.

    A single join looks up both the count and the class of each tail word. Texts are shuffled only as class ids.
    """
    bonuses = np.log10(1 + counts / PSEUDO_COUNT)
    class_dtype = classes.dtype

    def map_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens"):
            tokens, sizes = from_binary_array(batch["tokens"], np.int32)
            offsets = sizes_to_offsets(sizes)
            token_bonuses = bonuses[tokens]
            columns = {
                "n_tokens": sizes,
                "n_known": segment_sums(token_bonuses > 0, offsets),
                "bonus": np.bincount(sizes_to_segment_ids(sizes), token_bonuses),
                "tokens": to_binary_array(classes[tokens], offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("row", "doc_id", "held_out")} | columns
            )

    def fill_tail_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens"):
            tokens, sizes = from_binary_array(batch["tokens"], class_dtype)
            (positions, updates_per_text), is_rare, tokens = (
                from_list_array(batch["at"]),
                tokens == RARE,
                tokens.copy(),
            )
            # If any tail word has a class, all frequent words do too, so the remaining `RARE` tokens are tail words.
            rare_offsets = np.repeat(
                sizes_to_offsets(segment_sums(is_rare, sizes_to_offsets(sizes)))[:-1],
                updates_per_text,
            )
            tokens[np.flatnonzero(is_rare)[rare_offsets + positions]] = from_list_array(
                batch["class"]
            )[0]
            passthrough = batch.drop_columns(["tokens", "at", "class"])
            yield passthrough.append_column(
                "tokens", to_binary_array(tokens, sizes_to_offsets(sizes))
            )

    has_class = col("class").isNotNull()
    known_words = encoded.select(
        "row", posexplode("rare_words").alias("at", "word")
    ).join(tail, "word")
    known_words = known_words.select(
        "row", "count", "class", when(has_class, col("at")).alias("at")
    )
    # The join spreads a text's words across all partitions, so partial aggregation would only widen the shuffled rows.
    by_text = known_words.repartition("row").groupBy("row")
    tail_stats = by_text.agg(
        count("*").alias("rare_known"),
        F.sum(log10(1 + col("count") / PSEUDO_COUNT)).alias("rare_bonus"),
        collect_list(when(has_class, struct("at", "class"))).alias("moved"),
    )
    texts = encoded.drop("rare_words").mapInArrow(
        map_frequent_tokens, f"row bigint, {SUMS_SCHEMA}, tokens binary"
    )
    joined = texts.join(tail_stats, "row", "left").select(
        *("doc_id", "held_out", "n_tokens"),
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (col("bonus") + coalesce("rare_bonus", lit(0))).alias("bonus"),
        "tokens",
        *(
            coalesce(col(f"moved.{name}"), array()).alias(name)
            for name in ("at", "class")
        ),
    )
    return materialize(
        joined.mapInArrow(fill_tail_classes, f"{SUMS_SCHEMA}, tokens binary"),
        "class-tokens",
    )


def smooth_transitions(
    ngram_counts: np.ndarray, unigram_probs: np.ndarray
) -> np.ndarray:
    """Estimate P(class | previous classes), interpolating each order with the next lower one, down to `unigram_probs`.

    The smoothing strength of each order is chosen to maximize the leave-one-out likelihood.
    """
    if ngram_counts.ndim == 1:
        return unigram_probs
    lower_order = np.broadcast_to(
        smooth_transitions(ngram_counts.sum(axis=0), unigram_probs), ngram_counts.shape
    )
    context_counts = np.broadcast_to(
        ngram_counts.sum(axis=-1, keepdims=True), ngram_counts.shape
    )
    seen = ngram_counts > 0
    counts = ngram_counts[seen]
    priors = lower_order[seen]
    totals = context_counts[seen]

    def leave_one_out_log_likelihood(strength: float) -> float:
        return (
            counts * np.log((counts - 1 + strength * priors) / (totals - 1 + strength))
        ).sum()

    strength = max(2.0 ** np.arange(20), key=leave_one_out_log_likelihood)
    return (ngram_counts + strength * lower_order) / (context_counts + strength)


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows that aren't `held_out`, then score the full text of every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. Return `doc_id`,
    `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, `base_score`, `score` and `perplexity`.
    `base_score` is the log10 probability under a unigram model with add-0.5 smoothing and one unknown-word token.
    `score` is the log10 probability under P(class | previous classes) * P(word | class), where P(word | class) is the
    word's share of its class's unigram mass.

    The vocabulary can be any size. Frequent words are looked up map-side, so only rare words are joined and the join
    has no hot keys.

    A null or empty text has only the end-of-text token. A null `held_out` is treated as false. Without training rows,
    every score is 0. Duplicate rows and rows with a null id are trained on and scored normally. Other columns are
    ignored.
    """
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    is_train = ~col("held_out")
    word_counts = (
        texts.filter(is_train)
        .select("text")
        .mapInArrow(_count_words, "word bigint, count bigint")
    )
    vocabulary, metrics = materialize_with_metrics(
        word_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "vocabulary",
        tokens=F.sum("count"),
        distinct=count("*"),
        ends=F.sum(when(col("word").isNull(), col("count"))),
        eligible=count_if(
            col("word").isNotNull() & (col("count") >= settings.min_count)
        ),
    )
    head, tail = _split_vocabulary(vocabulary, settings.broadcast_words)
    counts = np.append([metrics["ends"], 0], head["count"].to_numpy())
    encoded = _encode_texts(texts, head["word"].to_numpy())

    classes, tail = _cluster_words(
        encoded.filter(is_train), counts, tail, metrics["eligible"], settings
    )
    total_mass = metrics["tokens"] + PSEUDO_COUNT * (metrics["distinct"] + 1)
    class_masses = np.bincount(classes, counts + PSEUDO_COUNT, settings.classes)
    for class_id, tail_mass in (
        tail.dropna().groupBy("class").agg(F.sum(col("count") + PSEUDO_COUNT)).collect()
    ):
        class_masses[class_id] += tail_mass
    class_masses[RARE] = max(
        PSEUDO_COUNT, total_mass - class_masses.sum() + class_masses[RARE]
    )

    class_dtype = np.min_scalar_type(settings.classes - 1)
    symbols = np.arange(settings.classes, dtype=np.int32)
    class_tokens = _map_tokens_to_classes(
        encoded, classes.astype(class_dtype), counts, tail
    )
    ngram_counts = _count_ngrams(
        class_tokens.filter(is_train),
        class_dtype,
        symbols,
        settings.classes,
        settings.order,
    )
    transitions = smooth_transitions(ngram_counts, class_masses / total_mass)
    log_ratios = np.log10(
        np.divide(
            transitions * total_mass,
            class_masses,
            out=np.ones(ngram_counts.shape),
            where=class_masses > 0,
        )
    ).ravel()

    def score_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "tokens", limit=1 << 19):
            tokens, sizes = from_binary_array(batch["tokens"], class_dtype)
            scores = np.bincount(
                sizes_to_segment_ids(sizes),
                log_ratios[_grams(symbols[tokens], settings.classes, settings.order)],
            )
            yield batch.drop_columns("tokens").append_column(
                "context", pa.array(scores)
            )

    base_score = col("n_tokens") * math.log10(PSEUDO_COUNT / total_mass) + col("bonus")
    return class_tokens.mapInArrow(
        score_context, f"{SUMS_SCHEMA}, context double"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(metrics["tokens"]).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + col("context")).alias("score"),
        F.pow(10.0, -(base_score + col("context")) / col("n_tokens")).alias(
            "perplexity"
        ),
    )
