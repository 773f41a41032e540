"""Find training documents that contain benchmark items: retrieve candidates by BM25, then verify n-gram overlap."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    when,
    xxhash64,
)

from scanloom.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    sizes_to_segment_ids,
    lookup_sorted,
    concat_ranges,
    split_batches,
    count_values,
)
from scanloom.llm.block_max_wand import BlockMaxIndex
from scanloom.llm.frames import (
    MaterializedTable,
    join_documents,
    materialize,
    compute_salt,
    aggregate_with_salt,
    materialize_table,
    materialize_with_metrics,
    text_key,
    select_texts,
)
from scanloom.llm.words import hash_ngrams, tokenize_by_category

LEAK_FIELDS = ("item_id", "score", "question_overlap", "answer_overlap")
LEAK_SCHEMA = "doc_id bigint, text_key bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
# Scores and thresholds are summed in different orders; the tolerance keeps rounding error from dropping a candidate.
THRESHOLD_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and leak verification.

    Items are indexed as entries of up to `entry_words` words. Passages start every `stride` words and overlap by one
    entry length, so any copy of an entry fits within a single passage. A passage's query uses only the words in n-grams
    (n = `gram_words`) that also occur in some item. A leak may be scattered across a document as separate n-grams, so
    each entry's threshold is the weight of its lowest-scoring n-gram. This ensures every leaked item is retrieved.

    A word in an item is covered if it is part of an n-gram that also occurs in the document. An item has leaked if at
    least `min_words` of its words and `min_overlap` of its question or answer are covered. A shorter item must be fully
    covered, and an item shorter than one n-gram must match the entire document.
    """

    k1: float = 1.2
    b: float = 0.75
    entry_words: int = 32
    stride: int = 64
    gram_words: int = 5
    min_words: int = 8
    min_overlap: float = 0.5
    shard_words: int = 1_000_000


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into a `question` and an `answer`.

    The question ends at the last question mark. Items without one are treated as completion tasks and split in half.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    words = regexp_extract_all(text, lit(r"\s*\S+"), 0)
    first_half = concat_ws("", F.slice(words, 1, ceil(F.size(words) / 2).cast("int")))
    question = when(
        text.contains("?"), regexp_extract(text, r"(?s)^.*\?", 0)
    ).otherwise(first_half)
    with_question = benchmark.select(
        "item_id", text.alias("text"), question.alias("question")
    )
    return with_question.select(
        "item_id", "question", substr("text", length("question") + 1).alias("answer")
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(split_batches(batches, "question"), "answer"):
        tokenized = {
            name: tokenize_by_category(batch[name]) for name in ("question", "answer")
        }
        hashed = {
            name: to_list_array(words.hashes().view(np.int64), words.borders)
            for name, words in tokenized.items()
        }
        yield pa.record_batch({"item_id": batch["item_id"]} | hashed)


def _build_postings(
    items: DataFrame, num_entries: int, num_words: int, settings: LeakSettings
) -> DataFrame:
    """Compute the BM25 weight of each term in each entry, normalised by the entry's total weight."""
    exploded = items.select(
        "item",
        "entries",
        F.size("words").alias("size"),
        posexplode("words").alias("at", "term"),
    )
    part = floor(col("at") * col("entries") / col("size")).alias("part")
    counts = (
        exploded.groupBy("item", part, "term")
        .count()
        .withColumn("salt", compute_salt(items, "item"))
    )
    counts = counts.join(
        aggregate_with_salt(counts, ["term"], holders=(F.sum, lit(1))), ["term", "salt"]
    )

    entry_window = Window.partitionBy("item", "part")
    tf = col("count")
    idf = log1p((num_entries - col("holders") + 0.5) / (col("holders") + 0.5))
    length_ratio = F.sum(tf).over(entry_window) / (num_words / num_entries)
    weight = (
        idf
        * tf
        * (settings.k1 + 1)
        / (tf + settings.k1 * (1 - settings.b + settings.b * length_ratio))
    )
    impact = col("weight") / F.sum("weight").over(entry_window)
    return counts.withColumn("weight", weight).select(
        "item", "part", "term", impact.alias("impact")
    )


def _extract_ngram_spans(
    words: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, text index, start position and length of each n-gram from `hash_ngrams`."""
    ngrams, counts = hash_ngrams(words, offsets, ngram_size)
    text_indices = sizes_to_segment_ids(counts)
    return (
        ngrams,
        text_indices,
        concat_ranges(offsets[:-1], counts),
        np.minimum(np.diff(offsets), ngram_size)[text_indices],
    )


class _BenchmarkShard:
    """The index and item words for a size-bounded shard of the benchmark, which is sent to every task."""

    def __init__(self, items: pa.Table, postings: pa.Table, settings: LeakSettings):
        items = items.sort_by("item")
        words, sizes = from_list_array(items["words"])
        entry_counts = items["entries"].to_numpy()
        first_entries = sizes_to_offsets(entry_counts)[
            np.searchsorted(items["item"].to_numpy(), postings["item"].to_numpy())
        ]
        terms, parts, impacts = (
            postings[name].to_numpy() for name in ("term", "part", "impact")
        )
        self.item_of_entry = sizes_to_segment_ids(entry_counts)
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.view(np.uint64)
        self.borders = sizes_to_offsets(sizes)
        self.question_words = items["question_words"].to_numpy()
        self.settings = settings

        ngrams, item_indices, starts, lengths = _extract_ngram_spans(
            self.words, self.borders, settings.gram_words
        )
        midpoints = starts + lengths // 2 - self.borders[item_indices]
        ngram_entries = (
            sizes_to_offsets(entry_counts)[item_indices]
            + midpoints * entry_counts[item_indices] // sizes[item_indices]
        )
        terms = terms.view(np.uint64)
        entry_ids = first_entries + parts
        self.grams = np.unique(ngrams)
        self.item_grams = ngrams
        self.gram_borders = sizes_to_offsets(np.bincount(item_indices))
        self.thresholds = self._lightest_runs(
            BlockMaxIndex.build(terms, entry_ids, impacts),
            ngram_entries,
            starts,
            lengths,
        )
        # Scale impacts by their entry's threshold so that a single search threshold works for all entries.
        self.index = BlockMaxIndex.build(
            terms, entry_ids, impacts / self.thresholds[entry_ids]
        )

    def _lightest_runs(
        self,
        index: BlockMaxIndex,
        ngram_entries: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return each entry's minimum n-gram score. An n-gram belongs to the entry that contains its middle word."""
        packed_keys, _ = count_values(
            sizes_to_segment_ids(sizes) << 32
            | lookup_sorted(index.terms, self.words)[concat_ranges(starts, sizes)]
        )
        ngram_ids = packed_keys >> 32
        postings = lookup_sorted(
            index.postings,
            (packed_keys & 0xFFFFFFFF) * index.entries + ngram_entries[ngram_ids],
        )
        min_scores = np.ones(len(self.item_of_entry))
        np.minimum.at(
            min_scores,
            ngram_entries,
            np.bincount(ngram_ids, index.impacts[postings] * (postings >= 0)),
        )
        return min_scores

    def _query_terms(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the term id of each word in an n-gram shared with an item. Other words add no overlap and get -1."""
        ngrams, _, starts, sizes = _extract_ngram_spans(
            words, offsets, self.settings.gram_words
        )
        is_shared = lookup_sorted(self.grams, ngrams) >= 0
        in_shared_ngram = np.zeros(len(words), bool)
        terms = np.full(len(words), -1)
        in_shared_ngram[concat_ranges(starts[is_shared], sizes[is_shared])] = True
        terms[in_shared_ngram] = lookup_sorted(self.index.terms, words[in_shared_ngram])
        return terms

    def _passages(self, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, start and stop of each passage."""
        stride = self.settings.stride
        overlap = max(self.settings.entry_words, self.settings.gram_words)
        counts = np.maximum(1, -(-(np.diff(offsets) - overlap) // stride))
        text_indices = sizes_to_segment_ids(counts)
        starts = offsets[text_indices] + concat_ranges(0, counts) * stride
        return (
            text_indices,
            starts,
            np.minimum(starts + stride + overlap, offsets[text_indices + 1]),
        )

    def _queries(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build one query per passage, returning the text indices, the flattened distinct terms and their offsets."""
        text_indices, starts, stops = self._passages(offsets)
        known_positions = np.flatnonzero(terms >= 0)
        first, last = np.searchsorted(known_positions, (starts, stops))
        packed_keys, _ = count_values(
            sizes_to_segment_ids(last - first) << 32
            | terms[known_positions[concat_ranges(first, last - first)]]
        )
        return (
            text_indices,
            packed_keys & 0xFFFFFFFF,
            np.searchsorted(packed_keys, np.arange(len(starts) + 1) << 32),
        )

    def _retrieve(self, terms: np.ndarray, offsets: np.ndarray) -> dict[int, set[int]]:
        """Query the index with every passage and return the candidate items for each text."""
        text_indices, *queries = self._queries(terms, offsets)
        passages, entries, _ = self.index.search(*queries, 1 - THRESHOLD_TOLERANCE)
        candidates = {}
        for text_idx, item in zip(
            text_indices[passages].tolist(), self.item_of_entry[entries].tolist()
        ):
            candidates.setdefault(text_idx, set()).add(item)
        return candidates

    def _score(self, words: np.ndarray, item: int) -> float:
        """Return the highest normalised BM25 score of any passage, using all its words, against the item's entries."""
        index, (first, stop) = self.index, np.searchsorted(
            self.item_of_entry, (item, item + 1)
        )
        _, terms, offsets = self._queries(
            lookup_sorted(index.terms, words), np.array([0, len(words)])
        )
        lows, highs = np.searchsorted(
            index.postings,
            (terms * index.entries + first, terms * index.entries + stop),
        )
        postings = concat_ranges(lows, highs - lows)
        passages = np.repeat(sizes_to_segment_ids(np.diff(offsets)), highs - lows)
        entries = index.postings[postings] % index.entries
        _, pair_ids = np.unique(passages * index.entries + entries, return_inverse=True)
        return np.bincount(
            pair_ids, index.impacts[postings] * self.thresholds[entries]
        ).max()

    def _grams(self, words: np.ndarray) -> np.ndarray:
        return hash_ngrams(words, np.array([0, len(words)]), self.settings.gram_words)[
            0
        ]

    def _verify(self, words: np.ndarray, candidates: set[int]) -> Iterator[tuple]:
        """Yield each candidate item that has leaked into the text, with its score and question and answer overlaps."""
        settings = self.settings
        text_ngrams = np.sort(self._grams(words))
        for item in candidates:
            is_match = (
                lookup_sorted(
                    text_ngrams,
                    self.item_grams[
                        self.gram_borders[item] : self.gram_borders[item + 1]
                    ],
                )
                >= 0
            )
            size = self.borders[item + 1] - self.borders[item]
            covered = np.convolve(is_match, np.ones(min(settings.gram_words, size))) > 0
            if covered.sum() >= min(settings.min_words, size):
                overlaps = [
                    part.mean() if len(part) else 0.0
                    for part in np.split(covered, [self.question_words[item]])
                ]
                if max(overlaps) >= settings.min_overlap:
                    yield item, round(self._score(words, item), 9), *overlaps

    def find_leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_by_category(batch["text"])
            hashes = words.hashes()
            candidates = self._retrieve(
                self._query_terms(hashes, words.borders), words.borders
            )
            leaks = [
                (text_idx, *leak)
                for text_idx, items in candidates.items()
                for leak in self._verify(
                    hashes[words.borders[text_idx] : words.borders[text_idx + 1]], items
                )
            ]
            if leaks:
                text_indices, items, *metrics = map(np.array, zip(*leaks))
                columns = [
                    batch["doc_id"].take(text_indices),
                    batch["text_key"].take(text_indices),
                    self.item_ids.take(items),
                ]
                yield pa.record_batch(
                    [*columns, *metrics], names=["doc_id", "text_key", *LEAK_FIELDS]
                )


def _iter_benchmark_shards(
    benchmark: DataFrame, settings: LeakSettings
) -> Iterator[_BenchmarkShard]:
    """Index the benchmark with Spark and collect it in shards of about `shard_words`. BM25 statistics are global."""
    types = {"item_id": "bigint", "question": "string", "answer": "string"}
    distinct_items = benchmark.select(
        *(col(name).cast(dtype).alias(name) for name, dtype in types.items())
    ).distinct()
    hashed = distinct_items.mapInArrow(
        _hash_words, "item_id bigint, question array<bigint>, answer array<bigint>"
    )
    words = concat("question", "answer")
    items = hashed.filter(F.size(words) > 0).select(
        "item_id",
        words.alias("words"),
        F.size("question").alias("question_words"),
        ceil(F.size(words) / settings.entry_words).alias("entries"),
    )
    metric_exprs = {"entries": F.sum("entries"), "words": F.sum(F.size("words"))}
    items, metrics = materialize_with_metrics(
        items, "items", number="item", **metric_exprs
    )
    if not metrics["words"]:
        return
    postings = materialize(
        _build_postings(items, metrics["entries"], metrics["words"], settings),
        "postings",
    )
    num_shards = -(-metrics["words"] // settings.shard_words)
    item_shard = pmod(xxhash64("item"), lit(num_shards))
    for shard in range(num_shards):
        shard_tables = [
            table.filter(item_shard == shard).toArrow() for table in (items, postings)
        ]
        if shard_tables[0].num_rows:
            yield _BenchmarkShard(*shard_tables, settings)


def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> MaterializedTable:
    texts = select_texts(docs).withColumn("text_key", text_key())
    shard_leaks = (
        texts.mapInArrow(shard.find_leaks, LEAK_SCHEMA)
        for shard in _iter_benchmark_shards(benchmark, settings)
    )
    leak_dfs = [materialize(leaks, "leaks") for leaks in shard_leaks] or [
        docs.sparkSession.createDataFrame([], LEAK_SCHEMA)
    ]
    leaks = array_sort(collect_set(struct(*LEAK_FIELDS))).alias("leaks")
    return materialize_table(
        reduce(DataFrame.union, leak_dfs).groupBy("doc_id", "text_key").agg(leaks),
        "contaminated",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (each leaked item with its score and overlaps) for every row.

    `benchmark` must have an integer `item_id`, a `question` and an `answer`. Matching ignores case and punctuation.
    Each document passage is used as a query and retrieves every item that could pass verification; see `LeakSettings`.
    The search runs in the scan stage, once per index shard, and only leaks are shuffled.

    Null texts are treated as empty: an empty document is clean, an item without words matches nothing, and a missing
    answer has overlap 0. Duplicate items count once. Each row is evaluated on its own text, including duplicate rows
    and rows with a null id. Other columns are ignored.
    """
    with_leaks = join_documents(
        select_texts(docs),
        _find_leaks_by_document(docs, benchmark, settings).lookup,
        "left",
    )
    leaks = col("leaks")
    return with_leaks.select(
        "doc_id",
        leaks.isNotNull().alias("contaminated"),
        coalesce(leaks, array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    return join_documents(
        docs, _find_leaks_by_document(docs, benchmark, settings).lookup, "anti"
    )
