"""Tokenize documents and split the token IDs into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from scanloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    split_batches,
)
from scanloom.llm.frames import select_texts
from scanloom.llm.words import WHITE_SPACE, tokenize_whitespace

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
WORDS_PER_LINE = 100
TOKENIZER_CALL_BYTES = 32 << 10
BATCH_BYTES = 6 << 20
MAX_CACHE_BYTES = 64 << 20


def _normalise_words(words: pa.Array) -> pa.Array:
    """Normalise "Word," to "word ," to greatly reduce the number of distinct words.

    Only alphabetic words with at most one trailing period or comma are changed.
    """
    stripped = pc.ascii_rtrim(words, ".,")
    punctuation_counts = pc.subtract(
        pc.binary_length(words), pc.binary_length(stripped)
    )
    normalised = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.and_(pc.utf8_is_alpha(stripped), pc.less_equal(punctuation_counts, 1)),
        normalised,
        words,
    )


class _Encoder:
    """Encodes texts. With `by_word`, encodes word by word using a cache that is cleared above `MAX_CACHE_BYTES`."""

    def __init__(self, definition: str, by_word: bool):
        # Spark already runs one task per core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.borders = (
            pa.array([], pa.string()),
            np.empty(0, TOKEN_ID_DTYPE),
            np.zeros(1, np.int64),
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, TOKEN_ID_DTYPE)], []
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), TOKENIZER_CALL_BYTES
        ):
            encodings = self.tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    TOKEN_ID_DTYPE,
                )
            )
            sizes.extend(map(len, encodings))
        return np.concatenate(ids), sizes_to_offsets(sizes)

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in bulk, recovering word boundaries from end-of-word tokens."""
        lines = to_list_array(
            words, np.append(np.arange(0, len(words), WORDS_PER_LINE), len(words))
        )
        ids, _ = self._encode_each(pc.binary_join(lines, " "))
        word_ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (
            (ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes + self.ids.nbytes + self.borders.nbytes > MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_cache_miss & is_alpha, self._encode_letters),
            (is_cache_miss & ~is_alpha, self._encode_each),
        ):
            cache_indices[mask] = len(self.words) + np.arange(mask.sum())
            ids, offsets = encode(words.filter(mask))
            self.words = pa.concat_arrays([self.words, words.filter(mask)])
            self.ids, self.borders = np.append(self.ids, ids), np.append(
                self.borders, offsets[1:] + len(self.ids)
            )
        sizes = self.borders[cache_indices + 1] - self.borders[cache_indices]
        return self.ids[
            concat_ranges(self.borders[cache_indices], sizes)
        ], sizes_to_offsets(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self.by_word:
            return self._encode_each(texts)
        words = tokenize_whitespace(texts)
        word_parts = tokenize_whitespace(
            _normalise_words(words.vocabulary.cast(pa.string()))
        )
        return words.expand(
            *word_parts.expand(*self._encode_words(word_parts.vocabulary))
        )


def _validate_word_level_encoding(definition: str) -> None:
    sample_texts = pa.array(
        [f"One{space}more,{space * 2}2 it's END.{space}" for space in WHITE_SPACE]
    )
    full_text_ids, word_level_ids = (
        _Encoder(definition, by_word).encode(sample_texts)[0]
        for by_word in (False, True)
    )
    if not np.array_equal(full_text_ids, word_level_ids):
        raise ValueError(
            "This tokenizer heeds case or spacing, so it can't be applied word by word"
        )


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_token_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return `doc_id`, `piece`, `start`, `length` and `ids` (little-endian 32-bit) for each chunk of each document.

    Each document is encoded in full and terminated with `eos_token_id`. Only documents longer than `max_tokens` are
    split, and only the last chunk can be shorter than that. `tokenizer_file` is a local file in the `tokenizers`
    library's format, and is broadcast to the executors. For a tokenizer that ignores case, drops whitespace and splits
    words from punctuation, `by_word` gives the same IDs several times faster, since each worker caches encoded words.

    Null or empty text produces a single chunk containing only `eos_token_id`. Every row is chunked, including
    duplicates and rows with a null ID. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError(f"A piece must hold at least one token, not {max_tokens}")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word:
        _validate_word_level_encoding(definition)
    # Workers cache broadcast values across tasks, so later tasks reuse the encoder that the first task stores here.
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"], by_word
            )
        for batch in split_batches(batches, limit=BATCH_BYTES):
            ids, offsets = broadcast_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_tokens)
            doc_indices = sizes_to_segment_ids(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            chunk_lengths = np.minimum(
                max_tokens, doc_lengths[doc_indices] - chunk_indices * max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_tokens,
                    "length": chunk_lengths,
                    "ids": to_binary_array(ids, sizes_to_offsets(chunk_lengths)),
                }
            )

    return select_texts(docs_df).mapInArrow(tokenize_partition, CHUNK_SCHEMA)
