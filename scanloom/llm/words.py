"""Tokenize batches of texts, with dictionary encoding so that expensive work runs once per distinct word."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scanloom.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    mix_hash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE, LINE_FEED = ord(" "), ord("\n")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text `i` consists of the words `vocabulary[codes[borders[i]:borders[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    borders: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.borders)

    @property
    def owners(self) -> np.ndarray:
        return sizes_to_segment_ids(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the texts."""
        return hash_strings(self.vocabulary)[self.codes]

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its vocabulary entry's slice of `values`. Return the result and per-text offsets."""
        sizes = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], sizes)],
            sizes_to_offsets(sizes)[self.borders],
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def to_code_points(words: pa.Array, separator: str) -> np.ndarray:
    """Join the words with `separator` and return the Unicode code points."""
    return np.frombuffer(
        separator.join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on `WHITE_SPACE` without normalising the tokens. A null text has no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if is_non_empty.all() else tokens.filter(is_non_empty)
    ).dictionary_encode()
    sizes = segment_sums(is_non_empty, token_lists.offsets.to_numpy())
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
    )


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, then apply `tokenize_whitespace`."""
    return tokenize_whitespace(pc.ascii_lower(texts))


def tokenize_by_category(texts: pa.Array, categories: str = "LMN") -> TokenizedTexts:
    """Extract lowercased runs of characters in the given Unicode categories: by default letters, marks and numbers."""
    tokenized = tokenize_whitespace(texts)
    code_points = to_code_points(pc.utf8_lower(tokenized.vocabulary), "\n")
    distinct_points = np.flatnonzero(np.bincount(code_points))
    allowed_points = [
        point
        for point in distinct_points
        if point == LINE_FEED or unicodedata.category(chr(point))[0] in categories
    ]
    translation_table = np.full(distinct_points.max(initial=0) + 1, SPACE, "<u4")
    translation_table[allowed_points] = allowed_points
    cleaned_vocabulary = pc.split_pattern(
        pa.array([translation_table[code_points].tobytes().decode("utf-32-le")]), "\n"
    ).flatten()
    subtokens = tokenize_whitespace(cleaned_vocabulary)
    return TokenizedTexts(
        subtokens.vocabulary, *tokenized.expand(subtokens.codes, subtokens.borders)
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, and the n-gram count per text.

    A non-empty text with fewer than `n` words yields a single n-gram of all its words.
    """
    sizes = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(sizes, n))
    padded = np.zeros(padded_offsets[-1] + n, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], sizes)] = hashes
    ngram_hashes = padded[:-n].copy()
    for shift in range(1, n):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += padded[shift : shift - n]
    counts = np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0)
    return mix_hash64(ngram_hashes[concat_ranges(padded_offsets[:-1], counts)]), counts
