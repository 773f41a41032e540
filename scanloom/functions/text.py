"""Word tokenization, character n-grams and other text helpers."""

import string
import sys
from functools import cache

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    translate,
)

WHITE_SPACE = "".join(map(chr, range(0x21)))
GRAM_LENGTHS = (1, 2, 3)

# Word characters (Unicode letters and marks), for use inside a regex character class.
LETTER = r"\p{L}\p{M}"


@cache
def letter_table(context: SparkContext) -> np.ndarray:
    """Return a mask of the code points Spark matches as `LETTER`. Python and Arrow may use another Unicode version."""
    code_points = np.delete(
        np.arange(sys.maxunicode + 1, dtype="<u4"), np.s_[0xD800:0xE000]
    )
    non_letter_pattern = context._jvm.java.util.regex.Pattern.compile(f"[^{LETTER}]+")
    letters = non_letter_pattern.matcher(
        code_points.tobytes().decode("utf-32-le")
    ).replaceAll("")
    return (
        np.bincount(
            np.frombuffer(letters.encode("utf-32-le"), "<u4"),
            minlength=sys.maxunicode + 1,
        )
        > 0
    )


def as_column(value) -> Column:
    """Wrap a constant as a literal Column, so an option can be either a constant or a per-record expression."""
    return value if isinstance(value, Column) else lit(value)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing characters up to U+0020. Spark's `trim` would leave tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    return coalesce(~regexp_like(text, lit(r"[^\x00-\x20]")), lit(True))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_full_match(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of letters and marks, without case folding or normalization."""
    return regexp_extract_all(text, lit(f"[{LETTER}]+"), 0)


def count_letters(text: Column | str) -> Column:
    return F.length(regexp_replace(text, f"[^{LETTER}]+", ""))


def char_ngrams(word: Column | str, lengths: tuple[int, ...] = GRAM_LENGTHS) -> Column:
    """Return character n-grams of the given lengths for a word padded with a space on each side, except lone spaces.

    Words separated by single spaces yield the n-grams of each word. A lookahead finds them in one pass; taking
    substrings by position is quadratic in the word length.
    """
    padded = concat(lit(" "), word, lit(" "))
    patterns = {1: "([^ ])", 2: "(?=(..)).", 3: "(?=(.[^ ].))."}
    return concat(
        *(regexp_extract_all(padded, lit(patterns[length]), 1) for length in lengths)
    )
