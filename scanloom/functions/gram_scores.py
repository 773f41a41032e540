"""Score one Arrow batch of texts against language profiles, inside a task.

Scores are added up level by level, from grams to positions, words and texts, and each distinct gram, trigram and word
of the batch is looked at once. Languages take turns, so memory doesn't grow with their number.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WEIGHT_SCALE = 1_000_000
NEGLIGIBLE_PROBABILITY = 1e-12

_NO_MATCH = -1
_POINT_BITS = 21


def _to_code_points(strings: pa.Array, separator: str = "") -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string())),
        separator,
    )
    return np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.int32)


def _pack_trigrams(points: np.ndarray) -> np.ndarray:
    """The three code points that start at each position, as one integer."""
    packed = points[:-2].astype(np.int64)
    for following in (points[1:-1], points[2:]):
        packed <<= _POINT_BITS
        packed |= following
    return packed


def pack_profiles(weights: pa.Table) -> pa.Table:
    """One row per variant and language, in the order of labels, with lists of its packed grams and their weights."""
    padded = _to_code_points(pc.utf8_rpad(weights["gram"], 3, "\x00").combine_chunks())
    packed = weights.append_column("packed", pa.array(_pack_trigrams(padded)[::3]))
    profiles = packed.group_by(["variant", "lang", "code"]).aggregate(
        [("packed", "list"), ("weight", "list")]
    )
    return profiles.sort_by("lang")


def _score_texts(
    texts: pa.Array, profiles: pa.Table, is_letter: np.ndarray
) -> np.ndarray:
    """The score of each text under each profile, or `_NO_MATCH`."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    vocabulary = pieces.flatten().dictionary_encode()
    occurrences = vocabulary.indices.to_numpy().astype(np.intp)
    text_starts = pieces.offsets.to_numpy()[:-1]
    widths = pc.utf8_length(vocabulary.dictionary).to_numpy() + 1
    word_ends = np.cumsum(widths) - 1

    spaced = np.pad(
        _to_code_points(vocabulary.dictionary, " "), (1, 2), constant_values=ord(" ")
    )
    spaced[~is_letter[spaced]] = ord(" ")
    trigram_at, trigrams = pd.factorize(_pack_trigrams(spaced), size_hint=len(widths))
    # A position's grams are its trigram's prefixes. Those that are no grams of one word match no profile.
    prefixes = [trigrams >> cut << cut for cut in (0, _POINT_BITS, 2 * _POINT_BITS)]
    gram_ids, grams = pd.factorize(np.concatenate(prefixes))
    known = pd.Index(grams)
    by_position = np.empty(len(trigram_at), np.int64)
    by_occurrence = np.empty(len(occurrences), np.int64)

    def text_sums(slots: np.ndarray, weights: np.ndarray | int) -> np.ndarray:
        # The extra slot takes the profile's grams that the batch lacks, whose index is -1.
        by_gram = np.zeros(len(grams) + 1, np.int64)
        by_gram[slots] = weights
        by_trigram = by_gram[gram_ids].reshape(3, -1).sum(axis=0)
        running = by_trigram.take(trigram_at, out=by_position, mode="clip").cumsum(
            out=by_position
        )
        by_word = np.diff(running[word_ends], prepend=0)
        return np.add.reduceat(
            by_word.take(occurrences, out=by_occurrence, mode="clip"), text_starts
        )

    scores = np.empty((len(texts), len(profiles)), np.int64)
    for index, (packed, listed) in enumerate(
        zip(profiles["packed_list"], profiles["weight_list"], strict=True)
    ):
        slots, weights = (
            known.get_indexer(packed.values.to_numpy()),
            listed.values.to_numpy(),
        )
        sums = text_sums(slots, weights)
        scores[:, index] = np.where(
            sums if weights.all() else text_sums(slots, 1), sums, _NO_MATCH
        )
    return scores


def rank_texts(
    texts: pa.Array,
    profiles: pa.Table,
    is_letter: np.ndarray,
    min_probability: float,
    best_only: bool,
) -> pa.ListArray:
    """Each text's `lang`, `code`, `score` and `prob` under the packed profiles that match it, best first."""
    scores = _score_texts(texts, profiles, is_letter)
    order = np.argsort(-scores, axis=1, kind="stable")
    ranked = np.take_along_axis(scores, order, axis=1)
    odds = np.exp((ranked - ranked[:, :1]) / WEIGHT_SCALE) * (ranked != _NO_MATCH)
    probabilities = odds / odds.sum(axis=1, keepdims=True).clip(min=1)
    probabilities[probabilities < NEGLIGIBLE_PROBABILITY] = 0
    kept = (ranked != _NO_MATCH) & (probabilities >= min_probability)
    kept[:, 1:] &= not best_only
    fields = {
        name: profiles[name].combine_chunks().take(order[kept])
        for name in ("lang", "code")
    }
    fields |= {"score": ranked[kept], "prob": probabilities[kept]}
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(kept.sum(axis=1))).astype(np.int32), entries
    )
