"""Detect languages using multinomial naive Bayes over character n-grams (McCallum and Nigam, 1998).

A text's score for a language is the sum of its n-gram weights. Weights are integers, so scores are independent of
summation order and identical under both scoring strategies:

- Profiles of up to `MAX_BROADCAST_ROWS` rows are broadcast, and texts are scored map-side, with no shuffle.
- Larger profiles are joined to the n-grams of the distinct words, and the word scores are joined back to the texts.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    explode,
    floor,
    get,
    lit,
    log,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from scanloom.functions.gram_scores import (
    NEGLIGIBLE_PROBABILITY,
    WEIGHT_SCALE,
    pack_profiles,
    rank_texts,
)
from scanloom.functions.text import (
    LETTER,
    letter_table,
    is_full_match,
    char_ngrams,
    words,
)
from scanloom.operators.groups import join_lookup
from scanloom.scratch import materialize

# Relative frequency assumed for an n-gram that is missing from a language's profile.
SMOOTHING = 0.00005
MIN_PROBABILITY = 0.1
# At 16 bytes per row, this uses 32 MB in each Python worker.
MAX_BROADCAST_ROWS = 2_000_000

_CANDIDATES = "array<struct<lang:string,code:string,score:bigint,prob:double>>"
# The negated score comes first, so that sorting ranks by descending score and then by label.
_SCORES = "array<struct<cost:bigint,lang:string,code:string>>"


def gram_weight() -> Column:
    """Return a profile row's score contribution per n-gram occurrence. N-grams not in the profile contribute zero."""
    return floor(WEIGHT_SCALE * log(1 + col("freq") / col("total") / SMOOTHING) + 0.5)


class LanguageDetector:
    """Scores whole texts against a profile table. An instance can be reused across DataFrames.

    `codes` maps profile labels to OCR languages (`iso1`, `iso3`, `supported`). An optional `variant` column lets
    `profiles` hold multiple profile sets, with each text specifying which one to use.
    """

    def __init__(
        self,
        profiles: DataFrame,
        codes: DataFrame | None = None,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        variant = col("variant") if "variant" in profiles.columns else lit("")
        valid_df = profiles.filter(is_full_match("gram", f" ?[{LETTER}]+ ?"))
        weights = valid_df.select(
            variant.alias("variant"), "lang", "gram", gram_weight().alias("weight")
        )
        weights = weights.withColumn("code", lit(None).cast("string"))
        if codes is not None:
            weights = join_lookup(
                weights, col("lang"), codes.filter("supported"), "iso1", code="iso3"
            )
        arrow_weights = weights.limit(max_broadcast_rows + 1).toArrow()
        can_broadcast = arrow_weights.num_rows <= max_broadcast_rows
        sc = profiles.sparkSession.sparkContext
        self._shipped = (
            sc.broadcast((pack_profiles(arrow_weights), letter_table(sc)))
            if can_broadcast
            else None
        )
        self._weights = None if can_broadcast else materialize(weights, "weights")

    def candidates(
        self,
        df: DataFrame,
        text: Column | str,
        variant: Column | None = None,
        min_probability: float = 0.0,
        best_only: bool = False,
    ) -> DataFrame:
        """Add `candidates`: `lang`, `code`, `score` and `prob` for each language with a matching n-gram.

        Candidates are sorted by descending score, then by ascending label. `prob` is the softmax over all scores, and
        `code` is null unless OCR supports the language. All languages are scored before any candidates are filtered.
        """
        variant = lit("") if variant is None else variant
        if self._shipped is not None:
            return df.withColumn(
                "candidates",
                self._rank_in_place(min_probability, best_only)(text, variant),
            )
        ranked_df = self._join_scores(df, text, variant).withColumn(
            "_scores", sort_array("_scores")
        )
        filtered = F.filter(
            _with_probabilities(col("_scores")),
            lambda item: item["prob"] >= min_probability,
        )
        return ranked_df.withColumn(
            "candidates", F.slice(filtered, 1, 1) if best_only else filtered
        ).drop("_scores")

    def best(
        self,
        df: DataFrame,
        text: Column | str,
        output_col: str = "best",
        variant: Column | None = None,
    ) -> DataFrame:
        """Add the top-ranked candidate, regardless of OCR support, or null if no n-gram matches."""
        ranked_df = self.candidates(df, text, variant, best_only=True)
        return ranked_df.withColumn(output_col, get("candidates", 0)).drop("candidates")

    def detect(
        self,
        df: DataFrame,
        text: Column | str,
        min_probability: float = MIN_PROBABILITY,
    ) -> DataFrame:
        """Add `detected` and `prob` for the top OCR-supported candidate, and `top_lang` for the top candidate overall.

        Only candidates that meet `min_probability` are considered, and `detected` skips unsupported and unmapped
        ones. A text with no matching n-grams yields nulls rather than an error.
        """
        top_supported = F.expr(
            "get(filter(candidates, candidate -> candidate.code IS NOT NULL), 0)"
        )
        df = self.candidates(df, text, min_probability=min_probability).withColumn(
            "_best", top_supported
        )
        exprs = {
            "detected": "_best.code",
            "prob": "_best.prob",
            "top_lang": "get(candidates, 0).lang",
        }
        return df.withColumns(
            {name: F.expr(expr) for name, expr in exprs.items()}
        ).drop("candidates", "_best")

    def _rank_in_place(
        self, min_probability: float, best_only: bool
    ) -> Callable[..., Column]:
        broadcast_profiles = self._shipped

        def rank(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            packed_profiles, is_letter = broadcast_profiles.value
            for texts, variants in batches:
                indices, results = [], []
                for variant in variants.unique():
                    indices.append(pc.indices_nonzero(pc.equal(variants, variant)))
                    profiles = packed_profiles.filter(
                        pc.equal(packed_profiles["variant"], variant)
                    )
                    results.append(
                        rank_texts(
                            texts.take(indices[-1]),
                            profiles,
                            is_letter,
                            min_probability,
                            best_only,
                        )
                    )
                if results:
                    yield pa.concat_arrays(results).take(
                        pc.sort_indices(pa.concat_arrays(indices))
                    )

        # Mark the UDF non-deterministic so that the optimizer never duplicates it into a filter.
        return arrow_udf(rank, _CANDIDATES).asNondeterministic()

    def _join_scores(
        self, df: DataFrame, text: Column | str, variant: Column
    ) -> DataFrame:
        text_key = sha2(concat_ws("\x00", variant, text), 256)
        temp_columns = {
            "_text_key": text_key,
            "_text": concat(text),
            "_variant": variant,
        }
        keyed_df = materialize(df.withColumns(temp_columns), "texts")
        texts = keyed_df.select(
            "_text_key", "_text", col("_variant").alias("variant")
        ).dropDuplicates(["_text_key"])
        tokens = texts.select(
            "_text_key", "variant", explode(words("_text")).alias("word")
        )
        word_counts = materialize(
            tokens.groupBy("_text_key", "variant", "word").count(), "words"
        )

        ngrams = (
            word_counts.select("variant", "word")
            .distinct()
            .withColumn("gram", explode(char_ngrams("word")))
        )
        ngram_weights = ngrams.join(self._weights, ["variant", "gram"])
        word_scores = ngram_weights.groupBy("variant", "word", "lang", "code").agg(
            F.sum("weight").alias("weight")
        )
        lang_costs = (
            word_counts.join(word_scores, ["variant", "word"])
            .groupBy("_text_key", "lang", "code")
            .agg((-F.sum(col("count") * col("weight"))).alias("cost"))
        )
        scores = lang_costs.groupBy("_text_key").agg(
            collect_list(struct("cost", "lang", "code")).alias("_scores")
        )
        # Materialize the scores so that AQE can split skewed join partitions when a text is heavily duplicated.
        joined_df = keyed_df.join(materialize(scores, "scores"), "_text_key", "left")
        return joined_df.select(
            *df.columns, coalesce("_scores", array().cast(_SCORES)).alias("_scores")
        )


def _with_probabilities(sorted_scores: Column) -> Column:
    def exp_score(entry: Column) -> Column:
        return exp((get(sorted_scores, 0)["cost"] - entry["cost"]) / WEIGHT_SCALE)

    def build_candidate(entry: Column, exp_sum: Column) -> Column:
        raw_prob = exp_score(entry) / exp_sum
        prob = when(raw_prob >= NEGLIGIBLE_PROBABILITY, raw_prob).otherwise(0.0)
        labels = (entry[name].alias(name) for name in ("lang", "code"))
        return struct(*labels, (-entry["cost"]).alias("score"), prob.alias("prob"))

    return aggregate(
        sorted_scores,
        lit(0.0),
        lambda acc, entry: acc + exp_score(entry),
        lambda exp_sum: transform(
            sorted_scores, lambda entry: build_candidate(entry, exp_sum)
        ),
    )


def score_languages(
    df: DataFrame, text: Column | str, detector: LanguageDetector
) -> DataFrame:
    """Return one row per input row and candidate, with `lang`, `score`, `prob` and a 1-based `position`."""
    ranked_df = detector.candidates(df, text).select(
        *df.columns, posexplode("candidates").alias("_index", "_item")
    )
    return ranked_df.select(
        *df.columns,
        "_item.lang",
        "_item.score",
        "_item.prob",
        F.expr("_index + 1 AS position"),
    )
