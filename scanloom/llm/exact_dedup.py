"""Find exact duplicate documents, ignoring whitespace."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    pmod,
    replace,
    row_number,
    sha2,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from scanloom.llm.frames import (
    materialize,
    materialize_table,
    materialize_with_metrics,
    text_key,
    select_texts,
)
from scanloom.llm.quotient_filter import find_duplicate_fingerprints
from scanloom.llm.words import WHITE_SPACE

# Fingerprints with up to this many rows are verified in a single task; larger groups are salted.
MAX_UNSPLIT_DUPLICATES = 64


def remove_whitespace(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def _verify(candidates: DataFrame) -> DataFrame:
    """Group candidates by their exact normalised text, and find each group's size and top-ranked row.

    The quotient filter has already counted each fingerprint, so a large group of n rows is salted into about sqrt(n)
    buckets. Only the top-ranked row of each bucket takes part in the final aggregation.
    """
    needs_salt = col("copies") > MAX_UNSPLIT_DUPLICATES
    salt = when(
        needs_salt, pmod(xxhash64("doc_id", "text_key"), ceil(sqrt("copies")))
    ).otherwise(0)
    has_null_id = col("doc_id").isNull().alias("unnamed")
    sort_key = struct(
        (-col("n_chars")).alias("shortness"), has_null_id, "doc_id", "text_key"
    )
    bucket_window = Window.partitionBy("text_sha256", "salt", "normalised").orderBy(
        "rank"
    )
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = candidates.withColumns({"salt": salt, "rank": sort_key}).withColumns(
        {
            "elected": row_number().over(bucket_window) == 1,
            "best": first("rank").over(full_bucket_window),
            "size": count("*").over(full_bucket_window),
        }
    )
    bucket_text = when(needs_salt & col("elected"), col("normalised")).alias(
        "normalised"
    )
    ranked = materialize(
        ranked.select(
            "rank", "text_sha256", "salt", "elected", "best", "size", bucket_text
        ),
        "copies",
    )

    group_window = Window.partitionBy("text_sha256", "normalised")
    group_aggs = F.min("best").over(group_window).alias("overall"), F.sum("size").over(
        group_window
    ).alias("total")
    groups = ranked.filter(col("normalised").isNotNull()).select(
        "text_sha256", "salt", "best", *group_aggs
    )
    best = coalesce("overall", "best")
    return ranked.join(groups, ["text_sha256", "salt", "best"], "left").select(
        "rank.doc_id",
        best.doc_id.alias("keep_id"),
        coalesce("total", "size").alias("group_size"),
        (col("elected") & (col("rank") == best)).alias("kept"),
        "text_sha256",
        "rank.text_key",
    )


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 56) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_key` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace; `text_sha256` hashes that normalised
    form. Each group keeps the text with the most code points, breaking ties by smallest id. Use `apply_dedup_verdicts`
    to apply the result.

    Counting quotient filters find repeated fingerprints, and only those rows are compared byte by byte. Lowering
    `fingerprint_bits` gives smaller filters and more comparisons, but never changes the result.

    A null text is treated as empty and matches any blank text. Null ids sort last. Identical rows are ordinary
    duplicates: each is counted, and exactly one row per group is `kept`. Other columns are ignored.
    """
    if not 1 <= fingerprint_bits <= 63:
        raise ValueError(f"Fingerprints have 1 to 63 bits, not {fingerprint_bits}")
    normalised = remove_whitespace(col("text")).alias("normalised")
    rows = select_texts(docs).select(
        "doc_id",
        text_key().alias("text_key"),
        length("text").alias("n_chars"),
        normalised,
    )
    rows = rows.withColumn(
        "fingerprint", shiftrightunsigned(xxhash64("normalised"), 64 - fingerprint_bits)
    )
    digest = sha2("normalised", 256).alias("text_sha256")

    keys, metrics = materialize_with_metrics(
        rows.select("doc_id", "text_key", "fingerprint", digest),
        "prints",
        rows=count("*"),
    )
    duplicate_keys = materialize_table(
        find_duplicate_fingerprints(keys, metrics["rows"], fingerprint_bits),
        "repeated-prints",
    )
    singleton_cols = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("bigint"),
        "kept": lit(True),
    }
    singletons = (
        keys.join(duplicate_keys.lookup, "fingerprint", "anti")
        .withColumns(singleton_cols)
        .drop("fingerprint")
    )
    return _verify(
        rows.join(duplicate_keys.lookup, "fingerprint").select("*", digest)
    ).unionByName(singletons)
