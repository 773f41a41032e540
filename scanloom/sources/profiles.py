"""Load and validate language profile files.

A profile file is one JSON object: `{"freq": {gram: count}, "n_words": [three totals], "name": label}`. The totals
count all n-grams of length 1, 2 and 3 before rare n-grams were pruned.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    forall,
    format_string,
    from_json,
    inline,
    isnotnull,
    json_array_length,
    length,
    lit,
    map_values,
    max_by,
    posexplode,
    schema_of_variant,
    struct,
    try_variant_get,
    when,
)

from scanloom.operators.groups import top_k
from scanloom.operators.profiles import profile_rows
from scanloom.sources.folders import read_text_files

log = logging.getLogger(__name__)

# An explicit schema is required: inference would make the n-grams `A` and `a` collide as column names.
_SCHEMA = "name variant, n_words array<bigint>, freq map<string,bigint>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _validate_profile_files(files: DataFrame) -> DataFrame:
    parsed = files.withColumn("json", from_json("body", _SCHEMA, _STRICT_JSON))
    # Wrap the body in a JSON array, which has length 1 only if the body is exactly one complete value.
    is_single_object = col("body").rlike(r"\A\s*\{") & (
        json_array_length(format_string("[%s]", "body")) == 1
    )
    checks = {
        "not_json": is_single_object,
        "bad_name": schema_of_variant("json.name") == "STRING",
        "bad_totals": (array_size("json.n_words") == 3)
        & forall("json.n_words", lambda total: total > 0),
        "bad_counts": forall(map_values("json.freq"), isnotnull),
    }
    reason = coalesce(
        *(when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )
    lang = try_variant_get("json.name", "$", "string")
    validation_result = struct(
        lang.alias("lang"), "json.n_words", "json.freq", reason.alias("reason")
    )
    # The generator blocks predicate pushdown, so filtering on `reason` doesn't reparse the JSON for each check.
    return parsed.select("file_name", inline(array(validation_result)))


def usable_profile_files(files: DataFrame) -> DataFrame:
    """Return `file_name`, `lang`, `n_words` and `freq` of each language's first valid file, ordered by file name."""
    valid_files = _validate_profile_files(files).filter(col("reason").isNull())
    return top_k(valid_files, ["lang"], [col("file_name")], 1).select(
        "file_name", "lang", "n_words", "freq"
    )


def skipped_profile_files(files: DataFrame) -> DataFrame:
    """Return `file_name`, `lang` and `reason` for each skipped file. Valid but unused files are `superseded`."""
    skipped_files = _validate_profile_files(files).join(
        usable_profile_files(files), "file_name", "left_anti"
    )
    return skipped_files.select(
        "file_name", "lang", coalesce("reason", lit("superseded")).alias("reason")
    )


def log_skipped_files(files: DataFrame) -> None:
    """Log one warning per skip reason. Use `skipped_profile_files` for the full list of files."""
    reason_counts = (
        skipped_profile_files(files)
        .groupBy("reason")
        .agg(F.count("*"), F.min("file_name"))
    )
    for reason, count, example in reason_counts.collect():
        log.warning(
            "Skipped %d profile file(s) as %s, such as %r", count, reason, example
        )


def parse_profiles(files: DataFrame) -> DataFrame:
    """Parse profile files (`file_name`, `body`) into one row per language and n-gram."""
    entries = usable_profile_files(files).select(
        "lang", "n_words", posexplode("freq").alias("index", "gram", "freq")
    )
    # JSON allows duplicate keys; keep the last occurrence.
    counts = entries.groupBy("lang", "n_words", "gram").agg(
        max_by("freq", "index").alias("freq")
    )
    return profile_rows(counts.filter((col("freq") > 0) & length("gram").between(1, 3)))


def load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the files in a directory with `parse_profiles`, logging a warning if any are skipped."""
    files = read_text_files(spark, folder)
    log_skipped_files(files)
    return parse_profiles(files)
