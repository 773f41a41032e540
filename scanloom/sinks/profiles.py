"""Publish language profiles in the layout that `sources.profiles` loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    encode,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from scanloom.functions.text import is_full_match
from scanloom.sinks.files import write_files


def publish_profiles(profiles: DataFrame, output_dir: str) -> int:
    """Write one single-line JSON file per language to a new directory, and return the number of languages.

    Pruning bounds the size of the `collect_list`: a minimum share of 1/10,000 keeps fewer than 40,000 n-grams per
    language. If a label is not a safe filename, its hash is used instead; the label is still stored in the file.
    """
    languages = profiles.groupBy("lang", "n_words").agg(
        map_from_entries(sort_array(collect_list(struct("gram", "freq")))).alias("freq")
    )
    filename = when(is_full_match("lang", r"[a-z][-\w]{0,40}"), col("lang")).otherwise(
        sha2("lang", 256)
    )
    profile_json = to_json(struct("freq", "n_words", col("lang").alias("name")))
    return write_files(
        languages.select(
            filename.alias("path"), encode(profile_json, "UTF-8").alias("content")
        ),
        output_dir,
    )
