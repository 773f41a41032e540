"""Load lookup tables from `key=value` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, posexplode, regexp_extract, split

from scanloom.sources.folders import read_text_files

_KEY_VALUE_PATTERN = r"(?s)\A[ \t]*+([^=]*?)[ \t]*(?:=[ \t]*+(.*))?\z"


def parse_lookups(files: DataFrame) -> DataFrame:
    """Return one row per `file_name` and `lookup_key`, with the `lookup_value` and `line_no` of its last occurrence.

    Lines end at LF, CRLF or CR. Blank lines and those that start with `#` or `!` are skipped, and a line without
    `=` has an empty value. Escape sequences and line continuations are not supported.
    """
    lines = files.select(
        "file_name", posexplode(split("body", r"\r\n|\r|\n")).alias("index", "line")
    )
    entries = lines.filter(col("line").rlike(r"\A[ \t]*+[^#!]"))
    return entries.groupBy(
        "file_name", regexp_extract("line", _KEY_VALUE_PATTERN, 1).alias("lookup_key")
    ).agg(
        max_by(regexp_extract("line", _KEY_VALUE_PATTERN, 2), "index").alias(
            "lookup_value"
        ),
        (F.max("index") + 1).alias("line_no"),
    )


def load_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a directory and parse them with `parse_lookups`."""
    return parse_lookups(read_text_files(spark, folder))


def lookup_table(lookups: DataFrame, file_name: str) -> DataFrame:
    """Return one file's `lookup_key` and `lookup_value` pairs. The result is empty if there is no such file."""
    return lookups.filter(col("file_name") == file_name).select(
        "lookup_key", "lookup_value"
    )
