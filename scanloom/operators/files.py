"""Filter files for ingestion, resolve their MIME types and decode their content."""

import codecs
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    current_timestamp,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
)

from scanloom.functions.content import MIME_SIGNATURES, detect_mime_type
from scanloom.functions.names import (
    extension,
    file_name,
    folder_name,
    split_filename,
    with_extension,
)
from scanloom.functions.text import ascii_lower, is_full_match
from scanloom.functions.times import micros_between
from scanloom.operators.groups import join_lookup

KEPT = "kept"


@dataclass(frozen=True)
class FileFilter:
    """Rules for filtering a file listing. All rules are optional, patterns must fully match, and bounds are inclusive.

    Age is measured at `as_of`, which defaults to the job start time. No rule reads file content.
    """

    name_pattern: str | None = None
    folder_pattern: str | None = None
    ignore_hidden: bool = True
    min_size: int | None = None
    max_size: int | None = None
    min_age: timedelta | None = None
    max_age: timedelta | None = None
    as_of: datetime | None = None

    def verdict(self) -> Column:
        """Return the first rule that a file violates, or `kept` if it passes all of them."""
        name, size = file_name("path"), col("length")
        age = micros_between(
            "modification_time", lit(self.as_of) if self.as_of else current_timestamp()
        )
        microsecond = timedelta(microseconds=1)
        rules = [
            ("hidden", self.ignore_hidden or None, lambda _: name.startswith(".")),
            ("name", self.name_pattern, lambda pattern: ~is_full_match(name, pattern)),
            (
                "folder",
                self.folder_pattern,
                lambda pattern: ~is_full_match(folder_name("path"), pattern),
            ),
            ("too_small", self.min_size, lambda bound: size < bound),
            ("too_large", self.max_size, lambda bound: size > bound),
            ("too_young", self.min_age, lambda bound: age < bound // microsecond),
            ("too_old", self.max_age, lambda bound: age > bound // microsecond),
        ]
        violations = [
            when(violates(setting), reason)
            for reason, setting, violates in rules
            if setting is not None
        ]
        return coalesce(*violations, lit(KEPT))

    def keeps(self) -> Column:
        return self.verdict() == KEPT


def filter_files(listing: DataFrame, file_filter: FileFilter) -> DataFrame:
    return listing.filter(file_filter.keeps())


def retype_by_extension(records: DataFrame, mime_types: DataFrame) -> DataFrame:
    """Look up each record's `mime_type` and canonical extension by its file extension, without inspecting content.

    Adds `stem`, `ext`, `new_filename` and `mime_extension`. An unknown extension leaves the name and type unchanged.
    """
    parts_df = records.select("*", inline(array(split_filename("filename"))))
    typed_df = join_lookup(
        parts_df,
        ascii_lower("ext"),
        mime_types,
        "extension",
        _type="mime_type",
        _usual="canonical_extension",
    )
    columns = {
        "new_filename": coalesce(with_extension("filename", col("_usual")), "filename"),
        "mime_type": coalesce("_type", "mime_type"),
        "mime_extension": concat(lit("."), "_usual"),
    }
    return typed_df.withColumns(columns).drop("_type", "_usual")


def find_type_mismatches(files: DataFrame, mime_types: DataFrame) -> DataFrame:
    """Return files whose `declared_type` (extension) and `actual_type` (magic bytes) would be routed differently."""
    sniffed_df = files.filter(col("content").isNotNull()).select(
        "path", detect_mime_type("content").alias("actual_type")
    )
    join_key = ascii_lower(extension(file_name("path")))
    typed_df = join_lookup(
        sniffed_df, join_key, mime_types, "extension", declared_type="mime_type"
    )
    declared = col("declared_type")
    actual = col("actual_type")
    is_mismatch = ~declared.eqNullSafe(actual) & (
        declared.isin(*MIME_SIGNATURES) | actual.isNotNull()
    )
    return typed_df.filter(is_mismatch).select("path", "declared_type", "actual_type")


def decode_payload(content: Column, charset: str = "US-ASCII") -> Column:
    """Decode the full content as text. Invalid bytes are replaced with U+FFFD instead of failing the job."""
    codec = codecs.lookup(charset).name
    if codec in ("ascii", "iso8859-1"):
        text = F.decode(content, "ISO-8859-1")
        return regexp_replace(text, r"[^\x00-\x7f]", "�") if codec == "ascii" else text
    if codec == "utf-8":
        return make_valid_utf8(content.cast("string"))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    None if raw is None else raw.decode(codec, "replace")
                    for raw in batch.to_pylist()
                ],
                "string",
            )

    return arrow_udf(decode, "string")(content)


def payload_report(files: DataFrame, charset: str = "US-ASCII") -> DataFrame:
    """Return each file's `path`, `filename`, `size_bytes` and decoded `payload` for manual inspection."""
    return files.select(
        "path",
        file_name("path").alias("filename"),
        length("content").cast("bigint").alias("size_bytes"),
        decode_payload(col("content"), charset).alias("payload"),
    )
