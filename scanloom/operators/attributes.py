"""Read, upsert and report the string attributes of file records. Keys are always compared exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    nullif,
    try_element_at,
    when,
)

from scanloom.functions.text import as_column, is_full_match
from scanloom.operators.records import ancestor

# Mappings from column name to the attribute key written by upstream steps.
# Note that the page number is stored under a key that ends in `count`.
NUMBER_KEYS = {
    "page_no": "file.split.page.count",
    "page_count": "file.source.split.page.count",
}
LINEAGE_KEYS = {
    "document_uuid": "file.source.split.uuid",
    "document_filename": "file.source.split.filename",
    "page_uuid": "file.source.tiffconvert.uuid",
    "page_filename": "file.source.tiffconvert.filename",
}
METADATA_KEYS = {"title": "pdf.title", "producer": "pdf.producer"}
TEXT_RECORD_KEYS = {
    "filename": "filename",
    "mime_type": "mime.type",
    "mime_extension": "mime.extension",
    "language": "output.ocr.language",
}
# Attribute key prefixes for the id and filename of each stage's input.
ANCESTOR_PREFIXES = {
    "split": "file.source.split",
    "rasterize": "file.source.tiffconvert",
    "ocr": "file.source.ocr",
}


def get_attribute(key: str) -> Column:
    """Return an attribute's value, or null if the key is missing or the map is null."""
    return try_element_at("attributes", lit(key))


def attributes_or_empty() -> Column:
    return coalesce("attributes", create_map().cast("map<string,string>"))


def without_attributes(*keys: str) -> Column:
    return map_filter("attributes", lambda key, _: ~key.isin(*keys))


def attribute_map(values: Mapping[str, Column | str]) -> Column:
    """Build a map column from literals or Columns, casting the values to strings."""
    string_values = [as_column(value).cast("string") for value in values.values()]
    return map_from_arrays(array(*map(lit, values)), array(*string_values)).cast(
        "map<string,string>"
    )


def merge_attributes(updates: Column) -> Column:
    """Merge the non-null entries of `updates` into the record's attributes, overwriting existing keys."""
    unchanged = map_filter(
        attributes_or_empty(), lambda key, _: try_element_at(updates, key).isNull()
    )
    return map_concat(
        unchanged, map_filter(updates, lambda _, value: value.isNotNull())
    )


def put_attributes(records: DataFrame, values: Mapping[str, Column | str]) -> DataFrame:
    """Upsert the given attributes and keep the rest. Null values are skipped."""
    # As a column, the new map is built once per record instead of once per attribute.
    with_updates = records.withColumn("_put", attribute_map(values))
    return with_updates.withColumn("attributes", merge_attributes(col("_put"))).drop(
        "_put"
    )


def attribute_changes(
    records: DataFrame, values: Mapping[str, Column | str]
) -> DataFrame:
    """Return one row per attribute after `put_attributes`, with its `change`: `added`, `overwritten` or `kept`."""
    original = records.withColumns(
        {"_old": map_keys(attributes_or_empty()), "_new": attribute_map(values)}
    )
    updated = put_attributes(original, values)
    exploded = updated.select(
        "file_id", "_old", "_new", explode("attributes").alias("attribute", "value")
    )
    change = (
        when(try_element_at("_new", "attribute").isNull(), "kept")
        .when(array_contains("_old", col("attribute")), "overwritten")
        .otherwise("added")
    )
    return exploded.select("file_id", "attribute", "value", change.alias("change"))


def is_reported(
    include: Sequence[str] | None = None,
    include_pattern: str | None = None,
    ignore: Sequence[str] = (),
    ignore_pattern: str | None = None,
) -> Column:
    """Check whether a row's `attribute` is in the `include` list and matches `include_pattern`, where these are given.

    Ignore filters take precedence over include filters. Patterns must match the whole key.
    """
    key = col("attribute")
    condition = ~key.isin(list(ignore))
    if include is not None:
        condition &= key.isin(list(include))
    if include_pattern is not None:
        condition &= is_full_match(key, include_pattern)
    if ignore_pattern is not None:
        condition &= ~is_full_match(key, ignore_pattern)
    return condition


def attribute_report(
    records: DataFrame,
    include: Sequence[str] | None = None,
    include_pattern: str | None = None,
    ignore: Sequence[str] = (),
    ignore_pattern: str | None = None,
    prefix: str | None = None,
    identity: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Return one row per record and `attribute` that passes `is_reported`, with its `value` and the report's `prefix`."""
    condition = is_reported(include, include_pattern, ignore, ignore_pattern)
    report = records.select(
        *identity, explode("attributes").alias("attribute", "value")
    ).filter(condition)
    return report.withColumn("prefix", lit(prefix).cast("string"))


def typed_page_columns(records: DataFrame) -> DataFrame:
    """Add the page, lineage and metadata attributes as typed columns, and count the rest in `other_attributes`.

    Numbers that aren't one to nine digits become null, as does metadata written upstream as the string `null`.
    """
    numbers = {
        name: when(
            is_full_match(get_attribute(key), "[0-9]{1,9}"),
            get_attribute(key).try_cast("int"),
        )
        for name, key in NUMBER_KEYS.items()
    }
    lineage = {name: get_attribute(key) for name, key in LINEAGE_KEYS.items()}
    metadata = {
        name: nullif(get_attribute(key), lit("null"))
        for name, key in METADATA_KEYS.items()
    }
    other_attributes = without_attributes(
        *(NUMBER_KEYS | LINEAGE_KEYS | METADATA_KEYS).values()
    )
    other_count = coalesce(array_size(map_keys(other_attributes)), lit(0))
    return records.withColumns(
        numbers | lineage | metadata | {"other_attributes": other_count}
    )


def put_page_attributes(page_texts: DataFrame) -> DataFrame:
    """Copy the filename, MIME type, language, page numbering and lineage to attributes, for attribute-only consumers.

    `typed_page_columns` reads them back. If a record went through a stage more than once, the latest pass is used.
    """
    values = {key: col(name) for name, key in (TEXT_RECORD_KEYS | NUMBER_KEYS).items()}
    for stage, prefix in ANCESTOR_PREFIXES.items():
        values |= {
            f"{prefix}.uuid": ancestor(stage)["file_id"],
            f"{prefix}.filename": ancestor(stage)["filename"],
        }
    return put_attributes(page_texts, values)
