"""Column expressions for parsing paths and file names and for naming derived records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    format_string,
    left,
    length,
    lit,
    struct,
    substring_index,
    when,
)

from scanloom.functions.text import as_column, extract_first_group, strip

# Captures the two- or three-character tag before a page number, as in scan_fra_00001.tif.
PAGE_TAG_PATTERN = r".*[-|_](\w{2,3})[-|_]\d{5}\.\w{3,4}"


def _substring_before_last(text: Column | str, separator: str) -> Column:
    return left(text, length(text) - length(substring_index(text, separator, -1)) - 1)


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return everything before the last slash, or an empty string for a top-level file."""
    return _substring_before_last(path, "/")


def top_folder(path: Column | str) -> Column:
    """Return the first folder of a path, which identifies the file's source desk, or null for a top-level file."""
    return when(contains(path, lit("/")), substring_index(path, "/", 1))


def is_visible(path: Column | str) -> Column:
    """Check that the file name is non-empty and doesn't start with a dot. Folder names are ignored."""
    return ~left(file_name(path), lit(1)).isin("", ".")


def stem(name: Column | str) -> Column:
    """Return the trimmed text before the last dot, or null if there is no dot."""
    return when(contains(name, lit(".")), strip(_substring_before_last(name, ".")))


def extension(name: Column | str) -> Column:
    """Return the trimmed text after the last dot, or null if there is no dot."""
    return when(contains(name, lit(".")), strip(substring_index(name, ".", -1)))


def split_filename(name: Column | str) -> Column:
    """Split a file name into `struct<stem, ext>`. Return null if the name is null or has no dot."""
    return when(
        contains(name, lit(".")),
        struct(stem(name).alias("stem"), extension(name).alias("ext")),
    )


def with_extension(name: Column | str, new_extension: Column | str) -> Column:
    """Replace the file extension, or append it if the name has no dot."""
    return concat(coalesce(stem(name), name), lit("."), as_column(new_extension))


def page_filename(
    name: Column | str, page_no: Column, fallback_stem: Column, fallback_extension: str
) -> Column:
    """Build a name like `stem_00001.ext`, with more digits if needed. The fallbacks apply when the name has no dot."""
    return format_string(
        "%s_%05d.%s",
        coalesce(stem(name), fallback_stem),
        page_no,
        coalesce(extension(name), lit(fallback_extension)),
    )


def filename_language(name: Column | str, pattern: str = PAGE_TAG_PATTERN) -> Column:
    """Extract the language tag captured by group 1 of the pattern anywhere in the name, or null if there is none."""
    # A leading `.*` matches from the start of a line or not at all. Anchoring keeps matching linear for untagged names.
    return extract_first_group(
        name, f"(?m:^){pattern}" if pattern.startswith(".*") else pattern
    )
