"""Column expressions that extract values from a PDF with uncompressed objects (ISO 32000-1, section 7.3).

The file is decoded as Latin-1, so that one character is one byte. A single pass builds an index: a short string without
the stream data, in which each object is wrapped in delimiters outside the Latin-1 range. Dictionaries are indexed the
same way, so every later lookup is a plain substring search for delimiters.

Repeated groups in the patterns are possessive, which keeps matching linear and avoids stack overflows, however long a
string, an array or a stream is.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    char,
    concat,
    conv,
    decode,
    encode,
    exists,
    length,
    lit,
    nullif,
    overlay,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    rpad,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    transform,
    translate,
    unhex,
    unix_seconds,
    when,
)

from scanloom.functions.pdf_nesting import (
    DIRECT_LENGTH,
    flatten_nesting,
    restore_parentheses,
)
from scanloom.functions.text import is_full_match

BYTE_CHARSET = "ISO-8859-1"
# Java regexes can't recurse, so nesting is unrolled to these depths. Deeper files go through `flatten_nesting` first.
_PARENTHESES_DEPTH, _CONTAINER_DEPTH = 3, 6


def _build_nested_pattern(opening: str, content: str, closing: str, depth: int) -> str:
    inner = (
        f"|{_build_nested_pattern(opening, content, closing, depth - 1)}"
        if depth > 1
        else ""
    )
    return f"{opening}(?:{content}{inner})*+{closing}"


# An index stores each entry as ⟦key≔value⟧.
_OPEN, _IS, _CLOSE = "⟦", "≔", "⟧"

_WORD_CHARACTER = r"[^\s()<>\[\]/%]"
_COMMENT = r"%[^\r\n]*+"
_WHITESPACE_OR_COMMENTS = rf"(?:\s++|{_COMMENT})*+"
_NAME = f"/{_WORD_CHARACTER}*+"
_OBJECT_NUMBER = r"(?:0(?=\d))*+(\d++)"
_REFERENCE = r"\d++\s++\d++\s++R"
_STRING = (
    _build_nested_pattern(r"\(", r"[^\\()]+|\\.", r"\)", _PARENTHESES_DEPTH)
    + r"|<[\p{XDigit}\s]*+>"
)
_CONTAINER = _build_nested_pattern(
    r"(?:<<|\[)", rf"[^()<>\[\]%]+|{_COMMENT}|{_STRING}", r"(?:>>|\])", _CONTAINER_DEPTH
)
_VALUE = f"(?>{_CONTAINER}|{_STRING}|{_NAME}|{_REFERENCE}|{_WORD_CHARACTER}++)"
_UNTIL_STREAM_END = "(?:[^e]+|e(?!ndstream))*+"
_STREAM = rf"{_WHITESPACE_OR_COMMENTS}stream[\r\n]{_UNTIL_STREAM_END}(?:endstream)?"
_OBJECT_END = r"\s*+endobj\s*+(?:xref(?>[0123456789fn \r\n]*)(?=trailer))?"
_OBJECT_START = rf"(?<!\d){_OBJECT_NUMBER}\s++\d++\s++obj|(trailer)"
_OBJECT_DEFINITION = rf"(?s)(?:{_OBJECT_START}){_WHITESPACE_OR_COMMENTS}({_VALUE})(?:{_STREAM})?(?:{_OBJECT_END})?"
_DICTIONARY_ENTRY = rf"(?s)(?:\A<<|\G(?!\A)){_WHITESPACE_OR_COMMENTS}/({_WORD_CHARACTER}*+){_WHITESPACE_OR_COMMENTS}({_VALUE})"

_STRING_TOKEN = r"(?s)\\[0-7]{1,3}|\\\r\n|\\.|\r\n?|[^\\\r]++"
_UTF16_BOM = "\xfe\xff"
_INVALID_UTF16_UNIT = r"\G((?:D[89AB]..D[C-F]..|(?!D[89A-F])....)*+).{2,4}"
_DATE = r"D:\d{4}(?:\d\d){0,5}(?:Z(?:00'?){0,2}|[+-](?:[01]\d|2[0-3])(?:'?[0-5]\d)?'?)?"
_FIRST_SECOND, _LAST_SECOND = (
    -62135596800,
    253402300799,
)  # Epoch-second bounds of years 1 to 9999


def _build_index(text: Column, pattern: str, key: str, value: str) -> Column:
    # The leading delimiter makes a lookup of a missing key return an empty string.
    return concat(
        lit(_CLOSE), regexp_replace(text, pattern, f"{_OPEN}{key}{_IS}{value}{_CLOSE}")
    )


def _may_be_truncated(stream: Column) -> Column:
    """Check whether the text from a `/Length` up to the next `endstream` may end before the stream does."""
    declared_length = regexp_extract(stream, DIRECT_LENGTH, 1).try_cast("bigint")
    is_short = length(substring_index(stream, "stream", -1)) < declared_length
    return (
        is_short
        | ~stream.contains("stream")
        | substr(stream, lit(2)).contains("/Length")
    )


def index_objects(content: Column) -> Column:
    """Index a file's objects by object number. Files that the regex can't fully parse are flattened and reindexed."""
    text = decode(content, BYTE_CHARSET)
    streams = regexp_extract_all(text, lit(DIRECT_LENGTH + _UNTIL_STREAM_END), 0)

    def run_pass(index: Column, is_retry: Column) -> Column:
        needs_retry = index.rlike(rf"\d\s+obj|trailer(?!{_IS})") | exists(
            streams, _may_be_truncated
        )
        source = when(
            is_retry, flatten_nesting(text, content, _CONTAINER_DEPTH)
        ).otherwise(text)
        return when(
            ~is_retry | needs_retry,
            _build_index(source, _OBJECT_DEFINITION, "$1$2", "$3"),
        ).otherwise(index)

    return aggregate(lit([False, True]), lit(None).cast("string"), run_pass)


def index_entries(dictionary: Column) -> Column:
    """Index a dictionary's top-level entries by name. Keys inside strings and nested dictionaries are skipped."""
    return _build_index(dictionary, _DICTIONARY_ENTRY, "$1", "$2")


def lookup_value(index: Column, key: Column) -> Column:
    """Return the last raw value for a key, or an empty string if the key is missing."""
    after_key = call_function(
        "substring_index", index, concat(lit(_OPEN), key, lit(_IS)), lit(-1)
    )
    return substring_index(after_key, _CLOSE, 1)


def resolve_reference(value: Column, objects: Column) -> Column:
    """Resolve an indirect reference to its object's last definition. Other values are returned unchanged."""
    definition = lookup_value(objects, regexp_extract(value, _OBJECT_NUMBER, 1))
    return when(
        value.endswith("R") & is_full_match(value, _REFERENCE), definition
    ).otherwise(value)


def resolve_key_path(
    dictionary: Column, keys: Sequence[str], objects: Column
) -> Column:
    """Follow a path of keys through nested dictionaries and return the resolved value."""
    return aggregate(
        lit(list(keys)),
        dictionary,
        lambda value, key: lookup_value(
            index_entries(resolve_reference(value, objects)), key
        ),
        lambda value: resolve_reference(value, objects),
    )


def values(entries: Column, keys: Sequence[str], objects: Column) -> Column:
    """Return the resolved values for the given keys of an indexed dictionary."""
    raw_values = transform(lit(list(keys)), lambda key: lookup_value(entries, key))
    return transform(raw_values, lambda value: resolve_reference(value, objects))


def _build_typed_dictionary_pattern(type_name: str, type_key: str = "Type") -> str:
    key = f"/{type_key}(?!{_WORD_CHARACTER})"
    return f"<<(?:{_WHITESPACE_OR_COMMENTS}(?!{key}){_NAME}{_WHITESPACE_OR_COMMENTS}{_VALUE})*+{_WHITESPACE_OR_COMMENTS}{key}{_WHITESPACE_OR_COMMENTS}/{type_name}(?!{_WORD_CHARACTER})"


def find_trailer(objects: Column) -> Column:
    """Return the last trailer or cross-reference stream dictionary, or an empty string if there is neither."""
    prefix_pattern = rf"(?s)\A.*{_OPEN}(?:trailer{_IS}|\d++{_IS}(?={_build_typed_dictionary_pattern('XRef')}))"
    body_pattern = f"[^{_CLOSE}]*"
    # A linearized file has its full trailer at the start and a stub at the end.
    is_linearized = substring_index(objects, _CLOSE, 2).rlike(
        rf"{_IS}[^(]*/Linearized\s"
    )
    full_trailer = regexp_extract(
        objects, f"{prefix_pattern}({body_pattern}/Root{body_pattern})", 1
    )
    return when(is_linearized, full_trailer).otherwise(
        regexp_extract(objects, f"{prefix_pattern}({body_pattern})", 1)
    )


def is_encrypted(file_trailer: Column) -> Column:
    return file_trailer.contains("/Encrypt") & (
        lookup_value(index_entries(file_trailer), lit("Encrypt")) != ""
    )


def has_object_streams(objects: Column) -> Column:
    """Check whether the file stores objects in compressed object streams, which these expressions can't read."""
    return objects.contains("/ObjStm") & objects.rlike(
        f"(?s){_IS}{_build_typed_dictionary_pattern('ObjStm')}"
    )


def count_images(objects: Column) -> Column:
    return regexp_count(
        objects, lit(f"(?s){_IS}{_build_typed_dictionary_pattern('Image', 'Subtype')}")
    )


def parse_non_negative_int(value: Column) -> Column:
    """Parse a non-negative integer that fits in an int. Return null for any other value."""
    return nullif(regexp_extract(value, r"\A\+?(\d+)\z", 1), lit("")).try_cast("int")


def _unescape(piece: Column) -> Column:
    escaped = substr(piece, lit(2))
    return (
        when(piece.startswith("\r"), "\n")
        .when(~piece.startswith("\\"), piece)
        .when(escaped.rlike("^[0-7]"), char(conv(escaped, 8, 10).cast("int")))
        .when(escaped.rlike(r"^[\r\n]"), "")
        .otherwise(translate(escaped, "nrtbf", "\n\r\t\b\f"))
    )


def _parse_string_bytes(value: Column) -> Column:
    body = substr(value, lit(2), length(value) - 2)
    unescaped = array_join(
        transform(regexp_extract_all(body, lit(_STRING_TOKEN), 0), _unescape), ""
    )
    hex_digits = regexp_replace(body, r"\s+", "")
    padded_hex = concat(hex_digits, repeat(lit("0"), length(hex_digits) % 2))
    literal = when(value.contains("\\") | value.contains("\r"), unescaped).otherwise(
        body
    )
    return when(value.startswith("("), literal).when(
        value.startswith("<") & ~value.startswith("<<"),
        decode(unhex(padded_hex), BYTE_CHARSET),
    )


def _decode_text(raw: Column) -> Column:
    utf16_hex = F.hex(encode(substr(raw, lit(len(_UTF16_BOM) + 1)), BYTE_CHARSET))
    sanitized_hex = regexp_replace(utf16_hex, _INVALID_UTF16_UNIT, "$1FFFD")
    return when(
        raw.startswith(_UTF16_BOM), decode(unhex(sanitized_hex), "UTF-16BE")
    ).otherwise(raw)


def decode_strings(strings: Column) -> Column:
    """Decode each literal or hex string in an array. Any other value becomes null.

    Strings with a byte order mark are decoded as UTF-16BE, with U+FFFD for invalid code units; the rest as Latin-1.
    """
    return transform(
        transform(transform(strings, restore_parentheses), _parse_string_bytes),
        _decode_text,
    )


def parse_name(value: Column) -> Column:
    """Return a PDF name without its leading slash, or null for any other value."""
    return when(value.startswith("/"), substr(value, lit(2)))


def _to_epoch_seconds(text: Column) -> Column:
    digits = overlay(lit("00000101000000"), regexp_extract(text, r"\d+", 0), 1)
    local_time = regexp_replace(
        digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    ).try_cast("timestamp")
    offset = rpad(translate(regexp_extract(text, "[+-](.*)", 1), "'", ""), 4, "0")
    offset_minutes = substring(offset, 1, 2).try_cast("int") * 60 + substring(
        offset, 3, 2
    ).try_cast("int")
    seconds = unix_seconds(local_time) - offset_minutes * when(
        text.contains("-"), -60
    ).otherwise(60)
    return when(is_full_match(text, _DATE), seconds)


def parse_dates(date_strings: Column) -> Column:
    """Parse each `D:YYYYMMDDHHmmSS+HH'mm'` in an array. Omitted fields take their minimum; invalid dates are null."""
    return transform(
        transform(date_strings, _to_epoch_seconds),
        lambda seconds: when(
            seconds.between(_FIRST_SECOND, _LAST_SECOND), timestamp_seconds(seconds)
        ),
    )
