"""Preprocess a PDF so that regexes can parse it regardless of nesting depth or stream contents.

Regexes can't track depth, so a single fold over the file's tokens does it instead. It replaces parentheses inside
strings with placeholders, blanks the brackets of containers nested too deeply to be looked up, and drops stream data.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    concat,
    concat_ws,
    expr,
    greatest,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

# These characters are outside Latin-1, so they can't collide with file content.
NESTED_PAREN_PLACEHOLDERS = "⦅⦆"
DIRECT_LENGTH = r"/Length(?:\s|%[^\r\n]*+)++(\d++)(?!\s++\d++\s++R)"

_TOKEN = (
    r"(?s)\\[\\()]|<<|>>|<[\p{XDigit}\s]*+>|/Length(?=[\s%])|endobj|endstream|stream(?:\r\n|[\r\n])"
    r"|\d++(?:\s++\d++\s++R)?|[^()<>\[\]%\\/\r\n\des]++|."
)
_INITIAL_STATE = {
    "at": "0L",
    "parentheses": "0",
    "containers": "0",
    "in_comment": "false",
    "after_dictionary": "false",
    "wants_length": "false",
    "length": "0L",
    "stream_end": "-1L",
    "done": "CAST(array() AS array<string>)",
    "tail": "''",
}
# Output is buffered in chunks of this size, since appending to one long string would copy it for every token.
_CHUNK_BYTES = 2048


def restore_parentheses(text: Column) -> Column:
    return translate(text, NESTED_PAREN_PLACEHOLDERS, "()")


def flatten_nesting(text: Column, content: Column, max_depth: int) -> Column:
    """Rewrite the file's Latin-1 `text` so strings have no nested parentheses and containers nest at most `max_depth`.

    A stream ends at its direct `/Length` if `endstream` is found there, and otherwise at the first `endstream`.
    """

    def consume_token(state: Column, token: Column) -> Column:
        in_stream = state.stream_end >= 0
        in_string = state.parentheses > 0
        in_syntax = ~(in_stream | in_string | state.in_comment)
        is_opening = in_syntax & token.isin("<<", "[")
        is_closing = in_syntax & token.isin(">>", "]")
        is_ignorable = state.in_comment | token.rlike(r"\A(?:\s+|%)\z")
        token_end = state.at + length(token)
        paren_depth = state.parentheses + when(
            (in_syntax | in_string) & (token == "("), 1
        ).otherwise(-(in_string & (token == ")")).cast("int"))
        length_valid = substr(
            content, (token_end + state.length + 1).try_cast("int"), lit(12)
        ).contains(b"endstream")
        data_end = token_end + when(length_valid, state.length).otherwise(0)
        is_stream_start = (
            state.after_dictionary & ~is_ignorable & token.startswith("stream")
        )
        is_stream_end = (
            in_stream & (token == "endstream") & (state.at >= state.stream_end)
        )
        output_token = (
            when(in_stream & ~is_stream_end, "")
            .when(
                in_string & (paren_depth > 0),
                translate(token, "()", NESTED_PAREN_PLACEHOLDERS),
            )
            .when(
                (is_opening | is_closing)
                & (state.containers + is_opening.cast("int") > max_depth),
                " ",
            )
            .otherwise(token)
        )
        should_flush = octet_length(state.tail) > _CHUNK_BYTES
        fields = {
            "at": token_end,
            "parentheses": paren_depth,
            "containers": when(in_syntax & (token == "endobj"), 0).otherwise(
                greatest(
                    state.containers + is_opening.cast("int") - is_closing.cast("int"),
                    lit(0),
                )
            ),
            "in_comment": when(state.in_comment, ~token.rlike(r"[\r\n]")).otherwise(
                in_syntax & (token == "%")
            ),
            "after_dictionary": when(is_ignorable, state.after_dictionary).otherwise(
                is_closing & (state.containers == 1)
            ),
            "wants_length": when(is_ignorable, state.wants_length).otherwise(
                in_syntax & (token == "/Length") & (state.containers == 1)
            ),
            "length": when(is_opening & (state.containers == 0), 0).otherwise(
                coalesce(when(state.wants_length, token.try_cast("int")), state.length)
            ),
            "stream_end": when(is_stream_end, -1)
            .when(is_stream_start, data_end)
            .otherwise(state.stream_end),
            "done": when(should_flush, array_append(state.done, state.tail)).otherwise(
                state.done
            ),
            "tail": when(should_flush, output_token).otherwise(
                concat(state.tail, output_token)
            ),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def finish(state: Column) -> Column:
        output = concat_ws("", state.done, state.tail)
        # An unterminated string is malformed, so restore the original text after its opening parenthesis.
        unterminated = when(
            state.parentheses > 0, substring_index(output, "(", -1)
        ).otherwise("")
        return concat(
            left(output, length(output) - length(unterminated)),
            restore_parentheses(unterminated),
        )

    initial_state = struct(
        *(expr(value).alias(name) for name, value in _INITIAL_STATE.items())
    )
    return aggregate(
        regexp_extract_all(text, lit(_TOKEN), 0), initial_state, consume_token, finish
    )
