"""Strict validation and lenient parsing for JSON string columns."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillbook.functions.values import to_column

# By default, the parser rejects strings longer than 20 million characters.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_LENGTH_OPTIONS,
}

# Randomized so that it cannot collide with a field name in the input.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Unquoted numbers that ``from_json`` would reformat: everything except plain integers.
_LOSSY_NUMBER_PATTERN = r"(?:-?[0-9]++[.eE][-+0-9eE]++|-0)"
# Matches through the next field with such a value. Strings are consumed whole, so their contents cannot match.
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+)({_LOSSY_NUMBER_PATTERN})'


def is_json_object(text: Column | str) -> Column:
    """Return whether the text is exactly one well-formed JSON object. The result is never null.

    Spark's parsers ignore trailing content after the first value. Wrapping the text in an array,
    followed by a sentinel element, forces them to parse all of it.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    expected = F.expr(
        f"array(named_struct('{_END_SENTINEL}', boolean(NULL)), named_struct('{_END_SENTINEL}', true))"
    )
    return F.from_json(
        wrapped, f"array<struct<{_END_SENTINEL}:boolean>>", STRICT_JSON_OPTIONS
    ).eqNullSafe(expected)


def quote_json_numbers(text: Column | str) -> Column:
    """Quote numeric field values that ``from_json`` would otherwise round-trip through a double."""
    text = to_column(text)
    may_have_lossy_number = text.rlike(rf":\s*+{_LOSSY_NUMBER_PATTERN}")
    return F.when(
        may_have_lossy_number,
        F.regexp_replace(text, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(text)


def parse_json_array(
    text: Column | str, path: Sequence[str], element_type: str
) -> Column:
    """Parse the array at ``path``, or return null if there is none. Non-object elements become null.

    A single non-object element makes Spark drop the whole array, in which case this falls back to parsing
    each element. There, a string containing JSON looks like an object, so element types are detected from
    a copy with all strings emptied.
    """

    def parse_as(schema: str) -> Column:
        for name in reversed(path):
            schema = f"struct<{name}:{schema}>"
        value = F.from_json(text, schema, STRICT_JSON_OPTIONS)
        for name in path:
            value = value[name]
        return value

    def parse_if_object(element: Column, masked_element: Column) -> Column:
        return F.when(
            masked_element.startswith("{"),
            F.from_json(element, element_type, STRICT_JSON_OPTIONS),
        )

    masked_elements = F.from_json(
        F.regexp_replace(parse_as("string"), _STRING_PATTERN, '""'),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        parse_as(f"array<{element_type}>"),
        F.zip_with(parse_as("array<string>"), masked_elements, parse_if_object),
    )


def list_size(elements: Column | str) -> Column:
    """Return the array size, or 0 if the array is null."""
    return F.coalesce(F.array_size(elements), F.lit(0)).cast("bigint")
