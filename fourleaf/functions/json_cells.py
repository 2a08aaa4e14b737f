"""Strict parsing of JSON stored in string columns.

Spark's JSON parser is lenient: it accepts single quotes, ignores trailing text and coerces numbers
to strings. These expressions accept only well-formed JSON that matches the expected schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON grammar. The quantifiers are possessive so that long values cannot overflow the stack.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*+)"


def _container_pattern(opening: str, item: str, closing: str) -> str:
    items = rf"(?:{item}{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}{item}{_WHITESPACE_PATTERN})*+)?"
    return rf"\A{_WHITESPACE_PATTERN}\{opening}{_WHITESPACE_PATTERN}{items}\{closing}{_WHITESPACE_PATTERN}\z"


def string_array(cell: Column) -> Column:
    """Parse a JSON array of strings, preserving order. Return [] for any other input."""
    parsed = F.when(
        cell.rlike(_container_pattern("[", _STRING_PATTERN, "]")),
        F.from_json(cell, "array<string>"),
    )
    return F.coalesce(parsed, F.array().cast("array<string>"))


def parse_integer_entries(cell: Column) -> Column:
    """Parse a JSON object of integers into (key, value) entries, preserving order and duplicate keys.

    Return null for any other input.
    """
    pattern = _container_pattern(
        "{",
        f"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_INTEGER_PATTERN}",
        "}",
    )
    return F.when(
        cell.rlike(pattern), F.map_entries(F.from_json(cell, "map<string,bigint>"))
    )


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    # Trailing text cannot be valid inside both an array and an object, so parsing with both wrappers always detects it.
    in_array = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    in_object = F.from_json(
        F.concat(F.lit('{"":'), text, F.lit("}")),
        "map<string,map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(in_array, 0).isNotNull() & in_object.isNotNull()


def get_string_field(json_object: Column, field_name: str) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    value = F.from_json(json_object, f"`{field_name}` variant")[field_name]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
