"""Strict JSON parsing on top of Spark's variant type.

Variants distinguish missing keys from nulls and numbers from strings, which validation requires.
This module works around two Spark parser behaviors that would let bad data in: it ignores
trailing content after the first value, and it reads long or scientific numbers as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from gasday.functions.basics import let

# A Unicode noncharacter. Its suffix marks a preserved number (n) or a sentinel in the input (s).
_SENTINEL = "﷐"
_NUMBER_MARK = f"{_SENTINEL}n"
_SENT_MARK = f"{_SENTINEL}s"
# Matches the literal sentinel, or its JSON escape unless the backslash is itself escaped.
_SENTINEL_PATTERN = rf"{_SENTINEL}|(?<!\\)(?:\\\\)*+\\u[fF][dD][dD]0"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_NUMBER_PATTERN = r"[-\d.]{1,38}+(?![-+\d.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Skips strings and short numbers to match the next number with an exponent or over 38 digits.
_NEXT_WIDE_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|{_SHORT_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate key instead of rejecting the JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse JSON text into a variant for `is_json` and `get_array_field`.

    The text is wrapped in an array and followed by a sentinel, which ends up at index 1 only if
    there is no trailing content. Numbers that would lose precision are preserved as marked strings;
    `json_type`, `get_field_text` and `to_json_text` expose them as the original numbers.
    """
    may_contain_sentinel = text.contains(_SENTINEL) | text.contains("\\u")
    escaped = when(
        may_contain_sentinel, regexp_replace(text, _SENTINEL_PATTERN, "$0s")
    ).otherwise(text)
    marked_text = regexp_replace(
        escaped, _NEXT_WIDE_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2"'
    )
    return try_parse_json(concat(lit("["), marked_text, lit(f',"{_SENTINEL}"]')))


def is_json(document: Column) -> Column:
    """Check whether the parsed text was exactly one JSON value."""
    return try_variant_get(document, "$[1]", "string").eqNullSafe(_SENTINEL)


def get_array_field(document: Column, key: str) -> Column:
    """Return the array at `key` in a JSON object, or null if there is none."""
    return when(
        is_json(document), try_variant_get(document, f"$[0].{key}", "array<variant>")
    )


def to_variant_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants. Return null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def to_string_map(value: Column) -> Column:
    """Convert a JSON object to a map for `get_field_text`. Return null for any other value."""
    return try_variant_get(value, "$", "map<string,string>")


def get_field_text(string_map: Column, key: Column | str) -> Column:
    """Return a field's decoded string or JSON text, or null if it is null or missing."""
    return strip_sentinels(string_map[key])


def strip_sentinels(text: Column) -> Column:
    """Remove the markers that `parse_document` added to a string or key."""
    return replace(replace(text, lit(_NUMBER_MARK)), lit(_SENT_MARK), lit(_SENTINEL))


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    is_marked_number = try_variant_get(value, "$", "string").startswith(_NUMBER_MARK)
    return let(
        schema_of_variant(value),
        lambda schema: when(schema == "VOID", "null")
        .when(schema == "BOOLEAN", "boolean")
        .when((schema == "STRING") & ~is_marked_number, "string")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.isNotNull(), "number"),
    )


def to_json_text(value: Column) -> Column:
    return strip_sentinels(
        regexp_replace(to_json(value), f'"{_NUMBER_MARK}([^"]*)"', "$1")
    )
