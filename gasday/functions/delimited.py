"""Parsing of delimited files stored in a string column, where each file has its own header."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_lines(content: Column) -> Column:
    """Split on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    return array_remove(split(regexp_replace(content, "\\A\ufeff", ""), r"\r?\n"), "")


def split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields.

    Double-quoted fields may contain the delimiter. A literal quote is escaped by doubling it.
    """
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    escaped_delimiter = re.escape(delimiter)
    pattern = lit(
        f"({_QUOTED_FIELD_PATTERN}|[^{escaped_delimiter}]*+){escaped_delimiter}"
    )
    return transform(
        regexp_extract_all(concat(line, lit(delimiter)), pattern), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)
