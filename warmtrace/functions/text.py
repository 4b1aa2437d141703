"""Column functions for splitting text into lines, tokens and CSV fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

# Matches one field and its trailing comma. Commas inside double quotes are part of the field.
_CSV_FIELD = r'((?:"[^"]*+"|[^,])*+),'


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF."""
    return split(text, r"\r?\n")


def first_line(text: Column | str) -> Column:
    """Return the text before the first LF or CRLF."""
    return split(text, r"\r?\n", 2)[0]


def tokens(line: Column | str) -> Column:
    """Split a line on runs of spaces and tabs. A blank line yields an empty array."""
    return regexp_extract_all(line, lit(r"[^ \t]+"), 0)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes and padding.

    ``from_csv`` requires a single schema for all rows, so it cannot handle schema drift between files.
    """
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a quoted CSV field and unescape any doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def field_value(field: Column) -> Column:
    """Unquote a CSV field and trim surrounding spaces."""
    return trim(unquote(trim(field)))


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Test for a substring, ignoring the case of ASCII letters only."""
    return text.rlike(f"(?i){re.escape(substring)}")
