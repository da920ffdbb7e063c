"""Expressions over a column that holds one whole CSV file per row.

``from_csv`` parses a single record with a fixed schema and silently repairs invalid quoting. Each delivered file
has its own header, and malformed files must be detected, so they are parsed with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from hushmark.functions.tokens import or_empty

# Possessive quantifiers keep matching linear and non-recursive, regardless of file or field length.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_LINE = r'(?:"[^"]*+"?|[^"\r\n]++|\r(?!\n))++'


def content(csv_text: Column | str) -> Column:
    """Return the file content without its byte-order mark, or an empty string for null."""
    return regexp_replace(or_empty(csv_text), r"\A\x{FEFF}", "")


def has_valid_quotes(text: Column) -> Column:
    """Return false if a quote is unclosed or appears unescaped in the middle of a field."""
    return text.rlike(rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z")


def records(text: Column) -> Column:
    """Parse each non-empty record, including the header, into an array of unquoted fields."""
    return transform(regexp_extract_all(text, lit(_LINE), 0), fields)


def to_int(field: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 32-bit integer. Return null for anything else."""
    return regexp_extract(field, r"\A-?[0-9]+\z", 0).try_cast("int")


def fields(record: Column) -> Column:
    """Split a record into unquoted fields. Assumes valid quoting."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1), _unquote
    )


def line(*values: Column) -> Column:
    """Format values as a CSV record. Nulls become empty fields; fields with a comma, quote, CR or LF are quoted."""

    def quote_if_needed(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)

    return concat_ws(
        ",", *(quote_if_needed(or_empty(value.cast("string"))) for value in values)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
