"""Parsing of delimited text fields into typed values.

All functions return Columns, so parsing stays inside whole-stage code
generation. A field that does not parse becomes null; callers turn nulls into
quarantine reasons instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space allowed around numbers: space, tab, line breaks
# (a trailing carriage return included), vertical tab and form feed.
_TRIM = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"
_INTEGER = r"^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*\z"
_DOUBLE = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

# Characters other than ASCII letters, digits and underscore split code/time lines.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def parse_integer(c: Column, type_name: str = "bigint") -> Column:
    """Decimal integer with optional sign and surrounding white space; null when
    the text is not an integer or does not fit ``type_name``.

    The text is named once here: filters compute an expression anew each time it occurs."""
    return F.regexp_extract(c, _INTEGER, 1).try_cast(type_name)


def parse_double(c: Column) -> Column:
    """Decimal or scientific number, NaN or Infinity, with surrounding white
    space; a value beyond the double range becomes infinite. Null otherwise."""
    t = trim_ws(c)
    return F.when(t.rlike(_DOUBLE), t.try_cast("double"))


def fields(line: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields (``a,,b`` has three)."""
    return F.split(line, sep, -1)


def nonempty_tokens(line: Column, sep: str) -> Column:
    """Split on a literal separator and drop empty tokens (``a,,b`` has two).
    White space is content, so ``' '`` is a token."""
    return F.array_remove(F.split(line, sep, -1), "")


def nth(arr: Column, i: int) -> Column:
    """1-based element, null when the array is shorter."""
    return F.get(arr, i - 1)
