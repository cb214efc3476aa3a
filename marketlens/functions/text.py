"""Column expressions for trimming and splitting strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters, including non-breaking spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

# Null placeholders that upstream tools wrote to string columns.
NULL_STRINGS = ("None", "nan")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_text(name: str) -> Column:
    """Trim a column and convert null placeholders to null, preserving case and empty strings."""
    # Fast path: most values start and end with visible ASCII, so two comparisons skip the trim.
    starts_visible, ends_visible = (
        F.substring(name, pos, 1).between("!", "~") for pos in (1, -1)
    )
    trimmed = F.when(starts_visible & ends_visible, F.col(name)).otherwise(strip(name))
    return F.when(~trimmed.isin(*NULL_STRINGS), trimmed)


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a delimited line into an array of fields, preserving their quotes.

    Unlike ``from_csv``, this needs no column count, so files with any schema can share a table.
    """
    sep_pattern = re.escape(separator)
    field_pattern = (
        rf'{sep_pattern}("(?:[^"]++|"")*+"(?={sep_pattern}|\z)|[^{sep_pattern}]*+)'
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern), 1
    )
    return F.when(F.contains(line, F.lit('"')), quoted_fields).otherwise(
        F.split(line, sep_pattern)
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_fields`; null if it is empty."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unescaped)
        .otherwise(field)
    )
