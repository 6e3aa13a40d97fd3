"""Text rules of the source system, as Spark column expressions.

The source database compares text case-insensitively and ignores trailing
spaces (but not leading ones), and its ``LEN`` does not count trailing spaces.
These helpers express exactly that with JVM built-ins, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(col: Column) -> Column:
    """Comparison key: lower case, trailing spaces removed (NULL stays NULL)."""
    return F.lower(F.rtrim(col))


def text_equals(col: Column, literal: str) -> Column:
    """``col = literal`` ignoring case and trailing spaces; NULL when col is NULL."""
    return fold(col) == F.lit(literal.rstrip(" ").lower())


def text_is(col: Column, literal: str) -> Column:
    """Like :func:`text_equals` but false, not NULL, for a NULL column."""
    return F.coalesce(text_equals(col, literal), F.lit(False))


def text_in(col: Column, literals) -> Column:
    return fold(col).isin([x.rstrip(" ").lower() for x in literals])


def is_blank(col: Column) -> Column:
    """NULL, empty or only spaces (``x = ''`` holds for all three in the source)."""
    return col.isNull() | (F.rtrim(col) == F.lit(""))


def text_length(col: Column) -> Column:
    """Length in characters, trailing spaces not counted."""
    return F.length(F.rtrim(col))


def left(col: Column, n: int) -> Column:
    """First ``n`` characters (code points); NULL stays NULL."""
    return F.substring(col, 1, n)


def concat_text(*cols: Column) -> Column:
    """Concatenation in which NULL parts count as empty text; never NULL."""
    return F.concat_ws("", *cols)
