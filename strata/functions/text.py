"""Text comparison as the warehouse's source database does it.

The sources compare text ignoring trailing spaces and case, so ``'M '`` equals
``'m'`` and ``'CS1'`` matches ``'cs1 '``. Every join, grouping and lookup on text
goes through :func:`fold`, a plain built-in expression that keeps hash joins and
hash aggregation (a collated column would force sort-based plans).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Comparison form of a text value: trailing spaces removed, upper-cased."""
    return F.upper(F.rtrim(col_(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove the space character (U+0020 only) at both ends; tabs stay."""
    return F.trim(col_(c))


def trim_fold(c: Column | str) -> Column:
    """Spaces removed at both ends, upper-cased: the form code mappings test."""
    return F.upper(F.trim(col_(c)))


def source_length(c: Column | str) -> Column:
    """Length as the source database counts it: trailing spaces not counted."""
    return F.length(F.rtrim(col_(c).cast("string")))


def untrimmed(c: Column | str, trailing: bool = False) -> Column:
    """True where a value has unwanted spaces as the source comparison sees them.

    With ``trailing=False`` trailing spaces are invisible to the comparison, so
    only leading spaces count; ``trailing=True`` counts both ends.
    """
    c = col_(c)
    return (c != F.trim(c)) if trailing else (F.rtrim(c) != F.trim(c))
