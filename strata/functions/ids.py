"""Identifier normalisation between the CRM and ERP sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_


def strip_prefix(c: Column | str, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` in any case; other values pass unchanged."""
    c = col_(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
                  F.substr(c, F.lit(n + 1))).otherwise(c)


def strip_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep`` (NULL stays NULL)."""
    return F.replace(col_(c), F.lit(sep), F.lit(""))


def customer_id_from_text(c: Column | str, strict: bool = True) -> Column:
    """Customer id text to BIGINT: spaces around it and leading zeros allowed,
    empty or blank gives NULL.

    With ``strict`` a value that is neither blank nor an integer fails the query
    (as the source's implicit conversion does); otherwise it gives NULL.
    """
    c = col_(c)
    text = F.trim(c)
    # Blank text has no number either. The value is converted once, which keeps the code that joins lines small.
    parsed = text.try_cast("bigint")
    if not strict:
        return parsed
    problem = F.raise_error(F.concat(F.lit("customer id is not an integer: "), c)).cast("bigint")
    return F.coalesce(parsed, F.when(text != F.lit(""), problem))


def category_of_key(c: Column | str) -> Column:
    """Category id of a raw product key: first five characters, '-' replaced by '_'."""
    return F.replace(F.substring(col_(c), 1, 5), F.lit("-"), F.lit("_"))


def number_of_key(c: Column | str) -> Column:
    """Product number of a raw product key: characters from the seventh on ('' if shorter)."""
    return F.substr(col_(c), F.lit(7))
