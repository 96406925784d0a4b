"""Table-level cleaning operators built from the column rules in ``functions``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.ids import category_of_key, number_of_key
from strata.functions.text import trim_spaces


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove spaces (U+0020 only) at both ends of the given text columns."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a default value per column; other values, negatives included, stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def split_key(df: DataFrame, column: str, category: str, number: str) -> DataFrame:
    """Add the category id (first five characters, '-' as '_') and the product
    number (characters from the seventh on) of a raw product key."""
    return df.withColumns({category: category_of_key(column), number: number_of_key(column)})


def preview(df: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` rows with no order (``n = 0`` gives the columns and no rows)."""
    return df.limit(n)
