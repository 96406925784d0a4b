"""Delimited extracts: comma-separated lines, parsed by field position.

Quotes are data, empty fields are NULL, spaces are kept, and a trailing carriage
return is removed. A line is rejected, with the first failing check as reason,
when its field count is wrong, an integer or date field does not convert, or a
text value is longer than 50 characters. Parsing is a single projection over
the lines (``split`` with no limit, then per-field checks and casts), so it runs
in parallel over any number of lines with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import MAX_TEXT_LENGTH

REASONS = ("field_count", "bad_number", "bad_date", "bad_timestamp", "too_long")

_INTEGER = r"^[+-]?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_BLANK = r"^[\x00-\x20]*$"


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType


def fields_of(schema: T.StructType) -> list[Field]:
    return [Field(f.name, f.dataType) for f in schema]


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _raw(parts: Column, i: int) -> Column:
    value = F.get(parts, i)
    return F.when(value != F.lit(""), value)


def _integer(raw: Column, dtype: T.DataType) -> Column:
    text = F.trim(raw)
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def _date(raw: Column) -> Column:
    return F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))


def _timestamp(raw: Column) -> Column:
    """A time, or a date for its midnight."""
    text = F.when(raw.rlike(_DATE), F.concat(raw, F.lit(" 00:00:00"))).otherwise(raw)
    # Casting keeps the written time in every session time zone; the pattern rules out looser forms.
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def _typed(raw: Column, dtype: T.DataType) -> Column:
    """The value of a field; NULL if it doesn't convert."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return _integer(raw, dtype)
    if isinstance(dtype, T.DateType):
        return _date(raw)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return _timestamp(raw).cast(dtype)
    return raw.cast(dtype)


def _reason_of(dtype: T.DataType) -> str | None:
    """Why a field of this type is rejected if it doesn't convert."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return "bad_number"
    if isinstance(dtype, T.DateType):
        return "bad_date"
    return "bad_timestamp" if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)) else None


def _any(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def parse_lines(lines: DataFrame, fields: list[Field], line_col: str = "line",
                keep: tuple[str, ...] = (), max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Parse a DataFrame of text lines: ``keep`` columns, the typed fields, and
    ``_reason`` (NULL for a good line).

    Parts, raw fields, values and the reason are projections of their own: each is computed once a line, and the
    generated code stays small enough to be compiled by the JVM.
    """
    n, kept = len(fields), [F.col(k).alias(f"_keep_{i}") for i, k in enumerate(keep)]
    carried = [f"_keep_{i}" for i in range(len(keep))]
    raw, value = [f"_raw_{i}" for i in range(n)], [f"_value_{i}" for i in range(n)]
    parts = lines.select(*kept, F.split(strip_line_end(F.col(line_col)), ",", -1).alias("_parts"))
    split = parts.select(*carried, (F.size("_parts") == F.lit(n)).alias("_complete"),
                         *[_raw(F.col("_parts"), i).alias(r) for i, r in enumerate(raw)])
    typed = split.select(*carried, "_complete", *raw,
                         *[_typed(F.col(r), f.dtype).alias(v) for r, v, f in zip(raw, value, fields)])
    reason = F.when(~F.col("_complete"), F.lit("field_count"))
    for label in REASONS[1:-1]:
        checks = [F.col(r).isNotNull() & F.col(v).isNull() for r, v, f in zip(raw, value, fields)
                  if _reason_of(f.dtype) == label]
        if checks:
            reason = reason.when(_any(checks), F.lit(label))
    reason = reason.when(_any([F.coalesce(F.length(r) > F.lit(max_length), F.lit(False)) for r in raw]),
                         F.lit("too_long"))
    return typed.select(*[F.col(c).alias(k) for c, k in zip(carried, keep)],
                        *[F.col(v).alias(f.name) for v, f in zip(value, fields)], reason.alias("_reason"))


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of delimited files (each file's first line is its header and is
    skipped), one ``line`` column, read in parallel splits.

    The reader that skips headers also skips blank lines, so a second pass adds these.
    """
    blank = spark.read.text(path).where(F.col("value").rlike(_BLANK)).select(F.col("value").alias("line"))
    lines = (spark.read.format("csv")
            .schema("line string")
            .option("header", True)
            .option("sep", "\u0001")
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000")
            .option("multiLine", False)
            .load(path)
            .select(F.coalesce(F.col("line"), F.lit("")).alias("line")))
    return lines.unionByName(blank)


def to_delimited_line(df: DataFrame) -> Column:
    """Render a row as one comma-separated line: NULL as an empty field, dates as
    yyyy-MM-dd, timestamps as yyyy-MM-dd HH:mm:ss, no quoting."""
    parts = []
    for f in df.schema:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *parts)
