"""Date conversions and date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def int_date_guard(c: Column | str) -> Column:
    """True when an integer date passes the source's guard: not 0 and its
    decimal text (sign included) is 8 characters long. NULL gives NULL."""
    c = col_(c)
    # Compared as numbers, since turning every date of every order line into text takes longer than parsing it.
    return c.between(10_000_000, 99_999_999) | c.between(-9_999_999, -1_000_000)


def parse_int_date(c: Column | str) -> Column:
    """``yyyyMMdd`` integer to DATE when it is a real date, else NULL (no guard)."""
    c = col_(c)
    year, month, day = (c / 10000).cast("int"), ((c / 100).cast("int") % 100), c % 100
    month_ok = (c > F.lit(0)) & (month >= 1) & (month <= 12)
    first = F.when(month_ok, F.make_date(year, month, F.lit(1)))
    # Without a real month, first is NULL and so is the date.
    return F.when((day >= 1) & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def guarded_date(raw: Column | str, guard: Column, parsed: Column, on_invalid: str = "error") -> Column:
    """Combine a guard and a parsed date: NULL when the guard fails; an unparsable
    value that passes the guard raises (``error``) or gives NULL (``null``)."""
    if on_invalid not in ("error", "null"):
        raise ValueError("on_invalid must be 'error' or 'null'")
    if on_invalid == "null":
        return F.when(guard, parsed)
    message = F.concat(F.lit("invalid yyyyMMdd date: "), col_(raw).cast("string"))
    return F.when(guard & parsed.isNull(), F.raise_error(message).cast("date")).when(guard, parsed)


def int_to_date(c: Column | str, on_invalid: str = "error") -> Column:
    """``yyyyMMdd`` integer to DATE; NULL when the guard fails.

    A value that passes the guard but is no real date (``20230230``,
    ``-2010122``) raises with ``on_invalid="error"`` and gives NULL with
    ``on_invalid="null"``. The date is assembled arithmetically from the year,
    month and day digits (no text parsing), and validity is checked explicitly,
    so the result does not depend on the session's ANSI mode. For wide
    projections prefer :func:`add_int_dates`, which evaluates each date once.
    """
    return guarded_date(c, int_date_guard(c), parse_int_date(c), on_invalid)


def add_int_dates(df, columns, on_invalid: str = "error"):
    """Replace integer ``yyyyMMdd`` columns by dates, in two projections.

    The lower projection parses each value once; the upper one applies the guard
    and the error rule. Keeping them apart keeps each generated method small
    enough to be compiled by the JVM, which matters for wide cleaning projections.
    """
    staged = df.select("*", *[parse_int_date(c).alias(f"_parsed_{c}") for c in columns],
                       *[int_date_guard(c).alias(f"_guard_{c}") for c in columns])
    replaced = [guarded_date(c, F.col(f"_guard_{c}"), F.col(f"_parsed_{c}"), on_invalid).alias(c)
                if c in columns else F.col(c) for c in df.columns]
    return staged.select(*replaced)


def as_of_literal(as_of: dt.datetime | dt.date | str | None) -> Column:
    """The as-of time as a TIMESTAMP_NTZ literal (default 2025-01-01 00:00:00)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    # As text, since a timestamp literal would pass through the session's time zone.
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def null_future(c: Column | str, as_of: Column) -> Column:
    """A date after the ``as_of`` day becomes NULL; the ``as_of`` day and all
    earlier dates are kept (there is no lower bound)."""
    c = col_(c)
    return F.when(c <= as_of.cast("date"), c)


def whole_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from ``start`` to ``end`` (a birthday on ``end`` counts)."""
    start, end = col_(start), col_(end)
    years = F.year(end) - F.year(start)
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return years - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(col_(c), "month")
