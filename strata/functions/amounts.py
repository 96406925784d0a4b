"""Repair of the sales, quantity and price triple of an order line.

Both rules read the *raw* values, so they must be evaluated in one projection
(never chained ``withColumn`` calls that feed one repaired value into the other).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_


def truncating_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward zero; NULL when ``b`` is 0 or NULL.

    ``a - a % b`` is an exact multiple of ``b`` (the remainder takes the sign of
    ``a``), so the quotient is exact and the cast back to INT loses nothing.
    """
    return F.when(b != F.lit(0), ((a - a % b) / b).cast("int"))


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Price rebuilt as sales / quantity (toward zero) when it is NULL or not positive."""
    s, q, p = col_(sales), col_(quantity), col_(price)
    return F.when(p.isNull() | (p <= F.lit(0)), truncating_div(s, q)).otherwise(p)


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Sales rebuilt as quantity x |price| when NULL, not positive or inconsistent.

    An unknown comparison (NULL price or quantity) keeps a positive sales value.
    """
    s, q, p = col_(sales), col_(quantity), col_(price)
    expected = F.abs(p) * q
    return F.when(s.isNull() | (s <= F.lit(0)) | (s != expected), expected).otherwise(s)


def breaks_amount_rule(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """True where sales differs from quantity x price or any of the three is NULL
    or not positive (the business rule the sales extract should satisfy)."""
    s, q, p = col_(sales), col_(quantity), col_(price)
    bad = ((s != q * p) | s.isNull() | q.isNull() | p.isNull()
           | (s <= F.lit(0)) | (q <= F.lit(0)) | (p <= F.lit(0)))
    return F.coalesce(bad, F.lit(True))
