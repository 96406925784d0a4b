"""Checks of integer dates, on numbers made up for the test."""

from strata.functions.dates import int_date_guard
from tests.plans import plan


def test_dates_are_checked_as_numbers(spark):
    values = [0, 9_999_999, 10_000_000, 99_999_999, 100_000_000, -999_999, -1_000_000, -9_999_999, -10_000_000, None]
    checked = spark.createDataFrame([(v,) for v in values], "d int").select(int_date_guard("d"))
    assert [r[0] for r in checked.collect()] == [v and len(str(v)) == 8 if v is not None else None for v in values]
    assert "cast(" not in plan(checked)
