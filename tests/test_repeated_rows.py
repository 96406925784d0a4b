"""Order lines that were delivered more than once."""

from strata.operators.quality import repeated_rows
from tests.plans import plan


def test_equal_rows_meet_before_they_are_counted(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (2, None), (3, "b")], "n int, t string")
    found = repeated_rows(rows)
    assert {tuple(r) for r in found.collect()} == {(1, "a", 2), (2, None, 3)}
    text = plan(found)
    assert text.rindex("Exchange") > text.rindex("HashAggregate")
