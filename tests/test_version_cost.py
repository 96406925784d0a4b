"""Sales costed at the product version of their day."""

import datetime as dt

from strata.plans.products import sales_with_version_cost
from tests.plans import plan


def test_lines_are_not_grouped_one_by_one(spark):
    day = dt.date
    sales = spark.createDataFrame([("P1", day(2024, 1, 5), 2, 20), ("p1 ", day(2024, 3, 5), 1, 10), ("P9", day(2024, 1, 1), 1, 7)],
                                  "sls_prd_key string, sls_order_dt date, sls_price int, sls_sales int")
    products = spark.createDataFrame(
        [(1, "P1", 3, day(2024, 1, 1), day(2024, 1, 31)), (2, "P1", 4, day(2024, 1, 3), None), (3, "P1", 9, day(2024, 4, 1), None)],
        "prd_id long, prd_key string, prd_cost int, prd_start_dt date, prd_end_dt date")
    found = sales_with_version_cost(sales, products)
    assert {tuple(r) for r in found.collect()} == {("P1", 2024, 2, 2, 30, 12, 18), ("P9", 2024, 1, 0, 7, 0, 0)}
    assert "keys=[_key" not in plan(found)
