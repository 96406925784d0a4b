"""What customers' orders tell about the next one."""

import datetime as dt
import math

from strata.plans.customers import buying_habits
from tests.plans import plan


def test_habits_read_each_line_once(spark):
    rows = [(1, "A", dt.date(2024, 6, 1), 5), (1, "A", dt.date(2023, 1, 1), -5), (1, "B", dt.date(2023, 9, 1), None), (1, None, dt.date(2024, 6, 2), 1)]
    cs = spark.createDataFrame(rows, "customer_id long, order_number string, order_date date, amount int")
    habits = buying_habits(cs, dt.date(2024, 7, 1))
    found = {k: round(math.expm1(v)) for k, v in habits.first().asDict().items() if k != "customer_id"}
    assert found == {"since_last": 29, "since_first": 547, "orders": 2, "spent": 6, "orders_91": 1, "orders_182": 1, "orders_365": 2}
    assert "Expand" not in plan(habits)
