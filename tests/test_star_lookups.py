"""Reports by category over a star whose order lines stay in place."""

import datetime as dt

import pytest

from strata.operators.joins import repeats
from strata.plans import gold, reports
from strata.plans.products import sales_forecast
from tests.plans import plan


@pytest.fixture
def star(spark):
    """Two lines of one product; the customer of the second has two rows in the dimension."""
    lines = [("SO1", "P1", c, dt.date(year, 3, 1), None, None, 10, 1, 10) for c, year in (("1", 2023), ("2", 2024))]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt date, "
                                         "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = gold.star(sales, spark.createDataFrame([(1,), (2,), (2,)], "customer_id long"),
                         spark.createDataFrame([("P1", "Bikes")], "product_number string, category string"),
                         customer_columns=(), product_columns=("category",))
        assert "SortMergeJoin" not in plan(rows)
        yield rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_customers_without_wanted_columns_only_multiply(spark):
    ids = spark.createDataFrame([(1,), (2,), (2,), (2,)], "id long")
    assert [r.id for r in repeats(ids, "id").collect()] == [2, 2, 2]


def test_rolling_sales(star):
    found = {r.order_month: r.rolling_3m for r in reports.rolling_category_sales(star).collect()}
    assert len(found) == 13 and found[dt.date(2023, 4, 1)] == 10 and found[dt.date(2024, 3, 1)] == 20


def test_growth_by_year(star):
    found = {r.order_year: (r.amount, r.prev_amount, r.growth) for r in reports.yoy_category_growth(star).collect()}
    assert found == {2023: (10, 0, None), 2024: (20, 10, 1.0)}


def test_forecast(star):
    found = sales_forecast(star, horizon=1).first()
    assert (found.category, found.forecast_month) == ("Bikes", dt.date(2024, 4, 1)) and found.forecast_amount > 0


@pytest.mark.parametrize("report", [reports.yoy_category_growth, reports.rolling_category_sales, sales_forecast])
def test_order_lines_are_read_once(star, report):
    assert sum("Scan" in step and "sls_sales" in step for step in plan(report(star)).splitlines()) == 1
