"""Silver, gold and flagship queries against their reference SQL."""

from __future__ import annotations

import pytest
from strata.queries import warehouse as w

STAMPED = ["silver_customers", "silver_products", "silver_sales", "silver_demographics",
           "silver_locations", "silver_categories", "silver_sales_corrected", "silver_demographics_corrected"]
GOLD = ["gold_dim_customers", "gold_dim_customers_corrected", "gold_dim_products", "gold_fact_sales",
        "gold_fact_sales_corrected", "sales_by_country_category"]


def test_silver_stamp_is_one_load_time(spark, sf0001):
    df = w.silver_customers(spark, sf0001)
    assert df.select("dwh_create_date").distinct().count() == 1
