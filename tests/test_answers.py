"""Reports over a tiny warehouse whose answers were worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.queries import approx, checks, reports, warehouse
from strata.schemas import BRONZE_SCHEMAS

D = dt.date
T = dt.datetime

ROWS = {
    # Ann (id 1) and Bo (id 2) buy; Cy (id 3) never does. Ann's older row must lose.
    "crm_cust_info": [(1, "CS1", "Old", "Name", "S", "F", D(2020, 1, 1)), (1, "CS1", " Ann ", "Lee", "M", "F", D(2021, 1, 1)),
                      (2, "CS2", "Bo", "Ray", "S", "M", D(2021, 5, 1)), (3, "CS3", "Cy", "Poe", "S", "M", D(2022, 5, 1))],
    "crm_prd_info": [(1, "CY-FR-F-1", "Frame", 4, "R ", T(2019, 1, 1), None), (2, "CY-FR-F-1", "Frame", 5, "R ", T(2023, 1, 1), None),
                     (3, "AC-HE-H-1", "Helmet", 2, "S", T(2019, 1, 1), None)],
    # Sales, quantity and price of the third line disagree: 2 x 5 = 10, not 9. The last line's product is unknown.
    "crm_sales_details": [("SO1", "F-1", "1", 20220110, 20220112, 20220120, 20, 2, 10), ("SO1", "H-1", "1", 20220110, 20220112, 20220120, 6, 2, 3),
                          ("SO2", "H-1", "2", 20230210, 20230310, 20230220, 9, 2, 5), ("SO3", "F-1", "1", 20240310, 20240311, 20240320, 10, 1, 10),
                          ("SO4", "X-9", "2", 20240405, 20240406, 20240420, 7, 1, 7)],
    "erp_cust_az12": [("NASCS1", D(1990, 6, 1), "F"), ("NASCS9", None, "M")],
    "erp_loc_a101": [("CS-1", "DE"), ("CS-2", "France")],
    "erp_px_cat_g1v2": [("CY_FR", "Bikes", "Frames", "Yes"), ("AC_HE", "Accessories", "Helmets", "No")],
}


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, BRONZE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_flagship_and_revenue(spark, tiny):
    assert rows(warehouse.sales_by_country_category(spark, tiny), "country", "category", "sales_rows", "sales_amount") == sorted(
        [("Germany", "Bikes", 2, 30), ("Germany", "Accessories", 1, 6), ("France", "Accessories", 1, 10), ("France", None, 1, 7)], key=str)
    assert rows(reports.revenue_by_country_year(spark, tiny), "country", "order_year", "sales_rows", "sales_amount") == sorted(
        [("Germany", 2022, 2, 26), ("Germany", 2024, 1, 10), ("France", 2023, 1, 10), ("France", 2024, 1, 7)], key=str)


def test_customers(spark, tiny):
    assert rows(reports.customer_sales_summary(spark, tiny), "customer_id", "orders", "sales_rows", "amount", "first_order_date", "last_order_date") == [
        (1, 2, 3, 36, D(2022, 1, 10), D(2024, 3, 10)), (2, 2, 2, 17, D(2023, 2, 10), D(2024, 4, 5))]
    # Two buyers: ranks 1 and 2 of 2 give scores 1 and 1 + floor(5 / 2) = 3.
    assert rows(reports.customer_rfm(spark, tiny), "customer_id", "recency_days", "r_score", "f_score", "m_score") == [(1, 297, 1, 1, 3), (2, 271, 3, 1, 1)]
    assert rows(reports.order_gaps(spark, tiny), "customer_id", "order_dates", "max_gap_days") == [(1, 2, 790), (2, 2, 420)]
    assert reports.dormant_customers(spark, tiny).count() == 0


def test_products(spark, tiny):
    # Frames sold in 2022 cost 4 each, in 2024 they cost 5.
    found = rows(reports.sales_with_version_cost(spark, tiny), "product_number", "order_year", "revenue", "cost", "margin")
    assert found == sorted([("F-1", 2022, 20, 8, 12), ("F-1", 2024, 10, 5, 5), ("H-1", 2022, 6, 4, 2), ("H-1", 2023, 10, 4, 6), ("X-9", 2024, 7, 0, 0)], key=str)
    assert rows(reports.product_pairs(spark, tiny, min_orders=1), "product_a", "product_b", "orders") == [("F-1", "H-1", 1)]
    assert rows(approx.approx_top_products(spark, tiny), "product", "est_share") == [("F-1", 0.4), ("H-1", 0.4), ("X-9", 0.2)]


def test_reconciliation_and_overlap(spark, tiny):
    found = rows(checks.sales_reconciliation(spark, tiny), "order_year", "bronze_rows", "silver_rows", "gold_rows", "bronze_amount", "silver_amount",
                 "gold_amount", "repaired_rows", "fanout_rows", "unmatched_rows")
    assert found == [(2022, 2, 2, 2, 26, 26, 26, 0, 0, 0), (2023, 1, 1, 1, 9, 10, 10, 1, 0, 0), (2024, 2, 2, 2, 17, 17, 17, 0, 0, 1)]
    assert rows(checks.dq_customer_overlap(spark, tiny), "create_year", "customers") == [(2022, 1)]
    assert rows(checks.dq_sales_orphans(spark, tiny), "kind", "value", "rows") == [("product", "X-9", 1)]
