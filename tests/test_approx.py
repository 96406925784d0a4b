"""Approximate queries against brute-force exact answers, within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strata.functions.dates import int_to_date, month_start
from strata.functions.text import fold
from strata.queries import approx
from strata.queries.warehouse import Warehouse
from strata.sources.tables import read_input


def _key(v):
    return (v is None, v)


def test_distinct_customers_by_country(spark, sf001):
    est = {r["country"]: r for r in approx.approx_distinct_customers_by_country(spark, sf001).collect()}
    star = Warehouse(spark, sf001).star(customer_columns=("country",), product_columns=(), keys=True)
    exact = star.groupBy("country").agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("customer_key").alias("d")).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[r["country"]]
        assert e["sales_rows"] == r["rows"]
        if r["d"] == 0:
            assert e["est_customers"] == 0
        else:
            assert abs(e["est_customers"] - r["d"]) <= 0.05 * r["d"]


def test_distinct_orders_by_month(spark, sf001):
    est = {r["order_month"]: r for r in approx.approx_distinct_orders_by_month(spark, sf001).collect()}
    sales = read_input(spark, sf001, "crm_sales_details")
    month = month_start(int_to_date("sls_order_dt", on_invalid="null"))
    exact = sales.groupBy(month.alias("m")).agg(F.count(F.lit(1)).alias("rows"),
                                                F.countDistinct("sls_ord_num").alias("d")).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[r["m"]]
        assert e["sales_rows"] == r["rows"]
        assert abs(e["est_orders"] - r["d"]) <= 0.05 * r["d"]


def test_sales_quantiles_rank_within_one_percent(spark, sf001):
    est = {r["category"]: r for r in approx.approx_sales_quantiles(spark, sf001).collect()}
    star = Warehouse(spark, sf001).star(customer_columns=(), product_columns=("category",))
    values = {}
    for r in star.where(F.col("sales_amount").isNotNull()).select("category", "sales_amount").collect():
        values.setdefault(r["category"], []).append(r["sales_amount"])
    assert set(est) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        assert est[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = est[cat][col]
            target = math.ceil(q * n)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_products(spark, sf001):
    est = {r["product"]: r["est_share"] for r in approx.approx_top_products(spark, sf001).collect()}
    sales = read_input(spark, sf001, "crm_sales_details")
    total = sales.count()
    shares = {r["p"]: r["n"] / total for r in sales.groupBy(fold("sls_prd_key").alias("p")).count()
              .withColumnRenamed("count", "n").where(F.col("p").isNotNull()).collect()}
    for p, s in shares.items():
        if s >= 0.01:
            assert p in est
        if s < 0.009:
            assert p not in est
    for p, e in est.items():
        assert abs(e - shares[p]) <= 0.001
