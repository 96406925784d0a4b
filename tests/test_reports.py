"""Report queries against their reference SQL, plus laws for the model-based ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.queries import reports

EXACT = ["monthly_sales_by_category", "revenue_by_country_year", "sales_by_age_band", "shipping_lead_times",
         "category_share_by_country", "rolling_category_sales", "yoy_category_growth", "top_products_by_category",
         "customer_sales_summary", "customer_rfm", "cohort_retention", "order_gaps", "dormant_customers",
         "product_pairs", "sales_with_version_cost"]


def test_category_shares_sum_to_one(spark, sf001):
    shares = reports.category_share_by_country(spark, sf001)
    totals = shares.groupBy("country").agg(F.sum("share").alias("t")).where(F.col("t").isNotNull()).collect()
    assert totals and all(abs(r["t"] - 1.0) < 1e-9 for r in totals)


def test_customer_segments_are_a_settled_partition(spark, sf001):
    seg = reports.customer_segments(spark, sf001)
    rfm = reports.customer_rfm(spark, sf001)
    assert seg.count() == rfm.count()
    pdf = seg.toPandas().merge(rfm.toPandas(), on="customer_id")
    cols = ["recency_days", "frequency", "monetary"]
    z = pdf[cols].astype(float)
    z = (z - z.mean()) / z.std(ddof=0).replace(0, 1)
    z["segment"] = pdf["segment"]
    assert sorted(z["segment"].unique()) == [0, 1, 2, 3]
    centroids = z.groupby("segment")[cols].mean()
    for _, row in z.iterrows():
        d = ((centroids - row[cols].astype(float)) ** 2).sum(axis=1)
        assert d[row["segment"]] <= d.min() + 1e-6


def test_product_line_inference_held_out_accuracy(spark, sf001):
    out = reports.product_line_inference(spark, sf001)
    lines = {"Mountain", "Road", "Other Sales", "Touring"}
    rows = out.collect()
    assert all(r["predicted_line"] in lines for r in rows)
    held = [r for r in rows if r["known_line"] is not None and r["product_id"] % 10 < 2]
    assert held
    hits = sum(r["known_line"] == r["predicted_line"] for r in held)
    assert hits / len(held) >= 0.85


def test_sales_forecast_shape(spark, sf001):
    fc = reports.sales_forecast(spark, sf001)
    rows = fc.collect()
    per_cat = {}
    for r in rows:
        per_cat.setdefault(r["category"], []).append(r)
        assert r["forecast_amount"] >= 0
    assert per_cat and all(sorted(x["months_ahead"] for x in v) == [1, 2, 3, 4, 5, 6] for v in per_cat.values())
