"""Delivery ingest: parsing, quarantine, per-file status and the customer merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.jobs import ingest as ingest_job
from strata.queries import ingest

NAMES = ["ingest_customer_file", "ingest_demographics_file", "ingest_location_file", "ingest_rejects",
         "delivery_ingest"]


def test_loaded_and_rejected_partition_the_data_lines(spark, sf001):
    lines = ingest.read_input(spark, sf001, "extract_lines")
    rejects = ingest_job.check_lines(lines).where("reason IS NOT NULL").count()
    loaded = sum(ingest_job.loaded_rows(lines, f).count() for f in ingest_job.DELIVERY_FILES)
    assert loaded + rejects == lines.where(F.col("line_no") > 1).count()


def test_hand_written_lines(spark):
    # Made-up delivery lines covering each reject reason and the accepted edge cases.
    rows = [
        (1, "crm/cust_info.csv", 1, "cst_id,cst_key,a,b,c,d,e"),
        (1, "crm/cust_info.csv", 2, " 007 ,CS7,Ann, Lee ,S,F,2024-02-29\r"),
        (1, "crm/cust_info.csv", 3, "8,CS8,Bo,\"Q\",M,M,"),
        (1, "crm/cust_info.csv", 4, "x9,CS9,Cy,Do,M,M,2024-01-01"),
        (1, "crm/cust_info.csv", 5, "10,CS10,Ed,Fo,M,M,2023-02-30"),
        (1, "crm/cust_info.csv", 6, "11,CS11,Gu,Ho, Jr,M,M,2024-01-01"),
        (1, "crm/cust_info.csv", 7, ""),
        (1, "crm/cust_info.csv", 8, "12,CS12," + "N" * 51 + ",Ho,M,M,2024-01-01"),
        (1, "crm/cust_info.csv", 9, "13,CS13,Ka,Lu,M,M,24-01-01"),
    ]
    lines = spark.createDataFrame(rows, "batch_id bigint, file_name string, line_no bigint, line string")
    good = {r["line_no"]: r for r in ingest_job.loaded_rows(lines, "crm/cust_info.csv").collect()}
    assert set(good) == {2, 3}
    assert good[2]["cst_id"] == 7 and good[2]["cst_lastname"] == " Lee " and str(good[2]["cst_create_date"]) == "2024-02-29"
    assert good[3]["cst_lastname"] == '"Q"' and good[3]["cst_create_date"] is None
    reasons = {r["line_no"]: r["reason"] for r in ingest_job.check_lines(lines).where("reason IS NOT NULL").collect()}
    assert reasons == {4: "bad_number", 5: "bad_date", 6: "field_count", 7: "field_count", 8: "too_long",
                       9: "bad_date"}
    status = ingest_job.file_status(lines, ingest_job.check_lines(lines), max_errors=5).where(F.col("file_name") == "crm/cust_info.csv").first()
    assert (status["data_lines"], status["loaded"], status["rejected"], status["status"]) == (8, 2, 6, "failed")


def test_merge_is_idempotent(spark, sf0001):
    from strata.plans.silver import clean_customers
    from strata.queries.warehouse import scratch_catalog
    from strata.schemas import SILVER_SCHEMAS
    from strata.sources.catalog import create_table, full_refresh

    catalog = scratch_catalog(spark, "upsert")
    table = create_table(catalog, "silver", "crm_cust_info", SILVER_SCHEMAS["crm_cust_info"])
    full_refresh(clean_customers(ingest.read_input(spark, sf0001, "crm_cust_info")), table)
    ingest_job.ingest_delivery(ingest.read_input(spark, sf0001, "extract_lines"), catalog)
    delivered = catalog.read("bronze", "stage_crm_cust_info").drop("batch_id", "line_no")
    once = sorted(tuple(r) for r in ingest_job.upsert_customers(catalog, delivered).collect())
    twice = sorted(tuple(r) for r in ingest_job.upsert_customers(catalog, delivered).collect())
    assert once == twice
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))


def test_delivery_history_compares_with_earlier_deliveries(spark):
    """Made-up location files: the second delivery is worse than the first, the third is better than both."""
    def lines(batch, day, good, bad):
        text = ["header", *["CS-1,DE"] * good, *["bad"] * bad]
        return [(batch, dt.date(2024, 1, day), "erp/LOC_A101.csv", i + 1, t) for i, t in enumerate(text)]

    rows = lines(5, 1, 9, 1) + lines(4, 2, 9, 11) + lines(6, 3, 19, 1) + lines(7, 3, 0, 0)
    rows.append((4, dt.date(2024, 1, 2), "notes.txt", 2, "no data"))
    found = ingest_job.delivery_history(spark.createDataFrame(
        rows, "batch_id long, delivered_on date, file_name string, line_no long, line string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[2], r[0])) == [
        (5, "erp", dt.date(2024, 1, 1), 1, 0, 10, 1, 0.1, None, None),
        (4, "erp", dt.date(2024, 1, 2), 1, 1, 20, 11, 0.55, 0.1, True),
        (6, "erp", dt.date(2024, 1, 3), 1, 0, 20, 1, 0.05, 0.4, False),
        (7, "erp", dt.date(2024, 1, 3), 1, 0, 0, 0, None, 0.26, None)]
