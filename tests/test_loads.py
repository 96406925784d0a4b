"""Loads from files and repeated refreshes, on small lines made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.jobs.audit import AUDIT_TABLE
from strata.jobs.incremental import build_product_history, load_sales_batch, merge_product_history, read_current, read_product_history
from strata.jobs.ingest import ingest_delivery
from strata.jobs.loads import REJECTS_TABLE, LoadError, load_bronze, load_files_to_gold
from strata.jobs.refresh import refresh_warehouse
from strata.functions.dates import as_of_literal
from strata.queries.warehouse import scratch_catalog
from strata.schemas import BRONZE_SCHEMAS

FILES = {
    "crm_cust_info": ["id,key,first,last,marital,gender,created", "11,CS11, Ann ,Lee,S,F,2024-01-05", "12,CS12,Bo,Ray,M,M,2024-01-06"],
    "crm_prd_info": ["id,key,name,cost,line,start,end", "1,CY-FR-F-1,Frame,5,R ,2020-01-01,", "2,CY-FR-F-2,Fork,6,M,2021-01-01 00:00:00,2021-02-01"],
    "crm_sales_details": ["ord,prd,cust,order,ship,due,sales,quantity,price", "SO1,F-1,11,20240110,20240111,20240112,10,2,5", "", "SO2,F-2,12,20240110,20240111,20240112,6,1,6"],
    "erp_cust_az12": ["cid,bdate,gen", "NASCS11,1990-01-01,F"],
    "erp_loc_a101": ["cid,cntry", "CS-11,DE\r"],
    "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "CY_FR,Bikes,Frames,Yes"],
}


def write_files(folder, files):
    paths = {}
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n", newline="")
        paths[name] = str(folder / f"{name}.csv")
    return paths


def counts(df):
    return {(r.layer, r.name): r.row_count for r in df.collect()}


def test_files_reach_gold_and_later_files_replace_them(spark, tmp_path):
    catalog = scratch_catalog(spark, "files")
    first = counts(load_files_to_gold(catalog, write_files(tmp_path, FILES)))
    assert first["bronze", "crm_prd_info"] == 2 and first["bronze", "crm_sales_details"] == 2 and first["gold", "fact_sales"] == 2
    assert [(r.line, r.reason) for r in catalog.read("ops", REJECTS_TABLE).select("line", "reason").collect()] == [("", "field_count")]
    customer = catalog.read("gold", "dim_customers").where("customer_id = 11").first()
    assert (customer.first_name, customer.country, customer.birth_date) == ("Ann", "Germany", dt.date(1990, 1, 1))
    more = FILES | {"crm_sales_details": FILES["crm_sales_details"] + ["SO3,F-9,,0,0,0,7,1,7"]}
    assert counts(load_files_to_gold(catalog, write_files(tmp_path, more)))["gold", "fact_sales"] == 3
    assert catalog.read("gold", "fact_sales").where("product_key IS NULL AND customer_key IS NULL").count() == 1


def test_a_failed_table_stops_the_load_and_all_tables_are_audited(spark, tmp_path):
    catalog = scratch_catalog(spark, "files")
    sources = write_files(tmp_path, FILES | {"crm_prd_info": ["header", "x,y", "z"]})
    assert [r.status for r in load_bronze(catalog, sources, max_errors=1).collect()] == ["loaded", "failed"] + ["skipped"] * 4
    statuses = {r.table_name: r.status for r in catalog.read("ops", AUDIT_TABLE).collect()}
    assert len(statuses) == 7 and statuses["erp_loc_a101"] == "skipped" and statuses["batch"] == "failed"
    with pytest.raises(LoadError):
        load_files_to_gold(catalog, sources, max_errors=1)


def frames(spark, tmp_path, sales=()):
    catalog = scratch_catalog(spark, "inputs")
    load_bronze(catalog, write_files(tmp_path, FILES | {"crm_sales_details": FILES["crm_sales_details"] + list(sales)}), max_errors=None)
    return {name: catalog.read("bronze", name) for name in BRONZE_SCHEMAS}


def test_every_refresh_loads_current_data(spark, tmp_path):
    catalog = scratch_catalog(spark, "refresh")
    assert counts(refresh_warehouse(catalog, frames(spark, tmp_path)))["gold", "fact_sales"] == 2
    assert counts(refresh_warehouse(catalog, frames(spark, tmp_path, ["SO3,F-1,11,20240110,0,0,7,1,7"])))["gold", "fact_sales"] == 3
    layers = catalog.read("ops", AUDIT_TABLE).where("table_name = 'batch'").groupBy("layer").count().collect()
    assert {r["layer"]: r["count"] for r in layers} == {"bronze": 2, "silver": 2, "gold": 2}


@pytest.mark.parametrize("changed", [False, True])
def test_a_stopped_refresh_resumes_with_the_contents_of_a_whole_one(spark, tmp_path, changed):
    class Stopped(Exception):
        pass

    done = []

    def stop(layer, name):
        done.append((layer, name))
        if len(done) == 8:
            raise Stopped

    catalog, whole = scratch_catalog(spark, "stopped"), scratch_catalog(spark, "whole")
    with pytest.raises(Stopped):
        refresh_warehouse(catalog, frames(spark, tmp_path), on_step_done=stop)
    assert catalog.read("ops", AUDIT_TABLE).count() == 9
    inputs = frames(spark, tmp_path, ["SO3,F-1,11,20240110,0,0,7,1,7"] if changed else [])
    again = []
    refresh_warehouse(catalog, inputs, on_step_done=lambda *step: again.append(step))
    refresh_warehouse(whole, inputs)
    assert len(again) == (13 if changed else 7)
    for table in ("dim_customers", "dim_products", "fact_sales"):
        assert sorted(map(str, catalog.read("gold", table).collect())) == sorted(map(str, whole.read("gold", table).collect()))


def test_deliveries_keep_earlier_batches(spark):
    def lines(batch, *text):
        return spark.createDataFrame([(batch, "erp/LOC_A101.csv", i + 1, t) for i, t in enumerate(text)],
                                     "batch_id long, file_name string, line_no long, line string")

    catalog = scratch_catalog(spark, "ingest")
    ingest_delivery(lines(1, "cid,cntry", "CS-1,DE\r", "bad"), catalog)
    header_only = ingest_delivery(lines(2, "cid,cntry"), catalog).collect()
    assert [tuple(r) for r in header_only] == [(2, "erp/LOC_A101.csv", 0, 0, 0, "loaded")]
    ingest_delivery(lines(3, "cid,cntry", "CS-3,FR\r\r"), catalog)
    ingest_delivery(lines(3, "cid,cntry", "CS-3,FR\r\r"), catalog)
    assert sorted(map(tuple, catalog.read("bronze", "stage_erp_loc_a101").collect())) == [(1, 2, "CS-1", "DE"), (3, 2, "CS-3", "FR\r")]
    assert [r.line for r in catalog.read("bronze", "quarantine").collect()] == ["bad"]


def test_reloading_an_emptied_batch_empties_it(spark, tmp_path):
    sales = frames(spark, tmp_path)["crm_sales_details"]
    root = str(tmp_path / "store")
    assert load_sales_batch(root, "2024", sales) == 2 and load_sales_batch(root, "other", sales.limit(1)) == 1
    assert load_sales_batch(root, "2024", sales.limit(0)) == 0
    assert read_current(spark, root).count() == 1


def test_a_replayed_product_load_changes_nothing(spark, tmp_path):
    versions = spark.createDataFrame([(1, "A-1", dt.datetime(2020, 1, 1)), (2, "A-1", dt.datetime(2021, 1, 1))], "prd_id long, prd_key string, prd_start_dt timestamp")
    versions = versions.withColumn("prd_start_dt", F.col("prd_start_dt").cast("timestamp_ntz"))
    root = str(tmp_path / "history")
    build_product_history(root, versions.where("prd_id = 1"), "first")
    assert merge_product_history(root, versions.where("prd_id = 2"), "second")
    assert not merge_product_history(root, versions.where("prd_id = 2"), "second")
    assert read_product_history(spark, root).count() == 2


def test_as_of_is_the_same_day_in_every_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "America/Los_Angeles", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", z)
            assert spark.range(1).select(as_of_literal(None).cast("string").alias("t")).first().t == "2025-01-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
