"""Storage and load jobs: layer tables, appends, loads with audit, gold tables and views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.jobs import incremental, loads, views
from strata.queries import storage
from strata.queries.warehouse import AS_OF, Warehouse, scratch_catalog

EXACT = ["silver_load", "gold_publish", "gold_views", "warehouse_refresh", "partitioned_sales_write", "append_load"]


def test_create_layers_lists_twelve_typed_tables(spark, sf0001):
    rows = storage.create_layers(spark, sf0001).collect()
    tables = {(r["layer"], r["table_name"]) for r in rows}
    assert len(tables) == 12
    silver_prd = [r["column_name"] for r in sorted(rows, key=lambda r: r["position"])
                  if r["layer"] == "silver" and r["table_name"] == "crm_prd_info"]
    assert silver_prd == ["prd_id", "cat_id", "cat_id_2", "prd_key", "prd_nm", "prd_cost", "prd_line",
                          "prd_start_dt", "prd_end_dt", "dwh_create_date"]
    types = {(r["layer"], r["table_name"], r["column_name"]): r["data_type"] for r in rows}
    assert types[("silver", "crm_sales_details", "sls_order_dt")] == "date"
    assert types[("bronze", "crm_sales_details", "sls_order_dt")] == "int"
    assert types[("bronze", "crm_prd_info", "prd_start_dt")] == "timestamp_ntz"
    assert types[("silver", "erp_loc_a101", "dwh_create_date")] == "timestamp_ntz"


def test_load_audit_rows(spark, sf0001):
    rows = storage.load_audit(spark, sf0001).collect()
    assert {r["table_name"] for r in rows} == {"crm_cust_info", "crm_prd_info", "crm_sales_details",
                                               "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2", "batch"}
    assert len({r["run_id"] for r in rows}) == 1
    assert all(r["layer"] == "silver" and r["status"] == "ok" and r["error_message"] is None for r in rows)
    assert all(r["ended_at"] >= r["started_at"] and r["duration_seconds"] >= 0 for r in rows)
    batch = [r for r in rows if r["table_name"] == "batch"][0]
    assert batch["rows_written"] == sum(r["rows_written"] for r in rows if r["table_name"] != "batch")
    assert batch["started_at"] <= min(r["started_at"] for r in rows)


def test_silver_load_stops_and_raises_on_bad_date(spark, sf0001):
    catalog = scratch_catalog(spark, "failing")
    inputs = storage.read_inputs(spark, sf0001)
    # A made-up sales date that passes the length guard but is no real date.
    bad = inputs["crm_sales_details"].limit(1).withColumn("sls_order_dt", F.lit(20230230))
    inputs["crm_sales_details"] = inputs["crm_sales_details"].unionByName(bad)
    loads.load_bronze_frames(catalog, inputs)
    with pytest.raises(loads.LoadError):
        loads.load_silver(catalog, as_of=AS_OF)
    audit = {r["table_name"]: r for r in catalog.read("ops", "load_audit").collect()}
    assert audit["crm_sales_details"]["status"] == "failed"
    assert audit["batch"]["status"] == "failed"
    assert audit["crm_cust_info"]["status"] == "ok"
    assert catalog.read("silver", "crm_cust_info").count() > 0
    assert "erp_cust_az12" not in audit


def test_gold_views_follow_silver_changes(spark, sf0001):
    catalog = scratch_catalog(spark, "views")
    loads.load_bronze_frames(catalog, storage.read_inputs(spark, sf0001))
    loads.load_silver(catalog, as_of=AS_OF)
    names = views.register_gold_views(catalog)
    before = spark.table(names["dim_customers"]).count()
    expected = Warehouse(spark, sf0001).dim_customers
    assert sorted(map(tuple, spark.table(names["dim_customers"]).collect())) == sorted(map(tuple, expected.collect()))
    expected_p = Warehouse(spark, sf0001).dim_products
    assert sorted(map(tuple, spark.table(names["dim_products"]).collect())) == sorted(map(tuple, expected_p.collect()))
    customers = catalog.table("silver", "crm_cust_info")
    storage.append(spark.table(customers).limit(1).withColumn("cst_id", F.lit(999999999).cast("bigint")), customers)
    assert spark.table(names["dim_customers"]).count() == before + 1


def test_partitioned_write_prunes_years(spark, sf0001):
    from strata.plans import silver
    from strata.session import scratch_dir

    sales = silver.clean_sales(storage.read_input(spark, sf0001, "crm_sales_details"))
    stored = incremental.write_sales_by_year(sales, f"{scratch_dir(spark, 'years')}/sales")
    one_year = stored.where(F.col("order_year") == 2020)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert one_year.count() == sales.where(F.year("sls_order_dt") == 2020).count()
    total = sum(r["rows"] for r in storage.partitioned_sales_write(spark, sf0001).collect())
    assert total == sales.count()
