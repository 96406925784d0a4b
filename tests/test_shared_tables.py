"""Tables that batch loads, streams, views and published copies share. Order lines are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.jobs.audit import AUDIT_TABLE
from strata.jobs.loads import LoadError, load_bronze, load_files_to_gold, load_silver, publish_gold
from strata.jobs.views import register_gold_views
from strata.plans.silver import clean_sales
from strata.queries.warehouse import scratch_catalog
from strata.schemas import BRONZE_SCHEMAS
from strata.sources.catalog import APPENDED, APPENDING, append_batch, complete_rows, create_table, full_refresh
from strata.streaming.sales import stream_silver_sales
from tests.test_loads import FILES, write_files

SALES = BRONZE_SCHEMAS["crm_sales_details"]


def order_lines(spark, start, n):
    rows = [(f"SO{i}", f"F-{i % 3}", "11", 20240110, 20240111, 20240112, 10, 2, 5) for i in range(start, start + n)]
    return spark.createDataFrame(rows + rows[:1], SALES)


def contents(df):
    return sorted(map(str, df.drop("dwh_create_date").collect()))


def stream(catalog, folder):
    stream_silver_sales(catalog, f"{folder}/arriving", f"{folder}/progress", files_per_batch=1).awaitTermination()


def test_streamed_lines_join_loaded_ones_and_outlast_refreshes(spark, tmp_path):
    catalog = scratch_catalog(spark, "shared")
    loaded = order_lines(spark, 0, 5)
    full_refresh(loaded, create_table(catalog, "bronze", "crm_sales_details", SALES))
    load_silver(catalog, tables=["crm_sales_details"])
    want = loaded
    for start in (100, 200, 300):
        arriving = order_lines(spark, start, 7)
        arriving.coalesce(1).write.mode("append").parquet(f"{tmp_path}/arriving")
        want = want.unionByName(arriving)
        stream(catalog, tmp_path)
        assert contents(catalog.read("silver", "crm_sales_details")) == contents(clean_sales(want))
        if start < 300:
            load_silver(catalog, tables=["crm_sales_details"])
            assert contents(catalog.read("silver", "crm_sales_details")) == contents(clean_sales(want))
    assert contents(catalog.read("bronze", "crm_sales_details")) == contents(want)


@pytest.mark.parametrize("left", ["nothing", "a part", "everything"])
def test_a_batch_repeated_after_a_stop_counts_once(spark, left):
    catalog = scratch_catalog(spark, "batches")
    table = create_table(catalog, "bronze", "crm_sales_details", SALES)
    first, second = order_lines(spark, 0, 4), order_lines(spark, 10, 6)
    assert append_batch(first, table, "shop", 0) and not append_batch(first, table, "shop", 0)
    assert append_batch(first, table, "other shop", 0)
    # What a run leaves that stops while it appends the second batch.
    assert append_batch(second.limit({"nothing": 0, "a part": 3, "everything": 99}[left]), table, "shop", 1)
    file = spark.table(table).where("sls_ord_num = 'SO10'").select("_metadata.file_path").first()
    folder = file[0].rsplit("/", 1)[0] if file else "/none-1"
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{APPENDED}shop' = '0', '{APPENDING}shop' = '{folder}')")
    assert contents(complete_rows(spark, table)[0]) == contents(first.unionByName(first))
    assert append_batch(second, table, "shop", 1) == (left != "everything")
    assert not append_batch(second, table, "shop", 1)
    assert contents(spark.table(table)) == contents(first.unionByName(first).unionByName(second))


def test_views_and_published_tables_replace_each_other(spark, tmp_path):
    catalog = scratch_catalog(spark, "kinds")
    load_files_to_gold(catalog, write_files(tmp_path, FILES))
    names = ("dim_customers", "dim_products", "fact_sales")
    want = {n: contents(catalog.read("gold", n)) for n in names}
    for change in (register_gold_views, publish_gold, register_gold_views, register_gold_views, publish_gold, publish_gold):
        change(catalog)
        assert {n: contents(catalog.read("gold", n)) for n in names} == want


def test_a_missing_file_leaves_a_full_audit(spark, tmp_path):
    catalog = scratch_catalog(spark, "missing")
    sources = write_files(tmp_path, FILES)
    load_bronze(catalog, sources)
    before = contents(catalog.read("bronze", "erp_cust_az12"))
    with pytest.raises(LoadError, match="erp_cust_az12"):
        load_files_to_gold(catalog, sources | {"erp_cust_az12": str(tmp_path / "nowhere.csv")})
    latest = catalog.read("ops", AUDIT_TABLE).where(F.col("status") != "ok").collect()
    assert {r.table_name: r.status for r in latest} == {"erp_cust_az12": "failed", "erp_loc_a101": "skipped",
                                                        "erp_px_cat_g1v2": "skipped", "batch": "failed"}
    assert catalog.read("ops", AUDIT_TABLE).count() == 14 and contents(catalog.read("bronze", "erp_cust_az12")) == before
