"""The daily update of the published star, and order lines that refreshes and a stream of changes share.

All customers, orders and changes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.jobs import changes, daily, erasure, loads
from strata.jobs.audit import AUDIT_TABLE
from strata.plans import gold, silver
from strata.queries import storage
from strata.queries.warehouse import AS_OF, Warehouse, scratch_catalog
from strata.schemas import BRONZE_SCHEMAS
from strata.sources.tables import read_input
from strata.streaming.sales import stream_sales_changes

DAY = (20240110, 20240111, 20240112)
LINE_COLUMNS = "batch_id long, file_name string, line_no long, line string"


def test_the_fact_has_extract_and_changed_lines_with_lasting_keys(spark, sf0001):
    found = Counter(map(tuple, storage.daily_update(spark, sf0001).collect()))
    path = f"{scratch_catalog(spark, 'plain').root}/lines"
    changes.merge_sales_changes(read_input(spark, sf0001, "crm_sales_changes"), path)
    lines = silver.clean_sales(read_input(spark, sf0001, "crm_sales_details")).drop("dwh_create_date")
    lines = lines.unionByName(changes.read_order_lines(spark, path).select(*lines.columns))
    want = gold.fact_sales(lines, Warehouse(spark, sf0001).dim_products, storage.delivery_to_gold(spark, sf0001))
    assert found == Counter(map(tuple, want.collect())) and len(found) > 100


@pytest.fixture
def loaded(spark):
    """A warehouse with the customers 1 and 3, the product P and an order of each of the customers 1 to 3."""
    catalog = scratch_catalog(spark, "daily")
    rows = {
        "crm_cust_info": [(i, f"C{i}", "Al", "Lee", "S", "F", dt.date(2015, 1, 1)) for i in (1, 3)],
        "crm_prd_info": [(7, "AB-CD-P", "part", 5, "R", dt.datetime(2020, 1, 1), None)],
        "crm_sales_details": [(f"SO{i}", "P", str(i), *DAY, 10, 2, 5) for i in (1, 2, 3)],
        "erp_cust_az12": [("NASC1", dt.date(1980, 1, 1), "F")], "erp_loc_a101": [("C-1", "DE")],
        "erp_px_cat_g1v2": [("AB_CD", "Parts", "Small", "No")]}
    loads.load_bronze_frames(catalog, {t: spark.createDataFrame(r, BRONZE_SCHEMAS[t]) for t, r in rows.items()})
    loads.load_silver(catalog, as_of=AS_OF)
    daily.publish_star(catalog)
    return catalog


def orders(catalog):
    """Per order line its number, its customer's id by way of the key, the key, and the amount."""
    names = catalog.read("gold", "dim_customers").select("customer_key", "customer_id")
    joined = catalog.read("gold", "fact_sales").join(names, "customer_key", "left")
    return sorted((r.order_number, r.customer_id, r.customer_key, r.sales_amount) for r in joined.collect())


def test_a_day_reaches_the_star_once_and_in_any_order(spark, loaded):
    assert orders(loaded) == [("SO1", 1, 1, 10), ("SO2", None, None, 10), ("SO3", 3, 2, 10)]
    files = spark.createDataFrame([(1, "crm/cust_info.csv", n, text) for n, text in enumerate(
        ["header", "2,C2,Bo,Lee,S,F,2024-01-01", "no,number,,,,,"], 1)], LINE_COLUMNS)
    feed = [(1, 91, "I", "SO7", "P", "2", *DAY, 10, 2, 5), (2, 92, "I", "SO8", "P", "1", *DAY, 10, 2, 5),
            (3, 91, "U", "SO7", "P", "2", *DAY, 30, 6, 5), (4, 92, "D", *[None] * 9)]
    want = [("SO1", 1, 1, 10), ("SO2", 2, 3, 10), ("SO3", 3, 2, 10), ("SO7", 2, 3, 30)]
    for part in (feed[2:], feed[:2], feed):
        daily.update_star(loaded, files, spark.createDataFrame(part, changes.CHANGES_SCHEMA), AS_OF)
        assert orders(loaded) == want
    assert loaded.read("bronze", "quarantine").count() == 1

    erased = {r.customer_id: r.first_name for r in erasure.erase_inactive_customers(loaded, dt.date(2024, 1, 11)).collect()}
    assert erased == {1: None, 2: None, 3: None} and orders(loaded) == want


def test_a_failed_update_is_audited_and_leaves_the_star(spark, loaded):
    before = orders(loaded)
    bad = spark.createDataFrame([(1, 91, "I", "SO7", "P", "no number", *DAY, 10, 2, 5)], changes.CHANGES_SCHEMA)
    with pytest.raises(Exception, match="no number"):
        daily.update_star(loaded, spark.createDataFrame([], LINE_COLUMNS), bad, AS_OF)
    failed = loaded.read("ops", AUDIT_TABLE).where("status = 'failed'").collect()
    assert [(r.layer, r.table_name) for r in failed] == [("gold", "fact_sales")] and orders(loaded) == before
    right = bad.withColumns({"change_id": F.lit(2).cast("bigint"), "sls_cust_id": F.lit("1")})
    daily.update_star(loaded, spark.createDataFrame([], LINE_COLUMNS), right, AS_OF)
    assert orders(loaded) == sorted([*before, ("SO7", 1, 1, 10)])


def test_refreshes_and_streamed_changes_share_the_lines(spark, tmp_path):
    path = f"{scratch_catalog(spark, 'lines').root}/lines"

    def refresh(*numbers):
        rows = [(n, "P", "1", *DAY, 10, 2, 5) for n in numbers]
        changes.refresh_extract_lines(spark.createDataFrame(rows, BRONZE_SCHEMAS["crm_sales_details"]), path)

    def stream(*feed, checkpoint="progress"):
        rows = [(c, i, kind, n, "P", "1", *DAY, 10, 2, 5) for c, i, kind, n in feed]
        if rows:
            spark.createDataFrame(rows, changes.CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream_sales_changes(spark, f"{tmp_path}/feed", path, f"{tmp_path}/{checkpoint}").awaitTermination()
        return sorted((r.line_id or 0, r.sls_ord_num) for r in changes.read_sales_lines(spark, path).collect())

    refresh("A", "A", "B")
    assert stream((2, 11, "I", "X"), (3, 12, "I", "A")) == [(0, "A"), (0, "A"), (0, "B"), (11, "X"), (12, "A")]
    refresh("A", "C")
    assert stream((1, 11, "D", "X"), (4, 12, "D", "A")) == [(0, "A"), (0, "C"), (11, "X")]
    # A new checkpoint folder delivers all changes again.
    assert stream(checkpoint="again") == [(0, "A"), (0, "C"), (11, "X")]
    refresh()
    assert stream() == [(11, "X")]
