"""Deliveries into a dimension with lasting keys, and the erasure of inactive customers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from strata.jobs import deliveries, erasure, loads
from strata.jobs.ingest import loaded_rows
from strata.plans import gold, silver
from strata.queries import storage
from strata.queries.warehouse import AS_OF, scratch_catalog
from strata.schemas import DELIVERY_FILES
from strata.sources.tables import read_input


def folded(key):
    return key.rstrip(" ").upper() if key is not None else None


def test_a_delivery_reaches_the_dimension_and_known_customers_keep_their_keys(spark, sf0001):
    lines = read_input(spark, sf0001, "extract_lines")
    extracts = {t: read_input(spark, sf0001, t) for t in DELIVERY_FILES.values()}
    both = [extracts[t].unionByName(loaded_rows(lines, f).select(*extracts[t].columns)) for f, t in DELIVERY_FILES.items()]
    want = gold.customer_rows(silver.clean_customers(both[0]), silver.clean_demographics(both[1], AS_OF),
                              silver.clean_locations(both[2]))
    found = storage.delivery_to_gold(spark, sf0001)
    rows = found.collect()
    assert Counter(r[1:] for r in map(tuple, rows)) == Counter(map(tuple, want.collect()))
    before = sorted({r[0] for r in extracts["crm_cust_info"].select("cst_id").collect() if r[0] is not None})
    new = sorted({r.customer_id for r in rows} - set(before))
    assert new and {(r.customer_id, r.customer_key) for r in rows} == {(i, k + 1) for k, i in enumerate(before + new)}


def test_deliveries_in_any_order_and_again(spark):
    catalog = scratch_catalog(spark, "deliveries")

    def deliver(batch, *customers):
        """Made-up customer lines, one of them rejected, and a location for each customer."""
        files = {"crm/cust_info.csv": [f"{i},CS{i},{name},Lee,S,F,{day}" for i, name, day in customers] + ["no,number,,,,,"],
                 "erp/LOC_A101.csv": [f"CS-{i},DE" for i, _, _ in customers]}
        rows = [(batch, f, k + 1, text) for f, lines in files.items() for k, text in enumerate(["header", *lines])]
        lines = spark.createDataFrame(rows, "batch_id long, file_name string, line_no long, line string")
        return {r.customer_id: (r.customer_key, r.first_name, r.country) for r in deliveries.deliver_customers(catalog, lines).collect()}

    deliver(2, (7, "Bo", "2024-02-01"), (9, "Al", "2024-02-01"))
    want = {7: (1, "Bo", "Germany"), 9: (2, "Al", "Germany"), 5: (3, "Cy", "Germany")}
    # The older delivery comes late: its new customer counts, its outdated name doesn't.
    late = [(5, "Cy", "2024-01-01")], [(7, "Old", "2024-01-01")]
    assert deliver(1, *late[0]) == want
    assert deliver(0, (7, "Old", "2023-01-01"))[7][:2] == (1, "Bo")
    rows = catalog.read("gold", "dim_customers").count()
    assert deliver(1, *late[0]) == want and catalog.read("gold", "dim_customers").count() == rows
    assert catalog.read("bronze", "quarantine").count() == 3


def test_inactive_customers_lose_names_and_birth_dates_for_good(spark, sf0001):
    catalog = scratch_catalog(spark, "erasure")
    tables = [*DELIVERY_FILES.values(), "crm_sales_details"]
    loads.load_bronze_frames(catalog, {t: read_input(spark, sf0001, t) for t in tables})
    loads.load_silver(catalog, as_of=AS_OF, tables=tables)
    loads.publish_gold_object(catalog, "dim_customers")
    before = catalog.read("gold", "dim_customers").collect()

    cutoff = dt.date(2020, 1, 1)
    buyers = {int(r.sls_cust_id) for r in catalog.read("silver", "crm_sales_details").collect()
              if r.sls_order_dt and r.sls_order_dt >= cutoff and (r.sls_cust_id or "").strip().lstrip("-").isdigit()}
    active = {r.cst_id: not r.cst_create_date or r.cst_create_date >= cutoff or r.cst_id in buyers
              for r in catalog.read("silver", "crm_cust_info").collect()}
    shared = {folded(r.cst_key) for r in catalog.read("silver", "crm_cust_info").collect() if active[r.cst_id]} - {None}
    gone = {r.customer_id for r in before if not active[r.customer_id] and folded(r.customer_number) not in shared}
    assert 0 < len(gone) < len(active)

    def blanked(r):
        out = r.asDict() | ({"first_name": None, "last_name": None, "birth_date": None} if r.customer_id in gone else {})
        return tuple(out.values())

    want = Counter((*blanked(r), r.customer_id in gone) for r in before)
    for _ in range(2):
        assert Counter(map(tuple, erasure.erase_inactive_customers(catalog, cutoff).collect())) == want
    loads.load_silver(catalog, as_of=AS_OF, tables=tables)
    loads.publish_gold_object(catalog, "dim_customers")
    again = catalog.read("gold", "dim_customers").where("first_name IS NOT NULL OR last_name IS NOT NULL OR birth_date IS NOT NULL")
    assert not gone & {r.customer_id for r in again.collect()}
    assert catalog.read("ops", erasure.VERSIONS_TABLE).count() == 10
