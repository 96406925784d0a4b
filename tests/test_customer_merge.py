"""Customers of a delivery merged into the stored ones."""

import datetime as dt

from strata.jobs.ingest import merge_customers
from strata.plans.silver import clean_customers
from strata.schemas import BRONZE_SCHEMAS
from tests.plans import plan


def test_stored_customers_stay_in_place(spark):
    # Customers made up for the test.
    def rows(*customers):
        return spark.createDataFrame([(i, f"C{i}", name, "X", "S", "F", day) for i, name, day in customers],
                                     BRONZE_SCHEMAS["crm_cust_info"])

    old, new = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_customers(clean_customers(rows((1, "A", old), (2, "B", new), (3, "C", old))).localCheckpoint(),
                                 rows((1, "D", new), (2, "E", old), (3, "F", old), (4, "G", None)))
        assert "SortMergeJoin" not in plan(merged)
        assert {(r.cst_id, r.cst_firstname) for r in merged.collect()} == {(1, "D"), (2, "B"), (3, "C"), (4, "G")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
