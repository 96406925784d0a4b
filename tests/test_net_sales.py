"""Stored totals of sales less returns, against counting all lines anew. Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from strata.jobs.changes import read_order_lines
from strata.jobs.net_sales import apply_changes, load_sales, read_net_sales
from strata.plans.silver import clean_sales
from strata.queries import reports
from strata.queries.warehouse import Warehouse
from strata.schemas import BRONZE_SCHEMAS
from tests.test_changes import CHANGE

PRODUCTS = "product_key long, product_number string, category string"


def recount(lines, categories):
    """{(month, category): (sold, returned, net)} of cleaned lines, whose sls_price is the raw quantity."""
    first, out = {}, defaultdict(lambda: [0, 0])
    for r in lines:
        order = r.sls_ord_num.rstrip(" ").upper()
        if not (r.sls_price or 0) < 0 and r.sls_order_dt:
            first[order] = min(first.get(order, r.sls_order_dt), r.sls_order_dt)
    for r in lines:
        returned = (r.sls_price or 0) < 0
        day = (returned and first.get(r.sls_ord_num.rstrip(" ").upper())) or r.sls_order_dt
        key = day and day.replace(day=1), categories.get((r.sls_prd_key or "").rstrip(" ").upper())
        out[key][returned] += abs(r.sls_sales or 0) if returned else r.sls_sales or 0
    return {k: (s, r, s - r) for k, (s, r) in out.items()}


def totals(df):
    rows = df.collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in map(tuple, rows)}


def test_totals_equal_a_recount_after_every_delivery(spark, tmp_path):
    rng = random.Random(5)
    products = spark.createDataFrame([(1, "P1", "Bikes"), (2, "p1 ", "Other"), (3, "P2", None), (4, "P3", "Bikes")], PRODUCTS)
    categories, path = {"P1": "Bikes", "P3": "Bikes"}, str(tmp_path / "net")

    def values():
        """Order number, product, customer, three dates, sales, quantity and price; lines may move between orders."""
        n = rng.choice([-2, -1, 1, 2, 3])
        return (rng.choice(["SO1", "so2 ", "SO3", "SO4", f"SO{rng.randrange(40)}"]), rng.choice(["P1", "p2", "P3 ", "P9", None]), "7",
                rng.choice([20240115, 20240220, 20240320, 0]), 0, 0, rng.choice([10 * n, None]), n, 10)

    def extract(n):
        return clean_sales(spark.createDataFrame([values() for _ in range(n)], BRONZE_SCHEMAS["crm_sales_details"]))

    def check():
        changed = read_order_lines(spark, f"{path}/lines")
        assert totals(read_net_sales(spark, path, products)) == recount(sales.collect() + changed.collect(), categories)

    sales = extract(60).cache()
    load_sales(sales, path, buckets=8)
    check()
    changes = [(i, rng.randrange(25), rng.choice("IUUD"), *values()) for i in range(80)]
    for part in (changes[30:50], changes[:35], changes[:35], changes[50:]):
        apply_changes(spark.createDataFrame(part, CHANGE), path, buckets=8)
        check()
    sales = extract(30).cache()
    load_sales(sales, path, buckets=8)
    check()


def test_a_stopped_delivery_that_is_repeated(spark, tmp_path, monkeypatch):
    from strata.jobs import net_sales

    products, path = spark.createDataFrame([(1, "P1", "Bikes")], PRODUCTS), str(tmp_path / "net")
    line = ("P1", "7", 20240115, 0, 0, 10, 1, 10)
    apply_changes(spark.createDataFrame([(1, 1, "I", "SO1", *line)], CHANGE), path)
    moved = spark.createDataFrame([(2, 1, "U", "SO2", *line[:2], 20240215, *line[3:])], CHANGE)
    write = net_sales.write_partitions

    def stop(rows, root, *args, **kwargs):
        if root.endswith("/orders"):
            raise RuntimeError("stopped")
        return write(rows, root, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(net_sales, "write_partitions", stop)
        try:
            apply_changes(moved, path)
            raise AssertionError("the step was not reached")
        except RuntimeError:
            pass
    apply_changes(moved, path)
    assert totals(read_net_sales(spark, path, products)) == {(dt.date(2024, 2, 1), "Bikes"): (10, 0, 10)}


def test_query_matches_a_recount_and_the_report_of_returns(spark, odd):
    lines = clean_sales(spark.read.parquet(f"{odd}/crm_sales_details.parquet")).collect() + reports.sales_changes_merge(spark, odd).collect()
    categories = {}
    for r in Warehouse(spark, odd).dim_products.orderBy("product_key").collect():
        categories.setdefault((r.product_number or "").rstrip(" ").upper(), r.category)
    found = totals(reports.sales_net_of_returns(spark, odd))
    assert found == recount(lines, categories)
    returned = defaultdict(int)
    for (_, category), (_, amount, _) in found.items():
        returned[category] += amount
    for r in reports.sales_returns_by_category(spark, odd).collect():
        returned[r.category] -= r.amount
    assert not any(returned.values())


def test_lines_are_stored_once(spark, tmp_path, monkeypatch):
    from strata.jobs import net_sales

    monkeypatch.setattr(net_sales, "reliable_checkpoint", None)
    line = ("SO1", "P1", "7", 20240115, 0, 0, 10, 1, 10)
    raw = spark.createDataFrame([line], BRONZE_SCHEMAS["crm_sales_details"])
    load_sales(clean_sales(raw), str(tmp_path / "net"))
    assert net_sales.read_current(spark, str(tmp_path / "net/totals")).first().sold == 10
