"""The change feed, customer history, returns and the repurchase model. Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
from pyspark.sql import functions as F

from strata.jobs.changes import merge_sales_changes, read_order_lines
from strata.plans.customers import customer_history
from strata.queries import reports

CHANGE = "change_id long, line_id long, change_type string, sls_ord_num string, sls_prd_key string, sls_cust_id string, " \
         "sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"


def test_stored_lines_are_compressed_well(spark, tmp_path):
    change = (1, 1, "I", "SO1", "p", "7", 20250110, 0, None, 2, 2, 1)
    merge_sales_changes(spark.createDataFrame([change], CHANGE), f"{tmp_path}/lines")
    assert all(f.endswith(".zstd.parquet") for f in read_order_lines(spark, f"{tmp_path}/lines").inputFiles())


def test_changes_in_any_order_and_number_of_deliveries(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        kind, line = rng.choice(["I", "U", "D", None]), rng.randrange(60)
        values = (None,) * 8 if kind == "D" else (f"p{i}", "7", 20250110, 0, None, 2 * i, 2, i or 1)
        rows.append((i, line, kind, f"SO{line}", *values))
    want = {}
    for r in rows:
        want[r[1]] = None if r[2] == "D" else (r[0], r[4])
    want = {line: v for line, v in want.items() if v}
    changes = {line: sum(r[1] == line for r in rows) for line in want}
    # The first change of a line with later ones has an impossible date, which must not matter.
    outdated = next(r for r in rows if sum(x[1] == r[1] for x in rows) > 1)
    rows[rows.index(outdated)] = (*outdated[:6], 20250230, *outdated[7:])
    shuffled = rng.sample(rows, len(rows))
    path = str(tmp_path / "lines")
    for part in ([rows], [shuffled[:100], shuffled[50:220], shuffled[200:], shuffled[:100]]):
        target = f"{path}-{len(part)}"
        for delivery in part:
            kept = [r for r in delivery if len(part) == 1 or r[6] != 20250230]
            merge_sales_changes(spark.createDataFrame(kept, CHANGE), target)
        found = {r.line_id: r for r in read_order_lines(spark, target).collect()}
        assert {k: (r.last_change_id, r.sls_prd_key) for k, r in found.items()} == want
        if len(part) == 1:
            assert {k: r.changes for k, r in found.items()} == changes


def test_feed_matches_a_plain_query(spark, sf0001):
    db = duckdb.connect()
    want = db.execute(f"""SELECT line_id, max(change_id), count(DISTINCT change_id) FROM '{sf0001}/crm_sales_changes.parquet'
                          GROUP BY 1 HAVING arg_max(coalesce(change_type, ''), change_id) <> 'D'""").fetchall()
    found = reports.sales_changes_merge(spark, sf0001).select("line_id", "last_change_id", "changes").collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_returns_add_up(spark, sf0001):
    found = reports.sales_returns_by_category(spark, sf0001).collect()
    lines = reports.sales_changes_merge(spark, sf0001).where("sls_price < 0").count()
    extract = spark.read.parquet(f"{sf0001}/crm_sales_details.parquet").where("sls_quantity < 0").count()
    assert sum(r.return_lines for r in found) == lines + extract > 0
    assert len({(r.return_month, r.category) for r in found}) == len(found)


def test_history_of_details(spark):
    d = dt.date
    rows = [(1, "CS1", " Ann ", "Lee", "S", "F", d(2020, 1, 1)), (1, "CS1", "Ann", "Lee", "s", "F", d(2020, 5, 1)),
            (1, "CS1", "Ann", "Ray", "M", "F", d(2021, 1, 1)), (1, "CS1", "Ann", "Lee", "S", "F", d(2022, 1, 1)),
            (1, "CS1", None, "Lee", "S", "F", d(2022, 1, 1)), (2, "CS2", None, None, None, None, d(2020, 1, 1)),
            (None, "CS3", "No", "Id", "S", "F", d(2020, 1, 1)), (2, "CS2", "No", "Date", "S", "F", None)]
    raw = spark.createDataFrame(rows + rows[:2], "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
                                                 "cst_marital_status string, cst_gndr string, cst_create_date date")
    found = customer_history(raw).select("cst_id", "version_no", "cst_lastname", "valid_from", "valid_to", "is_current")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (1, 1, "Lee", d(2020, 1, 1), d(2020, 12, 31), False), (1, 2, "Ray", d(2021, 1, 1), d(2021, 12, 31), False),
        (1, 3, "Lee", d(2022, 1, 1), None, True), (2, 1, None, d(2020, 1, 1), None, True)]


def test_buyers_rank_above_others(spark, sf001):
    found = reports.repurchase_prediction(spark, sf001).collect()
    yes, no = ([r.probability for r in found if r.bought == b] for b in (True, False))
    rng = random.Random(1)
    pairs = [(rng.choice(yes), rng.choice(no)) for _ in range(20_000)]
    assert sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs) >= 0.55
    assert abs(sum(r.probability for r in found) / len(found) - len(yes) / len(found)) <= 0.1


def test_a_part_named_by_a_text_is_written_as_it_comes(spark, tmp_path):
    from strata.jobs.incremental import read_current, write_partitions

    path = str(tmp_path / "parts")
    assert write_partitions(spark.range(5), path, "all", replace=("all",)) == {"all": 5}
    assert write_partitions(spark.range(3), path, "some") == {"some": 3}
    assert read_current(spark, path).count() == 8
    assert write_partitions(spark.range(0), path, "all", replace=("all",)) == {"all": 0}
    assert read_current(spark, path).count() == 3
