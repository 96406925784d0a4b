"""Operators on small made-up rows: skew-aware joins, distributed keys and ranks,
and the hand-derived cleaning rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.amounts import repair_price, repair_sales
from strata.functions.codes import map_codes, merge_gender_as_written, merge_gender_corrected, standardize_country
from strata.functions.dates import int_to_date, null_future
from strata.functions.ids import category_of_key, customer_id_from_text, number_of_key, strip_prefix, strip_separator
from strata.operators.joins import enrich, hot_keys, lookup_join, missing_from, unmatched
from strata.operators.keys import add_gap_free_key, value_ranks
from strata.operators.windows import close_versions, keep_latest
from strata.schemas import GENDER, GENDER_SPELLED, MARITAL_STATUS, PRODUCT_LINE
from tests.plans import plan


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_rows_are_dealt_once_for_all_lookups_by_their_key(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    first = spark.createDataFrame([("A", "x"), ("A", "y"), (None, "z")], "f string, v string")
    second = spark.createDataFrame([("B", 5)], "s string, w int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = enrich(rows, F.upper("k"), (first, F.col("f")), (second, F.col("s")))
        assert plan(got).count("Exchange hashpartitioning") == 3
        assert got.columns == ["k", "n", "f", "v", "s", "w"]
        assert _rows(got) == [("a", 1, "A", "x", None, None), ("a", 1, "A", "y", None, None),
                              ("b", 2, None, None, "B", 5), (None, 3, None, None, None, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("hot", [None, (), (1, 2)])
def test_lookup_join_equals_plain_left_join(spark, hot):
    # Made-up skewed fact: key 1 carries most rows, some keys are NULL or unknown.
    fact = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 6, F.lit(1)).when(F.col("id") % 10 == 6, F.lit(None))
        .otherwise(F.col("id") % 97).cast("bigint").alias("k"), F.col("id"))
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (2, "two again"), (5, "five"), (None, "null key")],
                                "dk bigint, label string")
    got = lookup_join(fact, dim, F.col("k"), F.col("dk"), hot)
    expected = fact.join(dim, fact.k == dim.dk, "left").select(*fact.columns, *dim.columns)
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)


def test_hot_rows_spread_over_partitions_with_one_scan(spark, tmp_path):
    spark.range(0, 40000).select(F.when(F.col("id") % 4 > 0, F.lit(7)).otherwise(F.col("id")).alias("k"), "id").write.parquet(str(tmp_path / "fact"))
    fact = spark.read.parquet(str(tmp_path / "fact"))
    dim = spark.range(0, 40000).select(F.col("id").alias("dk"), F.lit("x").alias("label"))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for k, v in zip(kept, ("-1", "false")):
            spark.conf.set(k, v)
        joined = lookup_join(fact, dim, F.col("k"), F.col("dk"))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 40000 and max(sizes) < 15000
    assert plan.count("FileScan parquet") == 1


def test_hot_keys_are_counted_exactly(spark):
    df = spark.range(0, 50000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    assert hot_keys(df, F.col("k"), share=0.01) == [7]
    assert hot_keys(df.limit(0), F.col("k")) == []


@pytest.mark.parametrize("ranges", [1, 3, 7])
def test_gap_free_key_matches_global_row_number(spark, ranges):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), (F.col("id") % 3).alias("g"))
    df = df.unionByName(df.limit(50))  # exact repeats take consecutive keys
    keyed = add_gap_free_key(df, "key", ["v", "g"], num_ranges=ranges)
    keys = sorted(r["key"] for r in keyed.collect())
    assert keys == list(range(1, df.count() + 1))
    w = Window.orderBy("v", "g")
    expected = df.withColumn("key", F.row_number().over(w).cast("bigint"))
    assert _rows(keyed.select("v", "g", "key")) == _rows(expected.select("v", "g", "key"))


@pytest.mark.parametrize("descending", [False, True])
def test_value_rank_matches_sql_rank(spark, descending):
    df = spark.range(0, 3000).select(F.col("id"), (F.col("id") * 31 % 97).alias("v"))
    ranks = value_ranks(df, "v", "r", descending=descending, num_ranges=5)
    got = df.join(ranks, df.v == ranks["_value"]).drop("_value")
    order = F.col("v").desc() if descending else F.col("v").asc()
    expected = df.withColumn("r", F.rank().over(Window.orderBy(order)).cast("bigint"))
    assert _rows(got.select("id", "v", "r")) == _rows(expected.select("id", "v", "r"))


def test_price_and_sales_repair_table(spark):
    # (sales, quantity, price) -> (price out, sales out), before the column swap.
    cases = [
        ((20, 2, 10), (10, 20)), ((None, 2, 10), (10, 20)), ((-20, 2, 10), (10, 20)), ((25, 2, 10), (10, 20)),
        ((25, 2, None), (12, 25)), ((20, 2, -10), (10, 20)), ((30, 2, -10), (15, 20)), ((20, 2, 0), (10, 0)),
        ((20, 0, None), (None, 20)), ((-7, 2, None), (-3, None)), ((None, 2, None), (None, None)),
        ((20, None, 10), (10, 20)), ((20, -2, 10), (10, -20)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    out = df.select(repair_price("s", "q", "p").alias("np"), repair_sales("s", "q", "p").alias("ns")).collect()
    assert [(r["np"], r["ns"]) for r in out] == [c[1] for c in cases]


def test_integer_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1234,), (199911,), (None,), (20230230,), (-2010122,)], "d int")
    out = [r[0] for r in df.select(int_to_date("d", "null")).collect()]
    assert out == [dt.date(2024, 2, 29), None, None, None, None, None, None]
    for bad in (20230230, -2010122):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "d int").select(int_to_date("d")).collect()


def test_codes_and_ids(spark):
    df = spark.createDataFrame([("s",), ("M ",), (" S",), ("X",), (None,)], "c string")
    assert [r[0] for r in df.select(map_codes("c", MARITAL_STATUS)).collect()] == [
        "Single", "Married", "n/a", "n/a", "n/a"]
    gen = spark.createDataFrame([(" f ",), ("Female",), (" ",), (None,), ("MALE",)], "g string")
    assert [r[0] for r in gen.select(map_codes("g", GENDER, trim=True)).collect()] == [
        "Female", "n/a", "n/a", "n/a", "n/a"]
    assert [r[0] for r in gen.select(map_codes("g", {**GENDER, **GENDER_SPELLED}, trim=True)).collect()] == [
        "Female", "Female", "n/a", "n/a", "Male"]
    assert [r[0] for r in spark.createDataFrame([(" r",)], "l string").select(
        map_codes("l", PRODUCT_LINE, trim=True)).collect()] == ["Road"]
    ids = spark.createDataFrame([("NASCU1",), ("nasCU1",), ("NASNAS1",), ("C-U-1",)], "i string")
    assert [r[0] for r in ids.select(strip_prefix("i")).collect()][:3] == ["CU1", "CU1", "NAS1"]
    assert ids.select(strip_separator("i")).collect()[3][0] == "CU1"
    keys = spark.createDataFrame([("AB-CD-X-1",), ("AB-CD",)], "k string")
    assert [tuple(r) for r in keys.select(category_of_key("k"), number_of_key("k")).collect()] == [
        ("AB_CD", "X-1"), ("AB_CD", "")]
    text = spark.createDataFrame([(" 007 ",), ("",), ("  ",), (None,), ("-1",)], "t string")
    assert [r[0] for r in text.select(customer_id_from_text("t")).collect()] == [7, None, None, None, -1]
    with pytest.raises(Exception):
        spark.createDataFrame([("x1",)], "t string").select(customer_id_from_text("t")).collect()


def test_countries_birth_dates_and_gender_merge(spark):
    c = spark.createDataFrame([(" DE ",), ("us",), ("USA",), ("",), (" ",), (None,), (" France ",), ("España",)],
                              "c string")
    assert [r[0] for r in c.select(standardize_country("c")).collect()] == [
        "Germany", "United States", "United States", "n/a", "n/a", "n/a", "France", "España"]
    b = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(1900, 1, 1),), (dt.date(2025, 1, 2),)], "b date")
    as_of = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")
    assert [r[0] for r in b.select(null_future("b", as_of)).collect()] == [
        dt.date(2025, 1, 1), dt.date(1900, 1, 1), None]
    g = spark.createDataFrame([("Male", "Female"), ("Male", "n/a"), ("n/a", "Female"), ("Male", None)],
                              "crm string, erp string")
    out = g.select(merge_gender_as_written("crm", "erp"), merge_gender_corrected("crm", "erp")).collect()
    assert [tuple(r) for r in out] == [("Male", "Male"), ("Male", "Male"), ("n/a", "Female"), ("n/a", "Male")]


def test_latest_row_and_version_end(spark):
    rows = spark.createDataFrame([
        (1, "a", dt.date(2020, 1, 1)), (1, "b", dt.date(2021, 1, 1)), (1, "c", None),
        (2, "d", None), (None, "e", dt.date(2022, 1, 1)), (3, "f", dt.date(2020, 1, 1)), (3, "f", dt.date(2020, 1, 1)),
    ], "id long, v string, d date")
    latest = {r["id"]: r["v"] for r in keep_latest(rows, "id", "d").collect()}
    assert latest == {1: "b", 2: "d", 3: "f"}
    versions = spark.createDataFrame([
        (1, "K", dt.datetime(2011, 7, 1)), (2, "K", dt.datetime(2012, 7, 1)), (3, "k ", dt.datetime(2013, 7, 1)),
    ], "prd_id long, prd_key string, prd_start_dt timestamp_ntz")
    from strata.functions.text import fold
    ends = {r["prd_id"]: r["e"] for r in close_versions(versions, fold("prd_key"), "prd_start_dt", ["prd_id"], "e")
            .collect()}
    assert ends == {1: dt.date(2012, 6, 30), 2: dt.date(2013, 6, 30), 3: None}


def test_not_in_semantics(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    no_null_parent = spark.createDataFrame([(1,)], "p int")
    null_parent = spark.createDataFrame([(1,), (None,)], "p int")
    assert _rows(missing_from(child, no_null_parent, F.col("k"), F.col("p"))) == [(2,)]
    assert missing_from(child, null_parent, F.col("k"), F.col("p")).count() == 0
    assert _rows(missing_from(child, null_parent, F.col("k"), F.col("p"), null_aware=False)) == [(2,), (None,)]


def test_lookup_key_swaps_natural_for_surrogate_keys(spark):
    from strata.operators.cleaning import fill_defaults, preview, split_key, trim_columns
    from strata.operators.joins import lookup_key

    fact = spark.createDataFrame([("a ", 1), ("B", 2), (None, 3), ("zz", 4)], "nat string, amount int")
    dim = spark.createDataFrame([(10, "A"), (20, "b")], "sk bigint, code string")
    from strata.functions.text import fold
    out = {r["amount"]: r["sk"] for r in lookup_key(fact, dim, fold("nat"), fold("code"), "sk").collect()}
    assert out == {1: 10, 2: 20, 3: None, 4: None}
    df = spark.createDataFrame([(" x ", None, "AB-CD-X-1")], "n string, c int, k string")
    row = split_key(fill_defaults(trim_columns(df, ["n"]), {"c": 0}), "k", "cat", "num").first()
    assert (row["n"], row["c"], row["cat"], row["num"]) == ("x", 0, "AB_CD", "X-1")
    assert preview(df, 0).count() == 0 and preview(df, 5).count() == 1


def test_keys_are_looked_for_without_moving_the_fact(spark):
    dim = spark.createDataFrame([(k,) for k in (-70, -1, 0, 5, 63, 64, 10_000_000_000)], "k long")
    fact = spark.createDataFrame([(k, i) for i, k in enumerate((-71, -70, -1, 0, 4, 5, 63, 64, 65, 10_000_000_000, None))],
                                 "k long, n int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = unmatched(fact, [(dim, "k")])
        assert "SortMergeJoin" not in plan(found)
        assert {r.k for r in found.collect()} == {-71, 4, 65, None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
