"""Customer files that merge as a whole or not at all. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from strata.jobs.complete_files import hold_lines, late_lines, load_complete_files
from strata.queries.warehouse import scratch_catalog
from strata.streaming.customers import LINES_SCHEMA, stream_complete_customer_files

DAY, NOW = dt.timedelta(days=1), dt.timedelta(0)
FILE = "crm/cust_info.csv"


def customer(i, name="Ann"):
    return f"{i},CS{i},{name},Lee,S,F,2024-01-0{1 + i % 9}"


def numbered(spark, batch, lines, first=1, name=FILE):
    return spark.createDataFrame([(batch, name, first + i, text) for i, text in enumerate(lines)], LINES_SCHEMA)


def silver_ids(catalog):
    return sorted(r.cst_id for r in catalog.read("silver", "crm_cust_info").collect())


def test_files_merge_when_complete_unless_too_much_of_them_is_rejected(spark):
    catalog = scratch_catalog(spark, "complete")
    bad = ["no,number,,,,,"] * 3
    hold_lines(catalog, numbered(spark, 1, ["header", customer(1), customer(2), *bad[:2]]), "test", 0)
    hold_lines(catalog, numbered(spark, 2, ["header", customer(3), *bad]), "test", 1)
    hold_lines(catalog, numbered(spark, 3, ["header"]), "test", 2)
    # Rejected lines of another file of the same delivery don't count against the customers.
    hold_lines(catalog, numbered(spark, 1, ["header", *bad], name="erp/LOC_A101.csv"), "test", 3)
    assert load_complete_files(catalog, DAY, max_errors=2).count() == 0 and silver_ids(catalog) == []
    # The second piece of the first file repeats a line.
    hold_lines(catalog, numbered(spark, 1, [bad[0], customer(4)], first=5), "test", 4)
    for _ in range(2):
        found = load_complete_files(catalog, NOW, max_errors=2).collect()
        assert sorted((r.batch_id, r.data_lines, r.loaded, r.rejected, r.status) for r in found) == [
            (1, 5, 3, 2, "loaded"), (2, 4, 1, 3, "failed"), (3, 0, 0, 0, "loaded")]
        assert silver_ids(catalog) == [1, 2, 4]
        assert catalog.read("bronze", "quarantine").count() == 5
    hold_lines(catalog, numbered(spark, 1, [customer(5)], first=7), "test", 5)
    load_complete_files(catalog, NOW, max_errors=2)
    assert silver_ids(catalog) == [1, 2, 4]
    assert [(r.batch_id, r.line_no) for r in late_lines(catalog).collect()] == [(1, 7)]


def test_a_load_that_stopped_after_the_decision_goes_on(spark, monkeypatch):
    from strata.jobs import complete_files

    catalog = scratch_catalog(spark, "resume")
    hold_lines(catalog, numbered(spark, 1, ["header", customer(1)]), "test", 0)

    def stop(*args):
        raise RuntimeError("stopped")

    for step in ("append_batch", "refresh_silver_table"):
        with monkeypatch.context() as m:
            m.setattr(complete_files, step, stop)
            try:
                load_complete_files(catalog, NOW)
                raise AssertionError("the step was not reached")
            except RuntimeError:
                assert silver_ids(catalog) == []
    load_complete_files(catalog, NOW)
    assert silver_ids(catalog) == [1] and catalog.read("bronze", "crm_cust_info").count() == 1


def test_a_stream_merges_files_that_went_quiet(spark, tmp_path):
    catalog = scratch_catalog(spark, "quiet")
    for batch, quiet, want in ((1, DAY, []), (2, NOW, [1, 2])):
        numbered(spark, batch, ["header", customer(batch)]).write.mode("append").parquet(str(tmp_path / "lines"))
        stream_complete_customer_files(catalog, str(tmp_path / "lines"), str(tmp_path / "progress"), quiet).awaitTermination()
        assert silver_ids(catalog) == want
