"""State of streams that keep a row per key."""

from strata.schemas import BRONZE_SCHEMAS
from strata.streaming.sales import STATE_SETTINGS, read_latest, stream_dedup_sales
from tests.plans import plan


def test_seen_lines_are_kept_on_disk_and_settings_stay(spark, tmp_path):
    # Order lines made up for the test.
    rows = [("SO1", "P-1", "1", 20240101, 20240102, 20240103, 5, 1, 5)] * 3 + [("SO2", None, "1", None, None, None, 5, 1, 5)] * 2
    spark.createDataFrame(rows, BRONZE_SCHEMAS["crm_sales_details"]).write.parquet(f"{tmp_path}/source")
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    stream_dedup_sales(spark, f"{tmp_path}/source", f"{tmp_path}/sink", f"{tmp_path}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/sink").count() == 2
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert {k: spark.conf.get(k, None) for k in STATE_SETTINGS} == before


def test_latest_changes_are_found_without_sorting(spark, tmp_path):
    # The second batch was repeated after a stop, and has an order whose amount became unknown.
    for folder, rows in (("a", [("SO1", 5, 0), ("SO2", 7, 0)]), ("b", [("SO1", None, 1)]), ("c", [("SO1", None, 1)])):
        spark.createDataFrame(rows, "order_number string, amount long, _batch_id long").write.parquet(f"{tmp_path}/{folder}")
    latest = read_latest(spark, str(tmp_path), ["order_number"])
    assert sorted(map(tuple, latest.collect())) == [("SO1", None), ("SO2", 7)]
    assert "Sort" not in plan(latest)
