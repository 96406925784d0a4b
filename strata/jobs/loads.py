"""Layer loads: bronze from delimited files, silver from bronze, gold from silver.

Every table is replaced by writing a new version folder and repointing the
table only when the write succeeded, so a failed step never leaves a reader
with an emptied or partial table. Each load appends audit rows (per table and
per layer batch) and stops at the first failing table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.jobs.audit import Audit, AuditRecord
from strata.plans import gold, silver
from strata.schemas import BRONZE_SCHEMAS, GOLD_OBJECTS, INPUT_TABLES, SILVER_SCHEMAS
from strata.sources.catalog import (OPS, Catalog, append, complete_rows, create_table, full_refresh, make_room,
                                    new_version, repoint, set_appended, truncate)
from strata.sources.delimited import fields_of, parse_lines, read_extract_lines

MAX_ERRORS = 10

REJECTS_TABLE = "rejected_lines"
REJECTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])

BRONZE_RESULT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("rows_rejected", T.LongType()),
    T.StructField("status", T.StringType()),
])


class LoadError(RuntimeError):
    """A layer load stopped at a failing table."""


def ensure_table(catalog: Catalog, layer: str, name: str, schema: T.StructType) -> str:
    """The qualified name of a table, which is created if there is none; a view of that name gives way."""
    catalog.create_schemas()
    make_room(catalog.spark, catalog.table(layer, name), "TABLE")
    if not catalog.exists(layer, name):
        create_table(catalog, layer, name, schema)
    return catalog.table(layer, name)


def _now() -> dt.datetime:
    return dt.datetime.now()


def write_counted(df: DataFrame, qualified: str) -> int:
    """Full refresh of ``qualified`` with ``df``; returns the rows written, which the files' footers tell."""
    return df.sparkSession.read.parquet(full_refresh(df, qualified)).count()


def _load_file(catalog: Catalog, name: str, path: str, run_id: str, max_errors: int | None) -> tuple[int, int]:
    """Replace one bronze table by a file's good lines; returns how many lines it has, and how many were rejected.

    Good and rejected lines are parsed and written in one pass, to two folders of a new version of the table.
    """
    spark = catalog.spark
    qualified = ensure_table(catalog, "bronze", name, BRONZE_SCHEMAS[name])
    parsed = parse_lines(read_extract_lines(spark, path), fields_of(BRONZE_SCHEMAS[name]), keep=("line",))
    bad = F.col("_reason").isNotNull()
    folder = new_version(spark, qualified)
    (parsed.withColumns({"line": F.when(bad, F.col("line")), "bad": bad})
     .write.mode("errorifexists").partitionBy("bad").parquet(folder))
    lines = spark.read.schema(T.StructType([*parsed.schema.fields, T.StructField("bad", T.BooleanType())])).parquet(folder)
    rows = {r["bad"]: r["count"] for r in lines.groupBy("bad").count().collect()}
    good, rejected = rows.get(False, 0), rows.get(True, 0)
    if rejected:
        append(lines.where("bad").select(F.lit(run_id), F.lit(name), "line", "_reason"),
               ensure_table(catalog, OPS, REJECTS_TABLE, REJECTS_SCHEMA))
    if good and (max_errors is None or rejected <= max_errors):
        repoint(spark, qualified, f"{folder}/bad=false")
    else:
        truncate(spark, qualified)
    return good + rejected, rejected


def load_bronze(catalog: Catalog, sources: dict[str, str], max_errors: int | None = MAX_ERRORS,
                audit: Audit | None = None) -> DataFrame:
    """Fully refresh the bronze tables from delimited files (CRM tables, then ERP).

    ``sources`` maps a table name to a file or folder of comma-separated files
    with a header line. Lines are typed by field position; rejected lines
    (wrong field count, unconvertible value, text over 50 characters) go to ``ops.rejected_lines`` with the
    reason. A table with more than ``max_errors`` rejects (None: any number is fine) is emptied and the load stops:
    later tables are skipped. Returns one row per table with read, loaded and rejected counts.

    A file that is missing or can't be read stops the load too: its table keeps its contents, and ``LoadError`` is
    raised. The audit has a row for every table and for the layer in all cases.
    """
    audit = audit or Audit(catalog)
    results, problem, error = [], None, None
    batch_start = _now()
    for name in (n for n in INPUT_TABLES if n in sources):
        started = _now()
        if problem:
            results.append((name, 0, 0, 0, "skipped"))
            audit.add(AuditRecord("bronze", name, started, started, 0, "skipped", "an earlier table failed"))
            continue
        try:
            read, rejected = _load_file(catalog, name, sources[name], audit.run_id, max_errors)
        except Exception as exc:
            problem, error = str(exc), exc
            results.append((name, 0, 0, 0, "failed"))
            audit.add(AuditRecord("bronze", name, started, _now(), None, "failed", problem))
            continue
        if max_errors is not None and rejected > max_errors:
            problem = f"{rejected} rejected lines exceed max_errors={max_errors}"
            results.append((name, read, 0, rejected, "failed"))
            audit.add(AuditRecord("bronze", name, started, _now(), 0, "failed", problem))
        else:
            results.append((name, read, read - rejected, rejected, "loaded"))
            audit.add(AuditRecord("bronze", name, started, _now(), read - rejected, "ok"))
    audit.add(AuditRecord("bronze", "batch", batch_start, _now(), sum(r[2] for r in results),
                          "failed" if problem else "ok", "a table failed" if problem else None))
    audit.flush()
    if error:
        raise LoadError(f"bronze load stopped at {next(r[0] for r in results if r[4] == 'failed')}") from error
    return catalog.spark.createDataFrame(results, BRONZE_RESULT)


def load_bronze_frames(catalog: Catalog, frames: dict[str, DataFrame]) -> dict[str, int]:
    """Fully refresh bronze tables from DataFrames already typed as the sources."""
    counts = {}
    for name in INPUT_TABLES:
        if name in frames:
            qualified = ensure_table(catalog, "bronze", name, BRONZE_SCHEMAS[name])
            counts[name] = write_counted(frames[name], qualified)
    return counts


def silver_table(catalog: Catalog, name: str, as_of=None, mode: str = "as_written",
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """The silver version of one bronze table, read from the catalog."""
    return _cleaned(complete_rows(catalog.spark, catalog.table("bronze", name))[0], name, as_of, mode, loaded_at)


def _cleaned(bronze: DataFrame, name: str, as_of, mode: str, loaded_at: dt.datetime | None) -> DataFrame:
    if name == "crm_cust_info":
        return silver.clean_customers(bronze, loaded_at)
    if name == "crm_prd_info":
        return silver.clean_products(bronze, loaded_at)
    if name == "crm_sales_details":
        return silver.clean_sales(bronze, mode, loaded_at)
    if name == "erp_cust_az12":
        return silver.clean_demographics(bronze, as_of, mode, loaded_at)
    if name == "erp_loc_a101":
        return silver.clean_locations(bronze, loaded_at)
    if name == "erp_px_cat_g1v2":
        return silver.clean_categories(bronze, loaded_at)
    raise ValueError(f"unknown table {name!r}")


def refresh_silver_table(catalog: Catalog, name: str, as_of=None, mode: str = "as_written",
                         loaded_at: dt.datetime | None = None) -> int:
    """Rebuild one silver table from bronze; returns its rows.

    Batches that a stream has added to bronze are in the new contents, and so the stream won't add them again.
    """
    qualified = ensure_table(catalog, "silver", name, SILVER_SCHEMAS[name])
    bronze, batches = complete_rows(catalog.spark, catalog.table("bronze", name))
    rows = write_counted(_cleaned(bronze, name, as_of, mode, loaded_at), qualified)
    set_appended(catalog.spark, qualified, batches)
    return rows


SILVER_RESULT = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("rows_written", T.LongType())])


def load_silver(catalog: Catalog, as_of=None, mode: str = "as_written", loaded_at: dt.datetime | None = None,
                audit: Audit | None = None, tables=INPUT_TABLES,
                on_table_done: Callable[[str, str], None] | None = None) -> DataFrame:
    """Fully refresh the silver tables from bronze with the cleaning rules.

    Every row of the run carries the same ``loaded_at`` stamp. The load stops at
    the first failing table (for example a sales date that passes the guard but
    is no real date), records the failure in the audit and raises ``LoadError``;
    tables already written stay written. The batch audit row spans the whole
    layer. ``on_table_done(layer, name)`` is called after each table.
    """
    spark = catalog.spark
    audit = audit or Audit(catalog)
    loaded_at = loaded_at or _now()
    results = []
    batch_start = _now()
    for name in tables:
        started = _now()
        try:
            rows = refresh_silver_table(catalog, name, as_of, mode, loaded_at)
        except Exception as exc:
            audit.add(AuditRecord("silver", name, started, _now(), None, "failed", str(exc)))
            audit.add(AuditRecord("silver", "batch", batch_start, _now(), sum(r[1] for r in results),
                                  "failed", f"{name} failed"))
            audit.flush()
            raise LoadError(f"silver load stopped at {name}") from exc
        results.append((name, rows))
        audit.add(AuditRecord("silver", name, started, _now(), rows, "ok"))
        if on_table_done:
            on_table_done("silver", name)
    audit.add(AuditRecord("silver", "batch", batch_start, _now(), sum(r[1] for r in results), "ok"))
    audit.flush()
    return spark.createDataFrame(results, SILVER_RESULT)


def gold_object(catalog: Catalog, name: str, mode: str = "as_written") -> DataFrame:
    """One gold object built from the stored silver tables (the fact from the stored dimensions)."""
    def silver_of(*tables: str) -> list[DataFrame]:
        return [catalog.read("silver", t) for t in tables]

    if name == "dim_customers":
        return gold.dim_customers(*silver_of("crm_cust_info", "erp_cust_az12", "erp_loc_a101"), mode=mode)
    if name == "dim_products":
        return gold.dim_products(*silver_of("crm_prd_info", "erp_px_cat_g1v2"))
    if name == "fact_sales":
        return gold.fact_sales(*silver_of("crm_sales_details"), catalog.read("gold", "dim_products"),
                               catalog.read("gold", "dim_customers"), mode=mode)
    raise ValueError(f"unknown gold object {name!r}")


GOLD_RESULT = T.StructType([T.StructField("object_name", T.StringType()),
                            T.StructField("row_count", T.LongType())])


def publish_gold_object(catalog: Catalog, name: str, mode: str = "as_written") -> int:
    df = gold_object(catalog, name, mode)
    qualified = ensure_table(catalog, "gold", name, df.schema)
    return write_counted(df, qualified)


def publish_gold(catalog: Catalog, mode: str = "as_written", audit: Audit | None = None,
                 on_table_done: Callable[[str, str], None] | None = None) -> DataFrame:
    """Publish dim_customers, dim_products and fact_sales as stored gold tables.

    Surrogate keys are assigned once, when the dimensions are written, and the
    fact is built from the stored dimensions, so every fact key finds its
    dimension row and keys stay the same for every read until the next refresh.
    """
    audit = audit or Audit(catalog)
    results = []
    batch_start = _now()
    for name in GOLD_OBJECTS:
        started = _now()
        try:
            rows = publish_gold_object(catalog, name, mode)
        except Exception as exc:
            audit.add(AuditRecord("gold", name, started, _now(), None, "failed", str(exc)))
            audit.add(AuditRecord("gold", "batch", batch_start, _now(), sum(r[1] for r in results), "failed",
                                  f"{name} failed"))
            audit.flush()
            raise LoadError(f"gold publication stopped at {name}") from exc
        results.append((name, rows))
        audit.add(AuditRecord("gold", name, started, _now(), rows, "ok"))
        if on_table_done:
            on_table_done("gold", name)
    audit.add(AuditRecord("gold", "batch", batch_start, _now(), sum(r[1] for r in results), "ok"))
    audit.flush()
    return catalog.spark.createDataFrame(results, GOLD_RESULT)


RUN_RESULT = T.StructType([T.StructField("layer", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("row_count", T.LongType())])


def load_files_to_gold(catalog: Catalog, sources: dict[str, str], max_errors: int | None = None, as_of=None,
                       mode: str = "as_written") -> DataFrame:
    """Run the warehouse from delimited files through bronze and silver to published gold tables.

    Every table is replaced with the files' content. Returns layer, name and row_count of all
    tables and gold objects. A failing step stops the run and raises; the audit has a row for every
    table and layer that the run reached, under one run id.
    """
    audit = Audit(catalog)
    bronze = load_bronze(catalog, sources, max_errors, audit).collect()
    if failed := [r["table_name"] for r in bronze if r["status"] == "failed"]:
        raise LoadError(f"bronze load stopped at {failed[0]}")
    rows = [("bronze", r["table_name"], r["rows_loaded"]) for r in bronze]
    rows += [("silver", *r) for r in load_silver(catalog, as_of, mode, audit=audit).collect()]
    rows += [("gold", *r) for r in publish_gold(catalog, mode, audit=audit).collect()]
    return catalog.spark.createDataFrame(rows, RUN_RESULT)
