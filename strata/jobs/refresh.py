"""The whole warehouse refresh as one resumable job: bronze, silver, gold, audit.

Progress is recorded per table in ``ops.refresh_state``. A refresh that finished never affects
the next one. One that stopped is resumed by the next run with the same settings: tables that are
done stay, unless their input has changed since, and everything after the first missing or stale
table is rebuilt, since later tables depend on earlier ones. Tables are replaced by repointing to a
completely written version, so readers see the previous or the new contents, never an
emptied table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import DEFAULT_AS_OF
from strata.jobs.audit import Audit, AuditRecord
from strata.jobs.loads import RUN_RESULT, ensure_table, publish_gold_object, refresh_silver_table, write_counted
from strata.schemas import BRONZE_SCHEMAS, GOLD_OBJECTS, INPUT_TABLES, SILVER_SCHEMAS
from strata.sources.catalog import OPS, Catalog, append

STATE_TABLE = "refresh_state"
STATE_SCHEMA = T.StructType([
    T.StructField("refresh_id", T.StringType()), T.StructField("settings", T.StringType()),
    T.StructField("layer", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("input_digest", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])
# The state row that a refresh writes when all its tables are done.
FINISHED = ("refresh", "finished")

STEPS = ([("bronze", t) for t in INPUT_TABLES] + [("silver", t) for t in INPUT_TABLES]
         + [("gold", o) for o in GOLD_OBJECTS])


def _digest(df: DataFrame) -> list:
    """Aggregates that tell whether a table's rows have changed, whatever their order."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row), F.lit(0)).cast("string").alias("digest")]


def _text(counted) -> str:
    return f"{counted['rows']}:{counted['digest']}"


def unfinished_steps(catalog: Catalog, settings: str) -> tuple[str | None, dict[tuple[str, str], tuple[int, str]]]:
    """The id of the latest refresh with these settings, if it did not finish, and its done steps (a few rows)."""
    rows = (catalog.read(OPS, STATE_TABLE).where(F.col("settings") == settings)
            .select("refresh_id", "layer", "name", "row_count", "input_digest", "finished_at").collect())
    if not rows:
        return None, {}
    latest = max(rows, key=lambda r: r["finished_at"])["refresh_id"]
    steps = {(r["layer"], r["name"]): (r["row_count"], r["input_digest"]) for r in rows if r["refresh_id"] == latest}
    return (None, {}) if FINISHED in steps else (latest, steps)


def refresh_warehouse(catalog: Catalog, inputs: dict[str, DataFrame], as_of: dt.datetime | None = None,
                      mode: str = "as_written", on_step_done: Callable[[str, str], None] | None = None) -> DataFrame:
    """Run (or resume) bronze -> silver -> gold for one ``as_of`` and ``mode``.

    ``inputs`` are the six source tables, loaded into bronze as they are.
    Returns one row per silver table and gold object: layer, name, row_count.
    Any failure stops the run, is recorded in the audit, and is raised. Audit rows are written
    after every table and every layer.
    """
    as_of = as_of or DEFAULT_AS_OF
    settings = f"{as_of.isoformat()} {mode}"
    audit = Audit(catalog)
    state = ensure_table(catalog, OPS, STATE_TABLE, STATE_SCHEMA)
    resumed, done = unfinished_steps(catalog, settings)
    refresh_id = resumed or uuid.uuid4().hex
    loaded_at = dt.datetime.now()
    counts: dict[tuple[str, str], int] = {}

    def record(layer: str, name: str, rows: int | None, digest: str | None) -> None:
        append(catalog.spark.createDataFrame([(refresh_id, settings, layer, name, rows, digest, dt.datetime.now())],
                                             STATE_SCHEMA), state)

    rebuilding = False
    for layer in ("bronze", "silver", "gold"):
        layer_start, written = dt.datetime.now(), 0
        for name in (n for step_layer, n in STEPS if step_layer == layer):
            if not rebuilding and (layer, name) in done:
                rows, digest = done[(layer, name)]
                if layer != "bronze" or _text(inputs[name].agg(*_digest(inputs[name])).first()) == digest:
                    counts[(layer, name)] = rows
                    continue
            rebuilding = True
            started = dt.datetime.now()
            try:
                rows, digest = _run_step(catalog, layer, name, inputs, as_of, mode, loaded_at)
            except Exception as exc:
                audit.add(AuditRecord(layer, name, started, dt.datetime.now(), None, "failed", str(exc)))
                audit.write(AuditRecord(layer, "batch", layer_start, dt.datetime.now(), written, "failed",
                                        f"{name} failed"))
                raise
            counts[(layer, name)] = rows
            written += rows
            audit.write(AuditRecord(layer, name, started, dt.datetime.now(), rows, "ok"))
            record(layer, name, rows, digest)
            if on_step_done:
                on_step_done(layer, name)
        audit.write(AuditRecord(layer, "batch", layer_start, dt.datetime.now(), written, "ok"))
    record(*FINISHED, None, None)
    rows = [(layer, name, counts[(layer, name)]) for layer, name in STEPS if layer != "bronze"]
    return catalog.spark.createDataFrame(rows, RUN_RESULT)


def _run_step(catalog: Catalog, layer: str, name: str, inputs: dict[str, DataFrame], as_of, mode: str,
              loaded_at: dt.datetime) -> tuple[int, str | None]:
    """Rebuild one table; returns its rows and, for bronze, the digest of its input."""
    if layer == "bronze":
        digest = _text(inputs[name].agg(*_digest(inputs[name])).first())
        return write_counted(inputs[name], ensure_table(catalog, "bronze", name, BRONZE_SCHEMAS[name])), digest
    if layer == "silver":
        return refresh_silver_table(catalog, name, as_of, mode, loaded_at), None
    return publish_gold_object(catalog, name, mode), None
