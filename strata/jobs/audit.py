"""The load audit: one row per loaded table and per layer batch, appended to a table.

Timings are taken on the driver around each Spark job; row counts come from
the footers of the written files, so no extra
pass over the data is needed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.sources.catalog import OPS, Catalog, append, create_table

AUDIT_TABLE = "load_audit"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()), T.StructField("duration_seconds", T.LongType()),
    T.StructField("rows_written", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])


def seconds_crossed(start: dt.datetime, end: dt.datetime) -> int:
    """Number of second boundaries crossed between two times."""
    return int(end.replace(microsecond=0).timestamp() - start.replace(microsecond=0).timestamp())


@dataclass
class AuditRecord:
    layer: str
    table_name: str
    started_at: dt.datetime
    ended_at: dt.datetime
    rows_written: int | None
    status: str
    error_message: str | None = None


@dataclass
class Audit:
    """Collects audit records of one run and appends them to ``ops.load_audit``."""

    catalog: Catalog
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    records: list[AuditRecord] = field(default_factory=list)

    def add(self, record: AuditRecord) -> None:
        self.records.append(record)

    def write(self, record: AuditRecord) -> None:
        """Append one record at once, so that it survives whatever stops the run later."""
        self.add(record)
        self.flush()

    @contextmanager
    def step(self, layer: str, name: str) -> Iterator[AuditRecord]:
        """Time one step and append its record, also if the step fails; the step sets its ``rows_written``."""
        now = dt.datetime.now()
        record = AuditRecord(layer, name, now, now, None, "ok")
        try:
            yield record
        except Exception as exc:
            record.status, record.error_message = "failed", str(exc)
            raise
        finally:
            record.ended_at = dt.datetime.now()
            self.write(record)

    def flush(self) -> None:
        """Append the collected records (a handful of rows per run) to the audit table."""
        if not self.records:
            return
        qualified = ensure_audit_table(self.catalog)
        rows = [(self.run_id, r.layer, r.table_name, r.started_at, r.ended_at,
                 seconds_crossed(r.started_at, r.ended_at), r.rows_written, r.status, r.error_message)
                for r in self.records]
        append(self.catalog.spark.createDataFrame(rows, AUDIT_SCHEMA), qualified)
        self.records = []

    def rows(self) -> DataFrame:
        return self.catalog.read(OPS, AUDIT_TABLE).where(f"run_id = '{self.run_id}'")


def ensure_audit_table(catalog: Catalog) -> str:
    catalog.create_schemas()
    if not catalog.exists(OPS, AUDIT_TABLE):
        create_table(catalog, OPS, AUDIT_TABLE, AUDIT_SCHEMA)
    return catalog.table(OPS, AUDIT_TABLE)
