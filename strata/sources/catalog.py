"""The layered table catalog: bronze, silver and gold schemas and their tables.

Tables are external Parquet tables in the session catalog. A full refresh writes
the new contents to a fresh version folder and then repoints the table at it,
so readers see either the previous complete contents or the new complete
contents, never an emptied or half-written table, and a failed write leaves the
table untouched. Old version folders are left in place for a retention job.

A table also takes the numbered batches of streams (:func:`append_batch`). Each goes to a folder of its own
below the current version, and the table's properties say which ones are complete, so a batch that comes
again adds nothing and a stream shares the table with appends and refreshes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS

LAYERS = ("bronze", "silver", "gold")

# How the files of whole tables are compressed: smaller than by Spark's default. Batches of streams keep the faster default.
COMPRESSION = "zstd"

# Table properties: the last complete batch of a stream, and the folder of the one being written.
APPENDED, APPENDING = "batches.complete.", "batches.begun."

# Schema of operational tables (load audit, refresh state) next to the layers.
OPS = "ops"


@dataclass(frozen=True)
class Catalog:
    """Names and locations of the three layers for one warehouse.

    ``root`` is the warehouse folder (shared storage on a cluster); ``prefix``
    lets several warehouses share one session catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    def schema(self, layer: str) -> str:
        if layer not in LAYERS and layer != OPS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def create_schemas(self) -> None:
        for layer in (*LAYERS, OPS):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema(layer)} "
                           f"LOCATION '{self.root.rstrip('/')}/{layer}'")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """Scan a table or view by qualified name."""
        return self.spark.table(self.table(layer, name))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def version_folder(base: str) -> str:
    """A new, unused folder for a version of the table whose versions lie in ``base``."""
    return f"{base}/v-{uuid.uuid4().hex[:12]}"


def make_room(spark: SparkSession, qualified: str, kind: str) -> None:
    """Unregister a view whose name a table is to take (``kind`` is TABLE), or a table for a view (VIEW).

    Nothing happens if the name is free or already of that kind. A table's files stay.
    """
    if spark.catalog.tableExists(qualified):
        present = "VIEW" if spark.catalog.getTable(qualified).tableType == "VIEW" else "TABLE"
        if present != kind:
            spark.sql(f"DROP {present} {qualified}")


def create_table(catalog: Catalog, layer: str, name: str, schema: T.StructType, in_folders: bool = False) -> str:
    """Drop and recreate one empty, typed table, also in place of a view; returns its qualified name.

    With ``in_folders``, folders named ``column=value`` give the values of a column, and a filter on it skips the others.
    """
    qualified = catalog.table(layer, name)
    spark = catalog.spark
    make_room(spark, qualified, "TABLE")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    folder = version_folder(catalog.location(layer, name))
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(folder)
    spark.sql(f"CREATE TABLE {qualified} ({_ddl(schema)}) USING parquet "
              f"OPTIONS (recursiveFileLookup '{str(not in_folders).lower()}') LOCATION '{folder}'")
    return qualified


def create_layers(catalog: Catalog, bronze=BRONZE_SCHEMAS, silver=SILVER_SCHEMAS) -> list[str]:
    """Create the three schemas if missing and drop and recreate the twelve layer tables."""
    catalog.create_schemas()
    made = [create_table(catalog, "bronze", n, s) for n, s in bronze.items()]
    made += [create_table(catalog, "silver", n, s) for n, s in silver.items()]
    return made


def layer_columns(catalog: Catalog, tables=(("bronze", BRONZE_SCHEMAS), ("silver", SILVER_SCHEMAS))) -> DataFrame:
    """One row per column of the layer tables as stored in the catalog: layer,
    table_name, position, column_name and data_type (Spark type names)."""
    spark = catalog.spark
    rows = []
    for layer, specs in tables:
        for name in specs:
            for i, f in enumerate(spark.table(catalog.table(layer, name)).schema):
                rows.append((layer, name, i + 1, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "layer string, table_name string, position int, column_name string, data_type string")


def _in_target_order(df: DataFrame, target: T.StructType) -> DataFrame:
    """Bind ``df``'s columns to the target by position, cast to the target types."""
    if len(df.columns) != len(target):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(target)}")
    return df.select(*[F.col(f"`{c}`").cast(t.dataType).alias(t.name) for c, t in zip(df.columns, target)])


def table_location(spark: SparkSession, qualified: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def new_version(spark: SparkSession, qualified: str) -> str:
    """A new, unused version folder of a table."""
    return version_folder(table_location(spark, qualified).rsplit("/v-", 1)[0])


def write_version(df: DataFrame, qualified: str) -> str:
    """Write ``df`` (bound by position to the table's columns) into a fresh version
    folder of the table, without touching what readers of the table see."""
    spark = df.sparkSession
    target = spark.table(qualified).schema
    folder = new_version(spark, qualified)
    _in_target_order(df, target).write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
    return folder


def repoint(spark: SparkSession, qualified: str, folder: str) -> None:
    """Make a written version folder the table's contents (a metadata change)."""
    spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(qualified)


def truncate(spark: SparkSession, qualified: str) -> str:
    """Point the table at a new, empty version folder."""
    return full_refresh(spark.table(qualified).limit(0), qualified)


def full_refresh(df: DataFrame, qualified: str) -> str:
    """Replace a table's contents with ``df`` (bound by position); returns the new folder.

    The new rows are written to a fresh version folder first; only after that
    write succeeds is the table repointed, so repeated runs leave exactly one
    copy and a failure keeps the previous contents readable.
    """
    folder = write_version(df, qualified)
    repoint(df.sparkSession, qualified, folder)
    return folder


def append(df: DataFrame, qualified: str) -> None:
    """Insert ``df``'s rows into a table by position; running it twice adds them twice."""
    spark = df.sparkSession
    _in_target_order(df, spark.table(qualified).schema).write.insertInto(qualified, overwrite=False)
    spark.catalog.refreshTable(qualified)


def _properties(spark: SparkSession, qualified: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}


def _rows_in(spark: SparkSession, folder: str) -> int:
    try:
        return spark.read.parquet(folder).count()
    except AnalysisException:
        return 0


def append_batch(df: DataFrame, qualified: str, source: str, number: int) -> bool:
    """Append the batch ``number`` of ``source``, whose batches come in ascending order; False if it is there already.

    A batch that comes again after a stop must have the same rows. If it was written in full, it only gets marked as
    complete; if the stop left a part of it, the table is rewritten without that part first.
    """
    spark = df.sparkSession
    done, begun = f"{APPENDED}{source}", f"{APPENDING}{source}"
    known = _properties(spark, qualified)
    if number <= int(known.get(done, -1)):
        return False
    before, location = known.get(begun), table_location(spark, qualified)
    # A refresh since then has replaced whatever the stopped run left.
    written = _rows_in(spark, before) if before and before.startswith(f"{location}/") else 0
    finished = written > 0 and before.endswith(f"-{number}") and written == df.count()
    if not finished:
        if written:
            full_refresh(spark.table(qualified).where(~F.col("_metadata.file_path").contains(before.rsplit("/", 1)[1])),
                         qualified)
            location = table_location(spark, qualified)
        folder = f"{location}/{uuid.uuid4().hex[:12]}-{number}"
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('{begun}' = '{folder}')")
        _in_target_order(df, spark.table(qualified).schema).write.mode("errorifexists").parquet(folder)
    spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ('{done}' = '{number}', '{begun}' = '')")
    spark.catalog.refreshTable(qualified)
    return not finished


def complete_rows(spark: SparkSession, qualified: str) -> tuple[DataFrame, dict[str, str]]:
    """A table's rows without batches that are being appended, and which batches these rows hold, as properties."""
    # Another session may have added batches since this one last listed the table's files.
    spark.catalog.refreshTable(qualified)
    known = _properties(spark, qualified)
    rows = spark.table(qualified)
    for folder in [v for k, v in known.items() if k.startswith(APPENDING) and v]:
        rows = rows.where(~F.col("_metadata.file_path").contains(folder.rsplit("/", 1)[1]))
    return rows, {k: v for k, v in known.items() if k.startswith(APPENDED)}


def set_appended(spark: SparkSession, qualified: str, batches: dict[str, str]) -> None:
    """Note that a table was rebuilt from rows that hold these batches (see :func:`complete_rows`)."""
    if batches:
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in batches.items())
        spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({listed})")


def publish_view(spark: SparkSession, name: str, sql: str) -> str:
    """Register ``name`` in the catalog as a view defined by SQL text, for this and later sessions, also in place of
    a table. Every read re-resolves the tables it names and reflects their current contents."""
    make_room(spark, name, "VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return name
