"""Customer deliveries carried through all layers, into a dimension whose surrogate keys last.

The published star numbers its customers anew with every refresh. Here a register keeps the key that each
customer id got first, so facts published earlier still find their customer after any later delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.jobs.audit import Audit
from strata.jobs.ingest import check_lines, loaded_rows, quarantine_lines
from strata.jobs.loads import ensure_table, refresh_silver_table
from strata.operators.keys import add_gap_free_key
from strata.plans.gold import DIM_CUSTOMER_COLUMNS, customer_rows
from strata.schemas import BRONZE_SCHEMAS, DELIVERY_FILES
from strata.session import reliable_checkpoint
from strata.sources.catalog import Catalog, append_batch, complete_rows, full_refresh

KEYS_TABLE = "customer_keys"
KEYS_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("customer_key", T.LongType())])


def register_customers(catalog: Catalog, customers: DataFrame) -> DataFrame:
    """The lasting key of every customer: customer_id, customer_key.

    ``customers`` has a customer_id, which may repeat. Ids that have no key yet continue after the highest one, in
    ascending order. Of several runs at the same time only one may register customers.
    """
    spark = catalog.spark
    table = ensure_table(catalog, "gold", KEYS_TABLE, KEYS_SCHEMA)
    known = complete_rows(spark, table)[0]
    highest = known.agg(F.max("customer_key")).first()[0] or 0
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    new = add_gap_free_key(ids.join(known, "customer_id", "left_anti"), "place", ["customer_id"])
    if not new.isEmpty():
        append_batch(new.select("customer_id", F.col("place") + highest), table, "customers", highest)
    return complete_rows(spark, table)[0]


def keyed_customers(catalog: Catalog, mode: str = "as_written") -> DataFrame:
    """The customer dimension from silver with lasting keys, which all rows of a customer id share."""
    rows = customer_rows(*[catalog.read("silver", t) for t in DELIVERY_FILES.values()], mode=mode)
    return rows.join(register_customers(catalog, catalog.read("silver", "crm_cust_info").select(
        F.col("cst_id").alias("customer_id"))), "customer_id", "left").select(*DIM_CUSTOMER_COLUMNS)


def publish_customers(catalog: Catalog, mode: str = "as_written") -> DataFrame:
    """Publish ``gold.dim_customers`` from silver with lasting keys."""
    rows = keyed_customers(catalog, mode)
    full_refresh(rows, ensure_table(catalog, "gold", "dim_customers", rows.schema))
    return catalog.read("gold", "dim_customers")


def load_customer_files(catalog: Catalog, lines: DataFrame, audit: Audit, as_of=None, mode: str = "as_written") -> None:
    """Carry delivered customer, demographics and location files into bronze and silver.

    ``lines`` has batch_id, file_name, line_no and line. Good lines count whatever else their file holds; rejected
    ones go to ``bronze.quarantine``. Each batch is added to a table once, so a delivery that comes again changes
    nothing, and deliveries may come in any order.
    """
    catalog.create_schemas()
    batches = reliable_checkpoint(lines.select("batch_id").distinct())
    with audit.step("bronze", "quarantine"):
        quarantine_lines(catalog, check_lines(lines), batches)
    for file_name, table in DELIVERY_FILES.items():
        with audit.step("bronze", table) as record:
            bronze = ensure_table(catalog, "bronze", table, BRONZE_SCHEMAS[table])
            rows = reliable_checkpoint(loaded_rows(lines, file_name))
            record.rows_written = 0
            for (batch,) in batches.orderBy("batch_id").collect():
                of_batch = rows.where(F.col("batch_id").eqNullSafe(F.lit(batch))).drop("batch_id", "line_no")
                if append_batch(of_batch, bronze, f"delivery-{batch}", 0):
                    record.rows_written += of_batch.count()
        with audit.step("silver", table) as record:
            record.rows_written = refresh_silver_table(catalog, table, as_of, mode)


def deliver_customers(catalog: Catalog, lines: DataFrame, as_of=None, mode: str = "as_written") -> DataFrame:
    """Carry delivered customer files through bronze and silver (see :func:`load_customer_files`) into the gold
    dimension, which is returned."""
    load_customer_files(catalog, lines, Audit(catalog), as_of, mode)
    return publish_customers(catalog, mode)
