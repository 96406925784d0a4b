"""Erasure of personal details of customers who have long been inactive, in every layer of the warehouse.

Names and birth dates become NULL in bronze first, so no later rebuild brings them back. Sales,
amounts and surrogate keys stay. Tables are replaced by new versions; the folders of the old ones still hold
the erased values and are listed in ``ops.erased_versions``, for whoever may delete files there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.ids import customer_id_from_text, strip_prefix
from strata.functions.text import fold
from strata.jobs.loads import ensure_table
from strata.jobs.star import STAR_TABLE, is_in_state, replace_object
from strata.session import reliable_checkpoint
from strata.sources.catalog import OPS, Catalog, append, full_refresh, table_location

CUTOFF = dt.date(2020, 1, 1)

VERSIONS_TABLE = "erased_versions"
VERSIONS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("folder", T.StringType()),
                                T.StructField("replaced_at", T.TimestampNTZType())])


def inactive_customers(customers: DataFrame, sales: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Silver customers created before ``cutoff`` without an order since: customer_id and key (the folded cst_key).

    A customer without a create date is active, and so is whoever shares a key with an active one. Sales without
    an order date don't count.
    """
    recent = (sales.where(F.col("sls_order_dt") >= F.lit(cutoff))
              .select(customer_id_from_text("sls_cust_id", strict=False).alias("customer_id")).distinct()
              .withColumn("bought", F.lit(True)))
    judged = customers.select(F.col("cst_id").alias("customer_id"), fold("cst_key").alias("key"), "cst_create_date")
    judged = judged.join(recent, "customer_id", "left")
    inactive = F.coalesce(F.col("cst_create_date") < F.lit(cutoff), F.lit(False)) & F.col("bought").isNull()
    active_keys = judged.where(~inactive & F.col("key").isNotNull()).select("key").distinct()
    return judged.where(inactive).join(active_keys, "key", "left_anti").select("customer_id", "key")


def _blank(df: DataFrame, columns: list[str], listed: DataFrame, key: Column) -> DataFrame:
    """Set ``columns`` to NULL in rows whose ``key`` is among the distinct values of ``listed``'s only column."""
    marks = listed.toDF("_listed").where(F.col("_listed").isNotNull()).distinct()
    found = df.withColumn("_key", key).join(marks, F.col("_key") == F.col("_listed"), "left")
    return found.select(*[F.when(F.col("_listed").isNull(), F.col(c)).alias(c) if c in columns else F.col(c)
                          for c in df.columns])


def erase_inactive_customers(catalog: Catalog, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Erase names and birth dates of inactive customers in bronze, silver and ``gold.dim_customers``.

    Returns the dimension with ``erased``, whether a row belongs to an inactive customer. A second run changes no
    row. Names go from every bronze row with the customer's id, and from rows without an id that have the
    customer's key; birth dates from every ERP row of that key. All tables must exist. Rejected lines
    in quarantine are raw text of unknown owners and stay.
    """
    gone = reliable_checkpoint(inactive_customers(catalog.read("silver", "crm_cust_info"),
                                                  catalog.read("silver", "crm_sales_details"), cutoff))
    ids, keys, names = gone.select("customer_id"), gone.select("key"), ["cst_firstname", "cst_lastname"]
    no_id = F.when(F.col("cst_id").isNull(), fold("cst_key"))
    for layer, name, erase in (
            ("bronze", "crm_cust_info", lambda t: _blank(_blank(t, names, ids, F.col("cst_id")), names, keys, no_id)),
            ("bronze", "erp_cust_az12", lambda t: _blank(t, ["bdate"], keys, fold(strip_prefix("cid")))),
            ("silver", "crm_cust_info", lambda t: _blank(t, names, ids, F.col("cst_id"))),
            ("silver", "erp_cust_az12", lambda t: _blank(t, ["bdate"], keys, fold("cid"))),
            ("gold", "dim_customers", lambda t: _blank(t, ["first_name", "last_name", "birth_date"], ids,
                                                       F.col("customer_id")))):
        _replace(catalog, layer, name, erase)
    erased = ids.distinct().withColumn("erased", F.lit(True))
    return (catalog.read("gold", "dim_customers").join(erased, "customer_id", "left")
            .select(*catalog.read("gold", "dim_customers").columns, F.coalesce("erased", F.lit(False)).alias("erased")))


def _replace(catalog: Catalog, layer: str, name: str, erase) -> None:
    spark, table = catalog.spark, catalog.table(layer, name)
    if layer == "gold" and is_in_state(catalog, name):
        before = table_location(spark, catalog.table("gold", STAR_TABLE))
        replace_object(catalog, name, erase(spark.table(table)))
    else:
        before = table_location(spark, table)
        full_refresh(erase(spark.table(table)), table)
    append(spark.createDataFrame([(table, before, dt.datetime.now())], VERSIONS_SCHEMA),
           ensure_table(catalog, OPS, VERSIONS_TABLE, VERSIONS_SCHEMA))
