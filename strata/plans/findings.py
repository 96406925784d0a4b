"""What is wrong with a set of warehouse tables: the checks' findings over tables given by name.

``tables`` maps the source tables' names to either the extracts or the silver tables, which share
their column names; ``star`` maps the gold objects' names to their rows. Each function returns one row per finding.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.ids import customer_id_from_text
from strata.functions.text import fold
from strata.operators import quality
from strata.operators.joins import missing_from, unmatched

Tables = Mapping[str, DataFrame]


def tagged(df: DataFrame, **labels: str) -> DataFrame:
    """``df`` with constant text columns in front."""
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], *df.columns)


def repeated_keys(tables: Tables) -> DataFrame:
    """NULL or repeated primary keys of customers, products and categories."""
    keys = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id", "erp_px_cat_g1v2": "id"}
    return reduce(DataFrame.unionByName, [
        tagged(quality.key_violations(tables[name], key, text=key == "id"), table_name=name)
        for name, key in keys.items()])


def unwanted_spaces(tables: Tables, trailing: bool = False) -> DataFrame:
    """Names and product keys with unwanted spaces."""
    columns = (("crm_cust_info", "cst_firstname"), ("crm_cust_info", "cst_lastname"), ("crm_prd_info", "prd_key"))
    return reduce(DataFrame.unionByName, [
        tagged(quality.untrimmed_values(tables[name], column, trailing), table_name=name, column_name=column)
        for name, column in columns])


def inverted_versions(tables: Tables) -> DataFrame:
    """Product versions that end before they start."""
    return quality.inverted_intervals(tables["crm_prd_info"], "prd_start_dt", "prd_end_dt")


def wrong_amounts(tables: Tables) -> DataFrame:
    """Distinct sales, quantity and price triples that break sales = quantity x price."""
    return quality.inconsistent_amounts(tables["crm_sales_details"], "sls_sales", "sls_quantity", "sls_price")


def orphan_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, null_aware: bool = True) -> DataFrame:
    """Customer ids and product numbers of sales that the silver customers and products don't know."""
    # Lines are counted per value first, so the joins see each value once.
    counts = {kind: sales.groupBy(F.lit(kind).alias("kind"),
                                  F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
              for kind, column in (("customer", "sls_cust_id"), ("product", "sls_prd_key"))}
    by_customer = missing_from(counts["customer"], customers, customer_id_from_text("value", strict=False),
                               F.col("cst_id"), null_aware=null_aware)
    by_product = missing_from(counts["product"], products, fold("value"), fold("prd_key"), null_aware=null_aware)
    return by_customer.unionByName(by_product)


def orphan_ids(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Normalised ids (``cid``) of demographics and locations that match no silver customer key."""
    parts = []
    for source, ids in (("demographics", demographics), ("locations", locations)):
        counts = (ids.where(F.col("cid").isNotNull())
                  .groupBy(F.lit(source).alias("source"), F.col("cid")).agg(F.count(F.lit(1)).alias("rows")))
        parts.append(missing_from(counts, customers, fold("cid"), fold("cst_key"), null_aware=False))
    return parts[0].unionByName(parts[1])


def fanout(star: Tables) -> DataFrame:
    """Natural keys that occur more than once in the gold dimensions."""
    return tagged(quality.join_fanout(star["dim_customers"], "customer_id"), dimension="dim_customers").unionByName(
        tagged(quality.join_fanout(star["dim_products"], "product_id"), dimension="dim_products"))


def orphan_facts(star: Tables) -> DataFrame:
    """Fact rows that miss their customer or product dimension row."""
    return unmatched(star["fact_sales"], [(star["dim_customers"], "customer_key"),
                                          (star["dim_products"], "product_key")])
