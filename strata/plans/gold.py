"""Gold star schema: customer and product dimensions and the sales fact.

Dimensions take gap-free surrogate keys (see ``operators.keys``); the fact swaps
its natural keys for them with skew-aware lookups (see ``operators.joins``).
Text keys are matched ignoring trailing spaces and case, as the sources compare
them, and joins keep every matching pair: a repeated ERP id or category id
multiplies rows, exactly as the published star does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.codes import merge_gender_as_written, merge_gender_corrected
from strata.functions.ids import customer_id_from_text
from strata.functions.text import fold
from strata.operators.joins import enrich, lookup_join, repeats
from strata.operators.keys import add_gap_free_key

DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_id", "customer_number", "first_name", "last_name",
                        "country", "marital_status", "birth_date", "create_date", "gender")
DIM_PRODUCT_COLUMNS = ("product_key", "product_id", "product_number", "product_name", "category_id",
                       "category", "subcategory", "maintenance", "product_line", "product_cost",
                       "product_start_date")
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  mode: str = "as_written") -> DataFrame:
    """The customer dimension without its surrogate key: CRM customers with ERP birth date,
    country and merged gender.

    In ``as_written`` mode the
    ERP gender never fills a CRM gap (see ``merge_gender_as_written``); in
    ``corrected`` mode the first known value wins. Pass the demographics cleaned
    in the same mode.
    """
    ci = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname",
                          "cst_marital_status", "cst_gndr", "cst_create_date")
    ca = demographics.select(F.col("cid").alias("ca_cid"), F.col("bdate").alias("ca_bdate"),
                             F.col("gen").alias("ca_gen"))
    la = locations.select(F.col("cid").alias("la_cid"), F.col("cntry").alias("la_cntry"))
    joined = enrich(ci, fold("cst_key"), (ca, fold("ca_cid")), (la, fold("la_cid")))
    merge = merge_gender_corrected if mode == "corrected" else merge_gender_as_written
    return joined.select(
        F.col("cst_id").cast("bigint").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("la_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("ca_bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
        merge("cst_gndr", "ca_gen").alias("gender"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  mode: str = "as_written") -> DataFrame:
    """Customer dimension: :func:`customer_rows` with ``customer_key``, which numbers them 1..N by customer id."""
    rows = customer_rows(customers, demographics, locations, mode)
    tie_breakers = [c for c in rows.columns if c != "customer_id"]
    return add_gap_free_key(rows, "customer_key", ["customer_id", *tie_breakers])


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension without its surrogate key: the current version of each product with its category.

    Current means the rebuilt end date is NULL (the last version of each raw key,
    even if the source ended it).
    """
    current = products.where(F.col("prd_end_dt").isNull()).select(
        "prd_id", "cat_id_2", "prd_key", "prd_nm", "prd_line", "prd_cost", "prd_start_dt")
    pc = categories.select(F.col("id").alias("pc_id"), F.col("cat").alias("pc_cat"),
                           F.col("subcat").alias("pc_subcat"), F.col("maintenance").alias("pc_maintenance"))
    joined = enrich(current, fold("cat_id_2"), (pc, fold("pc_id")))
    return joined.select(
        F.col("prd_id").cast("bigint").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id_2").alias("category_id"),
        F.col("pc_cat").alias("category"),
        F.col("pc_subcat").alias("subcategory"),
        F.col("pc_maintenance").alias("maintenance"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_start_dt").alias("product_start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: :func:`product_rows` with ``product_key``, which numbers them by start
    date, product number, product id and subcategory."""
    rows = product_rows(products, categories)
    order = ["product_start_date", "product_number", "product_id", "subcategory",
             "category", "maintenance", "product_name", "category_id", "product_line", "product_cost"]
    return add_gap_free_key(rows, "product_key", order)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               mode: str = "as_written",
               product_columns=(), customer_columns=()) -> DataFrame:
    """Sales fact: each silver order line with product and customer surrogate keys.

    Natural keys are swapped for surrogate keys by left joins (unmatched lines
    keep NULL keys; duplicated dimension rows multiply lines). The customer id
    text is converted to an integer first; a value that is neither blank nor an
    integer fails the query. ``quantity`` and ``price`` are taken from silver as
    stored, so in ``as_written`` mode they hold price and quantity respectively.

    ``product_columns`` and ``customer_columns`` name dimension attributes to
    carry along (after the fact columns); that is the star without joining the
    finished fact back to the dimensions on their surrogate keys. A dimension without
    its surrogate key gives a fact without it.
    """
    sd = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                      "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
    keys = [k for k, dim in (("product_key", products), ("customer_key", customers)) if k in dim.columns]
    pr = products.select(*[k for k in keys if k == "product_key"], F.col("product_number").alias("pr_number"),
                         *[F.col(c).alias(f"pr_{c}") for c in product_columns])
    cu = customers.select(*[k for k in keys if k == "customer_key"], F.col("customer_id").alias("cu_id"),
                          *[F.col(c).alias(f"cu_{c}") for c in customer_columns])
    product, customer = fold("sls_prd_key"), customer_id_from_text("sls_cust_id")
    if cu.columns == ["cu_id"]:
        cu = repeats(cu, "cu_id")
    with_product = lookup_join(sd, pr, product, fold("pr_number"))
    with_customer = lookup_join(with_product, cu, customer, F.col("cu_id"), counted=sd)
    return with_customer.select(
        F.col("sls_ord_num").alias("order_number"),
        *keys,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[F.col(f"cu_{c}").alias(c) for c in customer_columns],
        *[F.col(f"pr_{c}").alias(c) for c in product_columns],
    )


def star(sales: DataFrame, customers: DataFrame, products: DataFrame, mode: str = "as_written",
         customer_columns=("country", "birth_date"),
         product_columns=("category", "category_id", "subcategory", "product_number", "product_name")) -> DataFrame:
    """Fact rows with the requested dimension attributes.

    Equal to the published fact left-joined to both dimensions on their
    surrogate keys (the keys are unique, so no row is multiplied), but built in
    the same two lookups that assign the keys.
    """
    return fact_sales(sales, products, customers, mode=mode,
                      product_columns=product_columns, customer_columns=customer_columns)
