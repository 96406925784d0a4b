"""Silver table builders: clean and conform each bronze table.

Each builder is a pure DataFrame -> DataFrame function. Customers keep the
newest row per id; products get their version end dates rebuilt; sales, the
largest table, are cleaned by projections alone, with no shuffle at all.

Two modes exist. ``as_written`` reproduces the published warehouse rules exactly,
including two of its mistakes (sales quantity and price are stored swapped, a
zero price erases sales; spelled-out ERP genders become n/a). ``corrected``
fixes those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.amounts import repair_price, repair_sales
from strata.functions.codes import map_codes, standardize_country
from strata.functions.dates import add_int_dates, as_of_literal, null_future
from strata.functions.ids import strip_prefix, strip_separator
from strata.functions.text import fold
from strata.operators.cleaning import fill_defaults, split_key, trim_columns
from strata.operators.windows import close_versions, keep_latest
from strata.schemas import GENDER, GENDER_SPELLED, LOAD_STAMP, MARITAL_STATUS, PRODUCT_LINE

MODES = ("as_written", "corrected")


def load_stamp(loaded_at: dt.datetime | None = None) -> Column:
    """The ``dwh_create_date`` value: one load time shared by every row of a run."""
    return F.lit((loaded_at or dt.datetime.now()).isoformat(sep=" ")).cast("timestamp_ntz").alias(LOAD_STAMP)


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")


def clean_customers(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Newest row per customer id, names trimmed, marital status and gender as words.

    Codes ignore trailing spaces and case but not leading spaces (``' S'`` is n/a).
    """
    return describe_customers(keep_latest(bronze, "cst_id", "cst_create_date")).select("*", load_stamp(loaded_at))


def describe_customers(bronze: DataFrame) -> DataFrame:
    """Customer rows with names trimmed and codes as words, each row by itself."""
    return trim_columns(bronze, ["cst_firstname", "cst_lastname"]).select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        F.col("cst_key"),
        F.col("cst_firstname"),
        F.col("cst_lastname"),
        map_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        map_codes("cst_gndr", GENDER).alias("cst_gndr"),
        F.col("cst_create_date"),
    )


def clean_products(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Product versions with split keys, product lines as words, cost defaulted to 0
    and end dates rebuilt from the next version's start (source end dates ignored).

    Column layout follows the published warehouse layout: ``cat_id`` holds the whole raw
    key, ``cat_id_2`` the category id and ``prd_key`` the product number.
    """
    versions = close_versions(bronze, fold("prd_key"), "prd_start_dt", ["prd_id"], "_end")
    versions = fill_defaults(split_key(versions, "prd_key", "_category", "_number"), {"prd_cost": 0})
    return versions.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        F.col("prd_key").alias("cat_id"),
        F.col("_category").alias("cat_id_2"),
        F.col("_number").alias("prd_key"),
        F.col("prd_nm"),
        F.col("prd_cost").cast("int").alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE, trim=True).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        load_stamp(loaded_at),
    )


def clean_sales(bronze: DataFrame, mode: str = "as_written", loaded_at: dt.datetime | None = None,
                on_invalid: str = "error", keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with dates converted and price and sales repaired, with no shuffle.

    ``keep`` names further columns of ``bronze`` to carry along.

    Price and sales are repaired in one projection from the raw values; dates
    are converted by :func:`add_int_dates` on top of it.

    ``as_written`` stores the repaired price in ``sls_quantity`` and the raw
    quantity in ``sls_price``, as the published warehouse does. ``corrected`` keeps
    both in their own columns and treats a zero price as missing.
    """
    _check_mode(mode)
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    if mode == "corrected":
        p = F.nullif(p, F.lit(0))
    new_price = repair_price(s, q, p).cast("int")
    new_sales = repair_sales(s, q, p).cast("int")
    if mode == "as_written":
        quantity_out, price_out = new_price, q
    else:
        quantity_out, price_out = q, new_price
    repaired = bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        new_sales.alias("sls_sales"),
        quantity_out.cast("int").alias("sls_quantity"),
        price_out.cast("int").alias("sls_price"), *keep,
    )
    dated = add_int_dates(repaired, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], on_invalid)
    return dated.select("*", load_stamp(loaded_at))


def clean_demographics(bronze: DataFrame, as_of=None, mode: str = "as_written",
                       loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP demographics: NAS prefix removed, future birth dates blanked, gender as words."""
    _check_mode(mode)
    genders = dict(GENDER)
    if mode == "corrected":
        genders.update(GENDER_SPELLED)
    return bronze.select(
        strip_prefix("cid").alias("cid"),
        null_future("bdate", as_of_literal(as_of)).alias("bdate"),
        map_codes("gen", genders, trim=True).alias("gen"),
        load_stamp(loaded_at),
    )


def clean_locations(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """ERP locations: dashes removed from ids, countries standardised."""
    return bronze.select(
        strip_separator("cid").alias("cid"),
        standardize_country("cntry").alias("cntry"),
        load_stamp(loaded_at),
    )


def clean_categories(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The category lookup, copied unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_stamp(loaded_at))


def build_silver(bronze: dict[str, DataFrame], as_of=None, mode: str = "as_written",
                 loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables (one shared load time)."""
    loaded_at = loaded_at or dt.datetime.now()
    return {
        "crm_cust_info": clean_customers(bronze["crm_cust_info"], loaded_at),
        "crm_prd_info": clean_products(bronze["crm_prd_info"], loaded_at),
        "crm_sales_details": clean_sales(bronze["crm_sales_details"], mode, loaded_at),
        "erp_cust_az12": clean_demographics(bronze["erp_cust_az12"], as_of, mode, loaded_at),
        "erp_loc_a101": clean_locations(bronze["erp_loc_a101"], loaded_at),
        "erp_px_cat_g1v2": clean_categories(bronze["erp_px_cat_g1v2"], loaded_at),
    }
