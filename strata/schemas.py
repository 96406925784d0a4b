"""Table specifications and code mappings of the warehouse.

Bronze tables keep the source extracts' columns and types. Silver tables add a
load stamp, split the product key and turn integer dates into dates. Gold objects
are derived and have no stored spec here.
"""

from __future__ import annotations

from pyspark.sql import types as T

INPUT_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

STRING, LONG, INT = T.StringType(), T.LongType(), T.IntegerType()
DATE, TS_NTZ = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _struct(
        ("cst_id", LONG), ("cst_key", STRING), ("cst_firstname", STRING), ("cst_lastname", STRING),
        ("cst_marital_status", STRING), ("cst_gndr", STRING), ("cst_create_date", DATE),
    ),
    "crm_prd_info": _struct(
        ("prd_id", LONG), ("prd_key", STRING), ("prd_nm", STRING), ("prd_cost", INT),
        ("prd_line", STRING), ("prd_start_dt", TS_NTZ), ("prd_end_dt", TS_NTZ),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", STRING), ("sls_prd_key", STRING), ("sls_cust_id", STRING),
        ("sls_order_dt", INT), ("sls_ship_dt", INT), ("sls_due_dt", INT),
        ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT),
    ),
    "erp_cust_az12": _struct(("cid", STRING), ("bdate", DATE), ("gen", STRING)),
    "erp_loc_a101": _struct(("cid", STRING), ("cntry", STRING)),
    "erp_px_cat_g1v2": _struct(("id", STRING), ("cat", STRING), ("subcat", STRING), ("maintenance", STRING)),
}

LOAD_STAMP = "dwh_create_date"

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": _struct(*[(f.name, f.dataType) for f in BRONZE_SCHEMAS["crm_cust_info"]], (LOAD_STAMP, TS_NTZ)),
    "crm_prd_info": _struct(
        ("prd_id", LONG), ("cat_id", STRING), ("cat_id_2", STRING), ("prd_key", STRING), ("prd_nm", STRING),
        ("prd_cost", INT), ("prd_line", STRING), ("prd_start_dt", DATE), ("prd_end_dt", DATE), (LOAD_STAMP, TS_NTZ),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", STRING), ("sls_prd_key", STRING), ("sls_cust_id", STRING),
        ("sls_order_dt", DATE), ("sls_ship_dt", DATE), ("sls_due_dt", DATE),
        ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT), (LOAD_STAMP, TS_NTZ),
    ),
    "erp_cust_az12": _struct(("cid", STRING), ("bdate", DATE), ("gen", STRING), (LOAD_STAMP, TS_NTZ)),
    "erp_loc_a101": _struct(("cid", STRING), ("cntry", STRING), (LOAD_STAMP, TS_NTZ)),
    "erp_px_cat_g1v2": _struct(*[(f.name, f.dataType) for f in BRONZE_SCHEMAS["erp_px_cat_g1v2"]],
                               (LOAD_STAMP, TS_NTZ)),
}

# Longest text value a bronze column accepts (the source columns are 50-character text).
MAX_TEXT_LENGTH = 50

# Fallback for any code that maps to nothing.
NOT_AVAILABLE = "n/a"

# Customer marital status codes -> words.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# Gender codes -> words (CRM customers and ERP demographics).
GENDER = {"F": "Female", "M": "Male"}

# Spelled-out ERP genders, recognised only in corrected mode.
GENDER_SPELLED = {"FEMALE": "Female", "MALE": "Male"}

# Product line codes -> words.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country codes -> standard country names.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# The three files of a customer delivery and their columns, in field order.
DELIVERY_FILES: dict[str, str] = {
    "crm/cust_info.csv": "crm_cust_info",
    "erp/CUST_AZ12.csv": "erp_cust_az12",
    "erp/LOC_A101.csv": "erp_loc_a101",
}

GOLD_OBJECTS = ("dim_customers", "dim_products", "fact_sales")
