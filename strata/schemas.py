"""Declared schemas of the three warehouse layers.

Raw (bronze) tables hold the CRM and ERP extracts typed but otherwise untouched.
Cleaned (silver) tables add a load timestamp; two of them change shape (products
gain ``cat_id``, sales dates become real dates).  The star schema (gold) has two
dimensions and one fact.  Every column is nullable: the sources declare no keys.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(\w+)(?:\((\d+),\s*(\d+)\))?\s*(?:,|$)")

# Declared maximum text length per raw column; every other text column holds 50.
TEXT_LIMIT = 50
TEXT_LIMITS = {("crm_prd_info", "prd_nm"): 100}


def _schema(ddl: str) -> T.StructType:
    """Struct type from a flat ``name TYPE, ...`` list (no session needed)."""
    fields = []
    for name, type_name, precision, scale in _FIELD.findall(ddl):
        data_type = (T.DecimalType(int(precision), int(scale)) if type_name == "DECIMAL"
                     else _SIMPLE_TYPES[type_name])
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


RAW = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost DECIMAL(18,2), "
        "prd_line STRING, prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales DECIMAL(18,2), sls_quantity INT, "
        "sls_price DECIMAL(18,2)"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

RAW_TABLES = tuple(RAW)

SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost DECIMAL(18,2), "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_create_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales DECIMAL(18,2), sls_quantity INT, "
        "sls_price DECIMAL(18,2), dwh_create_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, dwh_create_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_create_date TIMESTAMP_NTZ"
    ),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, gender STRING, "
        "birthday DATE, create_date DATE"
    ),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "cost DECIMAL(18,2), product_line STRING, start_date DATE"
    ),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount DECIMAL(18,2), quantity INT, "
        "price DECIMAL(18,2)"
    ),
}

# Raw extract file layout: lines of comma-separated text.
EXTRACT_LINES = _schema("file_name STRING, line_no BIGINT, line STRING")

# Extract kind (taken from the file name) -> raw table it loads.
EXTRACT_KINDS = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "cust_az12": "erp_cust_az12",
    "loc_a101": "erp_loc_a101",
    "px_cat_g1v2": "erp_px_cat_g1v2",
}


def text_limit(table: str, column: str) -> int:
    """Declared maximum number of characters of a raw text column."""
    return TEXT_LIMITS.get((table, column), TEXT_LIMIT)
