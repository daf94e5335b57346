"""Cleaned layer: one function per raw table, raw DataFrame in, cleaned DataFrame out.

Every output column is computed in a single ``select`` from the raw columns, so
each rule sees the raw input even where the output reuses the input's name (the
price rule must see the raw amount, not the recomputed one).  Only customers and
products need a shuffle (one record per customer; the next version's start per
product); sales and the ERP tables are pure projections.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.text import fold, trim_spaces
from strata.operators.dedup import latest_record
from strata.operators.sequence import next_in_order


def load_timestamp(as_of: _dt.datetime) -> Column:
    """``dwh_create_date``: the run's timestamp, without time zone."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("dwh_create_date")


def silver_customers(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One current record per customer id, names trimmed, codes spelled out.

    Rows without an id are dropped before deduplication; the latest creation
    date wins and a NULL date loses to any date.
    """
    current = latest_record(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], ["cst_create_date"])
    return current.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        load_timestamp(as_of),
    )


def silver_products(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Product versions with the category id split off and derived end dates.

    A version ends the day before the next version of the same raw key (case
    and trailing spaces ignored) starts; the last version has no end.  The raw
    end date is ignored.  Versions are ordered by raw start (NULL first), then
    by id and the other raw columns.
    """
    with_next = next_in_order(
        raw,
        group=[fold("prd_key")],
        order=[F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()],
        value="prd_start_dt",
        name="__next_start",
    )
    return with_next.select(
        "prd_id",
        C.category_id_from_key("prd_key").alias("cat_id"),
        C.product_number_from_key("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_value("prd_cost", 0).alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("__next_start").cast("date"), 1).alias("prd_end_dt"),
        load_timestamp(as_of),
    )


def silver_sales(raw: DataFrame, as_of: _dt.datetime, strict_dates: bool = True) -> DataFrame:
    """Order lines with real dates, repaired prices and recomputed amounts; no row dropped."""
    price = C.repair_price("sls_price", "sls_sales")
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.int_to_date("sls_order_dt", strict=strict_dates).alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt", strict=strict_dates).alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt", strict=strict_dates).alias("sls_due_dt"),
        C.recompute_sales("sls_quantity", price).alias("sls_sales"),
        "sls_quantity",
        price.alias("sls_price"),
        load_timestamp(as_of),
    )


def silver_demographics(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """ERP demographics: id prefix removed, impossible birth dates nulled, genders spelled out."""
    return raw.select(
        C.strip_id_prefix("cid").alias("cid"),
        C.bound_date("bdate", C.EARLIEST_BIRTHDATE, as_of.date()).alias("bdate"),
        C.normalize_erp_gender("gen").alias("gen"),
        load_timestamp(as_of),
    )


def silver_locations(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """ERP countries: hyphens removed from ids, country synonyms standardised."""
    return raw.select(
        C.strip_char("cid", "-").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
        load_timestamp(as_of),
    )


def silver_categories(raw: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Product categories copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", load_timestamp(as_of))


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}
