"""Data-quality checks on loaded tables.

Most checks return offending rows and pass when empty; the ``profile_*`` ones
list distinct values for a person to review.  They are built from a handful of
generic check shapes (repeated keys, stray spaces, value listing, range,
ordering, arithmetic and referential integrity), each a filter or a
partially-aggregated ``groupBy`` with no single-partition step.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.text import fold, has_leading_space
from strata.operators.dedup import distinct_folded
from strata.operators.joins import bounded_broadcast, fits_broadcast
from strata.schemas import GOLD, RAW, text_limit
from strata.session import reliable_checkpoint


# Generic check shapes ----------------------------------------------------------

def repeated_keys(df: DataFrame, key: str | Column, count_name: str, include_null: bool = False,
                  key_name: str | None = None) -> DataFrame:
    """Keys on more than one row (and, with ``include_null``, the NULL key on any row)."""
    k = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else "key")
    counts = df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if include_null:
        cond = cond | F.col(name).isNull()
    return counts.where(cond)


def leading_spaces(df: DataFrame, columns: Sequence[str], trailing: bool = False) -> DataFrame:
    """Rows where any of ``columns`` starts with a space (trailing spaces fire only with ``trailing``)."""
    return df.where(any_leading_space(columns, trailing))


def any_leading_space(columns: Sequence[str], trailing: bool = False) -> Column:
    cond = None
    for c in columns:
        hit = F.coalesce(has_leading_space(c, trailing), F.lit(False))
        cond = hit if cond is None else cond | hit
    return cond


def profile_values(df: DataFrame, column: str, sort: bool = False) -> DataFrame:
    """Distinct values, equal ones ignoring case and trailing spaces counting as one."""
    out = distinct_folded(df, column, fold(column))
    return out.orderBy(fold(column).asc_nulls_first()) if sort else out


# Checks on the cleaned layer ---------------------------------------------------

def check_customer_pk(customers: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated (``cst_id, row_count``)."""
    return repeated_keys(customers, "cst_id", "row_count", include_null=True)


def check_customer_key_spaces(customers: DataFrame) -> DataFrame:
    return leading_spaces(customers, ["cst_key"]).select("cst_key")


def profile_marital_status(customers: DataFrame) -> DataFrame:
    return profile_values(customers, "cst_marital_status")


def check_product_pk(products: DataFrame) -> DataFrame:
    return repeated_keys(products, "prd_id", "row_count", include_null=True)


def check_product_name_spaces(products: DataFrame) -> DataFrame:
    return leading_spaces(products, ["prd_nm"]).select("prd_nm")


def check_product_cost(products: DataFrame) -> DataFrame:
    return products.where(_bad_cost()).select("prd_cost")


def _bad_cost() -> Column:
    return (F.col("prd_cost") < 0) | F.col("prd_cost").isNull()


def profile_product_line(products: DataFrame) -> DataFrame:
    return profile_values(products, "prd_line")


def check_product_date_order(products: DataFrame) -> DataFrame:
    return products.where(_ends_before_start())


def _ends_before_start() -> Column:
    return F.col("prd_end_dt") < F.col("prd_start_dt")


def check_raw_due_date(raw_sales: DataFrame, bounds: tuple[int, int] = C.DUE_DATE_RANGE) -> DataFrame:
    """Raw due dates that cannot be a ``yyyymmdd`` date between the bounds; 0 shows as NULL."""
    d = F.col("sls_due_dt")
    bad = (d <= 0) | (F.length(d.cast("string")) != 8) | (d > bounds[1]) | (d < bounds[0])
    return raw_sales.where(bad).select(F.nullif(d, F.lit(0)).alias("sls_due_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    return sales.where(_ordered_too_late())


def _ordered_too_late() -> Column:
    o = F.col("sls_order_dt")
    return (o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt"))


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) triples that disagree or hold missing or non-positive values."""
    return (sales.where(_inconsistent_amounts()).select(*_AMOUNTS).distinct()
            .orderBy(*[F.col(c).asc_nulls_first() for c in _AMOUNTS]))


_AMOUNTS = ("sls_sales", "sls_quantity", "sls_price")


def _inconsistent_amounts() -> Column:
    s, q, p = map(F.col, _AMOUNTS)
    return (s != q * p) | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)


def check_birthdate_range(demographics: DataFrame, as_of: _dt.datetime,
                          earliest: _dt.date = C.EARLIEST_PLAUSIBLE_BIRTHDATE) -> DataFrame:
    b = F.col("bdate")
    return demographics.where((b < F.lit(earliest)) | (b > F.lit(as_of.date()))).select("bdate").distinct()


def profile_gender(demographics: DataFrame) -> DataFrame:
    return profile_values(demographics, "gen")


def profile_country(locations: DataFrame) -> DataFrame:
    return profile_values(locations, "cntry", sort=True)


def check_category_spaces(categories: DataFrame) -> DataFrame:
    return leading_spaces(categories, ["cat", "subcat", "maintenance"])


def profile_maintenance(categories: DataFrame) -> DataFrame:
    return profile_values(categories, "maintenance")


def check_product_category_orphans(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current versions whose category id matches no category row (NULL never matches)."""
    ids = bounded_broadcast(categories.select(fold("id").alias("cat_key")).where(F.col("cat_key").isNotNull()).distinct())
    current = products.where(F.col("prd_end_dt").isNull()).withColumn("__k", fold("cat_id"))
    return current.join(ids, current["__k"] == ids["cat_key"], "left_anti").select("prd_id", "cat_id", "prd_key")


def offending_rows_by_table() -> dict[str, dict[str, Column]]:
    """Per cleaned table, the checks that look at each row by itself, as aggregates that count their result rows in one pass."""
    return {
        "silver_customers": {"check_customer_key_spaces": F.count_if(any_leading_space(["cst_key"]))},
        "silver_products": {
            "check_product_name_spaces": F.count_if(any_leading_space(["prd_nm"])),
            "check_product_cost": F.count_if(_bad_cost()),
            "check_product_date_order": F.count_if(_ends_before_start()),
        },
        "silver_sales": {
            "check_sales_date_order": F.count_if(_ordered_too_late()),
            "check_sales_consistency": F.count_distinct(F.when(_inconsistent_amounts(), F.struct(*_AMOUNTS))),
        },
    }


# Checks on the star schema -----------------------------------------------------

def check_customer_key_unique(customers: DataFrame) -> DataFrame:
    return repeated_keys(customers, "customer_key", "duplicate_count")


def check_product_key_unique(products: DataFrame) -> DataFrame:
    return repeated_keys(products, "product_key", "duplicate_count")


def check_customer_id_unique(customers: DataFrame) -> DataFrame:
    """Customer ids on several dimension rows because ERP data matched more than once."""
    return repeated_keys(customers, "customer_id", "duplicate_count")


def check_product_number_unique(products: DataFrame) -> DataFrame:
    """Product numbers (folded) with several current rows, which multiply their sales lines."""
    return (products.groupBy(fold("product_number").alias("__k"))
            .agg(F.min("product_number").alias("product_number"), F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1)
            .select("product_number", "duplicate_count"))


def check_fact_date_order(fact: DataFrame) -> DataFrame:
    """Fact rows ordered after their shipping or due date (comparisons with NULL do not fire)."""
    o = F.col("order_date")
    return fact.where((o > F.col("shipping_date")) | (o > F.col("due_date")))


def check_fact_orphans(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key finds no dimension row, with both dimensions attached.

    Only the keys are compared with the dimensions; the few rows that lack one are then joined whole.
    Keys of a dimension that can be broadcast are looked up row by row.  For a larger one, the distinct keys
    are compared first in a pass of their own, so that the fact is not shuffled.
    """
    rows, orphan = fact, F.lit(False)
    for key, dimension in (("customer_key", customers), ("product_key", products)):
        if fits_broadcast(dimension):
            known = dimension.select(F.col(key).alias(f"__known_{key}")).distinct()
            fact = fact.join(F.broadcast(known), F.col(key) == F.col(f"__known_{key}"), "left")
            lacks_row = F.col(f"__known_{key}").isNull()
        else:
            used = rows.select(F.col(key).alias(f"__lost_{key}")).where(F.col(f"__lost_{key}").isNotNull()).distinct()
            lost = reliable_checkpoint(used.join(dimension.select(key), F.col(f"__lost_{key}") == F.col(key), "left_anti"))
            fact = fact.join(bounded_broadcast(lost), F.col(key) == F.col(f"__lost_{key}"), "left")
            lacks_row = F.col(f"__lost_{key}").isNotNull()
        orphan = orphan | F.col(key).isNull() | lacks_row
    fact = fact.where(orphan).select(*GOLD["fact_sales"].fieldNames())
    cust = customers.withColumnRenamed("customer_key", "dim_customer_key")
    prod = products.withColumnRenamed("product_key", "dim_product_key")
    joined = (fact.join(bounded_broadcast(cust), fact["customer_key"] == cust["dim_customer_key"], "left")
              .join(bounded_broadcast(prod), F.col("product_key") == prod["dim_product_key"], "left"))
    return (joined.where(F.col("dim_customer_key").isNull() | F.col("dim_product_key").isNull())
            .select(*GOLD["fact_sales"].fieldNames(), "dim_customer_key",
                    *GOLD["dim_customers"].fieldNames()[1:], "dim_product_key",
                    *GOLD["dim_products"].fieldNames()[1:]))


# Raw-layer audits --------------------------------------------------------------

def check_text_lengths(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and text column, the rows longer than the declared length (only columns with any)."""
    parts = []
    for table, df in raw.items():
        text_cols = [f.name for f in RAW[table].fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        counts = df.agg(*[F.count_if(F.length(c) > text_limit(table, c)).alias(c) for c in text_cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("over_long")) for c in text_cols])).alias("r"))
        parts.append(stacked.select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("over_long") > 0)


CODED_COLUMNS = [
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
]


def profile_raw_code_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Row count of every exact raw value of each coded column (NULL is one value)."""
    parts = [raw[t].groupBy(F.col(c).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "raw_value", "row_count")
             for t, c in CODED_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
