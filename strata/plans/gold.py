"""Star schema: customer and product dimensions and the sales fact.

Surrogate keys are gap-free numbers 1..N in a business order, assigned with
:func:`strata.operators.sequence.dense_sequence` so that no step funnels a
whole table through one task.  Fact lookups broadcast a dimension only after
checking its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import resolve_gender
from strata.functions.text import fold
from strata.operators.joins import bounded_broadcast, left_join, left_join_hot_right
from strata.operators.sequence import dense_sequence
from strata.schemas import GOLD


def match_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers left-joined to ERP demographics and locations on the customer number.

    Numbers match ignoring case and trailing spaces; leading spaces count.
    Every matching pair gives a row.  ERP rows may pile up on one number (a
    default or placeholder id), so the joins keep such a key balanced.
    """
    demo = demographics.select(F.col("cid").alias("demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("loc_cid"), "cntry")
    joined = left_join_hot_right(customers, demo, fold("cst_key"), fold("demo_cid"))
    return left_join_hot_right(joined, loc, fold("cst_key"), fold("loc_cid"))


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with ``customer_key`` numbering rows by customer id."""
    rows = match_customers(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        resolve_gender("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthday"),
        F.col("cst_create_date").alias("create_date"),
    )
    keyed = dense_sequence(rows, [F.col("customer_id").asc_nulls_first()], "customer_key")
    return keyed.select(*GOLD["dim_customers"].fieldNames())


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension of current versions with category names.

    ``product_key`` numbers rows by start date (NULL first), then by the
    product number compared in upper case without trailing spaces.
    """
    current = products.where(F.col("prd_end_dt").isNull())
    cats = bounded_broadcast(categories.select(F.col("id").alias("cat_key_id"), "cat", "subcat", "maintenance"))
    rows = left_join(current, cats, fold("cat_id"), fold("cat_key_id")).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    keyed = dense_sequence(
        rows,
        [F.col("start_date").asc_nulls_first(), fold("product_number").asc_nulls_first()],
        "product_key",
    )
    return keyed.select(*GOLD["dim_products"].fieldNames())


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               customer_columns: Sequence[str] = (), product_columns: Sequence[str] = ()) -> DataFrame:
    """Order lines with product and customer numbers swapped for surrogate keys.

    The current product version is used whatever the order date; a product with
    two current rows doubles its lines, and no match gives a NULL key.  The named
    columns of both dimensions are added after the fact's own.
    """
    prod = bounded_broadcast(products.select(fold("product_number").alias("dim_product_number"), "product_key", *product_columns))
    cust = bounded_broadcast(customers.select(F.col("customer_id").alias("dim_customer_id"), "customer_key", *customer_columns))
    joined = sales.join(prod, fold(sales["sls_prd_key"]) == prod["dim_product_number"], "left")
    joined = joined.join(cust, joined["sls_cust_id"] == cust["dim_customer_id"], "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *customer_columns,
        *product_columns,
    )


ENRICHED_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "country", "gender", "birthday"]
ENRICHED_PRODUCT_COLUMNS = ["product_number", "product_name", "category", "subcategory", "product_line", "cost"]


def fact_sales_enriched(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The fact of these cleaned order lines, every row with its customer and product attributes (NULL where it has no key).

    The lookup that finds a key also brings the attributes, so large tables are not shuffled again for them.
    """
    return fact_sales(sales, products, customers, ENRICHED_CUSTOMER_COLUMNS, ENRICHED_PRODUCT_COLUMNS)


def with_attributes(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every row of a stored fact with its customer and product attributes (NULL when the key finds nothing)."""
    cust = bounded_broadcast(customers.select(F.col("customer_key").alias("c_key"), *ENRICHED_CUSTOMER_COLUMNS))
    prod = bounded_broadcast(products.select(F.col("product_key").alias("p_key"), *ENRICHED_PRODUCT_COLUMNS))
    joined = fact.join(cust, fact["customer_key"] == cust["c_key"], "left")
    joined = joined.join(prod, joined["product_key"] == prod["p_key"], "left")
    return joined.select(*GOLD["fact_sales"].fieldNames(), *ENRICHED_CUSTOMER_COLUMNS, *ENRICHED_PRODUCT_COLUMNS)


def fact_rows_per_line(sales: DataFrame, products: DataFrame, customers: DataFrame, *keep: str) -> DataFrame:
    """For each cleaned order line, how many fact rows it produces (``fact_rows``), with the line's columns in ``keep``.

    A line yields one row per matching product row times one per matching
    customer row, and one row when a side finds no match.  Computed from key
    multiplicities, so the fact itself is not rebuilt.
    """
    per_product = products.groupBy(fold("product_number").alias("m_product")).agg(F.count(F.lit(1)).alias("np"))
    per_customer = customers.groupBy(F.col("customer_id").alias("m_customer")).agg(F.count(F.lit(1)).alias("nc"))
    joined = sales.join(bounded_broadcast(per_product), fold(sales["sls_prd_key"]) == F.col("m_product"), "left")
    joined = joined.join(bounded_broadcast(per_customer), joined["sls_cust_id"] == F.col("m_customer"), "left")
    return joined.select(*keep, (F.coalesce(F.col("np"), F.lit(1)) * F.coalesce(F.col("nc"), F.lit(1))).alias("fact_rows"))
