"""What customers are likely to do next, learnt from their cleaned order lines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import fold
from strata.operators.joins import bounded_broadcast
from strata.operators.sequence import dense_sequence

WINDOW_DAYS = 90
#: How many customers' worth of evidence a wider group's share counts for in a narrower one.
PRIOR_CUSTOMERS = 30


def _known_lines(sales: DataFrame) -> DataFrame:
    return sales.where("sls_cust_id is not null and sls_order_dt is not null")


def _ordering_habits(sales: DataFrame, first_day: _dt.date) -> DataFrame:
    """Per customer with orders before ``first_day``: whether one was in the last window (``recent``), how often and how
    lately they ordered, by class, and whether they ``returned`` in the window that begins with it."""
    day, start = F.col("sls_order_dt"), F.lit(first_day)
    before, age = day < start, F.datediff(start, day)
    habits = sales.where(day < F.date_add(start, WINDOW_DAYS)).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.min(F.when(before, age)).alias("last"),
        F.count_if(before & (age <= 4 * WINDOW_DAYS)).alias("lines_last_year"),
        F.count_if(before).alias("lines"),
        F.max(~before).alias("returned"))
    several = lambda n: F.least(F.floor(F.log2(n + 1)), F.lit(8))
    return habits.where("last is not null").select(
        "customer_id", "returned", (F.col("last") <= WINDOW_DAYS).alias("recent"),
        several(F.col("lines")).alias("often"), several(F.col("lines_last_year")).alias("lately"))


def _share(returned: Column, of: Column, prior: Column) -> Column:
    return (returned + PRIOR_CUSTOMERS * prior) / (of + PRIOR_CUSTOMERS)


def predict_returning_customers(sales: DataFrame, first_day: _dt.date) -> DataFrame:
    """``customer_id``, ``chance``: how likely each past customer is to order in the 90 days from ``first_day``.

    It is the share of customers with the same habits who returned one year earlier, when the season was the same.
    Groups of few customers lean on wider ones.  Without any customers then, the chance is a half.
    """
    sales = _known_lines(sales).where(F.col("sls_order_dt") < F.lit(first_day))
    year_before = first_day - _dt.timedelta(days=365) if (first_day.month, first_day.day) == (2, 29) else first_day.replace(year=first_day.year - 1)
    earlier = _ordering_habits(sales, year_before)

    def shares(by: list[str], name: str) -> DataFrame:
        return earlier.groupBy(*by).agg(F.count_if("returned").alias(f"{name}_returned"), F.count("*").alias(f"{name}_all"))

    found = _ordering_habits(sales, first_day)
    # A handful of rows each: classes, not customers.
    for by, name in ((["recent"], "wide"), (["recent", "often"], "middle"), (["recent", "often", "lately"], "narrow")):
        found = found.join(F.broadcast(shares(by, name)), by, "left")
    wide = F.coalesce(F.col("wide_returned") / F.col("wide_all"), F.lit(0.5))
    middle = _share(F.coalesce("middle_returned", F.lit(0)), F.coalesce("middle_all", F.lit(0)), wide)
    narrow = _share(F.coalesce("narrow_returned", F.lit(0)), F.coalesce("narrow_all", F.lit(0)), middle)
    return found.select("customer_id", narrow.alias("chance"))


def recommend_products(sales: DataFrame, first_day: _dt.date, offers: int = 10) -> DataFrame:
    """``customer_id``, ``product_number``, ``position``: the most bought products that each customer has not bought yet.

    Only lines ordered before ``first_day`` count.  Products are numbered by how many customers bought them, so a customer's
    offers are the smallest numbers missing among their own: nobody is paired with all products.
    """
    product = fold("sls_prd_key")
    bought = _known_lines(sales).where((F.col("sls_order_dt") < F.lit(first_day)) & product.isNotNull()).select(
        F.col("sls_cust_id").alias("customer_id"), product.alias("product_number")).distinct()
    buyers = bought.groupBy("product_number").agg(F.count("*").alias("buyers"))
    ranked = dense_sequence(buyers, [F.col("buyers").desc(), F.col("product_number")], "rank").select("product_number", F.col("rank").cast("int").alias("rank"))
    products = ranked.count()
    own = bought.join(bounded_broadcast(ranked), "product_number").groupBy("customer_id").agg(F.collect_set("rank").alias("own"))
    # Among so many best products, at least ``offers`` are new to the customer, if there are as many.
    best = F.least(F.size("own") + offers, F.lit(products))
    offered = own.where(F.size("own") < products).select("customer_id", F.posexplode(F.slice(F.array_except(
        F.sequence(F.lit(1), best), "own"), 1, offers)).alias("at", "rank"))
    return offered.join(bounded_broadcast(ranked), "rank").select("customer_id", "product_number", (F.col("at") + 1).alias("position"))
