"""Analytical reports over the cleaned layer and the star schema.

All are ``groupBy().agg()`` shapes with map-side partial aggregation.  Windows
are applied only after aggregation, over bounded inputs (months, categories or
the products of one category), never over raw fact rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleanse import int_to_date, recompute_sales, repair_price
from strata.functions.text import fold
from strata.operators.joins import bounded_broadcast
from strata.operators.sequence import rank_in_group
from strata.operators.sketches import approx_distinct, approx_quantiles, frequent_values
from strata.plans.gold import fact_rows_per_line
from strata.session import reliable_checkpoint, shuffle_partitions


def _month(c: str):
    return F.trunc(F.col(c), "month")


def order_totals(sales: DataFrame) -> DataFrame:
    """Per order number: lines, units, sales, first order date, last ship date, customers."""
    return (sales.where(F.col("sls_ord_num").isNotNull())
            .groupBy("sls_ord_num")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sls_quantity").cast("bigint").alias("units"),
                 F.sum("sls_sales").alias("sales"),
                 F.min("sls_order_dt").alias("order_date"),
                 F.max("sls_ship_dt").alias("last_ship_date"),
                 F.count_distinct("sls_cust_id").alias("customers")))


RECONCILE_COLUMNS = ["raw_lines", "silver_lines", "fact_rows", "no_product", "no_customer", "multiplied_lines"]


def _metrics(df: DataFrame, **aggregates) -> DataFrame:
    """One (metric, value) row per named aggregate, all computed in one pass over ``df``."""
    row = df.agg(*[agg.alias(name) for name, agg in aggregates.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in aggregates])
    return row.select(F.explode(pairs).alias("m")).select("m.*")


def reconcile_sales_counts(raw_sales: DataFrame, sales: DataFrame, fact: DataFrame,
                           fact_per_line: DataFrame) -> DataFrame:
    """Line counts through raw, cleaned and fact layers, each layer read once.

    ``fact_per_line`` holds one row per cleaned line occurrence with the number
    of fact rows it produced (column ``fact_rows``).
    """
    metrics = (_metrics(raw_sales, raw_lines=F.count(F.lit(1)))
               .unionByName(_metrics(sales, silver_lines=F.count(F.lit(1))))
               .unionByName(_metrics(fact, fact_rows=F.count(F.lit(1)),
                                     no_product=F.count_if(F.col("product_key").isNull()),
                                     no_customer=F.count_if(F.col("customer_key").isNull())))
               .unionByName(_metrics(fact_per_line, multiplied_lines=F.count_if(F.col("fact_rows") > 1))))
    return metrics.groupBy().pivot("metric", RECONCILE_COLUMNS).agg(F.first("value")).select(*RECONCILE_COLUMNS)


def new_customers_by_month(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers created per month (NULL month for NULL dates) and how many of them ever ordered."""
    buyers = sales.select(F.col("sls_cust_id").alias("buyer_id")).where(F.col("buyer_id").isNotNull()).distinct()
    flagged = customers.join(buyers, customers["cst_id"] == buyers["buyer_id"], "left")
    return (flagged.groupBy(_month("cst_create_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers"),
                 F.count("buyer_id").alias("buyers")))


def customer_match_rates(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """How many customers find ERP demographics and countries, and how many ERP rows find no customer.

    Per source, both sides are first reduced to row counts per folded customer
    number; one outer join of those counts (NULL numbers never match) gives every
    figure in a single aggregate.
    """
    cust = customers.groupBy(fold("cst_key").alias("c_k")).agg(F.count(F.lit(1)).alias("c"))
    out = None
    for source, erp in (("demographics", demographics), ("locations", locations)):
        per_key = erp.groupBy(fold("cid").alias("e_k")).agg(F.count(F.lit(1)).alias("m"))
        joined = cust.join(per_key, cust["c_k"] == per_key["e_k"], "full_outer")
        row = joined.select(
            F.lit(source).alias("source"),
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce(F.sum(F.when(F.col("m") >= 1, F.col("c"))), F.lit(0)).cast("bigint").alias("matched_customers"),
            F.coalesce(F.sum(F.when(F.col("m") >= 2, F.col("c"))), F.lit(0)).cast("bigint").alias("multi_matched_customers"),
            F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("erp_rows"),
            F.coalesce(F.sum(F.when(F.col("c").isNull(), F.col("m"))), F.lit(0)).cast("bigint").alias("unmatched_erp_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def report_customer_behavior(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with sales: orders, units, sales, first and last order date."""
    per_key = (fact.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key")
               .agg(F.count_distinct("order_number").alias("orders"),
                    F.sum("quantity").cast("bigint").alias("units"),
                    F.sum("sales_amount").alias("sales"),
                    F.min("order_date").alias("first_order_date"),
                    F.max("order_date").alias("last_order_date")))
    dim = customers.select(F.col("customer_key").alias("dim_key"), "customer_id")
    return (per_key.join(dim, per_key["customer_key"] == dim["dim_key"], "inner")
            .select("customer_key", "customer_id", "orders", "units", "sales",
                    "first_order_date", "last_order_date"))


def report_product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product with sales: units, sales, margin over current cost, rank of sales in its category."""
    per_key = (fact.where(F.col("product_key").isNotNull())
               .groupBy("product_key")
               .agg(F.sum("quantity").cast("bigint").alias("units"),
                    F.sum("sales_amount").alias("sales")))
    dim = bounded_broadcast(products.select(F.col("product_key").alias("dim_key"), "product_number", "category", "cost"))
    rows = per_key.join(dim, per_key["product_key"] == dim["dim_key"], "inner").select(
        "product_key", "product_number", "category", "units", "sales",
        (F.col("sales") - F.col("units") * F.col("cost")).cast("decimal(38,2)").alias("margin"))
    return rank_in_group(rows, ["category"], "sales", "category_rank")


def monthly_sales(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(_month("order_date").alias("month"))
            .agg(F.sum("sales_amount").alias("sales"),
                 F.count_distinct("order_number").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units")))


def report_sales_trends(fact: DataFrame) -> DataFrame:
    """Monthly sales with running total and change from the preceding calendar month."""
    monthly = monthly_sales(fact)
    # One row per month: a global window here is bounded by the calendar.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("month")
    previous = F.when(F.lag("month").over(earlier) == F.add_months("month", -1), F.lag("sales").over(earlier))
    return (monthly.withColumn("prev_sales", previous)
            .select("month", "sales", "orders", "units",
                    F.sum("sales").over(running).cast("decimal(38,2)").alias("running_sales"),
                    (F.col("sales") - F.col("prev_sales")).cast("decimal(38,2)").alias("change_from_previous")))


def sales_by_country_category(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales and line count per (customer country, product category), NULL a value of its own."""
    cust = bounded_broadcast(customers.select(F.col("customer_key").alias("c_key"), "country"))
    prod = bounded_broadcast(products.select(F.col("product_key").alias("p_key"), "category"))
    joined = (fact.join(cust, fact["customer_key"] == cust["c_key"], "left")
              .join(prod, F.col("product_key") == prod["p_key"], "left"))
    return (joined.groupBy("country", "category")
            .agg(F.sum("sales_amount").alias("sales"), F.count(F.lit(1)).alias("lines")))


def category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    prod = bounded_broadcast(products.select(F.col("product_key").alias("p_key"), "category"))
    joined = fact.join(prod, fact["product_key"] == prod["p_key"], "left")
    return joined.groupBy("category").agg(F.sum("sales_amount").alias("sales"))


def category_share_of_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales and its share of all sales; no share if all sales add up to zero."""
    # One row per category (bounded by the category table): the total is a
    # window over those rows, so the fact is aggregated once.
    everything = Window.partitionBy()
    return category_sales(fact, products).select(
        "category", "sales",
        F.try_divide(F.col("sales").cast("double"), F.sum(F.col("sales").cast("double")).over(everything)).alias("share"))


def top_products_by_revenue(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest sales, ties by smaller product key."""
    per_key = (fact.where(F.col("product_key").isNotNull())
               .groupBy("product_key").agg(F.sum("sales_amount").alias("sales"))
               .where(F.col("sales").isNotNull()))
    top = per_key.orderBy(F.col("sales").desc(), F.col("product_key").asc()).limit(k)
    dim = products.select(F.col("product_key").alias("dim_key"), "product_number", "product_name")
    ranked = top.withColumn("sales_rank", F.row_number().over(
        Window.orderBy(F.col("sales").desc(), F.col("product_key").asc())))
    return (ranked.join(dim, ranked["product_key"] == dim["dim_key"], "left")
            .select("sales_rank", "product_key", "product_number", "product_name", "sales"))


def product_yearly_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and year: sales, the product's mean yearly sales and the previous year's sales."""
    dim = bounded_broadcast(products.select(F.col("product_key").alias("dim_key"), "product_number"))
    yearly = (fact.where(F.col("order_date").isNotNull())
              .join(dim, fact["product_key"] == dim["dim_key"], "inner")
              .groupBy("product_key", F.year("order_date").alias("order_year"))
              .agg(F.first("product_number").alias("product_number"),
                   F.sum("sales_amount").alias("sales")))
    # A product has one row per year here, so its window stays small.
    product, years = Window.partitionBy("product_key"), Window.partitionBy("product_key").orderBy("order_year")
    out = (yearly.withColumn("avg_sales", F.avg(F.col("sales").cast("double")).over(product))
           .withColumn("previous_sales", F.when(F.lag("order_year").over(years) == F.col("order_year") - 1,
                                                F.lag("sales").over(years))))
    return out.select(
        "product_key", "order_year", "product_number", "sales", "avg_sales",
        (F.col("sales").cast("double") - F.col("avg_sales")).alias("diff_from_avg"),
        "previous_sales",
        (F.col("sales") - F.col("previous_sales")).cast("decimal(29,2)").alias("diff_from_previous"))


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Distinct customer ids per country (NULL and Unknown are separate groups)."""
    return (customers.select("country", "customer_id").distinct()
            .groupBy("country").agg(F.count("customer_id").alias("customers")))


def shipping_delay_by_month(sales: DataFrame) -> DataFrame:
    """Per order month: mean and max days to ship, and lines shipped after their due date."""
    days = F.datediff(F.col("sls_ship_dt"), F.col("sls_order_dt"))
    return (sales.where(F.col("sls_order_dt").isNotNull())
            .groupBy(_month("sls_order_dt").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(days).alias("avg_ship_days"),
                 F.max(days).alias("max_ship_days"),
                 F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("shipped_late")))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them are active each later month."""
    active = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", _month("order_date").alias("month")).distinct())
    # A customer has one row per month here, and a cohort one per later month, so both windows stay small.
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    counts = (joined.groupBy("cohort_month",
                             F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def approx_customers_per_month(fact: DataFrame) -> DataFrame:
    """Per order month: exact line count and estimated distinct buying customers."""
    months = fact.where(F.col("order_date").isNotNull()).select(_month("order_date").alias("month"), "customer_key")
    return approx_distinct(months, ["month"], "customer_key", "customers")


def approx_sales_quantiles_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: line count and approximate median and 90th percentile of line sales."""
    prod = bounded_broadcast(products.select(F.col("product_key").alias("p_key"), "category"))
    joined = fact.join(prod, fact["product_key"] == prod["p_key"], "left")
    return approx_quantiles(joined, ["category"], "sales_amount", {"p50": 0.5, "p90": 0.9})


def heavy_hitter_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product keys (case and trailing spaces ignored) on at least ``min_share`` of all lines."""
    out = frequent_values(sales, fold("sls_prd_key"), "sls_prd_key", min_share)
    return out.select(F.col("sls_prd_key").alias("product_key"), "lines", "share")


def report_category_margin_by_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per order month and product category: lines, units, sales, cost at current
    product cost, and margin (sales minus cost).  Lines without an order date are
    left out.  ``known_product`` tells lines whose product is in the dimension from
    those without one, which have no category, cost or margin."""
    prod = bounded_broadcast(products.select(F.col("product_key").alias("p_key"), "category", "cost"))
    joined = (fact.where(F.col("order_date").isNotNull())
              .join(prod, fact["product_key"] == prod["p_key"], "left"))
    line_cost = (F.col("quantity") * F.col("cost")).cast("decimal(38,2)")
    out = (joined.groupBy(_month("order_date").alias("month"), "category", F.col("p_key").isNotNull().alias("known_product"))
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum("quantity").cast("bigint").alias("units"),
                F.sum("sales_amount").alias("sales"),
                F.sum(line_cost).cast("decimal(38,2)").alias("cost")))
    return out.select("month", "category", "known_product", "lines", "units", "sales", "cost",
                      (F.col("sales") - F.col("cost")).cast("decimal(38,2)").alias("margin"))


AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(birthday: str, as_of) -> "F.Column":
    """Age in completed years at ``as_of``, in bands of ten years; NULL birthday gives ``Unknown``."""
    b, today = F.col(birthday), as_of.date()
    before_birthday = (F.month(b) > today.month) | ((F.month(b) == today.month) & (F.dayofmonth(b) > today.day))
    age = F.lit(today.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    out = F.when(F.col(birthday).isNull(), F.lit("Unknown"))
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit("65 and over"))


def report_customer_segments(fact: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Per customer segment (country, gender, age band at ``as_of``): dimension rows,
    customers who bought, distinct orders and sales."""
    segments = customers.select("customer_key", "country", "gender",
                                age_band("birthday", as_of).alias("age_band"))
    seg = bounded_broadcast(segments.withColumnRenamed("customer_key", "c_key"))
    # Distinct counts multiply their input, so they get orders instead of lines.
    orders = fact.groupBy("customer_key", "order_number").agg(F.sum("sales_amount").alias("sales_amount"))
    bought = (orders.join(seg, orders["customer_key"] == seg["c_key"], "inner")
              .groupBy("country", "gender", "age_band")
              .agg(F.count_distinct("customer_key").alias("buyers"),
                   F.count_distinct("order_number").alias("orders"),
                   F.sum("sales_amount").cast(orders.schema["sales_amount"].dataType).alias("sales")))
    sizes = segments.groupBy("country", "gender", "age_band").agg(F.count(F.lit(1)).alias("customers"))
    keys = ["country", "gender", "age_band"]
    b = bought.select(*[F.col(k).alias(f"b_{k}") for k in keys], "buyers", "orders", "sales")
    joined = sizes.join(b, [sizes[k].eqNullSafe(b[f"b_{k}"]) for k in keys], "left")
    return joined.select(*keys, "customers",
                         F.coalesce("buyers", F.lit(0)).alias("buyers"),
                         F.coalesce("orders", F.lit(0)).alias("orders"), "sales")


def report_repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per order month: buying customers, how many of them had ordered in an
    earlier month, and that share.  Fact rows without customer or date are left out."""
    active = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_key", _month("order_date").alias("month")).distinct())
    flagged = active.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_key")))
    return (flagged.groupBy("month")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.col("month") > F.col("first_month")).alias("repeat_buyers"))
            .select("month", "buyers", "repeat_buyers",
                    (F.col("repeat_buyers") / F.col("buyers")).alias("repeat_share")))


# Products of one order that a task pairs with all others of it at a time.
BASKET_PART = 1000


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products found in one order: orders with both and with each, and ``lift``,
    how much more often they meet than if customers chose at random.

    Every pair within an order is part of the result, and pairs are counted before
    they are shuffled.  Lines are brought together by order once; an order with very
    many products is then paired in parts by several tasks.
    """
    baskets = reliable_checkpoint(
        sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        .groupBy("sls_ord_num").agg(F.collect_set(fold("sls_prd_key")).alias("products")))
    all_orders = baskets.count()
    large = F.size("products") > BASKET_PART
    parts = (baskets.where(large)
             .select("*", F.explode(F.sequence(F.lit(1), F.size("products"), F.lit(BASKET_PART))).alias("first"))
             .repartition(shuffle_partitions(sales.sparkSession), "sls_ord_num", "first")
             .select("products", F.slice("products", F.col("first"), BASKET_PART).alias("part")))
    pairs = (baskets.where(~large).select("products", F.col("products").alias("part")).union(parts)
             .select("products", F.explode("part").alias("product_a"))
             .select("product_a", F.explode("products").alias("product_b")).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = reliable_checkpoint(baskets.select(F.explode("products").alias("product"))
                               .groupBy("product").agg(F.count(F.lit(1)).alias("orders")))
    for side in "ab":
        orders = sold.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(bounded_broadcast(orders), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(all_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def forecast_category_sales(fact: DataFrame, products: DataFrame, first_month: _dt.date, history_months: int = 48) -> DataFrame:
    """Expected sales per category for the twelve months from ``first_month``, from sales ordered before it.

    A straight line is fitted to each category's monthly sales of the last
    ``history_months`` (months without sales count as zero, but not those before
    the first sale).  Under two years of history tell no trend, so their mean is used.
    """
    prod = bounded_broadcast(products.select(F.col("product_key").alias("p_key"), F.trim("category").alias("category")))
    month = F.months_between(_month("order_date"), F.lit(first_month)).cast("int")  # -1 is the last month known
    monthly = (fact.where(F.col("order_date") < F.lit(first_month)).join(prod, fact["product_key"] == prod["p_key"], "left")
               .groupBy("category", month.alias("t")).agg(F.coalesce(F.sum("sales_amount").cast("double"), F.lit(0.0)).alias("sales")))
    recent = F.when(F.col("t") >= -history_months, F.col("sales")).otherwise(0.0)
    sums = monthly.groupBy("category").agg(F.least(-F.min("t"), F.lit(history_months)).alias("n"),
                                           F.sum(recent).alias("y"), F.sum(recent * F.col("t")).alias("ty"))
    # Least squares over t = -n .. -1, whose mean and squares are known.
    n, middle, level = F.col("n"), -(F.col("n") + 1) / 2, F.col("y") / F.col("n")
    slope = F.when(n >= 24, (F.col("ty") - middle * F.col("y")) / (n * (n * n - 1) / 12)).otherwise(0.0)
    ahead = sums.select("category", level.alias("level"), slope.alias("slope"), middle.alias("middle"),
                        F.explode(F.sequence(F.lit(0), F.lit(11))).alias("t"))
    return ahead.select("category", F.add_months(F.lit(first_month), F.col("t")).alias("month"),
                        F.greatest(F.lit(0.0), F.col("level") + F.col("slope") * (F.col("t") - F.col("middle"))).alias("forecast"))


def report_late_extract_lines(batch, days: int = 14) -> DataFrame:
    """Per accepted sales extract file: lines loaded, lines whose order date is more
    than ``days`` days before the file date, and the largest such delay in days.
    ``batch`` is a parsed :class:`~strata.sources.extracts.ExtractBatch`; lines
    without a usable order date count as loaded but never as late."""
    from strata.functions.cleanse import int_to_date

    files = bounded_broadcast(batch.audit.select(F.col("file_name").alias("a_file"), "file_date"))
    rows = batch.typed_rows("sales_details", with_position=True)
    delay = F.datediff(F.col("file_date"), int_to_date("sls_order_dt", strict=False))
    return (rows.join(files, rows["file_name"] == files["a_file"])
            .groupBy("file_name", "file_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(delay > days).alias("late_lines"),
                 F.max(delay).alias("max_days_late")))


def explain_revenue_changes(raw_sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """How the amounts that the CRM sent become the star schema's: per kind of repair, lines and amounts at each step.

    Every raw line has one cause, the first that applies.  ``star_schema_sales`` also has what lines
    matched by several dimension rows add.
    """
    amount = recompute_sales("sls_quantity", repair_price("sls_price", "sls_sales"))
    lines = raw_sales.select("sls_prd_key", "sls_cust_id", "sls_quantity", "sls_price", F.col("sls_sales").alias("raw"), amount.alias("cleaned"))
    cause = (F.when(F.col("sls_quantity").isNull(), "quantity missing")
             .when(F.col("sls_price").isNull() | (F.col("sls_price") == 0), "price missing")
             .when(F.col("raw").isNull(), "amount missing")
             .when(F.col("raw") != F.col("cleaned"), "amount corrected")
             .otherwise("unchanged"))
    matched = fact_rows_per_line(lines.withColumn("cause", cause), products, customers, "cause", "raw", "cleaned")

    def total(value, name: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)").alias(name)

    return matched.groupBy("cause").agg(F.count("*").alias("lines"), total(F.col("raw"), "raw_sales"), total(F.col("cleaned"), "cleaned_sales"),
                                        total(F.col("cleaned") * F.col("fact_rows"), "star_schema_sales"))


def star_schema_totals(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row on the star schema's size, its sales and the sales lines that still lack their customer or product."""
    sizes = [df.agg(F.count("*").alias(name)) for df, name in ((customers, "customers"), (products, "products"))]
    sales = fact.agg(F.count("*").alias("sales_lines"), F.sum("sales_amount").cast("decimal(28,2)").alias("sales"),
                     F.count_if(F.col("customer_key").isNull()).alias("no_customer"), F.count_if(F.col("product_key").isNull()).alias("no_product"))
    # Each side is a single row.
    return sizes[0].join(sizes[1]).join(sales).select("customers", "products", "sales_lines", "sales", "no_customer", "no_product")
