"""Large dimensions: the wide table and the orphan check look each dimension up no more often than needed."""

import datetime as dt

from strata.plans import gold, quality

SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
         "sls_sales decimal(18,2), sls_quantity int, sls_price decimal(18,2)")


def star(spark):
    """Made-up lines: whole, without customer, without product."""
    day = dt.date(2024, 5, 1)
    sales = spark.createDataFrame([(f"SO{i}", p, c, day, day, day, None, 1, None) for i, (p, c) in enumerate([("P1", 7), ("p1 ", 8), ("P2", 7)])], SALES)
    customers = spark.createDataFrame([(1, 7, "C7")], "customer_key long, customer_id long, customer_number string")
    products = spark.createDataFrame([(1, 70, "P1"), (2, 71, "P1")], "product_key long, product_id long, product_number string")
    for schema, names in ((gold.GOLD["dim_customers"], "customers"), (gold.GOLD["dim_products"], "products")):
        frame = {"customers": customers, "products": products}[names]
        frame = frame.selectExpr(*[f"cast({f.name if f.name in frame.columns else 'null'} as {f.dataType.simpleString()}) {f.name}" for f in schema])
        customers, products = (frame, products) if names == "customers" else (customers, frame)
    return sales, products, customers


def test_attributes_come_with_the_keys(spark):
    sales, products, customers = star(spark)
    wide = gold.fact_sales_enriched(sales, products, customers)
    stored = gold.with_attributes(gold.fact_sales(sales, products, customers), customers, products)
    assert wide.columns == stored.columns and sorted(map(str, wide.collect())) == sorted(map(str, stored.collect())) and wide.count() == 5
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 2


def test_orphans_have_no_key_or_a_lost_one(spark):
    sales, products, customers = star(spark)
    fact = gold.fact_sales(sales, products, customers)
    checked = quality.check_fact_orphans(fact, customers, products)
    # Rows are judged by their own keys before they are joined with whole dimensions.
    assert "isnull(customer_key#" in checked._jdf.queryExecution().optimizedPlan().toString()
    found = checked.collect()
    assert sorted((r.order_number, r.dim_customer_key, r.dim_product_key) for r in found if r.order_number == "SO2") == [("SO2", 1, None)]
    assert len(found) == 3
    lost = quality.check_fact_orphans(fact, customers, products.where("product_key = 1")).collect()
    assert sorted((r.order_number, r.product_key, r.dim_product_key) for r in lost) == [("SO0", 2, None), ("SO1", 1, 1), ("SO1", 2, None), ("SO2", None, None)]


def test_orphan_check_reads_the_fact_once_if_dimensions_are_small(spark, monkeypatch):
    sales, products, customers = star(spark)
    # Made-up damage: a customer stored twice, a dimension row without a key, and a lost product.
    customers = customers.union(customers).union(customers.selectExpr("cast(null as bigint)", *customers.columns[1:]))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    stored = gold.fact_sales(sales, products, customers)
    fact, rows = stored.mapInPandas(counted, stored.schema), stored.count()
    found = sorted(map(str, quality.check_fact_orphans(fact, customers, products.where("product_key = 1")).collect()))
    assert read.value == rows and found
    # Dimensions too large to broadcast give the same rows.
    monkeypatch.setattr(quality, "fits_broadcast", lambda dimension: False)
    assert sorted(map(str, quality.check_fact_orphans(fact, customers, products.where("product_key = 1")).collect())) == found
