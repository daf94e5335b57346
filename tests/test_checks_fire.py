"""Checks that are empty on a clean warehouse do fire on planted problems."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import AS_OF, data_dir
from strata.plans import pipeline, quality
from strata.plans.warehouse import Warehouse
from strata.sources.tables import read_raw


def test_customer_pk_fires_on_raw_customers(spark):
    raw = read_raw(spark, data_dir("sf0.01"), "crm_cust_info")
    rows = quality.check_customer_pk(raw).collect()
    assert any(r["cst_id"] is None for r in rows)
    assert any(r["row_count"] > 1 for r in rows)


def test_key_uniqueness_checks_fire_on_planted_repeats(spark):
    w = Warehouse(spark, data_dir("sf0.001"))
    customers = w.dim_customers
    doubled = customers.unionByName(customers.limit(2))
    assert quality.check_customer_key_unique(customers).count() == 0
    assert quality.check_customer_key_unique(doubled).count() == 2
    products = w.dim_products
    assert quality.check_product_key_unique(products.unionByName(products.limit(1))).count() == 1


def test_customer_id_unique_fires_for_prefixed_and_bare_erp_ids(spark):
    # A made-up customer whose ERP id appears with and without the NAS prefix.
    customers = spark.createDataFrame(
        [(1, "CU1", "A", "B", "M", "M", dt.date(2020, 1, 1))],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date")
    demographics = spark.createDataFrame([("NASCU1", dt.date(1980, 1, 1), "M"), ("CU1", None, None)],
                                         "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("CU-1", "DE")], "cid string, cntry string")
    w = Warehouse(spark, "", raw={"crm_cust_info": customers, "erp_cust_az12": demographics,
                                   "erp_loc_a101": locations})
    dim = w.dim_customers
    assert sorted(r["customer_key"] for r in dim.collect()) == [1, 2]
    assert quality.check_customer_key_unique(dim).count() == 0
    assert [tuple(r) for r in quality.check_customer_id_unique(dim).collect()] == [(1, 2)]


def test_product_changing_category_doubles_its_sales(spark):
    # Made-up product X sold once, with two current versions under different categories.
    products = spark.createDataFrame(
        [(1, "AA-01-X", "x", None, "M", dt.datetime(2020, 1, 1), None),
         (2, "BB-02-X", "x", None, "M", dt.datetime(2020, 1, 1), None)],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost decimal(18,2), prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    categories = spark.createDataFrame([("AA_01", "A", "a", "Yes")], "id string, cat string, subcat string, maintenance string")
    sales = spark.createDataFrame([("SO1", "x ", 5, 20240101, 20240105, 20240110, None, 1, None)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
                                  "sls_ship_dt int, sls_due_dt int, sls_sales decimal(18,2), sls_quantity int, "
                                  "sls_price decimal(18,2)")
    customers = spark.createDataFrame([], "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                          "cst_marital_status string, cst_gndr string, cst_create_date date")
    w = Warehouse(spark, "", raw={"crm_prd_info": products, "erp_px_cat_g1v2": categories,
                                   "crm_sales_details": sales, "crm_cust_info": customers,
                                   "erp_cust_az12": spark.createDataFrame([], "cid string, bdate date, gen string"),
                                   "erp_loc_a101": spark.createDataFrame([], "cid string, cntry string")})
    assert w.dim_products.count() == 2
    assert [tuple(r) for r in quality.check_product_number_unique(w.dim_products).collect()] == [("X", 2)]
    fact = w.fact_sales.collect()
    assert len(fact) == 2 and all(r["customer_key"] is None for r in fact)
    assert quality.check_fact_orphans(w.fact_sales, w.dim_customers, w.dim_products).count() == 2
    assert quality.check_product_category_orphans(w.silver_products, w.silver_categories).select(
        F.col("cat_id")).collect()[0][0] == "BB_02"


def test_quality_report_counts_what_the_checks_find(spark):
    w = Warehouse(spark, data_dir("sf0.001"), AS_OF)

    def with_planted(table, rows, **values):
        """The table with copies of its first rows in which some columns are spoilt on purpose."""
        spoilt = table.limit(rows)
        for name, value in values.items():
            spoilt = spoilt.withColumn(name, F.lit(value).cast(table.schema[name].dataType))
        return table.unionByName(spoilt)

    before = {name: df.count() for name, df in pipeline.run_checks(w).items()}
    w.adopt({
        "silver_customers": with_planted(w.silver_customers, 2, cst_key=" made up"),
        "silver_products": with_planted(w.silver_products, 3, prd_nm=" made up", prd_cost=None,
                                        prd_start_dt=dt.date(2021, 1, 2), prd_end_dt=dt.date(2021, 1, 1)),
        # The same wrong amounts twice are one finding.
        "silver_sales": with_planted(w.silver_sales, 2, sls_order_dt=dt.date(2024, 2, 1), sls_due_dt=dt.date(2024, 1, 1),
                                     sls_sales=None, sls_quantity=70707, sls_price=None),
    })
    report = {r["check_name"]: (r["offending_rows"], r["passed"]) for r in pipeline.quality_report(w).collect()}
    found = {name: df.count() for name, df in pipeline.run_checks(w).items()}
    assert report == {name: (n, n == 0) for name, n in found.items()} and set(report) == set(pipeline.CHECKS)
    planted = {"check_customer_key_spaces": 2, "check_product_name_spaces": 3, "check_product_cost": 3, "check_product_date_order": 3,
               "check_sales_date_order": 2, "check_sales_consistency": 1}
    assert {name: found[name] - before[name] for name in planted} == planted
