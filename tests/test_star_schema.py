"""The star schema and two reports on a few rows (made up for the tests), with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans import gold, reports
from strata.sources.storage import TableStore

D = dt.date


@pytest.fixture(scope="module")
def dims(spark):
    customers = spark.createDataFrame(
        [(7, "CX7", "Ann", "Lee", "Married", "Unknown", D(2020, 1, 1)), (3, "CX3", "Bo", "Ray", "Single", "Male", None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, "
        "cst_create_date date")
    demographics = spark.createDataFrame([("cx7", D(1980, 2, 3), "Female"), ("CX3", None, "Female")], "cid string, bdate date, gen string")
    locations = spark.createDataFrame([("CX7 ", "Germany")], "cid string, cntry string")
    products = spark.createDataFrame(
        [(1, "A_B", "P1", "Old", "5", "Road", D(2019, 1, 1), D(2019, 12, 31)), (2, "A_B", "P1", "New", "6", "Road", D(2020, 1, 1), None),
         (3, "Z_Z", "P2", "Odd", "2", "Road", D(2018, 1, 1), None)],
        "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost string, prd_line string, prd_start_dt date, prd_end_dt date"
    ).selectExpr("* except (prd_cost)", "cast(prd_cost as decimal(18,2)) prd_cost")
    categories = spark.createDataFrame([("A_B", "Bikes", "Road Bikes", "Yes")], "id string, cat string, subcat string, maintenance string")
    return gold.dim_customers(customers, demographics, locations), gold.dim_products(products, categories)


def test_customers_are_numbered_by_id_with_erp_details(dims):
    rows = {r.customer_key: r for r in dims[0].collect()}
    assert [(k, rows[k].customer_id, rows[k].country, rows[k].gender, rows[k].birthday) for k in sorted(rows)] == [
        (1, 3, None, "Male", None), (2, 7, "Germany", "Female", D(1980, 2, 3))]


def test_only_current_products_numbered_by_start(dims):
    rows = sorted((r.product_key, r.product_number, r.product_name, r.category) for r in dims[1].collect())
    assert rows == [(1, "P2", "Odd", None), (2, "P1", "New", "Bikes")]


def fact(spark, *lines):
    return spark.createDataFrame([(o, p, c, d, Decimal(s), q) for o, p, c, d, s, q in lines],
                                 "order_number string, product_key long, customer_key long, order_date date, sales_amount decimal(18,2), quantity int")


def test_margin_keeps_unknown_products_apart(spark, dims):
    lines = fact(spark, ("O1", 1, 1, D(2024, 5, 1), "22", 1), ("O2", None, 1, D(2024, 5, 2), "100", 1))
    rows = {(r.category, r.known_product): (r.sales, r.cost, r.margin)
            for r in reports.report_category_margin_by_month(lines, dims[1]).collect()}
    assert rows == {(None, True): (22, 2, 20), (None, False): (100, None, None)}


def test_category_share_without_sales(spark, dims):
    rows = reports.category_share_of_sales(fact(spark, ("O1", 1, 1, D(2024, 5, 1), "0", 1)), dims[1]).collect()
    assert [(r.sales, r.share) for r in rows] == [(0, None)]


def test_interrupted_load_leaves_the_layer_as_it_was(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace_all("gold", {"a": spark.range(1), "b": spark.range(1)})
    broken = spark.range(5).selectExpr("assert_true(id < 3) as id")
    with pytest.raises(Exception):
        store.replace_all("gold", {"a": spark.range(2), "b": broken})
    assert (store.read("gold", "a").count(), store.read("gold", "b").count()) == (1, 1)


def test_readers_of_a_layer_see_one_load(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def load(n):
        store.replace_all("gold", {"a": spark.range(n), "b": spark.range(n)})
    load(1)
    reader = store.snapshot("gold")
    rows = [reader.read("a").count()]
    load(2)
    assert rows + [reader.read("b").count()] == [1, 1]
    store.publish("gold")
    both = "SELECT (SELECT count(*) FROM gold.a), (SELECT count(*) FROM gold.b)"
    assert tuple(spark.sql(both).first()) == (2, 2)
    load(3)
    assert tuple(spark.sql(both).first()) == (2, 2)
    # The names change with the one view that says which load they show, not with the tables' own views.
    spark.sql(f"CREATE OR REPLACE VIEW gold.current_load AS SELECT '{store.snapshot('gold').versions['a']}' AS a, "
              f"'{store.snapshot('gold').versions['b']}' AS b")
    assert tuple(spark.sql(both).first()) == (3, 3)
    assert "PartitionFilters: [isnotnull(load" in spark.table("gold.a")._jdf.queryExecution().toString()
