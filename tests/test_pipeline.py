"""Loads replace whole tables, survive reruns and keep old tables when they fail."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from strata.plans import pipeline
from strata.sources.storage import TableStore
from strata.sources.tables import read_raw_tables, read_table


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="strata-store-"))


def test_silver_rerun_replaces_and_only_timestamp_changes(spark, store):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    first = {r["table_name"]: r["row_count"] for r in pipeline.load_silver(spark, raw, dt.datetime(2025, 1, 1), store).collect()}
    a = store.read("silver", "crm_sales_details").drop("dwh_create_date").collect()
    second = {r["table_name"]: r["row_count"] for r in pipeline.load_silver(spark, raw, dt.datetime(2025, 2, 1), store).collect()}
    stored = store.read("silver", "crm_sales_details")
    assert first == second
    assert stored.count() == raw["crm_sales_details"].count()
    assert sorted(map(str, stored.drop("dwh_create_date").collect())) == sorted(map(str, a))
    assert {r[0] for r in stored.select("dwh_create_date").distinct().collect()} == {dt.datetime(2025, 2, 1)}
    for table in ("crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert second[table] == raw[table].count()


def test_failed_silver_load_keeps_previous_tables(spark, store):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    pipeline.load_silver(spark, raw, dt.datetime(2025, 1, 1), store)
    before = {t: store.read("silver", t).count() for t in raw}
    # A made-up sales line with an impossible order date (30 February).
    bad_line = spark.createDataFrame([("SO1", "P-1", 1, 20230230, None, None, Decimal("1.00"), 1, Decimal("1.00"))],
                                     raw["crm_sales_details"].schema)
    broken = {t: df for t, df in raw.items()}
    broken["crm_sales_details"] = raw["crm_sales_details"].unionByName(bad_line)
    broken["crm_cust_info"] = raw["crm_cust_info"].limit(3)
    with pytest.raises(Exception):
        pipeline.load_silver(spark, broken, dt.datetime(2025, 3, 1), store)
    after = {t: store.read("silver", t).count() for t in raw}
    assert after == before
    assert store.read("silver", "crm_cust_info").select(F.max("dwh_create_date")).first()[0] == dt.datetime(2025, 1, 1)


def test_bronze_rerun_adds_no_duplicates(spark, store):
    lines = read_table(spark, data_dir("sf0.001"), "extract_lines")
    first = {r["table_name"]: r["row_count"] for r in pipeline.load_bronze(spark, lines, store).collect()}
    pipeline.load_bronze(spark, lines, store)
    for table, rows in first.items():
        assert store.read("bronze", table).count() == rows


def test_refresh_warehouse_runs_every_stage(spark, store):
    source = data_dir("sf0.001")
    out = pipeline.refresh_warehouse(spark, read_table(spark, source, "extract_lines"),
                                     read_raw_tables(spark, source), dt.datetime(2025, 1, 1), store).collect()
    layers = {r["layer"] for r in out}
    assert layers == {"bronze", "silver", "gold", "checks"}
    assert len([r for r in out if r["layer"] == "checks"]) == len(pipeline.CHECKS)
    assert store.read("audit", "refresh_runs").count() == 4


def test_lasting_names_follow_every_load(spark, store):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    opened = None
    for lines in (1, 5):
        sales = raw["crm_sales_details"].orderBy("sls_ord_num").limit(lines)
        pipeline.load_silver(spark, raw | {"crm_sales_details": sales}, dt.datetime(2025, 1, 1), store)
        pipeline.build_gold(spark, pipeline.stored_warehouse(spark, store, {}), store)
        shown = spark.table("gold.fact_sales").select("order_number").distinct().collect()
        assert shown == spark.table("fact_sales").select("order_number").distinct().collect()
        assert spark.newSession().table("silver.crm_sales_details").count() == lines
        opened = opened or pipeline.open_warehouse(spark, store)
    # An opened warehouse keeps to the loads it found.
    assert opened.silver_sales.count() == 1 and opened.fact_sales.select("order_number").distinct().count() == 1


def test_refresh_stops_at_the_first_failure(spark, store):
    source = data_dir("sf0.001")
    lines, raw = read_table(spark, source, "extract_lines"), read_raw_tables(spark, source)
    pipeline.refresh_warehouse(spark, lines, raw, dt.datetime(2025, 1, 1), store)
    before = {layer: store.snapshot(layer).versions for layer in ("bronze", "silver", "gold", "audit")}
    # A made-up order date (31 April) that cleaning refuses.
    broken = raw["crm_sales_details"].withColumn("sls_order_dt", F.lit(20240431))
    with pytest.raises(Exception):
        pipeline.refresh_warehouse(spark, lines, raw | {"crm_sales_details": broken}, dt.datetime(2025, 1, 1), store)
    after = {layer: store.snapshot(layer).versions for layer in before}
    assert after["bronze"] != before["bronze"] and {k: v for k, v in after.items() if k != "bronze"} == {
        k: v for k, v in before.items() if k != "bronze"}
