"""Streaming ingestion equals the batch load, across a stop, a restart and a re-delivered file."""

import tempfile

from pyspark.sql import functions as F

from helpers import AS_OF, assert_same_rows, data_dir
from strata.plans.silver import silver_customers
from strata.sources.extracts import ExtractBatch, with_file_info
from strata.sources.tables import read_table
from strata.streaming import extracts as S


def arrive_in_two_parts(spark, run):
    lines = read_table(spark, data_dir("sf0.01"), "extract_lines").select("file_name", "line_no", "line")
    files = [r[0] for r in with_file_info(lines).select("file_name", "file_date").distinct()
             .orderBy("file_date", "file_name").collect()]
    base = tempfile.mkdtemp(prefix="strata-stream-")
    landing, root = base + "/landing", base + "/out"

    def land(names):
        for name in names:
            lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)

    half = len(files) // 2
    land(files[:half])
    run(landing, root, 1)                      # one file per micro-batch
    land(files[half:] + files[:1])             # the first file is delivered a second time
    run(landing, root, None)
    return lines, root


def test_ingest_equals_batch_load(spark):
    lines, root = arrive_in_two_parts(spark, lambda l, r, n: S.ingest_extracts(spark, l, r, files_per_batch=n))
    batch = ExtractBatch(lines)
    assert_same_rows(S.ingested_report(spark, root).collect(), batch.load_report().collect())
    expected = batch.typed_rows("sales_details").collect()
    assert_same_rows(S.ingested_table(spark, "crm_sales_details", root).collect(), expected)


def test_daily_totals_equal_batch_totals(spark):
    lines, root = arrive_in_two_parts(spark, lambda l, r, n: S.stream_daily_sales(spark, l, r, files_per_batch=n))
    sales = ExtractBatch(lines).typed_rows("sales_details")
    day = F.when(F.col("sls_order_dt") >= 10000101, F.try_to_date(F.col("sls_order_dt").cast("string"), "yyyyMMdd"))
    expected = (sales.where(day.isNotNull()).groupBy(day.alias("order_date"))
                .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("sls_ord_num").alias("orders"),
                     F.sum("sls_sales").cast("decimal(28,2)").alias("sales")))
    assert_same_rows(S.daily_sales_totals(spark, root).collect(), expected.collect())


def test_customer_upserts_equal_cleaning_all_lines(spark):
    lines, root = arrive_in_two_parts(spark, lambda l, r, n: S.stream_customer_upserts(spark, l, r, files_per_batch=n))
    parsed = ExtractBatch(lines).typed_rows("cust_info")
    expected = silver_customers(parsed, AS_OF)
    assert_same_rows(S.current_customers(spark, root).collect(), expected.collect())


def test_older_customer_record_never_replaces_newer(spark):
    header = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"
    # Made-up customer extract files; the older one arrives last.
    newer = [header, "1,CX1,Ann,New,M,F,2020-01-01", "2,CX2,Bob,Undated,S,M,", "3,CX3,Cy,Only,,,2021-05-05"]
    older = [header, "1,CX1,Ann,Old,S,F,2019-01-01", "2,CX2,Bob,Dated,S,M,2018-01-01", ",CX9,No,Id,M,M,2017-01-01"]
    files = {"crm/cust_info_20241201_00_000.csv": newer, "crm/cust_info_20241101_00_000.csv": older}
    lines = spark.createDataFrame([(name, i + 1, text) for name, rows in files.items() for i, text in enumerate(rows)],
                                  "file_name string, line_no bigint, line string")
    base = tempfile.mkdtemp(prefix="strata-stream-")
    landing, root = base + "/landing", base + "/out"
    for name in ["crm/cust_info_20241201_00_000.csv", "crm/cust_info_20241101_00_000.csv",
                 "crm/cust_info_20241201_00_000.csv"]:
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        S.stream_customer_upserts(spark, landing, root, buckets=4)
    got = {r["cst_id"]: (r["cst_lastname"], r["cst_create_date"]) for r in S.current_customers(spark, root).collect()}
    import datetime as dt
    assert got == {1: ("New", dt.date(2020, 1, 1)), 2: ("Dated", dt.date(2018, 1, 1)), 3: ("Only", dt.date(2021, 5, 5))}
    expected = silver_customers(ExtractBatch(lines).typed_rows("cust_info"), AS_OF)
    assert_same_rows(S.current_customers(spark, root).collect(), expected.collect())
