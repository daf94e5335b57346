"""Daily deliveries: which delivery of a file counts, and the warehouse after late and corrected files."""

import datetime as dt

from pyspark.sql import functions as F

from strata.sources.storage import TableStore
from strata.streaming import deliveries

SCHEMA = "delivered_on date, file_name string, line_no long, line string"


def delivery(day, name, *lines):
    return [(dt.date(2024, 12, day), name, i, line) for i, line in enumerate(("header", *lines), 1)]


def test_each_file_counts_once_and_late_customers_are_found(spark, tmp_path):
    # Made-up extract lines; the third day corrects a file that was refused on the second.
    sale = "SO{},AB-CD-EF-1,7,20241201,20241203,20241205,{},1,{}"
    sales, more, customers = (f"crm/{n}_00_000.csv" for n in ("sales_details_20241202", "sales_details_20241203", "cust_info_20241204"))
    days = {
        2: delivery(2, sales, sale.format(1, 10, 10), "too,short") * 2,
        3: delivery(3, more, *["broken"] * 11, sale.format(9, 90, 90)) + delivery(3, sales, sale.format(8, 80, 80)),
        4: delivery(4, more, sale.format(2, 20, 20)) + delivery(4, customers, "7,CX7,Ann,Berg,M,F,2024-01-01"),
        5: delivery(5, more, sale.format(3, 30, 30)),
    }
    landing, root, store = str(tmp_path / "landing"), str(tmp_path / "out"), TableStore(spark, str(tmp_path / "store"))
    for part in ((2, 3), (4, 5)):
        rows = [row for day in part for row in days[day]]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        deliveries.load_deliveries(spark, landing, root, store)
    fact = store.read("gold", "fact_sales").join(store.read("gold", "dim_customers"), "customer_key", "left")
    assert sorted(map(tuple, fact.select("order_number", "customer_id").collect())) == [("SO1", 7), ("SO2", 7)]
    rejected = deliveries.rejected_deliveries(spark, root).groupBy("delivered_on", "file_failed").agg(F.count("*")).collect()
    assert sorted(map(tuple, rejected)) == [(dt.date(2024, 12, 2), False, 1), (dt.date(2024, 12, 3), True, 11)]
