"""The stored warehouse in a later session, and the sales forecast against what happened."""

import datetime as dt

import pytest

from helpers import data_dir
from strata.plans import jobs, pipeline, reports
from strata.schemas import GOLD, SILVER


def test_later_session_reports_from_stored_tables(spark, tmp_path):
    spark.conf.set("strata.warehouse.dir", str(tmp_path))
    try:
        rows = jobs.warehouse_catalogue(spark, data_dir("odd")).collect()
        later = spark.newSession()
        later.conf.set("strata.warehouse.dir", str(tmp_path))
        w = pipeline.open_warehouse(later)
        trends = reports.report_sales_trends(w.fact_sales).count()
        for r in rows:
            if r.position == 1:
                assert later.table(f"{r.schema_name}.{r.table_name}").where(f"{r.column_name} is null").count() == r.nulls
    finally:
        spark.conf.unset("strata.warehouse.dir")
    declared = {(layer, table, f.name, i, f.dataType.simpleString()) for layer, tables in (("silver", SILVER), ("gold", GOLD))
                for table, schema in tables.items() for i, f in enumerate(schema, 1)}
    assert {tuple(r)[:5] for r in rows} == declared and len(rows) == len(declared) == 69
    assert trends > 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_repeating_last_year(spark, star, scale):
    con, first = star(scale), dt.date(2024, 1, 1)
    sold = {(c, m): float(s) for c, m, s in con.execute("""
        SELECT trim(category), date_trunc('month', order_date)::DATE, coalesce(sum(sales_amount), 0)
        FROM fact_sales LEFT JOIN dim_products USING (product_key) WHERE order_date IS NOT NULL GROUP BY ALL""").fetchall()}
    rows = jobs.forecast_category_sales(spark, data_dir(scale), first_month=first).collect()
    known = {c for c, m in sold if m < first}
    assert {(r.category, r.month) for r in rows} == {(c, dt.date(2024, m, 1)) for c in known for m in range(1, 13)}
    missed = sum(abs(r.forecast - sold.get((r.category, r.month), 0)) for r in rows)
    repeated = sum(abs(sold.get((r.category, r.month.replace(year=2023)), 0) - sold.get((r.category, r.month), 0)) for r in rows)
    assert missed < repeated
