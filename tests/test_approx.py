"""Approximate queries against exact brute-force values within their stated bounds."""

import pytest

from helpers import data_dir
from strata.plans import jobs



@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_per_month_within_five_percent(spark, star, scale):
    source = data_dir(scale)
    truth = {m: (lines, n) for m, lines, n in star(scale).execute("""
        SELECT date_trunc('month', order_date)::DATE, count(*), count(DISTINCT customer_key)
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""").fetchall()}
    got = {r["month"]: (r["lines"], r["customers"]) for r in jobs.approx_customers_per_month(spark, source).collect()}
    assert got.keys() == truth.keys()
    for month, (lines, n) in truth.items():
        assert got[month][0] == lines
        if n <= 100:
            assert got[month][1] == n
        else:
            assert abs(got[month][1] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_quantiles_rank_error_within_one_percent(spark, star, scale):
    source = data_dir(scale)
    values = {}
    for category, amount in star(scale).execute("""
            SELECT p.category, f.sales_amount FROM fact_sales f LEFT JOIN dim_products p
            ON f.product_key = p.product_key WHERE f.sales_amount IS NOT NULL""").fetchall():
        values.setdefault(category, []).append(amount)
    got = jobs.approx_sales_quantiles_by_category(spark, source).collect()
    assert {r["category"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["category"]])
        n = len(vals)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            # Some rank between those of the first and last copy of v is within 1% of q.
            assert below / n <= q + 0.01 and at_or_below / n >= q - 0.01
            assert v in vals
