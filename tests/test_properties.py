"""Property tests on random small inputs, ties and NULLs included, against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import data_dir
from strata.operators.dedup import latest_record
from strata.operators.sequence import dense_sequence
from strata.plans.warehouse import Warehouse

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 4)),
              st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 5))),
              st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a"]))),
    min_size=0, max_size=40)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _key(v):
    return (v is not None, v if v is not None else 0)


@SLOW
@given(ROWS)
def test_latest_record_is_the_largest_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k long, d date, s string")
    got = sorted((tuple(r) for r in latest_record(df, ["k"], ["d"]).collect()), key=lambda r: _key(r[0]))
    best = {}
    for k, d, s in rows:
        cand = (_key(d), _key(s))
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (k, d, s))
    assert got == sorted((v[1] for v in best.values()), key=lambda r: _key(r[0]))


@SLOW
@given(ROWS)
def test_dense_sequence_numbers_in_order(spark, rows):
    df = spark.createDataFrame(rows, "k long, d date, s string")
    out = dense_sequence(df, ["k", "d"], "n", num_partitions=3).collect()
    assert sorted(r["n"] for r in out) == list(range(1, len(rows) + 1))
    ordered = [tuple(r)[:3] for r in sorted(out, key=lambda r: r["n"])]
    assert ordered == sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def test_silver_sales_invariants(spark):
    sales = Warehouse(spark, data_dir("odd")).silver_sales
    q, p, s = F.col("sls_quantity"), F.col("sls_price"), F.col("sls_sales")
    assert sales.where(q.isNotNull() & (s != (q * p).cast("decimal(18,2)"))).count() == 0
    assert sales.where(p < 0).count() == 0
    assert sales.count() == spark.read.parquet(data_dir("odd") + "/crm_sales_details.parquet").count()
