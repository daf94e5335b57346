"""Operators against brute-force versions on small built rows, hot keys and repeats included."""

import random

import pandas as pd
from pyspark.sql import functions as F

from strata.operators.dedup import latest_record
from strata.operators.joins import possible_matches
from strata.operators.sequence import dense_sequence, next_in_order
from strata.operators.sketches import approx_distinct, frequent_values


def skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if i % 3 == 0 else rng.randint(2, 200)        # one key holds a third of the rows
        val = None if i % 17 == 0 else rng.randint(0, 20)     # NULLs and many ties
        rows.append((key, val, "x" if i % 2 else None))
    rows += [(1, 5, "x")] * 50                                # exact repeats of one row
    return rows


def test_dense_sequence_is_gap_free_and_ordered(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "k long, v long, s string")
    out = dense_sequence(df, ["k", "v"], "seq", num_partitions=7).toPandas()
    assert sorted(out["seq"]) == list(range(1, len(rows) + 1))
    ordered = out.sort_values("seq")
    keys = list(zip(ordered["k"], ordered["v"].fillna(-1), ordered["s"].fillna("")))
    assert keys == sorted(keys)


def test_dense_sequence_does_not_depend_on_partitioning(spark):
    rows = skewed_rows(500)
    a = dense_sequence(spark.createDataFrame(rows, "k long, v long, s string").repartition(3), ["k"], "seq", 4)
    b = dense_sequence(spark.createDataFrame(rows, "k long, v long, s string").repartition(11), ["k"], "seq", 9)
    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in r)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_next_in_order_matches_lead(spark):
    rows = [(k, v, i) for i, (k, v, _) in enumerate(skewed_rows(800))]
    rows += [(None, 3, 10_000), (None, 1, 10_001)]           # NULL group
    df = spark.createDataFrame(rows, "k long, v long, id long")
    got = next_in_order(df, ["k"], [F.col("v").asc_nulls_first(), F.col("id").asc_nulls_first()], "v", "nxt")
    pdf = pd.DataFrame(rows, columns=["k", "v", "id"])
    pdf["kk"] = pdf["k"].fillna(-999)
    pdf = pdf.sort_values(["kk", "v", "id"], na_position="first")
    pdf["nxt"] = pdf.groupby("kk")["v"].shift(-1)
    expected = {r.id: (None if pd.isna(r.nxt) else int(r.nxt)) for r in pdf.itertuples()}
    assert {r["id"]: r["nxt"] for r in got.collect()} == expected


def test_latest_record(spark):
    import datetime as dt
    d = dt.date
    rows = [(1, d(2020, 1, 1), "a"), (1, d(2021, 1, 1), "b"), (1, None, "z"),
            (2, None, "y"), (2, None, "x"), (None, d(2022, 1, 1), "n")]
    df = spark.createDataFrame(rows, "id long, dt date, v string")
    got = {r["id"]: (r["dt"], r["v"]) for r in latest_record(df, ["id"], ["dt"]).collect()}
    assert got == {1: (d(2021, 1, 1), "b"), 2: (None, "y"), None: (d(2022, 1, 1), "n")}


def test_approx_distinct_small_groups_exact_and_large_within_bound(spark):
    rows = [("small", i % 37) for i in range(500)] + [("big", i) for i in range(20_000)] + [("big", None)]
    df = spark.createDataFrame(rows, "g string, c long")
    got = {r["g"]: (r["lines"], r["n"]) for r in approx_distinct(df, ["g"], "c", "n").collect()}
    assert got["small"] == (500, 37)
    assert got["big"][0] == 20_001
    assert abs(got["big"][1] - 20_000) <= 0.05 * 20_000


def test_frequent_values(spark):
    rows = [("HOT",)] * 300 + [("hot ",)] * 10 + [(f"k{i}",) for i in range(670)] + [(None,)] * 20
    df = spark.createDataFrame(rows, "p string")
    got = {r["p"]: (r["lines"], round(r["share"], 4)) for r in
           frequent_values(df, F.upper(F.rtrim("p")), "p", 0.01).collect()}
    assert got == {"HOT": (310, 0.31), None: (20, 0.02)}


def test_rank_in_group_matches_rank(spark):
    from strata.operators.sequence import rank_in_group
    rng = random.Random(3)
    rows = [(("A" if i % 3 else None) if i % 5 else "B", rng.choice([None, 1, 2, 2, 3, 5]), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    got = {r["id"]: r["rk"] for r in rank_in_group(df, ["g"], "v", "rk").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"])
    pdf["gg"] = pdf["g"].fillna("~")
    pdf["rk"] = pdf.groupby("gg")["v"].rank(method="min", ascending=False, na_option="bottom").astype(int)
    assert got == dict(zip(pdf["id"], pdf["rk"]))


def test_left_join_hot_right_equals_left_join(spark):
    from strata.operators.joins import left_join_hot_right
    left = spark.createDataFrame([(1, "A"), (2, "b "), (3, "C"), (4, None), (5, "A")], "id long, k string")
    hot = [("a", i) for i in range(500)]                     # one key holds most right rows
    right = spark.createDataFrame(hot + [("B", 1), ("Z", 2), (None, 3)], "rk string, v long")
    fold = lambda c: F.upper(F.rtrim(c))
    got = left_join_hot_right(left, right, fold(F.col("k")), fold(F.col("rk"))).collect()
    expected = left.join(right, fold(left["k"]) == fold(right["rk"]), "left").collect()
    norm = lambda rows: sorted((r["id"], r["k"] or "", r["rk"] or "", -1 if r["v"] is None else r["v"]) for r in rows)
    assert norm(got) == norm(expected)


def test_possible_matches_keep_all_matches_and_few_others(spark, tmp_path):
    spark.range(0, 40_000, 20).selectExpr("id AS k").union(spark.sql("SELECT cast(NULL AS bigint)")).write.parquet(str(tmp_path / "keys"))
    keys = spark.read.parquet(str(tmp_path / "keys"))
    rows = spark.range(40_000).selectExpr("nullif(id, 7) AS k", "id AS v")
    assert possible_matches(rows, "k", keys).count() == 2_000
    found = possible_matches(rows, "k", keys, row_limit=100)
    assert found.columns == ["k", "v"] and found.where("k % 20 = 0").count() == 2_000 and found.count() < 2_000 + 0.1 * 38_000
