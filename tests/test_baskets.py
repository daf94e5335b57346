"""Products bought together: every order counts each of its products once, however its lines are spread."""

from itertools import combinations

import pytest

from strata.plans import reports

# Made-up lines: repeated products, other spellings, missing numbers, an order of one product.
LINES = [("SO1", "B"), ("SO1", "a "), ("SO1", "A"), ("SO1", "C"), ("SO1", "C"), ("SO2", "A"), ("SO2", "b"), ("SO3", "C"),
         ("so3", "C"), ("SO4", None), (None, "A"), (None, "B"), ("SO5", ""), ("SO5", "C")]


@pytest.mark.parametrize("part", [1, 2, 1000])
def test_every_pair_of_an_order_counts_once(spark, monkeypatch, part):
    monkeypatch.setattr(reports, "BASKET_PART", part)
    sales = spark.createDataFrame(LINES, "sls_ord_num string, sls_prd_key string").repartition(4)
    orders = {}
    for order, product in LINES:
        if order is not None and product is not None:
            orders.setdefault(order, set()).add(product.rstrip(" ").upper())
    count = lambda *products: sum(set(products) <= basket for basket in orders.values())
    expected = {(a, b, count(a, b), count(a), count(b), count(a, b) * len(orders) / (count(a) * count(b)))
                for a, b in combinations(sorted(set().union(*orders.values())), 2) if count(a, b)}
    found = reports.products_bought_together(sales)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_pairs_need_no_join_of_lines(spark):
    sales = spark.createDataFrame(LINES, "sls_ord_num string, sls_prd_key string")
    plan = reports.products_bought_together(sales)._jdf.queryExecution().optimizedPlan().toString()
    # Only the number of orders of either product is looked up.
    assert plan.count("Join Inner") == 2


def test_no_lines_give_no_pairs(spark):
    assert reports.products_bought_together(spark.createDataFrame([], "sls_ord_num string, sls_prd_key string")).count() == 0
