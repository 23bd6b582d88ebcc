"""Basket statistics against brute force on made-up baskets and error bounds on real ones."""

import itertools
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import baskets
from cartwheel.plans.sales import order_totals
from tests.oracle import assert_same

ORDER_DDL = (
    "OrderID string, CustomerID string, Products array<string>, Quantities array<int>, "
    "PriceMap map<string,int>, OrderDate string"
)

# Made-up baskets: repeats, nulls, an empty and a null product list.
BASKETS = [
    ["a", "b", "c"], ["a", "b"], ["a", "b", "c", "d"], ["a", "c"], ["b", "c", "a"], ["a", "a", None],
    [], None, ["d", "e"], ["a", "b", "c"], ["e"], ["b", "c"],
]


def _orders(spark):
    rows = [(f"O{i}", "C1", b, None, None, "2025-01-01") for i, b in enumerate(BASKETS)]
    return spark.createDataFrame(rows, ORDER_DDL)


def _brute_itemsets(min_count):
    sets = [set(x for x in b if x is not None) for b in BASKETS if b is not None]
    items = sorted(set().union(*sets))
    out = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            f = sum(1 for s in sets if set(combo) <= s)
            if f >= min_count:
                out[combo] = f
    return out, len(sets)


def test_itemsets_and_rules_match_brute_force(spark):
    orders = _orders(spark)
    support = 0.25
    got = {tuple(r.Items): r.Freq for r in baskets.frequent_itemsets(orders, support).collect()}
    want, n = _brute_itemsets(support * 11)
    assert n == 11 and got == want
    rules = {(tuple(r.Antecedent), r.Consequent): r for r in baskets.association_rules(orders, support, 0.5).collect()}
    expected = {}
    for s, f in want.items():
        for y in s:
            x = tuple(i for i in s if i != y)
            if x and f / want[x] >= 0.5:
                expected[(x, y)] = (f / want[x], f / want[x] / (want[(y,)] / n), f / n)
    assert set(rules) == set(expected)
    for key, (conf, lift, sup) in expected.items():
        r = rules[key]
        assert abs(r.Confidence - conf) < 1e-12 and abs(r.Lift - lift) < 1e-9 and abs(r.Support - sup) < 1e-12


def test_pairs_match_reference_sql(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    orders = spark.read.parquet(os.path.join(base, "order_docs.parquet"))
    assert_same(baskets.frequent_product_pairs(orders), base, baskets.FREQUENT_PRODUCT_PAIRS_SQL)


def test_itemset_law_every_subset_is_frequent(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.01", "order_docs.parquet"))
    sets = {tuple(r.Items): r.Freq for r in baskets.frequent_itemsets(orders).collect()}
    for items, f in sets.items():
        assert list(items) == sorted(items)
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sets[sub] >= f


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, data_root, scale):
    orders = spark.read.parquet(os.path.join(data_root, scale, "order_docs.parquet"))
    catalog = spark.read.parquet(os.path.join(data_root, scale, "product_catalog.parquet"))
    from cartwheel.operators.enrich import with_catalog
    from cartwheel.operators.lines import order_lines

    lines = with_catalog(order_lines(orders, keep=("CustomerID",), cost=None), catalog, columns=("Category",))
    exact = {r.Category: r.n for r in lines.groupBy("Category").agg(F.count_distinct("CustomerID").alias("n")).collect()}
    approx = {r.Category: r.Customers for r in baskets.approx_distinct_customers_by_category(orders, catalog).collect()}
    assert set(exact) == set(approx)
    for cat, n in exact.items():
        assert abs(approx[cat] - n) <= 0.05 * n

    totals = sorted(r.OrderTotal for r in order_totals(orders).where("OrderID IS NOT NULL AND OrderTotal IS NOT NULL").collect())
    n = len(totals)
    for r in baskets.order_total_quantiles(orders).collect():
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.Value]
        assert any(abs(rank - r.Quantile * n) <= 0.01 * n for rank in ranks)

    rows = [r.Products for r in orders.select("Products").collect() if r.Products is not None]
    counts = Counter(p for b in rows for p in set(x for x in b if x is not None))
    popular = {r.Product: r.Orders for r in baskets.popular_products(orders).collect()}
    n = len(rows)
    assert {p for p, c in counts.items() if c >= 0.02 * n} <= set(popular)
    for p, est in popular.items():
        assert counts[p] >= 0.01 * n and abs(est - counts[p]) <= 0.005 * n
