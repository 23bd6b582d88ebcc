"""Physical plans keep the properties the library is built for."""

import os

import pytest

from cartwheel.plans import  quality


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    names = ("order_docs", "product_catalog", "order_files", "catalog_files")
    return tuple(spark.read.parquet(os.path.join(base, f"{name}.parquet")) for name in names)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_counted_without_shuffling_them(spark, tables):
    assert "xxhash64" in _plan(quality.repeated_order_rows(tables[0]))
    # Made-up rows: an array's nulls and a map's order must tell versions apart, or not.
    rows = [("a", [None, "x"], {"p": 1, "q": 2}), ("a", ["x"], {"p": 1, "q": 2}), ("a", ["x"], {"q": 2, "p": 1}), ("b", None, None), ("b", [], None), ("c", [], {})]
    orders = spark.createDataFrame(rows, "OrderID string, Products array<string>, PriceMap map<string,int>").selectExpr(
        "OrderID", "'c' AS CustomerID", "Products", "array(1) AS Quantities", "PriceMap", "'d' AS OrderDate"
    )
    assert sorted(map(tuple, quality.repeated_order_rows(orders).collect())) == [("a", 3, 2), ("b", 2, 2)]


def test_distinct_orders_group_map_entries_as_two_lists(spark):
    # Made-up rows: the order of a map's entries doesn't matter, that of an array's elements does.
    rows = [("a", ["x", "y"], {"p": 1, "q": None}), ("a", ["x", "y"], {"q": None, "p": 1}), ("a", ["y", "x"], {"p": 1, "q": None}), ("b", None, None), ("b", None, {}), (None, [], None)]
    orders = spark.createDataFrame(rows, "OrderID string, Products array<string>, PriceMap map<string,int>").selectExpr(
        "OrderID", "'c' AS CustomerID", "Products", "array(1) AS Quantities", "PriceMap", "'d' AS OrderDate"
    )
    found = quality.distinct_orders(orders)
    assert sorted(((r.OrderID, r.Products, r.PriceMap, r.Copies) for r in found.collect()), key=str) == sorted(
        [("a", ["x", "y"], {"p": 1, "q": None}, 2), ("a", ["y", "x"], {"p": 1, "q": None}, 1), ("b", None, None, 1), ("b", None, {}, 1), (None, [], None, 1)], key=str
    )
    shuffled = [line for line in _plan(found).split("\n") if "Exchange hashpartitioning" in line]
    assert shuffled and all("_keys" in line and "_values" in line for line in shuffled)
