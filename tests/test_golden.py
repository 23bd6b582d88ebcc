"""Small hand-checked inputs: the three-order sample and rows built for each edge case."""

from pyspark.sql import functions as F

from cartwheel.functions.cost import line_cost, line_cost_zero_as_null
from cartwheel.operators.lines import order_lines, price_cross_pairs, zipped_lines
from cartwheel.plans import sales
from cartwheel.sources.schemas import CATALOG_SCHEMA, ORDER_SCHEMA

# A sample of three orders and four products, made up for the tests.
SAMPLE = [
    ("A-17", "mira", ["tent", "stove"], [1, 4], {"tent": 900, "stove": 45}, "2024-05-11"),
    ("A-18", "jonas", ["rope", "tent", "mug"], [3, 2, 10], {"rope": 60, "tent": 880, "mug": 7}, "2024-05-12"),
    ("A-19", "mira", ["mug"], [12], {"mug": 8}, "2024-06-02"),
]
SAMPLE_CATALOG = [
    ("tent", "Dome tent", "Camping"),
    ("stove", "Gas stove", "Camping"),
    ("rope", "Climbing rope", "Climbing"),
    ("mug", "Steel mug", "Kitchen"),
]

# Made-up rows, one per edge case.
EDGE = [
    ("X1", "C", ["A", "B"], [2], {"A": 10, "B": 20}, "d"),
    ("X2", "C", ["A"], [1, 9], {"A": 10, "B": 20}, "d"),
    ("X3", "C", ["A"], None, {"A": 10}, "d"),
    ("X4", "C", [], [], {}, "d"),
    ("X5", "C", ["A", "B"], [0, 3], {"A": 10}, "d"),
    ("X6", "C", ["A", "A"], [1, 4], {"A": 10}, "d"),
    ("X7", "C", ["Z"], [1], {"Z": 1000}, "d"),
    ("X8", "C", ["B"], [30000], {"B": 100000}, "d"),
    (None, "C", ["A"], [200], {"A": 10}, "d"),
]
EDGE_CATALOG = [("A", "a", "Tools"), ("B", "b", "Parts")]


def _frames(spark, orders, catalog):
    return spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(catalog, CATALOG_SCHEMA)


def _by_category(df):
    return {r.Category: r.CategoryTotal for r in df.collect()}


def test_edge_rows(spark):
    orders, catalog = _frames(spark, EDGE, EDGE_CATALOG)
    assert zipped_lines(orders).count() == 2 + 2 + 0 + 0 + 2 + 2 + 1 + 1 + 1
    assert order_lines(orders).count() == 2 + 1 + 1 + 0 + 2 + 2 + 1 + 1 + 1
    assert _by_category(sales.category_sales(orders, catalog)) == {"Tools": 2080, "Parts": 3000000000, None: 1000}
    assert _by_category(sales.category_sales_deduped(orders, catalog)) == {"Tools": 2040, "Parts": 3000000000, None: 1000}
    high = {r.OrderID: r.OrderTotal for r in sales.high_value_orders(orders, catalog).collect()}
    assert high == {"X8": 3000000000, None: 2000}
    flagged = sales.detailed_orders_flagged(orders, catalog)
    assert flagged.count() == 11
    assert {r.OrderID for r in flagged.where(F.col("OrderTotal").isNotNull()).collect()} == {"X8"}
    doubled = spark.createDataFrame(EDGE_CATALOG + [("A", "a", "Tools")], CATALOG_SCHEMA)
    assert _by_category(sales.category_sales(orders, doubled))["Tools"] == 4160


def test_cost_rules_and_python_udf(spark):
    df = spark.createDataFrame([(0, 3), (5, None), (7, 6), (100000, 30000)], "p int, q int")
    got = df.select(line_cost(F.col("p"), F.col("q")).alias("a"), line_cost_zero_as_null(F.col("p"), F.col("q")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(0, None), (None, None), (42, 42), (3000000000, 3000000000)]

    @F.udf("bigint")
    def python_cost(price, quantity):
        return price * quantity if price is not None and quantity is not None else None

    orders, catalog = _frames(spark, SAMPLE, SAMPLE_CATALOG)
    assert _by_category(sales.category_sales(orders, catalog, cost=python_cost)) == {"Camping": 2840, "Climbing": 180, "Kitchen": 166}


def test_default_pipeline_has_no_python_evaluation(spark):
    orders, catalog = _frames(spark, SAMPLE, SAMPLE_CATALOG)
    plan = sales.category_sales(orders, catalog)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_result_independent_of_partitioning(spark):
    orders, catalog = _frames(spark, EDGE, EDGE_CATALOG)
    one = _by_category(sales.category_sales(orders.coalesce(1), catalog))
    many = _by_category(sales.category_sales(orders.repartition(7), catalog))
    assert one == many


def test_cross_pairs_of_a_large_map_are_not_held_at_once(spark):
    # 81 million pairs: more than the heap if a task held them all.
    numbers = F.sequence(F.lit(1), F.lit(9_000))
    orders = spark.range(0, 1, 1, 1).select(F.lit("X").alias("OrderID"), F.map_from_arrays(numbers.cast("array<string>"), numbers).alias("PriceMap"))
    price_cross_pairs(orders).write.format("noop").mode("overwrite").save()
