"""Customer reports against plain recomputations over the order tables."""

import datetime
import os
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartwheel.functions.rewards import register_spend_rewards
from cartwheel.operators.running import running_totals
from cartwheel.plans import customers


def _orders(spark, data_root, scale="sf0.01"):
    return spark.read.parquet(os.path.join(data_root, scale, "order_docs.parquet"))


def _customer_days(orders):
    """(customer, day, cost of the row's lines) of every row that names both."""
    for r in orders.collect():
        try:
            day = datetime.datetime.strptime(r.OrderDate or "", "%Y-%m-%d").date() if len(r.OrderDate or "") == 10 else None
        except ValueError:
            day = None
        if day is None or r.CustomerID is None:
            continue
        prices, quantities = r.PriceMap or {}, r.Quantities or []
        costs = [prices[p] * q for p, q in zip(r.Products or [], quantities) if q is not None and prices.get(p) is not None]
        yield r.CustomerID, day, sum(costs)


def test_running_totals_cross_ranges(spark):
    # Made-up values, among them nulls and many ties.
    rows = [(i, i % 7, None if i % 11 == 0 else i) for i in range(2000)]
    table = spark.createDataFrame(rows, "id int, rank int, n long").repartition(5)
    got = running_totals(table, [F.col("rank").desc(), F.col("id")], ["n"]).collect()
    total, want = 0, {}
    for i, rank, n in sorted(rows, key=lambda r: (-r[1], r[0])):
        total += n or 0
        want[i] = total
    assert {r.id: r.n for r in got} == want
    assert running_totals(table.limit(0), [F.col("id")], ["n"]).collect() == []


def test_active_customers_are_close_to_exact(spark, data_root):
    orders = _orders(spark, data_root)
    days = defaultdict(set)
    for customer, day, _ in _customer_days(orders):
        days[day].add(customer)
    sketches = customers.customer_sketches(orders.union(orders)).persist()

    def fits(estimate, first, last):
        exact = len(set().union(*(own for day, own in days.items() if first <= day <= last)))
        return abs(estimate - exact) <= max(1, 0.05 * exact)

    got = customers.rolling_active_customers(sketches).collect()
    assert {r.Day for r in got} == set(days)
    for r in got:
        for length in (1, 7, 28):
            assert fits(r[f"Active{length}"], r.Day - datetime.timedelta(days=length - 1), r.Day)
    year = customers.active_customers(sketches, "2024-01-01", "2024-12-31").first().Customers
    assert fits(year, datetime.date(2024, 1, 1), datetime.date(2024, 12, 31))
    assert customers.active_customers(sketches, "1900-01-01", "1900-12-31").first().Customers == 0
    sketches.unpersist()


def test_rewards_restart_the_count(spark, data_root):
    orders = _orders(spark, data_root)
    spend = defaultdict(int)
    for customer, day, cost in _customer_days(orders):
        spend[customer, day] += cost
    want, counter, number = set(), defaultdict(int), defaultdict(int)
    for (customer, day), cost in sorted(spend.items()):
        counter[customer] += cost
        if counter[customer] > 1000:
            number[customer] += 1
            want.add((customer, number[customer], day, counter[customer]))
            counter[customer] = 0
    got = [tuple(r) for r in customers.spend_rewards(orders).collect()]
    assert len(got) == len(want) and set(got) == want


def test_rewards_from_sql(spark):
    register_spend_rewards(spark)
    # Made-up lines: exactly the limit is not enough, and a day counts as a whole.
    lines = [("a", 1, 600), ("a", 1, 400), ("a", 2, None), ("a", 3, 1), ("a", 3, 500), ("b", 1, 5000), ("b", 4, 1001)]
    spark.createDataFrame(lines, "CustomerID string, Day int, TotalCost long").createOrReplaceTempView("made_up_lines")
    got = spark.sql("SELECT CustomerID, RewardNo, Day, Spend FROM spend_rewards(TABLE(made_up_lines))").collect()
    assert sorted(map(tuple, got)) == [("a", 1, 3, 1501), ("b", 1, 1, 5000), ("b", 2, 4, 1001)]
    assert [r.Spend for r in spark.sql("SELECT * FROM spend_rewards(TABLE(made_up_lines), 2000)").collect()] == [5000]
    with pytest.raises(AnalysisException, match="needs a table with the columns"):
        spark.sql("SELECT * FROM spend_rewards(TABLE(SELECT 1 AS x))").collect()
