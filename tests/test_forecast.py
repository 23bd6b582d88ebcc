"""Demand forecasts: exact counts, no look at later orders, and better than repeating the last month."""

import datetime
import os
from collections import Counter

from pyspark.sql import functions as F

from cartwheel.plans import forecast

START, UNTIL = datetime.date(2025, 1, 1), datetime.date(2026, 1, 1)


def _real_month(text):
    try:
        return datetime.date.fromisoformat(text).replace(day=1) if text and len(text) == 10 and text[4] == text[7] == "-" else None
    except ValueError:
        return None


def test_forecasts_beat_the_month_before(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.01", "order_docs.parquet"))
    counts, first = Counter(), {}
    for r in orders.select("OrderDate", "Products").collect():
        month = _real_month(r.OrderDate)
        for product in set(r.Products or []) - {None} if month else ():
            counts[product, month] += 1
            first[product] = min(month, first.get(product, month))
    months = [START.replace(month=m) for m in range(1, 13)] + [UNTIL]
    want = {(month, product): counts[product, month] for month in months for product in first if first[product] < month}
    got = {(r.Month, r.Product): r for r in forecast.product_demand_forecast(orders, START, UNTIL).collect()}
    assert {key: r.Orders for key, r in got.items()} == want
    assert all(r.Forecast >= 0 for r in got.values())
    missed = repeated = 0
    for (month, product), r in got.items():
        if month.year == 2025:
            before = (month - datetime.timedelta(days=1)).replace(day=1)
            missed += abs(r.Forecast - r.Orders)
            repeated += abs(counts[product, before] - r.Orders)
    assert missed <= 0.85 * repeated

    known = orders.where(F.col("OrderDate") < "2025-07-01")
    early = {(r.Month, r.Product): r.Forecast for r in forecast.product_demand_forecast(known, START, UNTIL).collect() if r.Month <= datetime.date(2025, 7, 1)}
    assert early == {key: r.Forecast for key, r in got.items() if key[0] <= datetime.date(2025, 7, 1)}
