"""Catalog versions, restated months, record types and cohorts, on made-up rows and by laws on the tables."""

import datetime
import os
from cartwheel.plans import reports
from cartwheel.sources.schemas import  ORDER_SCHEMA
from cartwheel.sources.tables import  load_orders

JANUARY, FEBRUARY, MARCH = (datetime.date(2025, month, 1) for month in (1, 2, 3))


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def record(order, day, price):
    return f'{{"OrderID":"{order}","CustomerID":"c","Products":["p"],"Quantities":[1],"PriceMap":{{"p":{price}}},"OrderDate":"{day}"}}'


def test_cohorts_follow_customers_by_month(spark):
    days = [("a", "2025-01-31"), ("a", "2025-01-01"), ("a", "2025-03-01"), ("b", "2025-01-09"), ("b", "2025/02/09"), (None, "2025-01-09"), ("c", "2024-12-31"), ("c", "2025-01-01")]
    orders = spark.createDataFrame([("o", customer, [], [], {}, day) for customer, day in days], ORDER_SCHEMA)
    december = datetime.date(2024, 12, 1)
    assert rows(reports.customer_cohorts(orders)) == sorted(
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 2, 1, 2, 0.5), (december, 0, 1, 1, 1.0), (december, 1, 1, 1, 1.0)], key=repr
    )
