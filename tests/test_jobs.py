"""Every job runs to completion on the smallest tables and returns its documented columns."""

import inspect
import os

import pytest

from cartwheel import jobs

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction) if fn.__module__ == jobs.__name__ and not name.startswith("_"))

COLUMNS = {
    "category_sales": ["Category", "CategoryTotal"],
    "detailed_orders_flagged": ["OrderID", "CustomerID", "ProductName", "Category", "Quantity", "Price", "TotalCost", "OrderTotal"],
    "order_files_ingest": ["path", "written_at", "OrderID", "CustomerID", "Products", "Quantities", "PriceMap", "OrderDate"],
    "catalog_files_ingest": ["path", "written_at", "ProductID", "ProductName", "Category"],
    "order_upsert": ["OrderID", "CustomerID", "Products", "Quantities", "PriceMap", "OrderDate"],
    "association_rules": ["Antecedent", "Consequent", "Confidence", "Lift", "Support"],
    "top_products_by_category": ["Category", "Rank", "Product", "Revenue"],
    "order_anomaly_summary": [
        "Orders", "NullOrderID", "EmptyProducts", "NullProducts", "LengthMismatch", "Lines", "ZeroQuantityLines",
        "NullQuantityLines", "UnpricedLines", "UnknownProductLines", "OverflowLines", "BadDates",
    ],
}


def test_every_job_is_listed():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    if name in COLUMNS:
        assert df.columns == COLUMNS[name]
    # Materialise every column: a count alone may prune away the work that fails.
    df.write.format("noop").mode("overwrite").save()
