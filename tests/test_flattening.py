"""Flattening forms agree where they should, and differ where they must."""

import os

from pyspark.sql import functions as F

from cartwheel.operators.lines import PRICE_ENTRY_FORMS, order_lines, price_entries, zipped_lines
from tests.oracle import rows


def test_price_entry_forms_agree(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "odd", "order_docs.parquet"))
    results = [rows(price_entries(orders, form=form).collect()) for form in PRICE_ENTRY_FORMS]
    assert all(r == results[0] for r in results[1:])
    assert len(results[0]) > 0


def test_zipped_equals_positional_on_aligned_arrays(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "odd", "order_docs.parquet"))
    aligned = orders.where(
        F.col("Products").isNotNull() & F.col("Quantities").isNotNull() & (F.size("Products") == F.size("Quantities"))
    )
    zipped = zipped_lines(aligned).select("OrderID", "Product", "Quantity", "Price")
    positional = order_lines(aligned, keep=("OrderID",), cost=None).select("OrderID", "Product", "Quantity", "Price")
    assert rows(zipped.collect()) == rows(positional.collect())


def test_separate_explodes_would_multiply_rows(spark):
    # Exploding the two arrays one after the other pairs every product with every quantity.
    df = spark.createDataFrame([("O1", ["A", "B", "C"], [1, 2, 3])], "OrderID string, Products array<string>, Quantities array<int>")
    crossed = df.withColumn("Product", F.explode("Products")).withColumn("Quantity", F.explode("Quantities"))
    assert crossed.count() == 9
    assert order_lines(df.withColumn("PriceMap", F.create_map().cast("map<string,int>")), keep=("OrderID",)).count() == 3
