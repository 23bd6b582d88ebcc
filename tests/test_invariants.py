"""Laws that tie the queries together, on the tables with dirty rows."""

import os

from pyspark.sql import functions as F

from cartwheel.functions.cost import line_cost_zero_as_null
from cartwheel.operators.enrich import with_catalog
from cartwheel.operators.lines import order_lines
from cartwheel.plans import sales


def _tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    return spark.read.parquet(os.path.join(base, "order_docs.parquet")), spark.read.parquet(os.path.join(base, "product_catalog.parquet"))


def test_category_and_order_totals_have_the_same_grand_total(spark, data_root):
    orders, catalog = _tables(spark, data_root)
    by_category = sales.category_sales(orders, catalog).agg(F.sum("CategoryTotal")).first()[0]
    enriched = with_catalog(order_lines(orders, keep=("OrderID",)), catalog, columns=())
    by_order = sales.enriched_order_totals(enriched).agg(F.sum("OrderTotal")).first()[0]
    assert by_category == by_order


def test_flagging_keeps_every_line(spark, data_root):
    orders, catalog = _tables(spark, data_root)
    assert sales.detailed_orders_flagged(orders, catalog).count() == sales.detailed_orders(orders, catalog).count()


def test_native_cost_equals_python_rule_within_32_bits(spark, data_root):
    orders, _ = _tables(spark, data_root)

    @F.udf("bigint")
    def python_cost(price, quantity):
        return price * quantity if price and quantity else None

    lines = order_lines(orders, keep=("OrderID",), cost=None)
    both = lines.select(
        line_cost_zero_as_null(F.col("Price"), F.col("Quantity")).alias("native"),
        python_cost(F.col("Price"), F.col("Quantity")).alias("python"),
    ).where(F.col("native").isNull() | (F.abs(F.col("native")) < 2**31))
    assert both.where(~F.col("native").eqNullSafe(F.col("python"))).count() == 0
