"""Assembling nested orders from flat order, line-item and part tables.

A normalised store keeps orders, their line items and a part list in separate
tables.  ``nest_orders`` turns them into the nested order shape the rest of the
library works on: one row per order with a product array, a parallel quantity
array and a price map.  Line items are grouped per order (a bounded group: the
lines of one order) after a partial sort inside the aggregate, and prices come
from a join to the part table that Spark plans by size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.schemas import ORDER_FIELDS


def nest_orders(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One nested order per ``orders`` row.

    Lines are ordered by (l_linenumber, l_partkey, l_quantity), nulls first.
    ``Products`` holds l_partkey as text; ``Quantities`` l_quantity truncated
    toward zero (null when null or beyond the int range).  ``PriceMap`` maps
    each distinct priced part of the order to p_retailprice * 100 rounded half
    away from zero.  Orders without lines get empty collections.
    """
    prices = part.select(
        F.col("p_partkey").alias("l_partkey"),
        F.round(F.col("p_retailprice").cast("decimal(20,4)") * 100, 0).try_cast("int").alias("_price"),
    )
    lines = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity").join(prices, "l_partkey", "left")
    entry = F.when(
        F.col("l_partkey").isNotNull() & F.col("_price").isNotNull(),
        F.struct(F.col("l_partkey").cast("string").alias("key"), F.col("_price").alias("value")),
    )
    nested = lines.groupBy("l_orderkey").agg(
        F.sort_array(F.collect_list(F.struct("l_linenumber", "l_partkey", "l_quantity"))).alias("_lines"),
        F.array_distinct(F.collect_list(entry)).alias("_entries"),
    )
    nested = nested.select(
        "l_orderkey",
        F.transform("_lines", lambda x: x["l_partkey"].cast("string")).alias("Products"),
        F.transform("_lines", lambda x: x["l_quantity"].try_cast("int")).alias("Quantities"),
        F.map_from_entries("_entries").alias("PriceMap"),
    )
    joined = orders.select("o_orderkey", "o_custkey", "o_orderdate").join(
        nested, orders["o_orderkey"] == nested["l_orderkey"], "left"
    )
    return joined.select(
        F.col("o_orderkey").cast("string").alias("OrderID"),
        F.col("o_custkey").cast("string").alias("CustomerID"),
        F.coalesce("Products", F.array().cast("array<string>")).alias("Products"),
        F.coalesce("Quantities", F.array().cast("array<int>")).alias("Quantities"),
        F.coalesce("PriceMap", F.create_map().cast("map<string,int>")).alias("PriceMap"),
        F.date_format("o_orderdate", "yyyy-MM-dd").alias("OrderDate"),
    ).select(*ORDER_FIELDS)


def catalog_from_parts(part: DataFrame) -> DataFrame:
    """Product catalog from a part table: id as text, name and type as category."""
    return part.select(
        F.col("p_partkey").cast("string").alias("ProductID"),
        F.col("p_name").alias("ProductName"),
        F.col("p_type").alias("Category"),
    )


# Reference SQL (DuckDB over the flat tables): sales per part type in cents, and
# orders above a total, stated directly on the flat tables.

SHARED_LINES_CTE = """
priced AS (
  SELECT o.o_orderkey, l.l_partkey, CAST(trunc(l.l_quantity) AS BIGINT) AS qty,
         CAST(round(p.p_retailprice * 100) AS BIGINT) AS price, p.p_type
  FROM orders o JOIN lineitem l ON l.l_orderkey = o.o_orderkey
  LEFT JOIN part p ON p.p_partkey = l.l_partkey
)"""

CATEGORY_SALES_SHARED_SQL = f"""WITH {SHARED_LINES_CTE}
SELECT p_type AS Category, CAST(SUM(price * qty) AS BIGINT) AS CategoryTotal FROM priced GROUP BY p_type"""

HIGH_VALUE_ORDERS_SHARED_SQL = f"""WITH {SHARED_LINES_CTE}
SELECT CAST(o_orderkey AS VARCHAR) AS OrderID, CAST(SUM(price * qty) AS BIGINT) AS OrderTotal
FROM priced GROUP BY o_orderkey HAVING SUM(price * qty) > 10000000"""
