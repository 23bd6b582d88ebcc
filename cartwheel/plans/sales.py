"""Sales over costed, catalog-enriched order lines.

The default pipeline flattens every position of every order row, costs it with
``line_cost`` and left-joins the catalog.  The de-duplicating variant keeps one
line per (OrderID, Product) and costs with ``line_cost_zero_as_null``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.cost import line_cost, line_cost_zero_as_null
from cartwheel.operators.enrich import with_catalog
from cartwheel.operators.lines import CostRule, dedupe_lines, order_lines, zipped_lines
from cartwheel.plans.lines_sql import ENRICHED_LINES_CTE, ORDER_LINES_CTE
from cartwheel.sinks import materialize

HIGH_VALUE_THRESHOLD = 1000

DETAILED_COLUMNS = ["OrderID", "CustomerID", "ProductName", "Category", "Quantity", "Price", "TotalCost"]


def enriched_lines(orders: DataFrame, catalog: DataFrame, cost: CostRule = line_cost) -> DataFrame:
    """Costed lines joined to every catalog row with the same product id."""
    lines = order_lines(orders, keep=("OrderID", "CustomerID", "OrderDate"), cost=cost)
    return with_catalog(lines, catalog)


def detailed_orders(orders: DataFrame, catalog: DataFrame, cost: CostRule = line_cost) -> DataFrame:
    return enriched_lines(orders, catalog, cost).select(*DETAILED_COLUMNS)


def category_totals(lines: DataFrame) -> DataFrame:
    """Sum of ``TotalCost`` per exact ``Category`` text, null category included."""
    return lines.groupBy("Category").agg(F.sum("TotalCost").alias("CategoryTotal"))


def category_totals_of(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Category totals of lines (``Product, TotalCost``).

    Lines are summed per product first, so a popular or missing product reaches
    the catalog join as one row.
    """
    products = lines.groupBy("Product").agg(F.sum("TotalCost").alias("TotalCost"))
    return category_totals(with_catalog(products, catalog, columns=("Category",)))


def category_sales(orders: DataFrame, catalog: DataFrame, cost: CostRule = line_cost) -> DataFrame:
    lines = order_lines(orders, keep=(), cost=cost)
    return category_totals_of(lines, catalog)


def deduped_lines(orders: DataFrame) -> DataFrame:
    """Lines with one survivor per (OrderID, Product), earliest position first."""
    lines = order_lines(orders, keep=("OrderID",), cost=None)
    return dedupe_lines(lines)


def category_sales_deduped(orders: DataFrame, catalog: DataFrame, cost: CostRule = line_cost_zero_as_null) -> DataFrame:
    lines = deduped_lines(orders).withColumn("TotalCost", cost(F.col("Price"), F.col("Quantity")))
    return category_totals_of(lines, catalog)


def order_totals(orders: DataFrame) -> DataFrame:
    """Total per OrderID over its lines, before any catalog join.

    The lines of one order row are adjacent after flattening, so the partial
    aggregation before the shuffle leaves about one row per order row.
    """
    return order_lines(orders, keep=("OrderID",)).groupBy("OrderID").agg(F.sum("TotalCost").alias("OrderTotal"))


def enriched_order_totals(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("OrderID").agg(F.sum("TotalCost").alias("OrderTotal"))


def high_value_orders(orders: DataFrame, catalog: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Orders whose total over enriched lines is strictly above ``threshold``.

    The catalog changes a total only where a product id is listed more than
    once, since the line then counts once per listing.  Only those ids are joined.
    """
    listed = catalog.groupBy(F.col("ProductID").alias("Product")).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    lines = order_lines(orders, keep=("OrderID",)).select("OrderID", "Product", "TotalCost").join(listed, "Product", "left")
    counted = lines.withColumn("TotalCost", F.col("TotalCost") * F.coalesce("_copies", F.lit(1)))
    return enriched_order_totals(counted).where(F.col("OrderTotal") > threshold)


def detailed_orders_flagged(orders: DataFrame, catalog: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Every enriched line, with ``OrderTotal`` set only on lines of high-value orders.

    The lines are made once and written; the totals and the result both come from
    that table.  The totals are an aggregate (partial aggregation before the
    shuffle) joined back by OrderID; null OrderIDs never match and keep a null
    total.  A join is used instead of a window so no single OrderID value, null
    included, has to be sorted whole inside one task.
    """
    lines = materialize(detailed_orders(orders, catalog), "detailed_lines")
    return lines.join(_high_totals(lines, threshold), "OrderID", "left").select(*DETAILED_COLUMNS, "OrderTotal")


def _high_totals(lines: DataFrame, threshold: int) -> DataFrame:
    return enriched_order_totals(lines.where(F.col("OrderID").isNotNull())).where(F.col("OrderTotal") > threshold)


def high_value_category_sales(orders: DataFrame, catalog: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD) -> DataFrame:
    lines = materialize(enriched_lines(orders, catalog).select("OrderID", "Category", "TotalCost"), "category_lines")
    kept = lines.join(_high_totals(lines, threshold), "OrderID", "left_semi")
    return kept.groupBy("Category").agg(
        F.sum("TotalCost").alias("CategoryTotal"),
        F.count_distinct("OrderID").alias("OrderCount"),
    )


def priced_lines_zipped(orders: DataFrame) -> DataFrame:
    return zipped_lines(orders).select("OrderID", "CustomerID", "OrderDate", "Product", "Quantity", "Price")


def line_costs(orders: DataFrame) -> DataFrame:
    """Each line under both cost rules."""
    lines = order_lines(orders, keep=("OrderID",), cost=None)
    return lines.select(
        "OrderID",
        "pos",
        "Product",
        "Price",
        "Quantity",
        line_cost(F.col("Price"), F.col("Quantity")).alias("TotalCost"),
        line_cost_zero_as_null(F.col("Price"), F.col("Quantity")).alias("TotalCostZeroAsNull"),
    )


def order_lines_deduped(orders: DataFrame) -> DataFrame:
    return deduped_lines(orders).select("OrderID", "Product", "pos", "Quantity", "Price")


# Reference SQL (DuckDB over the flat tables) for the results above.

CATEGORY_SALES_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT Category, CAST(SUM(TotalCost) AS BIGINT) AS CategoryTotal FROM enriched GROUP BY Category"""

DEDUPED_LINES_CTE = f"""{ORDER_LINES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID, Product
                               ORDER BY pos, Quantity NULLS LAST, Price NULLS LAST) AS rn
  FROM lines
),
deduped AS (SELECT OrderID, Product, pos, Quantity, Price FROM ranked WHERE rn = 1)"""

CATEGORY_SALES_DEDUPED_SQL = f"""WITH {DEDUPED_LINES_CTE}
SELECT c.Category,
       CAST(SUM(CASE WHEN d.Price <> 0 AND d.Quantity <> 0
                     THEN CAST(d.Price AS BIGINT) * d.Quantity END) AS BIGINT) AS CategoryTotal
FROM deduped d LEFT JOIN product_catalog c ON d.Product = c.ProductID
GROUP BY c.Category"""

DETAILED_ORDERS_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT OrderID, CustomerID, ProductName, Category, Quantity, Price, TotalCost FROM enriched"""

HIGH_VALUE_ORDERS_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT OrderID, CAST(SUM(TotalCost) AS BIGINT) AS OrderTotal FROM enriched
GROUP BY OrderID HAVING SUM(TotalCost) > 1000"""

DETAILED_ORDERS_FLAGGED_SQL = f"""WITH {ENRICHED_LINES_CTE},
totals AS (
  SELECT OrderID, CAST(SUM(TotalCost) AS BIGINT) AS OrderTotal FROM enriched
  WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING SUM(TotalCost) > 1000
)
SELECT e.OrderID, e.CustomerID, e.ProductName, e.Category, e.Quantity, e.Price, e.TotalCost, t.OrderTotal
FROM enriched e LEFT JOIN totals t ON e.OrderID = t.OrderID"""

HIGH_VALUE_CATEGORY_SALES_SQL = f"""WITH {ENRICHED_LINES_CTE},
totals AS (
  SELECT OrderID FROM enriched WHERE OrderID IS NOT NULL
  GROUP BY OrderID HAVING SUM(TotalCost) > 1000
)
SELECT Category, CAST(SUM(TotalCost) AS BIGINT) AS CategoryTotal, COUNT(DISTINCT OrderID) AS OrderCount
FROM enriched WHERE OrderID IN (SELECT OrderID FROM totals)
GROUP BY Category"""

ORDER_TOTALS_SQL = f"""WITH {ORDER_LINES_CTE}
SELECT OrderID, CAST(SUM(TotalCost) AS BIGINT) AS OrderTotal FROM lines GROUP BY OrderID"""

PRICED_LINES_ZIPPED_SQL = """
SELECT o.OrderID, o.CustomerID, o.OrderDate, o.Products[g.i] AS Product, o.Quantities[g.i] AS Quantity,
       o.PriceMap[o.Products[g.i]] AS Price
FROM order_docs o, unnest(generate_series(1, greatest(len(o.Products), len(o.Quantities)))) AS g(i)
WHERE o.Products IS NOT NULL AND o.Quantities IS NOT NULL"""

LINE_COSTS_SQL = f"""WITH {ORDER_LINES_CTE}
SELECT OrderID, pos, Product, Price, Quantity, TotalCost,
       CASE WHEN Price <> 0 AND Quantity <> 0 THEN TotalCost END AS TotalCostZeroAsNull
FROM lines"""

ORDER_LINES_DEDUPED_SQL = f"""WITH {DEDUPED_LINES_CTE}
SELECT OrderID, Product, pos, Quantity, Price FROM deduped"""
