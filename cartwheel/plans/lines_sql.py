"""Shared DuckDB SQL fragments used by the reference queries of the plans.

The reference queries restate each result on the flat tables in plain SQL, as
an independent check of the Spark plans.  DuckDB indexes lists from 1 and
sums integers to HUGEINT, so positions are shifted and sums cast to BIGINT.
"""

# Lines: one per position of each order row's product list, costed.
ORDER_LINES_CTE = """
lines AS (
  SELECT o.OrderID, o.CustomerID, o.OrderDate,
         CAST(t.i - 1 AS INTEGER) AS pos, t.p AS Product,
         o.Quantities[t.i] AS Quantity, o.PriceMap[t.p] AS Price,
         CAST(o.PriceMap[t.p] AS BIGINT) * CAST(o.Quantities[t.i] AS BIGINT) AS TotalCost
  FROM order_docs o, unnest(o.Products) WITH ORDINALITY AS t(p, i)
)"""

# Lines joined to every catalog row with the same product id.
ENRICHED_LINES_CTE = (
    ORDER_LINES_CTE
    + """,
enriched AS (
  SELECT l.*, c.ProductName, c.Category
  FROM lines l LEFT JOIN product_catalog c ON l.Product = c.ProductID
)"""
)

# A real day written exactly as yyyy-MM-dd, else NULL.
VALID_DAY = (
    "CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
)


def valid_day_sql(col: str) -> str:
    return VALID_DAY.format(col=col)
