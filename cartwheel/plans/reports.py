"""Business reports: customers, products, days, months and categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import valid_day
from cartwheel.operators.enrich import with_catalog
from cartwheel.operators.lines import costed_rows, is_first_row, order_lines
from cartwheel.plans.lines_sql import ENRICHED_LINES_CTE, ORDER_LINES_CTE, valid_day_sql


def customer_sales(orders: DataFrame) -> DataFrame:
    """Per CustomerID: distinct non-null orders, lines and total cost.

    Only rows with lines count.  The distinct count is planned as two
    aggregations, (customer, order) then customer, both combining map side, so
    a customer holding a large share of rows is pre-aggregated in every task.
    """
    lines = order_lines(orders, keep=("CustomerID", "OrderID"))
    return lines.groupBy("CustomerID").agg(
        F.count_distinct("OrderID").alias("Orders"),
        F.count(F.lit(1)).alias("Lines"),
        F.sum("TotalCost").alias("Total"),
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total; ties by CustomerID ascending.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged once.
    """
    totals = (
        order_lines(orders.where(F.col("CustomerID").isNotNull()), keep=("CustomerID",))
        .groupBy("CustomerID")
        .agg(F.sum("TotalCost").alias("Total"))
        .where(F.col("Total").isNotNull())
    )
    top = totals.orderBy(F.col("Total").desc(), F.col("CustomerID").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("Total").desc(), F.col("CustomerID").asc()))
    return top.select(rank.cast("int").alias("Rank"), "CustomerID", "Total")


def product_sales(orders: DataFrame) -> DataFrame:
    lines = order_lines(orders, keep=("OrderID",)).where(F.col("Product").isNotNull())
    return lines.groupBy("Product").agg(
        F.sum("Quantity").alias("Units"),
        F.sum("TotalCost").alias("Revenue"),
        F.count_distinct("OrderID").alias("Orders"),
    )


def top_products_by_category(orders: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` products by revenue within each category.

    ``row_number() <= k`` over a category window lets Spark apply a group limit
    before the shuffle, so each task forwards at most ``k`` rows per category.
    """
    products = order_lines(orders, keep=()).where(F.col("Product").isNotNull()).groupBy("Product").agg(F.sum("TotalCost").alias("TotalCost"))
    revenue = (
        with_catalog(products, catalog, columns=("Category",))
        .groupBy("Category", "Product")
        .agg(F.sum("TotalCost").alias("Revenue"))
        .where(F.col("Revenue").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("Category").orderBy(F.col("Revenue").desc(), F.col("Product").asc()))
    return (
        revenue.withColumn("Rank", rank.cast("int"))
        .where(F.col("Rank") <= k)
        .select("Category", "Rank", "Product", "Revenue")
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Order rows, lines and revenue per valid order day, in one flattening."""
    dated = orders.withColumn("Day", valid_day(F.col("OrderDate"))).where(F.col("Day").isNotNull())
    rows = costed_rows(dated, keep=("Day",))
    return rows.groupBy("Day").agg(
        F.count(F.when(is_first_row(), F.lit(1))).alias("Orders"),
        F.count("pos").alias("Lines"),
        F.sum("TotalCost").alias("Revenue"),
    )


def _monthly_category_parts(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales per month and product, with the product's category; lines are summed before they meet the catalog."""
    dated = orders.withColumn("_day", valid_day(F.col("OrderDate"))).where(F.col("_day").isNotNull())
    lines = order_lines(dated, keep=("_day",)).select(F.date_format("_day", "yyyy-MM").alias("Month"), "Product", "TotalCost")
    return with_catalog(lines.groupBy("Month", "Product").agg(F.sum("TotalCost").alias("TotalCost")), catalog, columns=("Category",))


def monthly_category_sales(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    per = _monthly_category_parts(orders, catalog).groupBy("Month", "Category").agg(F.sum("TotalCost").alias("Revenue"))
    month_total = F.sum("Revenue").over(Window.partitionBy("Month"))
    share = F.when(month_total != 0, F.col("Revenue").cast("double") / month_total.cast("double"))
    return per.select("Month", "Category", "Revenue", share.alias("Share"))


def category_month_rollup(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """(Category, Month) sales with category subtotals and a grand total.

    ``rollup`` produces the three levels in one aggregation; ``grouping_id``
    tells a rolled-up null apart from a real null category.
    """
    lines = _monthly_category_parts(orders, catalog)
    rolled = lines.rollup("Category", "Month").agg(F.sum("TotalCost").alias("Revenue"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("category_month"))
        .when(F.col("_gid") == 1, F.lit("category"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("Level"), "Category", "Month", "Revenue")


def price_variation_by_product(orders: DataFrame) -> DataFrame:
    entries = orders.select(F.explode("PriceMap").alias("Product", "Price")).where(F.col("Price").isNotNull())
    return entries.groupBy("Product").agg(
        F.count(F.lit(1)).alias("Entries"),
        F.min("Price").alias("MinPrice"),
        F.max("Price").alias("MaxPrice"),
        F.avg("Price").alias("AvgPrice"),
        F.count_distinct("Price").alias("DistinctPrices"),
    )


def customer_order_stats(orders: DataFrame) -> DataFrame:
    rows = costed_rows(
        orders.where(F.col("CustomerID").isNotNull()).withColumn("_day", valid_day(F.col("OrderDate"))),
        keep=("CustomerID", "OrderID", "_day"),
    )
    per_order = rows.groupBy("CustomerID", "OrderID").agg(
        F.sum("TotalCost").alias("_value"), F.min("_day").alias("_first"), F.max("_day").alias("_last")
    )
    return per_order.groupBy("CustomerID").agg(
        F.count("OrderID").alias("Orders"),
        F.min("_first").alias("FirstDay"),
        F.max("_last").alias("LastDay"),
        F.avg(F.when(F.col("OrderID").isNotNull(), F.col("_value"))).alias("AvgOrderValue"),
    )


def basket_size_histogram(orders: DataFrame) -> DataFrame:
    size = F.when(F.col("Products").isNotNull(), F.size("Products")).cast("int")
    return orders.groupBy(size.alias("BasketSize")).agg(F.count(F.lit(1)).alias("Orders"))


def repeat_customers(orders: DataFrame) -> DataFrame:
    rows = orders.select("CustomerID", "OrderID", valid_day(F.col("OrderDate")).alias("_day")).where(
        F.col("CustomerID").isNotNull() & F.col("_day").isNotNull()
    )
    per_customer = rows.select("CustomerID", "_day").distinct().groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Days"),
        F.min("_day").alias("FirstDay"),
        F.max("_day").alias("LastDay"),
    )
    orders_per = rows.where(F.col("OrderID").isNotNull()).groupBy("CustomerID").agg(F.count_distinct("OrderID").alias("Orders"))
    return (
        per_customer.where(F.col("Days") >= 2)
        .join(orders_per, "CustomerID", "left")
        .select("CustomerID", "Days", "FirstDay", "LastDay", F.coalesce("Orders", F.lit(0)).alias("Orders"))
    )


def customer_category_spend(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    lines = order_lines(orders, keep=("CustomerID",)).select("CustomerID", "Product", "TotalCost")
    return (
        with_catalog(lines, catalog, columns=("Category",))
        .groupBy("CustomerID", "Category")
        .agg(F.sum("TotalCost").alias("Spend"), F.count(F.lit(1)).alias("Lines"))
    )


# Reference SQL (DuckDB over the flat tables) for the results above.

CUSTOMER_SALES_SQL = f"""WITH {ORDER_LINES_CTE}
SELECT CustomerID, COUNT(DISTINCT OrderID) AS Orders, COUNT(*) AS Lines,
       CAST(SUM(TotalCost) AS BIGINT) AS Total
FROM lines GROUP BY CustomerID"""

TOP_CUSTOMERS_SQL = f"""WITH {ORDER_LINES_CTE},
totals AS (
  SELECT CustomerID, CAST(SUM(TotalCost) AS BIGINT) AS Total FROM lines
  WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING SUM(TotalCost) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY Total DESC, CustomerID) AS INTEGER) AS Rank, CustomerID, Total
FROM totals ORDER BY Total DESC, CustomerID LIMIT 10"""

PRODUCT_SALES_SQL = f"""WITH {ORDER_LINES_CTE}
SELECT Product, CAST(SUM(Quantity) AS BIGINT) AS Units, CAST(SUM(TotalCost) AS BIGINT) AS Revenue,
       COUNT(DISTINCT OrderID) AS Orders
FROM lines WHERE Product IS NOT NULL GROUP BY Product"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {ENRICHED_LINES_CTE},
revenue AS (
  SELECT Category, Product, CAST(SUM(TotalCost) AS BIGINT) AS Revenue FROM enriched
  WHERE Product IS NOT NULL GROUP BY Category, Product HAVING SUM(TotalCost) IS NOT NULL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Category ORDER BY Revenue DESC, Product) AS INTEGER) AS Rank
  FROM revenue
)
SELECT Category, Rank, Product, Revenue FROM ranked WHERE Rank <= 3"""

DAILY_SALES_SQL = f"""WITH {ORDER_LINES_CTE},
per_row AS (
  SELECT {valid_day_sql("o.OrderDate")} AS Day, COALESCE(len(o.Products), 0) AS n,
         (SELECT SUM(CAST(o.PriceMap[t.p] AS BIGINT) * CAST(o.Quantities[t.i] AS BIGINT))
          FROM unnest(o.Products) WITH ORDINALITY AS t(p, i)) AS total
  FROM order_docs o
)
SELECT Day, COUNT(*) AS Orders, CAST(SUM(n) AS BIGINT) AS Lines, CAST(SUM(total) AS BIGINT) AS Revenue
FROM per_row WHERE Day IS NOT NULL GROUP BY Day"""

MONTHLY_CATEGORY_SALES_SQL = f"""WITH {ENRICHED_LINES_CTE},
per AS (
  SELECT strftime({valid_day_sql("OrderDate")}, '%Y-%m') AS Month, Category,
         CAST(SUM(TotalCost) AS BIGINT) AS Revenue
  FROM enriched WHERE {valid_day_sql("OrderDate")} IS NOT NULL GROUP BY ALL
)
SELECT Month, Category, Revenue,
       CASE WHEN SUM(Revenue) OVER (PARTITION BY Month) <> 0
            THEN Revenue / SUM(Revenue) OVER (PARTITION BY Month) END AS Share
FROM per"""

CATEGORY_MONTH_ROLLUP_SQL = f"""WITH {ENRICHED_LINES_CTE},
dated AS (
  SELECT strftime({valid_day_sql("OrderDate")}, '%Y-%m') AS Month, Category, TotalCost
  FROM enriched WHERE {valid_day_sql("OrderDate")} IS NOT NULL
)
SELECT 'category_month' AS Level, Category, Month, CAST(SUM(TotalCost) AS BIGINT) AS Revenue
FROM dated GROUP BY Category, Month
UNION ALL
SELECT 'category', Category, NULL, CAST(SUM(TotalCost) AS BIGINT) FROM dated GROUP BY Category
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(TotalCost) AS BIGINT) FROM dated"""

PRICE_VARIATION_BY_PRODUCT_SQL = """
WITH e AS (
  SELECT unnest(map_keys(PriceMap)) AS Product, unnest(map_values(PriceMap)) AS Price
  FROM order_docs WHERE PriceMap IS NOT NULL
)
SELECT Product, COUNT(*) AS Entries, MIN(Price) AS MinPrice, MAX(Price) AS MaxPrice,
       AVG(Price) AS AvgPrice, COUNT(DISTINCT Price) AS DistinctPrices
FROM e WHERE Price IS NOT NULL GROUP BY Product"""

CUSTOMER_ORDER_STATS_SQL = f"""WITH {ORDER_LINES_CTE},
vals AS (
  SELECT CustomerID, OrderID, SUM(TotalCost) AS v FROM lines
  WHERE CustomerID IS NOT NULL AND OrderID IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT CustomerID, COUNT(DISTINCT OrderID) AS Orders,
         MIN({valid_day_sql("OrderDate")}) AS FirstDay, MAX({valid_day_sql("OrderDate")}) AS LastDay
  FROM order_docs WHERE CustomerID IS NOT NULL GROUP BY CustomerID
)
SELECT d.CustomerID, d.Orders, d.FirstDay, d.LastDay,
       (SELECT AVG(v) FROM vals WHERE vals.CustomerID = d.CustomerID) AS AvgOrderValue
FROM days d"""

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT CAST(len(Products) AS INTEGER) AS BasketSize, COUNT(*) AS Orders FROM order_docs GROUP BY 1"""

REPEAT_CUSTOMERS_SQL = f"""
WITH r AS (
  SELECT CustomerID, OrderID, {valid_day_sql("OrderDate")} AS d FROM order_docs
  WHERE CustomerID IS NOT NULL AND {valid_day_sql("OrderDate")} IS NOT NULL
)
SELECT CustomerID, COUNT(DISTINCT d) AS Days, MIN(d) AS FirstDay, MAX(d) AS LastDay,
       COUNT(DISTINCT OrderID) AS Orders
FROM r GROUP BY CustomerID HAVING COUNT(DISTINCT d) >= 2"""

CUSTOMER_CATEGORY_SPEND_SQL = f"""WITH {ENRICHED_LINES_CTE}
SELECT CustomerID, Category, CAST(SUM(TotalCost) AS BIGINT) AS Spend, COUNT(*) AS Lines
FROM enriched GROUP BY CustomerID, Category"""


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: how many of those customers ordered again.

    A customer is reduced to the set of months with an order, map side first,
    so one with many orders costs no more than any other.
    """
    dated = orders.select("CustomerID", F.trunc(valid_day(F.col("OrderDate")), "month").alias("_month"))
    active = dated.where("CustomerID is not null and _month is not null").groupBy("CustomerID").agg(F.collect_set("_month").alias("_months"))
    months = active.select(F.array_min("_months").alias("CohortMonth"), F.explode("_months").alias("_month"))
    since = 12 * (F.year("_month") - F.year("CohortMonth")) + F.month("_month") - F.month("CohortMonth")
    counted = months.groupBy("CohortMonth", since.cast("int").alias("MonthsSince")).agg(F.count(F.lit(1)).alias("Customers"))
    # Every customer of a cohort ordered in its first month.
    size = F.max("Customers").over(Window.partitionBy("CohortMonth"))
    return counted.withColumn("CohortSize", size).withColumn("Retention", F.col("Customers") / F.col("CohortSize"))


CUSTOMER_COHORTS_SQL = f"""
WITH months AS (
    SELECT DISTINCT CustomerID, date_trunc('month', {valid_day_sql('OrderDate')})::DATE AS m
    FROM order_docs WHERE CustomerID IS NOT NULL AND {valid_day_sql('OrderDate')} IS NOT NULL
), firsts AS (SELECT CustomerID, min(m) AS CohortMonth FROM months GROUP BY 1),
sizes AS (SELECT CohortMonth, count(*) AS CohortSize FROM firsts GROUP BY 1)
SELECT CohortMonth, date_diff('month', CohortMonth, m)::INT AS MonthsSince, count(*) AS Customers, CohortSize, count(*) / CohortSize AS Retention
FROM months JOIN firsts USING (CustomerID) JOIN sizes USING (CohortMonth)
GROUP BY CohortMonth, m, CohortSize
"""
