"""Data-quality findings that change sales results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.cost import overflows_int32, wrap_int32
from cartwheel.functions.dates import date_kind
from cartwheel.functions.text import normalize_category
from cartwheel.operators.lines import order_lines
from cartwheel.plans.lines_sql import ORDER_LINES_CTE, valid_day_sql


def order_row_identity(orders: DataFrame):
    """A grouping key equal for rows equal in all six fields.

    Maps compare as sets of entries, so their entries are sorted first; arrays
    compare element by element in order.  Null equals null in grouping.
    """
    return F.struct(
        F.col("OrderID"),
        F.col("CustomerID"),
        F.col("Products"),
        F.col("Quantities"),
        F.array_sort(F.map_entries("PriceMap")).alias("PriceEntries"),
        F.col("OrderDate"),
    )


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per class of equal order rows with its number of copies.

    Sorted map entries are grouped as a list of keys and a list of values, which
    take far less room in the shuffle than a list of pairs.
    """
    entries = F.array_sort(F.map_entries("PriceMap"))
    listed = orders.withColumn("_entries", entries).withColumns({"_keys": F.col("_entries.key"), "_values": F.col("_entries.value")})
    fields = ["OrderID", "CustomerID", "Products", "Quantities", "OrderDate"]
    grouped = listed.groupBy(*fields, "_keys", "_values").agg(F.count(F.lit(1)).alias("Copies"))
    keys = F.col("_keys")
    pairs = F.arrays_zip(keys.alias("key"), F.col("_values").alias("value"))
    unique_keys = F.filter(pairs, lambda e, i: (i == 0) | (F.get(keys, i - 1) != e["key"]))
    price_map = F.when(keys.isNotNull(), F.map_from_entries(unique_keys))
    return grouped.select("OrderID", "CustomerID", "Products", "Quantities", price_map.alias("PriceMap"), "OrderDate", "Copies")


def repeated_order_rows(orders: DataFrame) -> DataFrame:
    """Rows and distinct versions per order id held by several rows.

    Versions of one id are told apart by a digest, so no whole row is shuffled.
    It is taken of JSON text, since a hash of an array passes over its nulls.
    """
    digest = F.xxhash64(F.to_json(order_row_identity(orders)))
    keyed = orders.where(F.col("OrderID").isNotNull()).select("OrderID", digest.alias("_id"))
    per_version = keyed.groupBy("OrderID", "_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("OrderID")
        .agg(F.sum("_n").alias("Rows"), F.count(F.lit(1)).alias("Versions"))
        .where(F.col("Rows") >= 2)
    )


def array_length_mismatches(orders: DataFrame) -> DataFrame:
    pc = F.when(F.col("Products").isNotNull(), F.size("Products")).cast("int")
    qc = F.when(F.col("Quantities").isNotNull(), F.size("Quantities")).cast("int")
    kind = (
        F.when(F.col("Products").isNull(), F.lit("null_products"))
        .when(F.col("Quantities").isNull(), F.lit("null_quantities"))
        .when(qc < pc, F.lit("quantities_short"))
        .when(qc > pc, F.lit("quantities_long"))
    )
    return (
        orders.select("OrderID", pc.alias("ProductCount"), qc.alias("QuantityCount"), kind.alias("Kind"))
        .where(F.col("Kind").isNotNull())
    )


def repeated_product_orders(orders: DataFrame) -> DataFrame:
    """Order rows listing a product twice, with the revenue a per-product dedupe drops.

    Rows with a repeat are found on the nested row in linear time (the distinct
    non-null products are fewer than the non-null products); only those rows
    are flattened.  Each order row gets a row id, since rows sharing an OrderID
    are judged on their own; its lines are then aggregated per (row, product)
    and per row, both with partial aggregation.
    """
    listed = F.filter("Products", lambda p: p.isNotNull())
    has_repeat = F.size(F.array_distinct(listed)) < F.size(listed)
    rows = orders.where(has_repeat).select(F.monotonically_increasing_id().alias("_row"), "OrderID", "Products", "Quantities", "PriceMap")
    lines = order_lines(rows, keep=("_row", "OrderID"))
    per_product = lines.groupBy("_row", "OrderID", "Product").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("TotalCost").alias("_all"),
        F.min_by("TotalCost", "pos").alias("_first"),
    )
    repeated = F.when(F.col("Product").isNotNull() & (F.col("_n") >= 2), F.lit(1)).otherwise(F.lit(0))
    per_row = per_product.groupBy("_row", "OrderID").agg(
        F.sum(repeated).cast("int").alias("RepeatedProducts"),
        F.sum("_all").alias("FullTotal"),
        F.sum("_first").alias("FirstOnlyTotal"),
    )
    return per_row.select(
        "OrderID", "RepeatedProducts", "FullTotal", "FirstOnlyTotal", (F.col("FullTotal") - F.col("FirstOnlyTotal")).alias("Lost")
    )


def unpriced_lines(orders: DataFrame) -> DataFrame:
    lines = order_lines(orders, keep=("OrderID", "PriceMap"), cost=None).where(F.col("Price").isNull())
    reason = (
        F.when(F.col("PriceMap").isNull(), F.lit("no_map"))
        .when(F.col("Product").isNull(), F.lit("null_product"))
        .when(~F.map_contains_key("PriceMap", F.col("Product")), F.lit("missing_key"))
        .otherwise(F.lit("null_price"))
    )
    return lines.select("OrderID", "pos", "Product", "Quantity", reason.alias("Reason"))


def cost_overflow_lines(orders: DataFrame) -> DataFrame:
    lines = order_lines(orders, keep=("OrderID",))
    return lines.where(overflows_int32(F.col("TotalCost"))).select(
        "OrderID", "pos", "Product", "Price", "Quantity", "TotalCost", wrap_int32(F.col("TotalCost")).alias("Wrapped")
    )


def _catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("ProductID").alias("_catalog_id")).where(F.col("_catalog_id").isNotNull()).distinct()


def unknown_product_lines(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose product matches no catalog id, with a cleaned-id hint."""
    ids = _catalog_ids(catalog)
    lines = order_lines(orders, keep=("OrderID",), cost=None).where(F.col("Product").isNotNull())
    unknown = lines.join(ids, lines["Product"] == ids["_catalog_id"], "left_anti")
    cleaned = F.upper(F.regexp_replace("Product", r"(?U)^\s+|\s+$", ""))
    hinted = unknown.withColumn("_cleaned", cleaned)
    matched = hinted.join(ids, hinted["_cleaned"] == ids["_catalog_id"], "left")
    return matched.select("OrderID", "pos", "Product", F.col("_catalog_id").isNotNull().alias("NormalizedMatch"))


def catalog_duplicate_ids(catalog: DataFrame) -> DataFrame:
    return (
        catalog.groupBy("ProductID")
        .agg(F.count(F.lit(1)).alias("Copies"), F.count_distinct(F.struct("ProductName", "Category")).alias("Versions"))
        .where(F.col("Copies") >= 2)
    )


def malformed_order_dates(orders: DataFrame) -> DataFrame:
    return orders.select("OrderID", "OrderDate", date_kind(F.col("OrderDate")).alias("Kind")).where(F.col("Kind").isNotNull())


def category_name_variants(catalog: DataFrame) -> DataFrame:
    """Raw category spellings that collapse with another after normalisation."""
    raw = catalog.where(F.col("Category").isNotNull()).groupBy("Category").agg(F.count(F.lit(1)).alias("Rows"))
    normed = raw.withColumn("Normalized", normalize_category(F.col("Category")))
    shared = normed.groupBy("Normalized").agg(F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") >= 2)
    return normed.join(shared.select("Normalized"), "Normalized", "left_semi").select("Category", "Normalized", "Rows")


def order_anomaly_summary(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-row count of every defect kind, in a single pass over the orders.

    Rows are flattened with ``posexplode_outer`` so rows without lines stay;
    row-level counts are taken on each row's first output row only.  The row's
    defects are worked out before flattening, so no list or map reaches the
    catalog join.
    """
    ids = _catalog_ids(catalog)
    both_listed = F.col("Products").isNotNull() & F.col("Quantities").isNotNull()
    flat = orders.select(
        "Quantities",
        "PriceMap",
        F.col("OrderID").isNull().alias("_null_id"),
        (F.size("Products") == 0).alias("_empty"),
        F.col("Products").isNull().alias("_null_products"),
        (both_listed & (F.size("Products") != F.size("Quantities"))).alias("_mismatch"),
        date_kind(F.col("OrderDate")).isNotNull().alias("_bad_date"),
        F.posexplode_outer("Products").alias("pos", "Product"),
    )
    flat = flat.select(
        F.get("Quantities", F.col("pos")).alias("_qty"),
        F.try_element_at("PriceMap", F.col("Product")).alias("_price"),
        *[name for name in flat.columns if name not in ("Quantities", "PriceMap")],
    )
    flat = flat.join(ids, flat["Product"] == ids["_catalog_id"], "left")
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    is_line = F.col("pos").isNotNull()

    def count_if(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")

    cost = F.col("_price").cast("bigint") * F.col("_qty").cast("bigint")
    return flat.agg(
        count_if(first).alias("Orders"),
        count_if(first & F.col("_null_id")).alias("NullOrderID"),
        count_if(first & F.col("_empty")).alias("EmptyProducts"),
        count_if(first & F.col("_null_products")).alias("NullProducts"),
        count_if(first & F.col("_mismatch")).alias("LengthMismatch"),
        count_if(is_line).alias("Lines"),
        count_if(is_line & (F.col("_qty") == 0)).alias("ZeroQuantityLines"),
        count_if(is_line & F.col("_qty").isNull()).alias("NullQuantityLines"),
        count_if(is_line & F.col("_price").isNull()).alias("UnpricedLines"),
        count_if(is_line & F.col("Product").isNotNull() & F.col("_catalog_id").isNull()).alias("UnknownProductLines"),
        count_if(is_line & overflows_int32(cost)).alias("OverflowLines"),
        count_if(first & F.col("_bad_date")).alias("BadDates"),
    )


# Reference SQL (DuckDB over the flat tables) for the results above.

ARRAY_LENGTH_MISMATCHES_SQL = """
SELECT OrderID, CAST(len(Products) AS INTEGER) AS ProductCount, CAST(len(Quantities) AS INTEGER) AS QuantityCount,
       CASE WHEN Products IS NULL THEN 'null_products'
            WHEN Quantities IS NULL THEN 'null_quantities'
            WHEN len(Quantities) < len(Products) THEN 'quantities_short'
            ELSE 'quantities_long' END AS Kind
FROM order_docs
WHERE Products IS NULL OR Quantities IS NULL OR len(Products) <> len(Quantities)"""

UNPRICED_LINES_SQL = """
SELECT o.OrderID, CAST(t.i - 1 AS INTEGER) AS pos, t.p AS Product, o.Quantities[t.i] AS Quantity,
       CASE WHEN o.PriceMap IS NULL THEN 'no_map'
            WHEN t.p IS NULL THEN 'null_product'
            WHEN NOT list_contains(map_keys(o.PriceMap), t.p) THEN 'missing_key'
            ELSE 'null_price' END AS Reason
FROM order_docs o, unnest(o.Products) WITH ORDINALITY AS t(p, i)
WHERE o.PriceMap[t.p] IS NULL"""

COST_OVERFLOW_LINES_SQL = f"""WITH {ORDER_LINES_CTE}
SELECT OrderID, pos, Product, Price, Quantity, TotalCost,
       CAST(CASE WHEN TotalCost % 4294967296 < 0 THEN TotalCost % 4294967296 + 4294967296
                 ELSE TotalCost % 4294967296 END
            - CASE WHEN ((TotalCost % 4294967296) + 4294967296) % 4294967296 > 2147483647
                   THEN 4294967296 ELSE 0 END AS INTEGER) AS Wrapped
FROM lines WHERE TotalCost > 2147483647 OR TotalCost < -2147483648"""

UNKNOWN_PRODUCT_LINES_SQL = f"""WITH {ORDER_LINES_CTE}
SELECT OrderID, pos, Product,
       EXISTS (SELECT 1 FROM product_catalog c
               WHERE c.ProductID = upper(regexp_replace(Product, '^\\s+|\\s+$', '', 'g'))) AS NormalizedMatch
FROM lines
WHERE Product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.ProductID = Product)"""

CATALOG_DUPLICATE_IDS_SQL = """
SELECT ProductID, COUNT(*) AS Copies, COUNT(DISTINCT (ProductName, Category)) AS Versions
FROM product_catalog GROUP BY ProductID HAVING COUNT(*) >= 2"""

MALFORMED_ORDER_DATES_SQL = """
SELECT OrderID, OrderDate,
       CASE WHEN OrderDate IS NULL THEN 'null'
            WHEN NOT regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_format'
            ELSE 'bad_date' END AS Kind
FROM order_docs
WHERE OrderDate IS NULL OR NOT regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(OrderDate, '%Y-%m-%d') IS NULL"""

REPEATED_PRODUCT_ORDERS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM order_docs),
l AS (
  SELECT r.rid, r.OrderID, t.p AS Product, t.i AS i,
         CAST(r.PriceMap[t.p] AS BIGINT) * CAST(r.Quantities[t.i] AS BIGINT) AS cost,
         row_number() OVER (PARTITION BY r.rid, t.p ORDER BY t.i) AS occ
  FROM r, unnest(r.Products) WITH ORDINALITY AS t(p, i)
),
per AS (
  SELECT rid, any_value(OrderID) AS OrderID,
         CAST(COUNT(DISTINCT CASE WHEN occ = 2 AND Product IS NOT NULL THEN Product END) AS INTEGER) AS RepeatedProducts,
         CAST(SUM(cost) AS BIGINT) AS FullTotal,
         CAST(SUM(CASE WHEN occ = 1 THEN cost END) AS BIGINT) AS FirstOnlyTotal
  FROM l GROUP BY rid
)
SELECT OrderID, RepeatedProducts, FullTotal, FirstOnlyTotal, FullTotal - FirstOnlyTotal AS Lost
FROM per WHERE RepeatedProducts > 0"""

ORDER_ANOMALY_SUMMARY_SQL = f"""WITH {ORDER_LINES_CTE}
SELECT
  (SELECT COUNT(*) FROM order_docs) AS Orders,
  (SELECT COUNT(*) FROM order_docs WHERE OrderID IS NULL) AS NullOrderID,
  (SELECT COUNT(*) FROM order_docs WHERE len(Products) = 0) AS EmptyProducts,
  (SELECT COUNT(*) FROM order_docs WHERE Products IS NULL) AS NullProducts,
  (SELECT COUNT(*) FROM order_docs WHERE len(Products) <> len(Quantities)) AS LengthMismatch,
  (SELECT COUNT(*) FROM lines) AS Lines,
  (SELECT COUNT(*) FROM lines WHERE Quantity = 0) AS ZeroQuantityLines,
  (SELECT COUNT(*) FROM lines WHERE Quantity IS NULL) AS NullQuantityLines,
  (SELECT COUNT(*) FROM lines WHERE Price IS NULL) AS UnpricedLines,
  (SELECT COUNT(*) FROM lines WHERE Product IS NOT NULL
     AND Product NOT IN (SELECT ProductID FROM product_catalog WHERE ProductID IS NOT NULL)) AS UnknownProductLines,
  (SELECT COUNT(*) FROM lines WHERE TotalCost > 2147483647 OR TotalCost < -2147483648) AS OverflowLines,
  (SELECT COUNT(*) FROM order_docs WHERE {valid_day_sql("OrderDate")} IS NULL) AS BadDates"""

DISTINCT_ORDERS_SQL = """
SELECT OrderID, CustomerID, Products, Quantities, any_value(PriceMap) AS PriceMap, OrderDate, COUNT(*) AS Copies
FROM order_docs
GROUP BY OrderID, CustomerID, Products, Quantities, list_sort(map_entries(PriceMap)), OrderDate"""

REPEATED_ORDER_ROWS_SQL = """
SELECT OrderID, COUNT(*) AS Rows,
       COUNT(DISTINCT (CustomerID, Products, Quantities, list_sort(map_entries(PriceMap)), OrderDate)) AS Versions
FROM order_docs WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING COUNT(*) >= 2"""

CATEGORY_NAME_VARIANTS_SQL = """
WITH raw AS (SELECT Category, COUNT(*) AS Rows FROM product_catalog WHERE Category IS NOT NULL GROUP BY Category),
n AS (
  SELECT Category, lower(regexp_replace(nfc_normalize(Category), '^\\s+|\\s+$', '', 'g')) AS Normalized, Rows FROM raw
)
SELECT Category, Normalized, Rows FROM n
WHERE Normalized IN (SELECT Normalized FROM n GROUP BY Normalized HAVING COUNT(*) >= 2)"""
