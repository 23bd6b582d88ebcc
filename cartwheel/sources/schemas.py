"""Declared schemas of the order and catalog data.

Every field is nullable: the data is dirty on purpose and no key is enforced.
"""

from pyspark.sql import types as T

ORDER_FIELDS = ["OrderID", "CustomerID", "Products", "Quantities", "PriceMap", "OrderDate"]

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.StringType(), True),
        T.StructField("CustomerID", T.StringType(), True),
        T.StructField("Products", T.ArrayType(T.StringType(), True), True),
        T.StructField("Quantities", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("PriceMap", T.MapType(T.StringType(), T.IntegerType(), True), True),
        T.StructField("OrderDate", T.StringType(), True),
    ]
)

CATALOG_FIELDS = ["ProductID", "ProductName", "Category"]

CATALOG_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CATALOG_FIELDS])

# Raw landed files: one row per file with its whole text.
ORDER_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("layout", T.StringType(), True),
        T.StructField("written_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

CATALOG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("written_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# File layouts of landed order files.
LAYOUT_JSON_LINES = "json_lines"
LAYOUT_JSON_PRETTY = "json_pretty"
LAYOUT_JSON_ONE_LINE = "json_one_line"
