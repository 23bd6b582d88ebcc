"""Loading the Parquet tables a job works on.

A table folder holds one ``<name>.parquet`` per table.  Loading is lazy: only
the columns and rows a plan needs are read, since Catalyst prunes the scan.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def load_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "order_docs")


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "product_catalog")


def load_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "order_files")


def load_catalog_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "catalog_files")
