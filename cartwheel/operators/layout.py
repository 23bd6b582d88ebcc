"""Laying out a table so that filters on any of several columns read few files.

Each column is cut into ranges that hold about as many rows each.  A row's range
numbers, bit by bit in turn, give its place on a curve that keeps rows with near
values in all columns together.  Files are stretches of that curve, so each
covers a small part of every column, and a filter skips the others by their
least and greatest values.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.running import running_totals

#: Ranges of a column, as a power of two.
RANGE_BITS = 4
MIN_FILES = 96
FILE_ROWS = 5_000_000


def range_bounds(rows: DataFrame, name: str, bits: int = RANGE_BITS) -> list:
    """Where the column's second and further ranges begin; nulls count for nothing."""
    counts = rows.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("Rows"))
    running = running_totals(counts.withColumn("Upto", F.col("Rows")), [F.col(name)], ["Upto"])
    every = running.agg(F.max("Upto")).scalar()
    number = F.floor((F.col("Upto") - F.col("Rows")) * 2**bits / every)
    begins = running.groupBy(number.alias("_range")).agg(F.min(name).alias("_from")).where("_range > 0").orderBy("_range").collect()
    return [row["_from"] for row in begins]


def curve_place(bounds: dict[str, list], bits: int = RANGE_BITS) -> Column:
    """A row's place on the curve; a null lies in the first range."""
    place = F.lit(0).cast("long")
    for at, (name, begins) in enumerate(bounds.items()):
        number = sum((F.coalesce(F.col(name) >= begin, F.lit(False)).cast("long") for begin in begins), F.lit(0).cast("long"))
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(bounds) + at)
    return place


def write_clustered(rows: DataFrame, columns: list[str], path: str) -> DataFrame:
    """Write ``rows`` to a new table at ``path``, clustered by ``columns``, and return it read back."""
    place = curve_place({name: range_bounds(rows, name) for name in columns})
    files = max(MIN_FILES, math.ceil(rows.count() / FILE_ROWS))
    laid_out = rows.withColumn("_place", place).repartitionByRange(files, "_place", *columns).sortWithinPartitions("_place", *columns)
    laid_out.drop("_place").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def file_ranges(table: DataFrame, columns: list[str]) -> DataFrame:
    """One row per file of a table: its lines, and the least and greatest value of each column."""
    bounds = [bound(name).alias(f"{label}{name}") for name in columns for label, bound in (("Min", F.min), ("Max", F.max))]
    return table.groupBy(F.col("_metadata.file_name").alias("File")).agg(F.count(F.lit(1)).alias("Lines"), *bounds)
