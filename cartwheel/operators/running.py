"""Running totals over a whole table, without sending it through one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sinks import materialize


def running_totals(rows: DataFrame, order: list[Column], values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows up to and including the row itself.

    ``order`` must tell any two rows apart, or equal rows come in any order.
    The rows are split into ranges of that order.  Each range sums its own rows,
    and the totals of the ranges before it, one number a range, are added on top.
    A null counts as 0.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    in_range = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(*[F.sum(name).alias(name) for name in values])
    offsets = totals.select("_range", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}_before") for name in values])
    summed = {name: F.coalesce(F.sum(name).over(in_range), F.lit(0)) for name in values}
    placed = ranges.withColumns(summed).join(F.broadcast(offsets), "_range")
    return placed.withColumns({name: F.col(name) + F.col(f"_{name}_before") for name in values}).select(*rows.columns)
