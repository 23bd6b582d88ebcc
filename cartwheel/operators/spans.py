"""Joining points and spans in time: sessions, and the last event before another.

Times are whole microseconds.  One key may hold a large part of all rows, so
rows are first summed up per key and time cell, and only these few cells of a
key are put in order in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def cell(at: str, width: int) -> Column:
    """Where the time's cell begins."""
    return F.col(at) - F.pmod(F.col(at), F.lit(width))


def point_spans(points: DataFrame, key: str, at: str, gap: int) -> DataFrame:
    """``key, First, Last``: spans that cover the points of each cell as long as the gap.

    Two points of one cell are never more than ``gap`` apart, so they belong together.
    """
    return points.groupBy(key, cell(at, gap).alias("_cell")).agg(F.min(at).alias("First"), F.max(at).alias("Last")).drop("_cell")


def joined_spans(spans: DataFrame, key: str, gap: int) -> DataFrame:
    """Add ``Start``: where the chain of spans begins in which each span is at most ``gap`` after those before it."""
    in_order = Window.partitionBy(key).orderBy("First", "Last")
    reached = F.max("Last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("First") > reached + gap), F.col("First"))
    return spans.withColumn("_begins", begins).withColumn("Start", F.max("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("_begins")


def with_last_before(rows: DataFrame, others: DataFrame, key: str, at: str, value: str, width: int = HOUR) -> DataFrame:
    """Add ``value`` to each row: the greatest one among ``others`` of the same key up to the row's time, that instant included.

    ``others`` has the columns ``key``, ``at`` and ``value``, where ``value`` must
    grow with time, such as a struct that starts with ``at``.  Null if there is none.
    """
    sides = rows.withColumn("_row", F.lit(True)).unionByName(others.select(key, at, value), allowMissingColumns=True).withColumn("_cell", cell(at, width))
    own_cell = F.max(value).over(Window.partitionBy(key, "_cell").orderBy(at))
    earlier = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = sides.groupBy(key, "_cell").agg(F.max(value).alias("_last")).withColumn("_earlier", F.max("_last").over(earlier)).drop("_last")
    found = sides.withColumn(value, own_cell).where("_row").join(cells.where("_earlier IS NOT NULL"), [key, "_cell"], "left")
    return found.withColumn(value, F.coalesce(value, "_earlier")).drop("_row", "_cell", "_earlier")
