"""Connected components of a link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sinks import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Every (node, other) pair in both directions, with the node's smallest neighbour or itself."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
    return both.join(smallest, "node")


def _signature(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    row = links.agg(F.count(F.lit(1)), F.sum(mixed)).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every smaller one.  The
    links shrink to one per node, and a node with many links needs only their
    minimum.  Self-links are allowed; rows with a null end are ignored.
    """
    links = links.toDF("a", "b").where("a is not null and b is not null")
    nodes = links.select("a").union(links.select("b")).distinct()
    current = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = _signature(current)
    while seen[0]:
        large = _nearest(current).where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        current = materialize(small.select("l.a", "l.b").where("a <> b").distinct(), "links")
        before, seen = seen, _signature(current)
        if before == seen:
            break
    found = nodes.withColumnRenamed("a", "node").join(current.withColumnRenamed("a", "node"), "node", "left")
    return materialize(found.groupBy("node").agg(F.coalesce(F.min("b"), F.col("node")).alias("component")), "components")
