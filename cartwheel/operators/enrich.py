"""Enriching order lines from the product catalog.

The join is a left equi-join on ``Product = ProductID`` as exact text.  Every
catalog row with that id matches, so a duplicated id multiplies lines; a line
without a match keeps null name and category.

No broadcast hint is forced: the catalog grows with the data.  Catalyst
broadcasts it when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution switches a
sort-merge join to a broadcast join when the measured size of the catalog side
turns out small, so the broadcast is always behind a size check with a
sort-merge join beyond it.  A hot product on the lines side is handled by
adaptive skew-join splitting, which may split the preserved (left) side of a
left outer join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_catalog(
    lines: DataFrame,
    catalog: DataFrame,
    columns: Sequence[str] = ("ProductName", "Category"),
    product_col: str = "Product",
) -> DataFrame:
    """Left-join catalog ``columns`` onto lines by exact product id."""
    side = catalog.select(F.col("ProductID").alias("_catalog_id"), *columns)
    joined = lines.join(side, lines[product_col] == side["_catalog_id"], "left")
    return joined.drop("_catalog_id")
