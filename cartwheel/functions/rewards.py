"""A table function for SQL: rewards that customers earn by spending.

    register_spend_rewards(spark)
    spark.sql("SELECT * FROM spend_rewards(TABLE(order_lines))")
    spark.sql("SELECT * FROM spend_rewards(TABLE(order_lines), 5000)")

The table needs the columns CustomerID, Day and TotalCost, and may have several
rows a day.  Summing it up by customer and day first spares work, as the
function runs in Python.
"""

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn, SelectedColumn

REWARD_SPEND = 1_000
COLUMNS = ["CustomerID", "Day", "TotalCost"]


class SpendRewards:
    """Adds up a customer's spend day by day; above the limit, the customer earns a reward and the count starts again."""

    @staticmethod
    def analyze(lines: AnalyzeArgument, limit: AnalyzeArgument | None = None) -> AnalyzeResult:
        if not lines.isTable or not set(COLUMNS) <= set(lines.dataType.names):
            raise ValueError(f"spend_rewards needs a table with the columns {', '.join(COLUMNS)}")
        columns = T.StructType(
            [
                T.StructField("CustomerID", lines.dataType["CustomerID"].dataType),
                T.StructField("RewardNo", T.IntegerType()),
                T.StructField("Day", lines.dataType["Day"].dataType),
                T.StructField("Spend", T.LongType()),
            ]
        )
        return AnalyzeResult(columns, partitionBy=[PartitioningColumn("CustomerID")], orderBy=[OrderingColumn("Day")], select=[SelectedColumn(name) for name in COLUMNS])

    def __init__(self):
        self._customer, self._day, self._spend, self._rewards, self._limit = None, None, 0, 0, REWARD_SPEND

    def _reward(self):
        """The reward of the day that is over, if there is one."""
        if self._spend > self._limit:
            self._rewards += 1
            yield self._customer, self._rewards, self._day, self._spend
            self._spend = 0

    def eval(self, line, limit=REWARD_SPEND):
        if line["Day"] != self._day:
            yield from self._reward()
        self._customer, self._day, self._limit = line["CustomerID"], line["Day"], limit
        self._spend += line["TotalCost"] or 0

    def terminate(self):
        yield from self._reward()


def register_spend_rewards(spark: SparkSession) -> None:
    """Make ``spend_rewards`` known to the session's SQL."""
    spark.udtf.register("spend_rewards", udtf(SpendRewards))
