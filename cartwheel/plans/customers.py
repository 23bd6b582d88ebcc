"""Which customers matter, how many are active, and what they earn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import valid_day
from cartwheel.functions.rewards import register_spend_rewards
from cartwheel.operators.lines import costed_rows
from cartwheel.operators.running import running_totals
from cartwheel.sinks import materialize

#: Size of a customer sketch, as a power of two: counts are within about 0.7% for two of three days, and within 5% for all.
SKETCH_BITS = 14


def customer_value_classes(orders: DataFrame) -> DataFrame:
    """All customers by revenue in cents, highest first, with the share that they and those above them bring.

    Class A are the customers who start below 80% of all revenue, B those below 95%.
    """
    finite = F.abs("o_totalprice") < float("inf")
    cents = F.round(F.col("o_totalprice") * 100).cast("bigint")
    revenue = orders.where(F.col("o_custkey").isNotNull() & finite).groupBy("o_custkey").agg(F.sum(cents).alias("Revenue"))
    revenue = materialize(revenue, "customer_revenue")
    counted = revenue.select("o_custkey", F.lit(1).cast("bigint").alias("Rank"), "Revenue", F.col("Revenue").alias("RunningRevenue"))
    ranked = running_totals(counted, [F.col("Revenue").desc(), F.col("o_custkey")], ["Rank", "RunningRevenue"])
    every = revenue.agg(F.sum("Revenue")).scalar()
    above = (F.col("RunningRevenue") - F.col("Revenue")).cast("decimal(38,0)")
    share = F.when(F.col("_all") != 0, F.col("RunningRevenue") / F.col("_all"))
    value_class = F.when(above * 100 < F.col("_all") * 80, "A").when(above * 100 < F.col("_all") * 95, "B").otherwise("C")
    return ranked.withColumn("_all", every.cast("decimal(20,0)")).select(
        "o_custkey", "Rank", "Revenue", "RunningRevenue", share.cast("double").alias("Share"), value_class.alias("Class")
    )


CUSTOMER_VALUE_CLASSES_SQL = """WITH revenue AS (
  SELECT o_custkey, CAST(SUM(CAST(ROUND(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS Revenue
  FROM orders WHERE o_custkey IS NOT NULL AND ISFINITE(o_totalprice) GROUP BY o_custkey
), ranked AS (
  SELECT *, ROW_NUMBER() OVER best AS Rank, CAST(SUM(Revenue) OVER best AS BIGINT) AS RunningRevenue, SUM(Revenue) OVER () AS Total
  FROM revenue WINDOW best AS (ORDER BY Revenue DESC, o_custkey ROWS UNBOUNDED PRECEDING)
)
SELECT o_custkey, Rank, Revenue, RunningRevenue, CASE WHEN Total <> 0 THEN RunningRevenue / Total END AS Share,
  CASE WHEN (RunningRevenue - Revenue) * 100 < Total * 80 THEN 'A' WHEN (RunningRevenue - Revenue) * 100 < Total * 95 THEN 'B' ELSE 'C' END AS Class
FROM ranked"""


def _dated_customers(orders: DataFrame) -> DataFrame:
    """Order rows that name a customer and a real day."""
    return orders.withColumn("Day", valid_day(F.col("OrderDate"))).where("CustomerID IS NOT NULL AND Day IS NOT NULL")


def customer_sketches(orders: DataFrame) -> DataFrame:
    """``Day, Customers``: a small summary of who ordered on each day, from which any period can be counted."""
    return _dated_customers(orders).groupBy("Day").agg(F.hll_sketch_agg("CustomerID", SKETCH_BITS).alias("Customers"))


def active_customers(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """One row: about how many customers ordered from day ``first`` to day ``last``, counted from the summaries alone."""
    period = sketches.where(F.col("Day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("Customers")), F.lit(0)).alias("Customers"))


def rolling_active_customers(sketches: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day, the customers active in the periods that end with it; the summaries are one small row a day."""
    number = sketches.withColumn("_day", F.unix_date("Day"))
    counts = [F.expr(f"hll_sketch_estimate(hll_union_agg(Customers) OVER (ORDER BY _day RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW))").alias(f"Active{days}") for days in periods]
    return number.select("Day", *counts)


def daily_spend(orders: DataFrame) -> DataFrame:
    """``CustomerID, Day, TotalCost``: what each customer spent on each day; lines without a cost add nothing."""
    lines = costed_rows(_dated_customers(orders), keep=("CustomerID", "Day"))
    return lines.groupBy("CustomerID", "Day").agg(F.coalesce(F.sum("TotalCost"), F.lit(0)).alias("TotalCost"))


def spend_rewards(orders: DataFrame) -> DataFrame:
    """Every reward that customers earned, from the table function that SQL users call too."""
    spark = orders.sparkSession
    register_spend_rewards(spark)
    return spark.sql("SELECT * FROM spend_rewards(TABLE({spend}))", spend=daily_spend(orders))
