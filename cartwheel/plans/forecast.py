"""How many orders will hold each product next month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import valid_day

#: Months that a forecast looks back on.
HISTORY_MONTHS = 6


def product_months(orders: DataFrame, until: date) -> DataFrame:
    """``Product, Month, Orders``: order rows that hold a product, for every month from its first one to ``until``."""
    day = valid_day(F.col("OrderDate"))
    held = orders.select(F.trunc(day, "month").alias("Month"), F.explode(F.array_distinct("Products")).alias("Product"))
    counts = held.where(F.col("Month").isNotNull() & F.col("Product").isNotNull()).groupBy("Product", "Month").agg(F.count(F.lit(1)).alias("Orders"))
    first = counts.groupBy("Product").agg(F.min("Month").alias("_first")).where(F.col("_first") < F.lit(until))
    every = first.select("Product", F.explode(F.sequence("_first", F.lit(until), F.expr("INTERVAL 1 MONTH"))).alias("Month"))
    return every.join(counts, ["Product", "Month"], "left").fillna(0, ["Orders"])


def product_demand_forecast(orders: DataFrame, start: date, until: date) -> DataFrame:
    """A forecast for each month from ``start`` to ``until`` and each product sold before it, beside what came true.

    A product's mean over its last months is its expected number of orders.  The
    forecast is the number that is as often too high as too low, which for the
    many products with few orders lies below the mean, and costs least when
    errors add up.
    """
    number = F.months_between("Month", F.lit(date(1970, 1, 1))).cast("int")
    earlier = Window.partitionBy("Product").orderBy("_month").rangeBetween(-HISTORY_MONTHS, -1)
    months = product_months(orders, until).withColumn("_month", number).withColumn("_mean", F.avg("Orders").over(earlier))
    forecast = F.floor(F.col("_mean") + F.lit(1 / 3)).cast("double")
    return months.where(F.col("Month").between(F.lit(start), F.lit(until)) & F.col("_mean").isNotNull()).select("Month", "Product", "Orders", forecast.alias("Forecast"))
