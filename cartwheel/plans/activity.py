"""What users do over time: sessions, how many are open at once, and what led to a purchase.

Events have the columns event_id, ts, user_id and event_type.  Rows without a
time or a user are left out.  ``At`` is the time in microseconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import utc_micros
from cartwheel.operators.running import running_totals
from cartwheel.operators.spans import HOUR, cell, joined_spans, point_spans, with_last_before

SESSION_GAP = 4 * HOUR
ATTRIBUTION_SPAN = 168 * HOUR


def timed_events(events: DataFrame) -> DataFrame:
    """``user_id, At, event_id, event_type`` of the events that have a user and a time."""
    return events.select("user_id", utc_micros(events, "ts").alias("At"), "event_id", "event_type").where("user_id IS NOT NULL AND At IS NOT NULL")


def session_counts(points: DataFrame) -> DataFrame:
    """Distinct events and purchases of each session; ``points`` carry their session's ``Start``."""
    is_purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    events = points.where("event_id IS NOT NULL").groupBy("user_id", "Start", "event_id").agg(F.max(is_purchase.cast("int")).alias("_purchase"))
    return events.groupBy("user_id", "Start").agg(F.count(F.lit(1)).alias("Events"), F.sum("_purchase").alias("Purchases"))


def session_spans(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``user_id, Start, End`` of every session: events at most ``gap`` apart belong together."""
    spans = joined_spans(point_spans(timed_events(events), "user_id", "At", gap), "user_id", gap)
    return spans.groupBy("user_id", "Start").agg(F.max("Last").alias("End"))


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Per UTC hour: sessions open at any instant of it, and the most that were open at one instant.

    A session counts from its first to its last event, both instants included.
    The number of open sessions changes only where one starts, and right after
    one ends; a running total over these changes gives it at every such moment.
    """
    sessions = session_spans(events)
    hours = F.explode(F.sequence(cell("Start", HOUR), cell("End", HOUR), F.lit(HOUR).cast("long")))
    per_hour = sessions.select("Start", hours.alias("_hour")).groupBy("_hour")
    per_hour = per_hour.agg(F.count(F.lit(1)).alias("Sessions"), F.count_if(F.col("Start") <= F.col("_hour")).alias("_at_first"))

    starts = sessions.select(F.col("Start").alias("At"), F.lit(1).alias("Open"))
    changes = starts.union(sessions.select(F.col("End") + 1, F.lit(-1)))
    moments = changes.groupBy("At").agg(F.sum("Open").alias("Open"))
    highest = running_totals(moments, [F.col("At")], ["Open"]).groupBy(cell("At", HOUR).alias("_hour")).agg(F.max("Open").alias("_highest"))
    return per_hour.join(highest, "_hour", "left").select(
        F.timestamp_micros("_hour").alias("Hour"), "Sessions", F.greatest("_at_first", "_highest").alias("Peak")
    )


def last_clicks(purchases: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each purchase with the user's latest click in the week before it, if any.

    Both have the columns user_id, At and event_id.  A click at the same instant
    counts; of clicks at one instant the one with the greatest event_id does.
    """
    found = with_last_before(purchases, clicks.withColumn("Click", F.struct("At", "event_id")), "user_id", "At", "Click")
    recent = F.when(F.col("Click.At") >= F.col("At") - ATTRIBUTION_SPAN, F.col("Click"))
    return found.withColumn("Click", recent).select(
        "event_id",
        "user_id",
        F.timestamp_micros("At").alias("PurchasedAt"),
        F.col("Click.event_id").alias("ClickID"),
        F.timestamp_micros("Click.At").alias("ClickedAt"),
    )
