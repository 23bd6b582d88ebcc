"""Following user events as they arrive: sessions, credit for purchases, and users who fall silent.

The inputs are streams of events (event_id, ts, user_id, event_type).  Each job
keeps its progress in a checkpoint folder and resumes there after a stop.  What
a batch writes replaces an earlier attempt of the same batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.spans import HOUR, cell, joined_spans, point_spans
from cartwheel.plans.activity import ATTRIBUTION_SPAN, SESSION_GAP, last_clicks, session_counts, timed_events
from cartwheel.streaming.landing import BATCH_COLUMN, batch_path, read_batches, run_batches, write_batch

EVENT_DDL = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def event_stream(spark: SparkSession, feed_path: str) -> DataFrame:
    """Events from a folder of Parquet files, as files are added."""
    return spark.readStream.schema(EVENT_DDL).parquet(feed_path)


def _day(at: str) -> Column:
    """UTC date of a time in microseconds."""
    return F.date_from_unix_date((cell(at, 24 * HOUR) / (24 * HOUR)).cast("int"))


def _state_before(spark: SparkSession, path: str, ddl: str, progress_path: str, batch_id: int | None = None) -> DataFrame:
    """The table as the last batch (before ``batch_id``) left it; every batch has a row in the progress table."""
    done = read_batches(spark, progress_path, PROGRESS_DDL, before=batch_id)
    last = done.select(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(batch_path(path, last))


# Sessions.

POINT_DDL = "user_id bigint, At bigint, event_id bigint, event_type string, Day date"
SESSION_DDL = "user_id bigint, Start bigint, End bigint, Events bigint, Purchases bigint"
PROGRESS_DDL = "Purchases bigint, Clicks bigint"


def start_sessions(stream: DataFrame, table_path: str, checkpoint: str, gap: int = SESSION_GAP) -> StreamingQuery:
    """Keep a table of all users' sessions up to date with every batch, however late its events are.

    New events may start a session, lengthen one, or join several.  Only the
    sessions that new events touch are counted again, from the events of the days
    they cover; the others are carried over.  Counting again rather than adding
    keeps repeated events from counting twice.
    """

    def handle(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        points = timed_events(events).distinct().withColumn("Day", _day("At"))
        points.hint("rebalance", "Day").write.mode("overwrite").partitionBy("Day").parquet(batch_path(f"{table_path}/events", batch_id))
        points = read_batches(spark, f"{table_path}/events", POINT_DDL, before=batch_id + 1)

        known = _state_before(spark, f"{table_path}/sessions", SESSION_DDL, f"{table_path}/progress", batch_id)
        fresh = point_spans(points.where(F.col(BATCH_COLUMN) == batch_id), "user_id", "At", gap)
        spans = known.select("user_id", F.col("Start").alias("First"), F.col("End").alias("Last"), "Events", "Purchases").unionByName(fresh, allowMissingColumns=True)
        joined = joined_spans(spans, "user_id", gap).groupBy("user_id", "Start")
        # A span without a count is new.
        sessions = joined.agg(F.max("Last").alias("End"), F.sum("Events").alias("Events"), F.sum("Purchases").alias("Purchases"), F.bool_or(F.col("Events").isNull()).alias("_changed")).persist()

        on_day = F.explode(F.sequence(_day("Start"), _day("End")))
        changed = sessions.where("_changed").select("user_id", "Start", "End", on_day.alias("Day"))
        days = [row.Day for row in changed.select("Day").distinct().collect()]
        own = points.where(F.col("Day").isin(days)).join(changed, ["user_id", "Day"]).where("At BETWEEN Start AND End")
        counted = session_counts(own).join(sessions.where("_changed").select("user_id", "Start", "End"), ["user_id", "Start"], "right").fillna(0, ["Events", "Purchases"])
        columns = ["user_id", "Start", "End", "Events", "Purchases"]
        write_batch(sessions.where("NOT _changed").select(columns).unionByName(counted.select(columns)), f"{table_path}/sessions", batch_id)
        write_batch(spark.createDataFrame([(None, None)], PROGRESS_DDL), f"{table_path}/progress", batch_id)
        sessions.unpersist()

    return run_batches(stream, handle, checkpoint)


def current_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """All sessions as of the last finished batch."""
    sessions = _state_before(spark, f"{table_path}/sessions", SESSION_DDL, f"{table_path}/progress")
    return sessions.select("user_id", F.timestamp_micros("Start").alias("SessionStart"), F.timestamp_micros("End").alias("SessionEnd"), "Events", "Purchases")


# Credit for purchases.

MOMENT_DDL = "event_id bigint, user_id bigint, At bigint"
CREDIT_DDL = "event_id bigint, user_id bigint, PurchasedAt timestamp, ClickID bigint, ClickedAt timestamp"


def start_attribution(purchases: DataFrame, clicks: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Credit each purchase to the user's last click in the week before it.

    Each stream comes in time order, but either may run ahead of the other.  A
    purchase waits until both streams have passed its time; then no click that
    counts can follow, and neither can a repeat of the purchase.  Clicks are kept
    for a week behind that point, as no later purchase looks further back.
    """
    both = purchases.withColumn("_click", F.lit(False)).unionByName(clicks.withColumn("_click", F.lit(True)))

    def handle(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        progress = f"{table_path}/progress"
        events = events.persist()
        moments = {is_click: timed_events(events.where(F.col("_click") == is_click)).select("event_id", "user_id", "At") for is_click in (False, True)}
        known = {name: _state_before(spark, f"{table_path}/{name}", MOMENT_DDL, progress, batch_id) for name in ("waiting", "clicks")}
        waiting = known["waiting"].union(moments[False]).distinct()
        recent = known["clicks"].union(moments[True]).distinct()

        before = read_batches(spark, progress, PROGRESS_DDL, before=batch_id).agg(F.max("Purchases"), F.max("Clicks")).first()
        now = [moments[is_click].agg(F.max("At")).first()[0] for is_click in (False, True)]
        reached = [max((at for at in pair if at is not None), default=None) for pair in zip(before, now)]
        # Everything before this point is complete in both streams.
        complete = -(2**62) if None in reached else min(reached)

        write_batch(last_clicks(waiting.where(F.col("At") < complete), recent), f"{table_path}/credits", batch_id)
        write_batch(waiting.where(F.col("At") >= complete), f"{table_path}/waiting", batch_id)
        write_batch(recent.where(F.col("At") >= complete - ATTRIBUTION_SPAN), f"{table_path}/clicks", batch_id)
        write_batch(spark.createDataFrame([tuple(reached)], PROGRESS_DDL), progress, batch_id)
        events.unpersist()

    return run_batches(both, handle, checkpoint)


def credited_purchases(spark: SparkSession, table_path: str) -> DataFrame:
    """All credited purchases, and those still waiting with the best click so far."""
    settled = read_batches(spark, f"{table_path}/credits", CREDIT_DDL).drop(BATCH_COLUMN)
    waiting, clicks = (_state_before(spark, f"{table_path}/{name}", MOMENT_DDL, f"{table_path}/progress") for name in ("waiting", "clicks"))
    return settled.unionByName(last_clicks(waiting, clicks))


# Users who fall silent.

SILENCE = "24 hours"
ALERT_DDL = "user_id bigint, LastClick timestamp, AlertAt timestamp"


def stalled_purchases(stream: DataFrame, silence: str = SILENCE) -> DataFrame:
    """An alert for each click that is followed by silence, given once the stream has gone on for that long.

    A user's events belong together until a silence; Spark closes such a group
    when the time of the stream passes its end, even if that user sends nothing
    more, and keeps only three times a group until then.  Its clock counts whole
    milliseconds, so times are stretched by a thousand to keep every microsecond.
    """
    events = timed_events(stream).withColumn("_time", F.timestamp_millis("At")).withWatermark("_time", "0 seconds")
    number, unit = silence.split()
    group = F.session_window("_time", f"{int(number) * 1000} {unit}")
    of_type = lambda name: F.max(F.when(F.col("event_type") == name, F.col("At")))
    closed = events.groupBy("user_id", group.alias("_group")).agg(F.max("At").alias("_last"), of_type("click").alias("_click"), of_type("purchase").alias("_purchase"))
    stalled = closed.where("_click = _last AND NOT (_purchase <=> _last)")
    at = F.timestamp_micros("_last")
    return stalled.select("user_id", at.alias("LastClick"), (at + F.expr(f"INTERVAL '{number}' {unit}")).alias("AlertAt"))


def start_stalled_purchases(stream: DataFrame, alerts_path: str, checkpoint: str) -> StreamingQuery:
    """Append alerts to a table of files, each exactly once."""
    return (
        stalled_purchases(stream)
        .writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def given_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(ALERT_DDL).parquet(alerts_path)
