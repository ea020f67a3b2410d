"""Sessions of users, kept current while events arrive, however late.

Time is cut into slots as long as the gap that ends a session. Events of a user in one slot always
belong together, so a session is a run of slots, and finding it takes one row per user and slot:
a user with very many events has no more of them than time has slots.

Each micro-batch adds its events and slots to what is stored, finds the sessions that they touch,
and delivers these anew. A session that was delivered with another start is withdrawn, by a row
without events. Everything is kept per batch, and a batch reads earlier ones only, so a replayed
batch does the same again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GAP_SECONDS = 1800


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 by the clock that the time was read from, whatever the session's time zone."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (days * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def _slot(ts: Column, gap: int) -> Column:
    return _micros(ts) - F.pmod(_micros(ts), F.lit(gap))


def _write_batch(out_dir: str, gap_seconds: float):
    gap = int(gap_seconds * 1_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def store(df: DataFrame, name: str) -> None:
            # Overwriting this batch's own folder makes a replayed batch idempotent.
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))

        def stored(name: str, newest: int) -> DataFrame:
            return spark.read.parquet(os.path.join(out_dir, name)).where(F.col("batch_id") <= newest)

        known = batch.where("user_id is not null and ts is not null")
        store(known.select("user_id", "ts", "event_id", _slot(F.col("ts"), gap).alias("slot")).distinct(), "events")
        events = stored("events", batch_id)
        store(events.where(F.col("batch_id") == batch_id).groupBy("user_id", "slot").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last")), "slots")

        slots = stored("slots", batch_id)
        users = slots.where(F.col("batch_id") == batch_id).select("user_id").distinct()
        slots = slots.join(users, "user_id", "left_semi").groupBy("user_id", "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.max("batch_id").alias("newest"))
        in_time = Window.partitionBy("user_id").orderBy("slot")
        opens = F.coalesce(_micros(F.col("first")) - _micros(F.lag("last").over(in_time)) >= gap, F.lit(True))
        slots = slots.withColumn("opens", F.when(opens, F.col("first")))
        slots = slots.withColumn("session_start", F.last("opens", ignorenulls=True).over(in_time))
        session = Window.partitionBy("user_id", "session_start")
        touched = slots.select("user_id", "slot", "session_start", F.max("last").over(session).alias("session_end"),
                               F.max("newest").over(session).alias("newest")).where(F.col("newest") == batch_id)
        store(touched.drop("newest"), "touched")
        touched = stored("touched", batch_id).where(F.col("batch_id") == batch_id).drop("batch_id")

        # Only the time that the touched sessions span is read again.
        begin, end = touched.agg(F.min("slot"), F.max("slot")).first()
        span = F.col("slot").between(begin, end)
        sessions = events.where(span).join(touched, ["user_id", "slot"]).groupBy(
            "user_id", "session_start", "session_end").agg(F.count_distinct("event_id").alias("event_count"))
        if batch_id:
            before = stored("sessions", batch_id - 1).select(
                "user_id", F.col("session_start").alias("old_start"), _slot(F.col("session_start"), gap).alias("slot"))
            withdrawn = before.where(span).distinct().join(touched, ["user_id", "slot"]).where("old_start != session_start")
            sessions = sessions.union(withdrawn.select("user_id", "old_start", "session_end", F.lit(0).cast("long")))
        store(sessions, "sessions")

    return write


def start_session_stream(events_stream: DataFrame, out_dir: str, checkpoint_dir: str, gap_seconds: float = GAP_SECONDS,
                         available_now: bool = True, processing_time: str | None = None):
    """Start grouping events (event_id, user_id, ts) into sessions; returns the ``StreamingQuery``.

    Events of a user that follow each other by less than ``gap_seconds`` share a session. Those
    without a user or time take no part; repeated ones count once.
    """
    writer = events_stream.select("event_id", "user_id", "ts").writeStream.option(
        "checkpointLocation", checkpoint_dir).foreachBatch(_write_batch(out_dir, gap_seconds))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions as of the last batch. Columns: user_id, session_start, session_end, event_count."""
    latest = spark.read.parquet(os.path.join(out_dir, "sessions")).groupBy("user_id", "session_start").agg(
        F.max_by(F.struct("session_end", "event_count"), "batch_id").alias("s"))
    return latest.where("s.event_count > 0").select("user_id", "session_start", "s.session_end", "s.event_count")
