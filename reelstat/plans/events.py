"""What users did before an event, from a table of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_click_before_purchase(events: DataFrame) -> DataFrame:
    """Each distinct purchase with the user's latest click strictly before it, or nulls.

    ``events`` has event_id, user_id, ts and event_type; rows without a user or time take no part.
    Of clicks at the same time, the one with the largest id counts.

    A user may have a large share of all events. So clicks are looked up within one hour first,
    in a window per user and hour. Each hour also gets the latest click of all earlier hours, from a
    table that has one row per user and hour.
    """
    known = events.where("user_id is not null and ts is not null and event_type in ('purchase', 'click')")
    known = known.select("event_id", "user_id", "ts", (F.col("event_type") == "click").alias("is_click")).distinct()
    hours = ["user_id", "day", "hour"]
    known = known.withColumns({
        "day": F.to_date("ts"), "hour": F.hour("ts"), "click": F.when(F.col("is_click"), F.struct("ts", "event_id"))})

    # Purchases come before clicks at the same time, so they don't see these.
    so_far = Window.partitionBy(hours).orderBy("ts", "is_click", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    purchases = known.withColumn("recent", F.last("click", ignorenulls=True).over(so_far)).where(~F.col("is_click"))

    before = Window.partitionBy("user_id").orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = known.groupBy(hours).agg(F.max("click").alias("click")).select(
        *hours, F.last("click", ignorenulls=True).over(before).alias("earlier")).where("earlier is not null")
    found = purchases.join(earlier, hours, "left").withColumn("found", F.coalesce("recent", "earlier"))
    return found.select("event_id", "user_id", "ts", F.col("found.event_id").alias("click_id"), F.col("found.ts").alias("click_ts"))
