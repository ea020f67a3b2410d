"""Jobs over the table of events. Each takes (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import events
from reelstat.sources.tables import read_table


def last_click_before_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """For every purchase, the user's latest click before it."""
    return events.last_click_before_purchase(read_table(spark, folder, "events"))


LAST_CLICK_BEFORE_PURCHASE_SQL = """
WITH known AS (
  SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
clicks AS (SELECT user_id, ts, max(event_id) AS event_id FROM known WHERE event_type = 'click' GROUP BY user_id, ts)
SELECT p.event_id, p.user_id, p.ts, c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM known WHERE event_type = 'purchase') p
ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.ts > c.ts
"""
