"""Lookups between events, against SQL and plain Python."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import duckdb

from reelstat.plans import event_jobs, events
from tests.conftest import canon


def test_last_click_matches_its_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        con = duckdb.connect()
        con.sql(f"CREATE VIEW events AS SELECT * FROM read_parquet('{os.path.join(folder, 'events.parquet')}')")
        got = map(tuple, event_jobs.last_click_before_purchase(spark, folder).collect())
        assert canon(got) == canon(con.sql(event_jobs.LAST_CLICK_BEFORE_PURCHASE_SQL).fetchall())


def test_last_click_of_busy_users_with_equal_times(spark):
    rng, start = random.Random(3), datetime(2024, 1, 1)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *(start + timedelta(minutes=17 * rng.randrange(400)) for _ in range(9))]),
             rng.choice(["click", "purchase", "Click", None])) for i in range(600)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, event_type string")
    known = {r for r in rows if None not in r}
    expected = []
    for i, user, ts, kind in known:
        if kind == "purchase":
            before = max(((t, j) for j, u, t, k in known if k == "click" and u == user and t < ts), default=(None, None))
            expected.append((i, user, ts, before[1], before[0]))
    assert canon(map(tuple, events.last_click_before_purchase(df).collect())) == canon(expected)
