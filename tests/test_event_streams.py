"""Alerts and outcomes that need memory between batches, against plain Python over all rows."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from clickstar.streaming.abandonment import abandonment_alerts

DAY = dt.timedelta(days=1)


def alerts_of_all(rows: list) -> set[tuple]:
    users, latest = defaultdict(set), max(r.ts for r in rows if r.user_id is not None and r.ts)
    for r in rows:
        if r.user_id is not None and r.ts:
            users[r.user_id].add(tuple(r))
    found = set()
    for user, events in users.items():
        views = sorted(e[1] for e in events if e[3] == "view")
        purchases = sorted(e[1] for e in events if e[3] == "purchase")
        ended = dt.datetime.min
        for v in views:
            if v > ended:
                ended = next((p for p in purchases if v <= p <= v + DAY), None)
                if ended is None:
                    ended = v + DAY
                    if ended < latest:
                        found.add((user, v, ended, sum(v <= w <= ended for w in views)))
    return found


def test_alerts_across_restarts(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/events.parquet").where("user_id % 5 = 0")
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 9), dt.date(2024, 1, 16), dt.date(2024, 3, 1)]
    for begin, end in itertools.pairwise(days):
        part = events.where((F.col("ts") >= F.lit(begin)) & (F.col("ts") < F.lit(end)))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        # Each pass is a new query that takes up the state of the one before.
        stream = spark.readStream.schema(events.schema).parquet(f"{scratch}/events")
        abandonment_alerts(stream, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
    found = [tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert len(found) == len(set(found)) > 10 and set(found) == alerts_of_all(events.collect())
