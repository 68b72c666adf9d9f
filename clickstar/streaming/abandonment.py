"""One alert per user who viewed but did not buy within a day, raised as events stream in.

A view opens a wait. It ends with the user's first purchase, or after a day
with an alert. Events are held until the watermark has passed the end of the
wait, so their order within a batch, and up to ``lateness`` between batches,
doesn't matter. Held events and timers live in checkpointed state, which a
restarted query takes up again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from clickstar.functions.columns import local_micros

# Executors get this module's functions with each task, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WAIT = 24 * 3_600_000_000  # microseconds
VIEW, PURCHASE = "view", "purchase"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
TIMED_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def settled_waits(events: list[tuple[int, int, bool]], until: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, bool]]]:
    """Alerts of the waits that are over by ``until``, and the events that later ones need.

    ``events`` are different ``(time, id, is a view)`` of one user; an alert is
    the time of the view that opened the wait, and the views in it.
    """
    alerts, ended = [], None
    events = sorted(events)
    views = [t for t, _, is_view in events if is_view]
    purchases = [t for t, _, is_view in events if not is_view]
    v = p = 0
    while v < len(views) and views[v] + WAIT <= until:
        opened = views[v]
        while p < len(purchases) and purchases[p] < opened:
            p += 1
        bought = p < len(purchases) and purchases[p] <= opened + WAIT
        ended = purchases[p] if bought else opened + WAIT
        first = v
        while v < len(views) and views[v] <= ended:
            v += 1
        if not bought:
            alerts.append((opened, v - first))
    # Without an open wait, purchases older than a wait have no view left to answer.
    since = views[v] if v < len(views) else until - WAIT + 1
    return alerts, [e for e in events if e[0] >= since and (ended is None or e[0] > ended)]


class AbandonedVisits(StatefulProcessor):
    """Holds a user's views and purchases, with one timer for the oldest."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", "time long, id long, is_view boolean")

    def _wake_after(self, time: int) -> None:
        """Settle the wait that an event of this time may have opened; timers count milliseconds."""
        due = (time + WAIT) // 1000 + 1
        timers = [*self.handle.listTimers()]
        if not timers or due < min(timers):
            for timer in timers:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(due)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        earliest = None
        for part in rows:
            self.held.appendList([(int(t), int(i), bool(v)) for t, i, v in zip(part["time"], part["id"], part["is_view"])])
            least = int(part["time"].min())
            earliest = least if earliest is None else min(earliest, least)
        if earliest is not None:
            self._wake_after(earliest)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        events = {(int(t), int(i), bool(v)) for t, i, v in self.held.get()}
        alerts, needed = settled_waits([*events], timerValues.getCurrentWatermarkInMs() * 1000)
        if needed:
            self.held.put(needed)
            self._wake_after(min(needed)[0])
        else:
            self.held.clear()
        if alerts:
            yield pd.DataFrame({"user_id": key[0], "opened": [t for t, _ in alerts], "views": [n for _, n in alerts]})

    def close(self) -> None:
        pass


def _without_zone(micros: Column) -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))


def abandonment_alerts(events: DataFrame, result: str, checkpoint: str, lateness: str = "0 seconds", available_now: bool = True):
    """Append alerts to ``result`` as event time passes; events later than ``lateness`` may be left out.

    Rows without a user or a time are left out, and equal rows count once.
    """
    spark = events.sparkSession
    known = events.where("user_id is not null and ts is not null")
    rows = known.select("user_id", local_micros("ts").alias("time"), F.xxhash64(*events.columns).alias("id"), "event_type")
    # Other events only tell how far time has come.
    rows = rows.withColumn("at", F.timestamp_micros("time")).withWatermark("at", lateness)
    rows = rows.where(F.col("event_type").isin(VIEW, PURCHASE)).withColumn("is_view", F.col("event_type") == VIEW)
    alerts = rows.groupBy("user_id").transformWithStateInPandas(
        AbandonedVisits(), "user_id long, opened long, views long", outputMode="Append", timeMode="EventTime"
    )
    alerts = alerts.select("user_id", _without_zone(F.col("opened")).alias("viewed_at"), _without_zone(F.col("opened") + WAIT).alias("alert_at"), "views")
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", result).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, TIMED_STATE_STORE)  # timers need it; a query keeps the settings it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
