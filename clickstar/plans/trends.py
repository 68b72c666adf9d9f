"""How conversion figures change: by late and re-sent sessions, and over time."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.columns import safe_ratio, utc_date
from clickstar.plans.deliveries import DELIVERY_ORDER, current_sessions
from clickstar.plans.ingest import landed_sessions

# Executors get this module's functions with each task, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sums of costs closer than this are equal.
TIE = 1e-9
PERIODS = "traffic_type int, first_date date, last_date date, sessions long, conversions long, conversion_rate double"


def conversion_restatements(exports: DataFrame) -> DataFrame:
    """Each month's sessions and conversions as they were known at the start of every later month.

    A session's last delivery of a month replaces the one known before. Each
    replacement adds to the new version's month and takes away from the old
    one's, and these changes are added up along the cut-offs.
    """
    columns = ["session_key", *DELIVERY_ORDER, "session_start", "revenue"]
    landed = landed_sessions(exports).select(*columns)
    month = lambda time: F.trunc(utc_date(F.col(time)), "month")
    versions = landed.where("session_key is not null").groupBy("session_key", F.add_months(month("exported_at"), 1).alias("known_by")).agg(
        F.max_by(F.struct(month("session_start").alias("session_month"), (F.col("revenue") == 1).alias("bought")), F.struct(*DELIVERY_ORDER)).alias("new")
    )
    versions = versions.withColumn("old", F.lag("new").over(Window.partitionBy("session_key").orderBy("known_by")))
    change = lambda version, sign: F.struct(
        F.col(f"{version}.session_month").alias("session_month"), F.lit(sign).alias("sessions"),
        F.when(F.col(f"{version}.bought"), sign).otherwise(0).alias("conversions"),
    )
    changes = versions.select("known_by", F.inline(F.array(change("new", 1), change("old", -1)))).where("session_month is not null")
    changes = changes.groupBy("session_month", "known_by").agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"))
    # One row per month and cut-off; there are as many of either as months in the calendar.
    ends = landed.agg(F.min("exported_at").alias("first"), F.max("exported_at").alias("last")).where("first is not null")
    cut_offs = ends.select(F.explode(F.sequence(
        F.add_months(month("first"), 1), F.add_months(month("last"), 1), F.expr("INTERVAL 1 MONTH")
    )).alias("known_by"))
    grid = changes.select("session_month").distinct().crossJoin(F.broadcast(cut_offs))
    along = Window.partitionBy("session_month").orderBy("known_by")
    known = grid.join(changes, ["session_month", "known_by"], "left").select(
        "session_month", "known_by", *[F.coalesce(F.sum(c).over(along), F.lit(0)).cast("long").alias(c) for c in ("sessions", "conversions")]
    )
    return known.where("sessions > 0").withColumn("conversion_rate", safe_ratio(F.col("conversions"), F.col("sessions")))


def cut_points(sessions: np.ndarray, conversions: np.ndarray) -> list[int]:
    """Starts of the successive periods, each of one conversion rate, that explain the days best.

    A period costs what its days are unlikely by, plus the logarithm of the
    number of days. Among equally good cuts the fewest periods win, then the
    earliest start of the last one, and so on.
    """
    n = len(sessions)
    s, c = np.concatenate([[0], np.cumsum(sessions)]), np.concatenate([[0], np.cumsum(conversions)])
    surprise = lambda part, whole: -part * np.log(np.where(part > 0, part, 1) / whole)
    cost, periods, begins = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        size, bought = s[end] - s[:end], c[end] - c[:end]
        total = cost[:end] + np.log(n) + surprise(bought, size) + surprise(size - bought, size)
        best = np.flatnonzero(total <= total.min() + TIE)
        start = best[np.argmin(periods[best])]
        cost[end], periods[end], begins[end] = total[start], periods[start] + 1, start
    found, end = [], n
    while end:
        end = int(begins[end])
        found.append(end)
    return found[::-1]


def conversion_change_points(exports: DataFrame) -> DataFrame:
    """Periods of steady conversion, for all sessions (no traffic type) and for each traffic type.

    Spark counts sessions per day; a series then has at most as many rows as
    the calendar has days, and the series are cut in parallel.
    """
    columns = ["session_key", *DELIVERY_ORDER, "session_start", "revenue", "traffic_type"]
    current = current_sessions(landed_sessions(exports).select(*columns)).where("session_start is not null and revenue in (0, 1)")
    daily = current.groupBy("traffic_type", utc_date(F.col("session_start")).alias("date")).agg(
        F.count("*").alias("sessions"), F.sum("revenue").cast("long").alias("conversions")
    )
    series = daily.where("traffic_type is not null").select("*", F.lit(False).alias("all")).union(
        daily.select(F.lit(None).cast("int"), "date", "sessions", "conversions", F.lit(True))
    )
    series = series.groupBy("all", "traffic_type", "date").agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        sessions, conversions = days["sessions"].to_numpy(), days["conversions"].to_numpy()
        starts = cut_points(sessions, conversions)
        ends = [i - 1 for i in [*starts[1:], len(days)]]
        size, bought = np.add.reduceat(sessions, starts), np.add.reduceat(conversions, starts)
        return pd.DataFrame({
            "traffic_type": days["traffic_type"].iloc[starts].astype("Int32"), "first_date": days["date"].iloc[starts].to_numpy(),
            "last_date": days["date"].iloc[ends].to_numpy(), "sessions": size, "conversions": bought, "conversion_rate": bought / size,
        })

    return series.groupBy("all", "traffic_type").applyInPandas(cut, PERIODS)
