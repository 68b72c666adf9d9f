"""Sequences of actions that many users go through."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.columns import local_micros
from clickstar.session import shared_dir

LONGEST_PAUSE = 6 * 3_600_000_000  # microseconds
LEAST_SHARE = Fraction(1, 10)


def frequent_event_paths(events: DataFrame, pause: int = LONGEST_PAUSE, least_share: Fraction = LEAST_SHARE) -> DataFrame:
    """Paths of event types that at least ``least_share`` of all users follow, with any number of other events between.

    Each step comes later than the one before, by at most ``pause``.

    Paths grow by one event at a time from those that enough users follow. Time
    is cut into slots as long as the longest pause. An event then continues a
    path if the path's first end in the same slot is earlier, or its last end
    in the slot before is near enough. Two times per path, user and slot are thus
    all that is kept, however many events a user has.
    """
    shared_dir(events.sparkSession)
    known = events.where("user_id is not null and ts is not null and event_type is not null")
    rows = known.select("user_id", "event_type", local_micros("ts").alias("time")).distinct()
    rows = rows.withColumn("slot", F.floor(F.col("time") / F.lit(pause)).cast("long")).checkpoint()
    everyone = rows.agg(F.count_distinct("user_id")).first()[0]
    enough = max(1, math.ceil(least_share * everyone))

    ends = [F.min("time").alias("first"), F.max("time").alias("last")]
    spans = rows.groupBy(F.array("event_type").alias("path"), "user_id", "slot").agg(*ends).checkpoint()
    found, never = None, F.lit(None).cast("long")
    while True:
        followed = spans.select("path", "user_id").distinct().groupBy("path").agg(F.count("*").alias("users"))
        frequent = followed.where(F.col("users") >= enough).checkpoint()
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            return found.withColumn("share", F.col("users") / F.lit(everyone))
        reach = spans.join(frequent.select("path"), "path", "left_semi").select("path", "user_id", F.inline(F.array(
            F.struct("slot", F.col("first").alias("after"), never.alias("until")),
            F.struct((F.col("slot") + 1).alias("slot"), never.alias("after"), (F.col("last") + pause).alias("until")),
        )))
        reach = reach.groupBy("path", "user_id", "slot").agg(F.max("after").alias("after"), F.max("until").alias("until"))
        steps = reach.join(rows, ["user_id", "slot"]).where("time > after or time <= until")
        grown = steps.withColumn("path", F.concat("path", F.array("event_type")))
        # Without its first event, a path that enough users follow is one as well.
        rest = F.slice("path", F.lit(2), F.size("path") - 1)
        grown = grown.withColumn("rest", rest).join(frequent.select(F.col("path").alias("rest")), "rest", "left_semi")
        spans = grown.groupBy("path", "user_id", "slot").agg(*ends).checkpoint()
