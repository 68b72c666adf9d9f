"""What visitors do over many sessions: how long they take to buy, and which traffic brings them to it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.columns import utc_date
from clickstar.operators.running import with_earlier
from clickstar.plans.deliveries import DELIVERY_ORDER, current_sessions
from clickstar.plans.ingest import landed_sessions
from clickstar.plans.visitors import session_owners, visitor_sessions
from clickstar.sources.sinks import replace_table

MICROS_PER_DAY = 86_400_000_000
# Visitors kept by a summary, as a power of two: larger counts are estimates, off by 1% or so.
SUMMARY_SIZE = 14
NEGLIGIBLE = 1e-12

PURCHASE, NONE, START = "purchase", "none", "start"


def time_to_first_purchase(exports: DataFrame, visitors: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the days from a visitor's first session to the first purchase, per visitor type.

    Visitors who have not bought yet are watched until the latest session of
    all, and count among those at risk until then. A visitor's type is that of
    the first session. A curve has at most one row per day of the calendar.
    """
    sessions = visitor_sessions(exports, visitors)
    first = sessions.groupBy("visitor_key").agg(
        F.min("session_start").alias("since"),
        F.min_by("visitor_type", F.struct("session_start", "session_key")).alias("visitor_type"),
        F.min(F.when(F.col("revenue") == 1, F.col("session_start"))).alias("bought_at"),
    )
    latest = sessions.agg(F.max("session_start").alias("latest"))
    until = F.unix_micros(F.coalesce("bought_at", "latest")) - F.unix_micros("since")
    watched = first.crossJoin(F.broadcast(latest)).withColumn("days", F.floor(until / MICROS_PER_DAY).cast("long"))
    daily = watched.groupBy("visitor_type", "days").agg(F.count("*").alias("visitors"), F.count("bought_at").alias("purchases"))
    by_type = Window.partitionBy("visitor_type").orderBy("days")
    at_risk = F.sum("visitors").over(Window.partitionBy("visitor_type").orderBy(F.desc("days")))
    curve = daily.withColumn("at_risk", at_risk).where("purchases > 0")
    waiting = F.product(1 - F.col("purchases") / F.col("at_risk")).over(by_type)
    return curve.select("visitor_type", "days", "at_risk", "purchases", waiting.alias("share_waiting"))


def removal_effects(steps: Sequence[tuple[str, str, int]]) -> dict[str, float] | None:
    """How much of the chance to reach a purchase each state carries, in a chain of counted steps.

    The effect of a state is the part of that chance which is lost if every
    step to it ends in ``none`` instead. None without any purchase.
    """
    states = sorted({a for a, _, _ in steps})
    place = {s: i for i, s in enumerate(states)}
    chance, buys = np.zeros((len(states), len(states))), np.zeros(len(states))
    for a, b, n in steps:
        if b == PURCHASE:
            buys[place[a]] += n
        elif b != NONE:
            chance[place[a], place[b]] += n
    if not buys.any():
        return None
    leaving = np.zeros(len(states))
    np.add.at(leaving, [place[a] for a, _, _ in steps], [n for _, _, n in steps])
    visits = np.linalg.inv(np.eye(len(states)) - chance / leaving[:, None])
    reached, start = visits @ (buys / leaving), place[START]
    # Chance to come by a state at all, times the chance of a purchase from there on.
    through = visits[start] / np.diag(visits) * reached / reached[start]
    return {s: float(through[i]) if through[i] >= NEGLIGIBLE else 0.0 for s, i in place.items() if s != START}


def traffic_steps(sessions: DataFrame) -> DataFrame:
    """``(from, to, n)``: steps between traffic types on visitors' ways to a purchase, or to none."""
    rows = sessions.withColumns({
        "day": utc_date(F.col("session_start")), "latest": F.struct("session_start", "session_key", "traffic_type", "revenue"),
    })
    code = lambda column: F.col(column).cast("string")
    # The latest of a visitor's earlier sessions is the one before.
    came = with_earlier(rows, "visitor_key", "day", ["session_start", "session_key"], maxima=["latest"])
    origin = F.when(F.col("before_latest.revenue") == 0, code("before_latest.traffic_type")).otherwise(START)
    moves = came.select(F.inline(F.array(
        F.struct(origin.alias("from"), code("traffic_type").alias("to")),
        F.struct(F.when(F.col("revenue") == 1, code("traffic_type")).alias("from"), F.lit(PURCHASE).alias("to")),
    ))).where("from is not null")
    last = rows.groupBy("visitor_key").agg(F.max("latest").alias("latest")).where("latest.revenue = 0")
    ends = last.select(code("latest.traffic_type").alias("from"), F.lit(NONE).alias("to"))
    return moves.union(ends).groupBy("from", "to").agg(F.count("*").alias("n"))


def attribute_purchases_to_traffic(exports: DataFrame, visitors: DataFrame) -> DataFrame:
    """Purchases shared among all traffic types on the way to them, by what each one's removal would cost.

    Only the table of steps between traffic types reaches the driver.
    """
    sessions = visitor_sessions(exports, visitors).where("traffic_type is not null and revenue in (0, 1)")
    effects = removal_effects([tuple(r) for r in traffic_steps(sessions).collect()])
    found = sessions.sparkSession.createDataFrame([(int(s), e) for s, e in (effects or {}).items()], "traffic_type int, removal_effect double")
    counts = sessions.groupBy("traffic_type").agg(F.count("*").alias("sessions"), F.sum("revenue").cast("long").alias("purchases"))
    everything = Window.partitionBy()  # one row per traffic type
    share = F.col("removal_effect") / F.sum("removal_effect").over(everything)
    return counts.join(F.broadcast(found), "traffic_type", "left").withColumn(
        "attributed_purchases", F.sum("purchases").over(everything) * share
    )


def visitor_profile_versions(exports: DataFrame, visitors: DataFrame) -> DataFrame:
    """Each visitor's region and device over time, with the sessions that began under each profile.

    A profile holds from the export that brought it until one brings another.
    A visitor has at most one profile per export time, so even a shared device
    has a short history; its sessions are matched with it day by day.
    """
    owners = session_owners(visitors)
    landed = landed_sessions(exports).where("session_key is not null")
    profile = F.struct("region", "operating_systems", "browser")
    seen = landed.join(owners, "session_key").groupBy("visitor_key", "exported_at").agg(
        F.max_by(profile, F.struct("export_file", "line_no")).alias("profile")
    )
    by_time = Window.partitionBy("visitor_key").orderBy("exported_at")
    before = F.lag("profile").over(by_time)
    changes = seen.withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("profile"))).where("changed")
    versions = changes.select(
        "visitor_key", F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(by_time).alias("valid_to"), "profile.*"
    ).checkpoint()

    current = current_sessions(landed.select("session_key", *DELIVERY_ORDER, "session_start", "revenue"))
    starts = current.where("session_start is not null").join(owners, "session_key").select(
        "visitor_key", F.col("session_start").alias("time"), (F.col("revenue") == 1).cast("int").alias("bought"), "session_key"
    )
    marks = versions.select("visitor_key", F.col("valid_from").alias("time"), F.col("valid_from").alias("since"))
    events = starts.unionByName(marks, allowMissingColumns=True).withColumn("day", utc_date(F.col("time")))
    # A profile that begins with a session counts for it, so profiles (without a session key) come first.
    known = with_earlier(events, "visitor_key", "day", ["time", "session_key"], maxima=["since"])
    counts = known.where("session_key is not null and before_since is not null").groupBy(
        "visitor_key", F.col("before_since").alias("valid_from")
    ).agg(F.count("*").alias("sessions"), F.coalesce(F.sum("bought"), F.lit(0)).alias("conversions"))
    return versions.join(counts, ["visitor_key", "valid_from"], "left").select(
        *versions.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sessions", "conversions")]
    )


def daily_visitors(exports: DataFrame, visitors: DataFrame) -> DataFrame:
    """``(day, traffic_type, visitors)``: who came, as a set summary that can be merged and intersected."""
    visits = landed_sessions(exports).where("session_start is not null and traffic_type is not null")
    visits = visits.select("session_key", "traffic_type", utc_date(F.col("session_start")).alias("day")).join(session_owners(visitors), "session_key")
    return visits.groupBy("day", "traffic_type").agg(F.theta_sketch_agg("visitor_key", SUMMARY_SIZE).alias("visitors"))


def visitor_overlap(summaries: DataFrame, period: Column) -> DataFrame:
    """Estimated visitors of each two traffic types and those they share, by ``period`` of the daily summaries.

    Only the summaries are read, so that any range of days can be asked for.
    """
    merged = summaries.groupBy(period.alias("period"), "traffic_type").agg(F.theta_union_agg("visitors", SUMMARY_SIZE).alias("visitors"))
    merged = merged.withColumn("n", F.theta_sketch_estimate("visitors")).checkpoint()
    side = lambda s: merged.select("period", *[F.col(c).alias(f"{c}_{s}") for c in ("traffic_type", "visitors", "n")])
    pairs = side("a").join(side("b"), "period").where("traffic_type_a < traffic_type_b")
    shared = F.theta_sketch_estimate(F.theta_intersection("visitors_a", "visitors_b"))
    return pairs.select(
        "period", F.col("traffic_type_a").alias("traffic_a"), F.col("traffic_type_b").alias("traffic_b"),
        F.col("n_a").alias("visitors_a"), F.col("n_b").alias("visitors_b"), shared.alias("shared_visitors"),
    )


def visitor_overlap_by_traffic(exports: DataFrame, visitors: DataFrame, folder: str) -> DataFrame:
    """Store the daily summaries in ``folder`` and compare the traffic types of each calendar month."""
    summaries = replace_table(daily_visitors(exports, visitors), f"{folder}/daily_visitors")
    return visitor_overlap(summaries, F.trunc("day", "month")).withColumnRenamed("period", "month_start")
