"""Which groups of sessions convert better than others, and how sure that is."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.operators.aggregates import conversion_measures, with_rate
from clickstar.plans.deliveries import DELIVERY_ORDER, current_sessions
from clickstar.plans.ingest import landed_sessions
from clickstar.plans.updates import GROUPINGS, MART_COLUMNS
from clickstar.plans.visitors import session_owners
from clickstar.session import shared_dir

# Executors get this module's functions with each task, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOP_SEGMENTS = 20
# Redraws of all visitors behind an interval; a bound then varies by about 2% of the interval's width.
REDRAWS = 2_000
SEED = 42


# Segments ------------------------------------------------------------------


def _exact(column: str) -> Column:
    """A count that may be multiplied with another one at any size."""
    return F.col(column).cast("decimal(19,0)")


def _segment(fixed: dict[str, Column], names: list[str]) -> Column:
    """``segment`` with some of its values replaced."""
    return F.struct(*[fixed.get(n, F.col(f"segment.{n}")).alias(n) for n in names])


def find_conversion_segments(rows: DataFrame, top: int = TOP_SEGMENTS, names: list[str] = S.CATEGORICAL_FEATURES) -> DataFrame:
    """The ``top`` combinations of category values that bring most conversions above the average rate.

    A segment fixes the values of some categories (the others are NULL) and
    must convert better than every segment got by freeing one of them.
    ``rows`` hold the categories, never NULL, and a 0/1 label.

    Segments grow by one value at a time. At best, all conversions of a segment
    lie in a part of it without any other session. If even this would not reach
    the last of the ``top`` segments found so far, none of its parts is counted.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    cells = rows.groupBy(*names).agg(*conversion_measures()).checkpoint()
    sums = [F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions")]
    whole = cells.agg(*sums).first()
    sessions, conversions = whole.sessions or 0, whole.conversions or 0
    excess = _exact("conversions") * F.lit(sessions).cast("decimal(19,0)") - _exact("sessions") * F.lit(conversions).cast("decimal(19,0)")
    order = [F.desc("excess"), "size", *[F.asc_nulls_last(f"segment.{n}") for n in names]]

    free = lambda name: F.lit(None).cast(cells.schema[name].dataType)
    nothing_fixed = F.struct(*[free(n).alias(n) for n in names])
    # Cells of each kept segment; categories from number ``next`` on may still be fixed, the others are NULL and added up.
    members = cells.select("*", nothing_fixed.alias("segment"), F.lit(0).alias("next"))
    wider = members.groupBy("segment").agg(*sums)
    best, enough = None, 1
    for size in range(1, len(names) + 1):
        grown = F.array(*[
            F.when(F.col("next") <= i, F.struct(
                _segment({n: F.col(n)}, names).alias("segment"), F.lit(i + 1).alias("next"),
                *[(F.col(m) if j > i else free(m)).alias(m) for j, m in enumerate(names)],
            )) for i, n in enumerate(names)
        ])
        members = members.select("sessions", "conversions", F.inline(F.filter(grown, lambda g: g.isNotNull())))
        members = members.groupBy("segment", "next", *names).agg(*sums).checkpoint()
        counted = members.groupBy("segment").agg(*sums).where(F.col("conversions") >= enough).checkpoint()
        freed = F.array(*[
            F.when(F.col(f"segment.{n}").isNotNull(), _segment({n: free(n)}, names)) for n in names
        ])
        pairs = counted.select("*", F.explode(F.filter(freed, lambda s: s.isNotNull())).alias("wider"))
        compared = pairs.join(wider.select(
            F.col("segment").alias("wider"), F.col("sessions").alias("wider_sessions"), F.col("conversions").alias("wider_conversions")
        ), "wider")
        better = _exact("conversions") * _exact("wider_sessions") > _exact("wider_conversions") * _exact("sessions")
        found = compared.groupBy("segment", "sessions", "conversions").agg(F.every(better).alias("better")).where("better")
        found = found.select("segment", "sessions", "conversions", excess.alias("excess"), F.lit(size).alias("size"))
        best = (found if best is None else best.union(found)).orderBy(*order).limit(top).checkpoint()
        reached = best.agg(F.count("*").alias("n"), F.min("excess").alias("least")).first()
        if reached.n == top:
            enough = max(1, -(-int(reached.least) // (sessions - conversions)))
        wider = counted
        kept = counted.where(F.col("conversions") >= enough).select("segment")
        members = members.join(kept, "segment", "left_semi")
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")  # over ``top`` rows
    return with_rate(best.withColumn("rank", rank)).select(
        "rank", "segment.*", "sessions", "conversions", "conversion_rate", (F.col("excess").cast("double") / sessions).alias("extra_conversions")
    )


# Intervals -----------------------------------------------------------------


def rate_bounds(sessions: np.ndarray, conversions: np.ndarray, visitors: np.ndarray) -> tuple[float, float]:
    """95% interval of conversions per session when visitors are drawn again at random.

    ``visitors[i]`` visitors have ``sessions[i]`` sessions with ``conversions[i]``
    conversions each. How often any one visitor is drawn is nearly a Poisson
    number of mean one, and their sum one of mean ``visitors[i]``.
    """
    draw = np.random.default_rng(SEED)
    size, bought = np.zeros(REDRAWS), np.zeros(REDRAWS)
    for s, c, n in zip(sessions, conversions, visitors):
        times = draw.poisson(n, REDRAWS)
        size += times * s
        bought += times * c
    drawn = size > 0
    lower, upper = np.quantile(bought[drawn] / size[drawn], [0.025, 0.975])
    return float(lower), float(upper)


def conversion_rate_intervals(marts: DataFrame, exports: DataFrame, visitors: DataFrame) -> DataFrame:
    """Add ``lower`` and ``upper`` to the stored conversion marts: a 95% interval of each rate.

    Visitors, not sessions, are drawn again, as sessions of one visitor are
    alike; a session of no known visitor is its own. Visitors with equal counts
    in a group are drawn together, so a group's work depends on how many
    different counts there are, not on its visitors.
    """
    columns = ["session_key", *DELIVERY_ORDER, "revenue", "month", *MART_COLUMNS[1:]]
    current = current_sessions(landed_sessions(exports).select(*columns)).withColumnRenamed("month", "month_name")
    visitor = F.coalesce(F.concat(F.lit("visitor "), "visitor_key"), F.col("session_key")).alias("visitor")
    owned = current.join(session_owners(visitors), "session_key", "left").select(*MART_COLUMNS, visitor, "revenue")
    shown = {"all": [], **{grouping: names for grouping, (_, names) in GROUPINGS.items()}}
    groups = F.inline(F.array(*[
        F.struct(F.lit(grouping).alias("grouping"), *[
            (F.col(c) if c in names else F.lit(None).cast(current.schema[c].dataType)).alias(c) for c in MART_COLUMNS
        ]) for grouping, names in shown.items()
    ]))
    keys = ["grouping", *MART_COLUMNS]
    each = owned.select("visitor", "revenue", groups).groupBy(*keys, "visitor").agg(
        F.count("*").alias("s"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("c")
    )
    alike = each.groupBy(*keys, "s", "c").agg(F.count("*").alias("n"))
    counts = alike.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("s", "c", "n"))).alias("counts"))

    @F.pandas_udf("lower double, upper double")
    def bounds(sessions: pd.Series, conversions: pd.Series, visitors: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rate_bounds(*group) for group in zip(sessions, conversions, visitors)], columns=["lower", "upper"])

    drawn = counts.select(F.struct(*keys).alias("group"), bounds("counts.s", "counts.c", "counts.n").alias("bounds"))
    known = F.col("conversion_rate").isNotNull()
    return marts.withColumn("group", F.struct(*keys)).join(drawn, "group", "left").select(
        *marts.columns, *[F.when(known, F.col(f"bounds.{b}")).alias(b) for b in ("lower", "upper")]
    )
