"""Business questions answered from the fact and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.columns import NEW_VISITOR, RETURNING_VISITOR, safe_ratio
from clickstar.operators.aggregates import (
    behaviour_means,
    by_rate,
    conversion_by,
    conversion_measures,
    with_rate,
)
from clickstar.operators.positions import with_positions, with_running_totals
from clickstar.operators.quantiles import approx_quantiles, exact_quantiles
from clickstar.plans.warehouse import ID_COLUMNS


def best_month(month_mart: DataFrame) -> DataFrame:
    """The month with the highest rate; ties go to the smallest label."""
    return month_mart.orderBy(*by_rate(["month_name"])).limit(1)


def best_traffic_type(traffic_mart: DataFrame) -> DataFrame:
    """The traffic code with the highest rate; ties go to the smallest code."""
    return traffic_mart.orderBy(*by_rate(["traffic_type"])).limit(1)


def returning_vs_new(visitor_mart: DataFrame) -> DataFrame:
    """Exactly the returning and new visitor rows; other types are not lumped in."""
    rows = visitor_mart.where(F.col("visitor_type").isin(RETURNING_VISITOR, NEW_VISITOR))
    return rows.orderBy(*by_rate(["visitor_type"]))


def top_browsers(device_mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best browsers, counts added across operating systems.

    Rates are recomputed from summed counts, never averaged.
    """
    per_browser = with_rate(
        device_mart.groupBy("browser").agg(
            F.sum("sessions").cast("long").alias("sessions"),
            F.sum("conversions").cast("long").alias("conversions"),
        )
    )
    top = per_browser.orderBy(*by_rate(["browser"])).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*by_rate(["browser"]))).cast("int"))
    return ranked.select("rank", "browser", "sessions", "conversions", "conversion_rate").orderBy("rank")


def pageviews_by_conversion(behaviour_mart: DataFrame) -> DataFrame:
    """Mean page views of converted sessions against the others."""
    return behaviour_mart.select("converted", "avg_total_pageviews")


def bounce_stats_by_conversion(fact: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per label."""
    simple = fact.groupBy("converted").agg(
        F.count("bounce_rates").alias("n"),
        F.avg("bounce_rates").alias("mean"),
        F.stddev_samp("bounce_rates").alias("stddev"),
        F.min("bounce_rates").alias("min"),
        F.max("bounce_rates").alias("max"),
    )
    quartiles = exact_quantiles(fact, ["converted"], "bounce_rates", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quartiles = quartiles.select(F.col("converted").alias("_label"), "q1", "median", "q3")
    joined = simple.join(quartiles, F.col("converted").eqNullSafe(F.col("_label")), "left")
    return joined.select(
        "converted",
        F.col("n").cast("long").alias("n"),
        "mean",
        "stddev",
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def high_intent_conversion(fact: DataFrame, pages: int = 10, exit_rate: float = 0.1) -> DataFrame:
    """Conversion among sessions with more than ``pages`` views and exit under ``exit_rate``."""
    rows = fact.where((F.col("total_pageviews") > pages) & (F.col("exit_rates") < exit_rate))
    return with_rate(rows.agg(*conversion_measures()))


def conversion_by_special_day(fact: DataFrame) -> DataFrame:
    """Conversion per closeness-to-holiday value, nearest-to-furthest order.

    Every session counts; sessions from files that did not deliver the
    closeness value form their own NULL group, listed last.
    """
    mart = conversion_by(fact, ["special_day"])
    return mart.orderBy(F.col("special_day").asc_nulls_last())


def session_funnel_by_page_group(fact: DataFrame) -> DataFrame:
    """Sessions that reach each depth of each page group, and how many of them convert.

    A depth is a page count that occurs; ``groups_reached`` counts the page
    groups a session saw at all. Sessions are counted per exact depth first and
    then added up from the deepest.
    """
    groups = ["administrative", "informational", "product_related"]
    reached = sum((F.when(F.col(g) > 0, 1).otherwise(0) for g in groups), F.lit(0))
    depths = F.array(*[
        F.struct(F.lit(name).alias("page_group"), count.cast("double").alias("depth"))
        for name, count in [(g, F.col(g)) for g in groups] + [("groups_reached", reached)]
    ])
    counts = fact.select(F.inline(depths), "converted").where("depth is not null").groupBy("page_group", "depth").agg(
        F.count("*").alias("sessions"), F.sum(F.coalesce("converted", F.lit(0))).alias("conversions"), F.count("converted").alias("labelled")
    ).checkpoint()
    totals = counts.groupBy("page_group").agg(F.sum("sessions").alias("counted"))
    deeper = with_running_totals(
        counts.where("depth > 0"), [F.col("depth").desc()], ["sessions", "conversions", "labelled"], groups=["page_group"]
    )
    return with_rate(deeper.join(F.broadcast(totals), "page_group").select(
        "page_group",
        "depth",
        F.col("cum_sessions").alias("sessions"),
        safe_ratio(F.col("cum_sessions"), F.col("counted")).alias("share"),
        F.when(F.col("cum_labelled") > 0, F.col("cum_conversions")).alias("conversions"),
    ))


def _segments(fact: DataFrame, visitor_dim: DataFrame, traffic_dim: DataFrame) -> DataFrame:
    joined = fact.join(visitor_dim, ID_COLUMNS["visitor"]).join(traffic_dim, ID_COLUMNS["traffic"])
    return conversion_by(joined, ["visitor_type", "traffic_type"])


def strongest_segments(fact: DataFrame, visitor_dim: DataFrame, traffic_dim: DataFrame) -> DataFrame:
    """Every (visitor type, traffic code) segment ranked by conversion rate."""
    segments = _segments(fact, visitor_dim, traffic_dim)
    ranked = with_positions(segments, by_rate(["visitor_type", "traffic_type"]), "rank")
    return ranked.select(
        "rank", "visitor_type", "traffic_type", "sessions", "conversions", "conversion_rate"
    ).orderBy("rank")


def segment_lift(fact: DataFrame, visitor_dim: DataFrame, traffic_dim: DataFrame) -> DataFrame:
    """Each segment's share of sessions and its rate relative to the overall rate.

    The overall totals are one aggregate row, joined to every segment by
    broadcast on a constant key.
    """
    segments = _segments(fact, visitor_dim, traffic_dim)
    totals = segments.agg(
        F.sum("sessions").alias("_all_sessions"), F.sum("conversions").alias("_all_conversions")
    ).withColumn("_k", F.lit(1))
    joined = segments.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k")
    overall = safe_ratio(F.col("_all_conversions"), F.col("_all_sessions"))
    return joined.select(
        "visitor_type",
        "traffic_type",
        "sessions",
        "conversion_rate",
        safe_ratio(F.col("sessions"), F.col("_all_sessions")).alias("share"),
        F.try_divide(F.col("conversion_rate"), overall).alias("lift"),
    )


def monthly_behavior_by_label(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Behaviour means per (month label, label value)."""
    joined = fact.join(date_dim, ID_COLUMNS["date"])
    out = joined.groupBy("month_name", "converted").agg(
        F.count(F.lit(1)).alias("sessions"), *behaviour_means()
    )
    return out.orderBy("month_name", F.col("converted").desc_nulls_last())


def conversion_rollup(fact_with_keys: DataFrame) -> DataFrame:
    """The four conversion marts and the overall rate in one grouped pass.

    ``fact_with_keys`` is the fact with the natural keys of the date,
    visitor, traffic and device dimensions beside their surrogate keys.
    One scan feeds all five groupings through grouping sets; each grouping
    then drops sessions whose surrogate key is NULL, as its mart's inner
    join does.
    """
    df = fact_with_keys.select(
        F.when(F.col("date_id").isNotNull(), F.col("month_name")).alias("month_name"),
        F.when(F.col("visitor_id").isNotNull(), F.col("visitor_type")).alias("visitor_type"),
        F.when(F.col("traffic_id").isNotNull(), F.col("traffic_type")).alias("traffic_type"),
        F.when(F.col("device_id").isNotNull(), F.col("browser")).alias("browser"),
        F.when(F.col("device_id").isNotNull(), F.col("operating_systems")).alias("operating_systems"),
        F.col("date_id").isNotNull().alias("_has_date"),
        F.col("visitor_id").isNotNull().alias("_has_visitor"),
        F.col("traffic_id").isNotNull().alias("_has_traffic"),
        F.col("device_id").isNotNull().alias("_has_device"),
        "converted",
    )
    grouped = df.groupingSets(
        [
            ["_has_date", "month_name"],
            ["_has_visitor", "visitor_type"],
            ["_has_traffic", "traffic_type"],
            ["_has_device", "browser", "operating_systems"],
            [],
        ],
        "_has_date",
        "month_name",
        "_has_visitor",
        "visitor_type",
        "_has_traffic",
        "traffic_type",
        "_has_device",
        "browser",
        "operating_systems",
    ).agg(*conversion_measures(), F.grouping_id().alias("_gid"))
    grouping = (
        F.when(F.col("_has_date").isNotNull(), F.lit("month"))
        .when(F.col("_has_visitor").isNotNull(), F.lit("visitor"))
        .when(F.col("_has_traffic").isNotNull(), F.lit("traffic"))
        .when(F.col("_has_device").isNotNull(), F.lit("device"))
        .otherwise(F.lit("all"))
    )
    kept = grouped.where(
        F.coalesce(F.col("_has_date"), F.col("_has_visitor"), F.col("_has_traffic"), F.col("_has_device"), F.lit(True))
    )
    return with_rate(
        kept.select(
            grouping.alias("grouping"),
            "month_name",
            "visitor_type",
            "traffic_type",
            "browser",
            "operating_systems",
            "sessions",
            "conversions",
        )
    )


def approx_bounce_quartiles(fact: DataFrame) -> DataFrame:
    """Approximate bounce-rate quartiles per label from mergeable sketches."""
    q = approx_quantiles(fact, ["converted"], "bounce_rates", [0.25, 0.5, 0.75])
    return q.select(
        "converted",
        F.col("n").cast("long").alias("n"),
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"),
    )


def approx_page_value_deciles_by_traffic(staged: DataFrame) -> DataFrame:
    """Approximate page-value deciles of valued sessions per traffic code.

    Sketches merge per task, so the hot traffic code is no costlier than
    any other.
    """
    valued = staged.where(F.col("traffic_type").isNotNull() & (F.col("page_values") > 0))
    q = approx_quantiles(valued, ["traffic_type"], "page_values", [i / 10 for i in range(1, 10)])
    return q.select("traffic_type", F.col("n").cast("long").alias("n"), F.col("quantiles").alias("deciles"))


def approx_distinct_sessions_by_month(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct session keys per month label.

    HyperLogLog++ with relative standard deviation ``rsd``; the default
    makes a 5% error a five-sigma event.
    """
    keyed = landed.where(F.col("session_key").isNotNull())
    return keyed.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("session_key", rsd).alias("distinct_sessions"),
    )
