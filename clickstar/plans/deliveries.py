"""Delivery monitoring: repeats, re-sent sessions, lateness and daily volume.

Exporters re-send sessions in later files, and the landing zone sometimes
stores a line twice. These jobs summarise what each key and each file
brought, and how late rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.functions.columns import coerce_flag, safe_ratio, utc_date
from clickstar.plans.ingest import landed_sessions

DELIVERY_ORDER = ["exported_at", "export_file", "line_no"]


def session_content() -> Column:
    """A session's content: start, measures, month, codes, visitor type, flags.

    Read from ``landed_with_text`` rows: flags are coerced, so flag text that
    coerces to the same number is the same content, while month and visitor
    type are compared as delivered. Struct equality treats NULL fields as
    equal.
    """
    return F.struct(
        "session_start", *S.MEASURES, "month_text", *S.CODES, "visitor_text", "weekend", "revenue"
    )


def landed_with_text(exports: DataFrame) -> DataFrame:
    """Landed rows that also keep Month and VisitorType exactly as delivered."""
    return landed_sessions(
        exports.withColumns({"month_text": F.col("Month"), "visitor_text": F.col("VisitorType")})
    )


def dedupe_sessions(exports: DataFrame) -> DataFrame:
    """Per session key: distinct lines, distinct contents, first and last export.

    Distinct counts are planned as two-level aggregations, so a key with
    many deliveries is pre-aggregated on every task before the shuffle.
    """
    keyed = landed_with_text(exports).where(F.col("session_key").isNotNull())
    return keyed.groupBy("session_key").agg(
        F.count_distinct("export_file", "line_no").alias("deliveries"),
        F.count_distinct(session_content()).alias("versions"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )


def latest_deliveries(landed: DataFrame) -> DataFrame:
    """The current version of each session key: its latest delivery.

    Latest means greatest (exported_at, export_file, line_no). ``max_by``
    is a partial aggregate, so a key delivered very often costs one
    row per task before the shuffle. The merge is associative, which makes
    the result independent of how files are batched.
    """
    keyed = landed.where(F.col("session_key").isNotNull())
    order = F.struct(*DELIVERY_ORDER)
    payload = F.struct("export_file", "line_no", "exported_at", "revenue", "page_values")
    latest = keyed.groupBy("session_key").agg(F.max_by(payload, order).alias("_latest"))
    return latest.select("session_key", "_latest.*")


def current_sessions(landed: DataFrame) -> DataFrame:
    """Every column of the latest delivery of each session key."""
    columns = [c for c in landed.columns if c != "session_key"]
    latest = landed.where("session_key is not null").groupBy("session_key").agg(
        F.max_by(F.struct(*columns), F.struct(*DELIVERY_ORDER)).alias("_latest")
    )
    return latest.select("session_key", "_latest.*")


def session_upsert_changes(exports: DataFrame) -> DataFrame:
    """Per export file: keys inserted, updated with new content, re-sent unchanged.

    Each (key, file) is first reduced to its last line in the file, so a
    key's history holds at most one row per file before it is ordered.
    """
    keyed = landed_with_text(exports).where(F.col("session_key").isNotNull())
    per_file = keyed.groupBy("session_key", "export_file", "exported_at").agg(
        F.max_by(session_content(), F.col("line_no")).alias("content")
    )
    history = Window.partitionBy("session_key").orderBy("exported_at", "export_file")
    previous = F.lag("content").over(history)
    first = F.row_number().over(history) == 1
    classified = per_file.select(
        "export_file",
        "exported_at",
        F.when(first, "inserted").when(previous == F.col("content"), "unchanged").otherwise("updated").alias("change"),
    )
    return classified.groupBy("export_file", "exported_at").agg(
        F.count(F.when(F.col("change") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("change") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("change") == "unchanged", 1)).alias("unchanged"),
    )


def _with_total(df: DataFrame, count_col: str) -> DataFrame:
    """Attach the column's grand total from a one-row aggregate."""
    total = df.agg(F.sum(count_col).alias("_total")).withColumn("_k", F.lit(1))
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")


def late_arrival_profile(exports: DataFrame) -> DataFrame:
    """How many whole days after the session started each line was exported."""
    lines = exports.dropDuplicates(["export_file", "line_no"]).where(F.col("SessionStart").isNotNull())
    lag = F.floor(
        (F.unix_micros("exported_at") - F.unix_micros("SessionStart")) / F.lit(86_400_000_000)
    ).cast("long")
    counts = lines.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("sessions"))
    with_total = _with_total(counts, "sessions")
    return with_total.select(
        "lag_days", "sessions", safe_ratio(F.col("sessions"), F.col("_total")).alias("share")
    ).orderBy("lag_days")


def conversion_by_export_day(exports: DataFrame) -> DataFrame:
    """Delivered rows, labeled rows and conversions per UTC export date."""
    revenue = coerce_flag(F.col("Revenue"), "revenue")
    daily = exports.groupBy(utc_date(F.col("exported_at")).alias("export_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(revenue.isin(0, 1), 1)).alias("labeled"),
        F.count(F.when(revenue == 1, 1)).alias("conversions"),
    )
    return daily.withColumn(
        "conversion_rate", safe_ratio(F.col("conversions"), F.col("labeled"))
    ).orderBy("export_date")
