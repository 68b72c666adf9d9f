"""Conversion and behaviour aggregates shared by the marts and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.columns import safe_ratio


def conversion_measures(label: str = "converted") -> list[Column]:
    """``sessions`` (rows), ``conversions`` (label sum, NULLs skipped)."""
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col(label)).cast("long").alias("conversions"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    """Add the unrounded ``conversion_rate`` = conversions / sessions."""
    return df.withColumn("conversion_rate", safe_ratio(F.col("conversions"), F.col("sessions")))


def conversion_by(df: DataFrame, keys: Sequence[str], label: str = "converted") -> DataFrame:
    """Sessions, conversions and rate per key; partial aggregation per task."""
    return with_rate(df.groupBy(*keys).agg(*conversion_measures(label)))


def by_rate(keys: Sequence[str]) -> list[Column]:
    """Highest rate first (NULL rates last), ties broken by the keys."""
    return [F.col("conversion_rate").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def count_where(predicate: Column) -> Column:
    """Conditional count that is NULL on empty input, like a SQL ``SUM(CASE)``."""
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("long")


BEHAVIOUR_MEASURES = {
    "avg_total_pageviews": "total_pageviews",
    "avg_total_duration": "total_duration",
    "avg_bounce_rates": "bounce_rates",
    "avg_exit_rates": "exit_rates",
    "avg_page_values": "page_values",
}


def behaviour_means() -> list[Column]:
    """Means of non-NULL page views, duration, bounce, exit and page value."""
    return [F.avg(F.col(src).cast("double")).alias(name) for name, src in BEHAVIOUR_MEASURES.items()]
