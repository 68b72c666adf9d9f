"""Star schema: five dimensions, the session fact and the five marts.

Dimensions hold the observed members of their natural keys, numbered in
ascending key order with NULLs last, so ids depend only on the set of
members and a rebuild over unchanged input reproduces them. The fact keeps
one row per staged session; each dimension key comes from a size-checked
broadcast lookup on the natural key, so sessions are never shuffled to
build it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.functions.columns import month_number, returning_flag, weekend_flag
from clickstar.operators.aggregates import (
    behaviour_means,
    by_rate,
    conversion_by,
)
from clickstar.operators.dimensions import bounded_broadcast, distinct_members, surrogate_keys
from clickstar.plans.ingest import session_measures

DIMENSIONS = ("date", "visitor", "device", "geo", "traffic")

# Natural keys of each dimension, as named in the staged sessions after the
# weekend flag becomes ``is_weekend`` and month becomes ``month_name``.
NATURAL_KEYS = {
    "date": ["month_name", "is_weekend"],
    "visitor": ["visitor_type"],
    "device": ["operating_systems", "browser"],
    "geo": ["region"],
    "traffic": ["traffic_type"],
}

ID_COLUMNS = {
    "date": "date_id",
    "visitor": "visitor_id",
    "device": "device_id",
    "geo": "geo_id",
    "traffic": "traffic_id",
}

FACT_COLUMNS = (
    ["session_id"]
    + [ID_COLUMNS[d] for d in DIMENSIONS]
    + S.MEASURES
    + S.DERIVED_MEASURES
    + ["converted"]
)


def _date_members(staged: DataFrame) -> DataFrame:
    return staged.select(
        F.col("month").alias("month_name"),
        weekend_flag(F.col("weekend")).alias("is_weekend"),
    )


def dim_date(staged: DataFrame) -> DataFrame:
    """Observed (month label, weekend flag) pairs with month numbers.

    Ids follow the month label in binary order (so alphabetical, not
    calendar), then false before true.
    """
    members = distinct_members(_date_members(staged), NATURAL_KEYS["date"])
    numbered = surrogate_keys(members, NATURAL_KEYS["date"], "date_id")
    return numbered.select(
        "date_id",
        "month_name",
        month_number(F.col("month_name")).alias("month_num"),
        "is_weekend",
    )


def dim_visitor(staged: DataFrame) -> DataFrame:
    """Observed visitor types, compared exactly, with the returning flag."""
    members = distinct_members(staged, ["visitor_type"])
    numbered = surrogate_keys(members, ["visitor_type"], "visitor_id")
    return numbered.select("visitor_id", "visitor_type", returning_flag(F.col("visitor_type")).alias("is_returning"))


def dim_device(staged: DataFrame) -> DataFrame:
    """Observed (operating system, browser) code pairs."""
    members = distinct_members(staged, NATURAL_KEYS["device"])
    return surrogate_keys(members, NATURAL_KEYS["device"], "device_id")


def dim_geo(staged: DataFrame) -> DataFrame:
    """Observed region codes."""
    return surrogate_keys(distinct_members(staged, ["region"]), ["region"], "geo_id")


def dim_traffic(staged: DataFrame) -> DataFrame:
    """Observed traffic type codes, in numeric order."""
    return surrogate_keys(distinct_members(staged, ["traffic_type"]), ["traffic_type"], "traffic_id")


DIMENSION_BUILDERS = {
    "date": dim_date,
    "visitor": dim_visitor,
    "device": dim_device,
    "geo": dim_geo,
    "traffic": dim_traffic,
}


def with_natural_keys(staged: DataFrame) -> DataFrame:
    return staged.withColumns(
        {"month_name": F.col("month"), "is_weekend": weekend_flag(F.col("weekend"))}
    )


def fct_sessions(staged: DataFrame, dims: dict[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """The session fact, with a key for each dimension in ``dims``.

    Each key is a left lookup on the natural key; plain equality means a
    NULL natural key stays a NULL fact key even though the dimension has a
    NULL member, which the integrity report then counts. Row count equals
    the staged row count. Dimensions should come from ``bounded_broadcast``
    (or be stored tables) so the lookups are map-side. ``keep`` names further
    staged columns to carry along.
    """
    df = session_measures(with_natural_keys(staged))
    for name in DIMENSIONS:
        if name not in dims:
            continue
        keys = NATURAL_KEYS[name]
        dim = dims[name].select(ID_COLUMNS[name], *keys)
        df = df.join(dim, keys, "left")
    df = df.withColumn("converted", F.col("revenue"))
    return df.select(*keep, *[c for c in FACT_COLUMNS if c in df.columns])


@dataclass
class Star:
    """Lazily built dimensions and fact over one staged session frame.

    Each dimension is built once, cached and size-checked before use in a
    broadcast lookup. ``fact(...)`` only resolves the keys a job needs.
    ``members`` is the frame the dimensions read their natural keys from; it
    holds the same sessions as ``staged`` and defaults to it. Passing the
    plain staged scan there, when ``staged`` carries session ids, lets each
    dimension read just its key columns from Parquet instead of re-reading
    the numbered rows.
    """

    staged: DataFrame
    members: DataFrame | None = None
    _dims: dict[str, DataFrame] = field(default_factory=dict)

    def dim(self, name: str) -> DataFrame:
        if name not in self._dims:
            source = self.staged if self.members is None else self.members
            self._dims[name] = bounded_broadcast(DIMENSION_BUILDERS[name](source))
        return self._dims[name]

    def fact(self, *names: str) -> DataFrame:
        chosen = names or DIMENSIONS
        return fct_sessions(self.staged, {n: self.dim(n) for n in chosen})


def _attach(fact: DataFrame, dim: DataFrame, name: str) -> DataFrame:
    """Inner join on the surrogate key: sessions with a NULL key drop out."""
    return fact.join(dim, ID_COLUMNS[name], "inner")


def mart_conversion_by_month(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Conversion per month label, weekday and weekend members merged."""
    mart = conversion_by(_attach(fact, dim, "date"), ["month_name"])
    return mart.orderBy(*by_rate(["month_name"]))


def mart_conversion_by_visitor(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Conversion per visitor type."""
    mart = conversion_by(_attach(fact, dim, "visitor"), ["visitor_type"])
    return mart.orderBy(*by_rate(["visitor_type"]))


def mart_conversion_by_traffic(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Conversion per traffic type code."""
    mart = conversion_by(_attach(fact, dim, "traffic"), ["traffic_type"])
    return mart.orderBy(*by_rate(["traffic_type"]))


def mart_conversion_by_device(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Conversion per (browser, operating system), browser first."""
    mart = conversion_by(_attach(fact, dim, "device"), ["browser", "operating_systems"])
    return mart.orderBy(*by_rate(["browser", "operating_systems"]))


def mart_behavior_summary(fact: DataFrame) -> DataFrame:
    """Behaviour means per label value over every session; converted first."""
    mart = fact.groupBy("converted").agg(*behaviour_means())
    return mart.orderBy(F.col("converted").desc_nulls_last())


MARTS = {
    "mart_conversion_by_month": ("date", mart_conversion_by_month),
    "mart_conversion_by_visitor": ("visitor", mart_conversion_by_visitor),
    "mart_conversion_by_traffic": ("traffic", mart_conversion_by_traffic),
    "mart_conversion_by_device": ("device", mart_conversion_by_device),
    "mart_behavior_summary": (None, mart_behavior_summary),
}


def build_mart(star: Star, name: str) -> DataFrame:
    """Build one of the five marts from the star's fact and dimension."""
    dim_name, builder = MARTS[name]
    if dim_name is None:
        return builder(fct_sessions(star.staged, {}))
    return builder(star.fact(dim_name), star.dim(dim_name))
