"""Sketch-based queries against exact answers computed in memory."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from clickstar import queries as q
from clickstar.plans import ingest, warehouse


def _rank_ok(values: list[float], estimate: float, p: float) -> bool:
    """The estimate is a group value whose rank lies near the exact rank p n.

    Ranks are 1-based; tied values may take any of their ranks. One extra
    position of slack covers rank conventions in very small groups.
    """
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    if not ranks:
        return False
    slack = 0.01 * n + 1
    return min(ranks) <= p * n + slack and max(ranks) >= p * n - slack


def _key(v):
    return "<null>" if v is None or v != v else v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bounce_quartiles_are_near_exact_ranks(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = q.approx_bounce_quartiles(spark, path).collect()
    fact = warehouse.fct_sessions(ingest.staged_from_folder(spark, path, False), {})
    rows = fact.select("converted", "bounce_rates").toPandas().dropna(subset=["bounce_rates"])
    groups = {_key(k): sorted(g["bounce_rates"]) for k, g in rows.groupby(rows["converted"].astype(object).where(
        rows["converted"].notna(), None), dropna=False)}
    assert {_key(r["converted"]) for r in got} == set(groups)
    for r in got:
        values = groups[_key(r["converted"])]
        assert r["n"] == len(values)
        assert r["q1"] <= r["median"] <= r["q3"]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, r[name], p), (r["converted"], name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_page_value_deciles_are_near_exact_ranks(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = q.approx_page_value_deciles_by_traffic(spark, path).collect()
    staged = ingest.staged_from_folder(spark, path, False).select("traffic_type", "page_values").toPandas()
    valued = staged[staged["traffic_type"].notna() & (staged["page_values"] > 0)]
    groups = {int(k): sorted(g["page_values"]) for k, g in valued.groupby("traffic_type")}
    assert {r["traffic_type"] for r in got} == set(groups)
    for r in got:
        values = groups[r["traffic_type"]]
        assert r["n"] == len(values)
        assert list(r["deciles"]) == sorted(r["deciles"])
        for i, estimate in enumerate(r["deciles"], start=1):
            assert _rank_ok(values, estimate, i / 10), (r["traffic_type"], i)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_sessions_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {_key(r["month"]): r for r in q.approx_distinct_sessions_by_month(spark, path).collect()}
    raw = pd.read_parquet(os.path.join(path, "session_exports.parquet"), columns=["SessionKey", "Month"])
    raw = raw[raw["SessionKey"].notna()]
    month = raw["Month"].where(raw["Month"] != "NA", None)
    exact = raw.assign(month=month.map(_key)).groupby("month").agg(rows=("SessionKey", "size"),
                                                                  distinct=("SessionKey", "nunique"))
    assert set(got) == set(exact.index)
    for m, r in exact.iterrows():
        assert got[m]["rows"] == r["rows"]
        assert abs(got[m]["distinct_sessions"] - r["distinct"]) <= 0.05 * r["distinct"]
        assert got[m]["distinct_sessions"] <= 1.05 * r["rows"]
