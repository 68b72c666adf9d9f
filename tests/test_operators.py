"""Distributed operators against brute-force answers on small, odd inputs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickstar.operators.dimensions import bounded_broadcast, surrogate_keys
from clickstar.operators.positions import with_group_positions, with_positions, with_running_totals
from clickstar.operators.quantiles import exact_quantiles


def _rows(n=400, seed=7):
    # Made-up rows for the test: repeated keys, NULL keys and one hot key.
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = rnd.choice(["a", "b", "b", "b", None])
        k = None if rnd.random() < 0.05 else rnd.randint(0, 20)
        out.append((i, g, k, float(rnd.randint(0, 5))))
    return out


def test_positions_are_gap_free_and_follow_the_order(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, k int, v double").repartition(5)
    got = with_positions(df, ["k", "id"], "pos", partitions=7).select("id", "k", "pos").toPandas()
    assert sorted(got["pos"]) == list(range(1, len(got) + 1))
    # NULL keys sort last, ids break ties.
    ordered = got.sort_values("pos")
    keys = [(k is None or k != k, 0 if k != k else k, i) for k, i in zip(ordered["k"], ordered["id"])]
    assert keys == sorted(keys)


def test_positions_spread_one_repeated_key(spark):
    # Every row has the same key: positions still cover 1..n with no repeats.
    df = spark.createDataFrame([(1, "same")] * 250, "x int, k string").repartition(4)
    got = with_positions(df, ["k"], "pos", partitions=6, split_ties=True).select("pos").toPandas()
    assert sorted(got["pos"]) == list(range(1, 251))


def test_group_positions_restart_per_group(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, k int, v double").repartition(3)
    got = with_group_positions(df, ["g"], [F.col("id").asc()], "pos", partitions=5).toPandas()
    for _, part in got.groupby(got["g"].fillna("<null>")):
        part = part.sort_values("id")
        assert list(part["pos"]) == list(range(1, len(part) + 1))


def test_running_totals_match_cumulative_sums(spark):
    data = [(g, s, float(v)) for g in ("m1", "m2") for s, v in enumerate(np.random.default_rng(3).integers(0, 9, 60))]
    df = spark.createDataFrame(data, "g string, s long, v double").repartition(4)
    got = with_running_totals(df, [F.col("s").desc()], ["v"], groups=["g"], partitions=5).toPandas()
    want = pd.DataFrame(data, columns=["g", "s", "v"]).sort_values(["g", "s"], ascending=[True, False])
    want["cum_v"] = want.groupby("g")["v"].cumsum()
    merged = got.merge(want, on=["g", "s"], suffixes=("", "_want"))
    assert len(merged) == len(data)
    assert np.allclose(merged["cum_v"], merged["cum_v_want"])


def test_exact_quantiles_match_linear_interpolation(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "id long, g string, k int, v double")
    got = exact_quantiles(df, ["g"], "k", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).toPandas()
    frame = pd.DataFrame(rows, columns=["id", "g", "k", "v"]).dropna(subset=["k"])
    for _, r in got.iterrows():
        vals = frame[frame["g"].isna()]["k"] if r["g"] is None else frame[frame["g"] == r["g"]]["k"]
        assert r["n"] == len(vals)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert abs(r[name] - np.quantile(vals.to_numpy(dtype=float), p)) < 1e-12


def test_surrogate_keys_number_nulls_last_on_both_paths(spark):
    members = spark.createDataFrame([(3,), (None,), (1,), (2,)], "code int")
    small = surrogate_keys(members, ["code"], "id").orderBy("id").collect()
    big = surrogate_keys(members, ["code"], "id", single_task_limit=0).orderBy("id").collect()
    assert [(r["id"], r["code"]) for r in small] == [(1, 1), (2, 2), (3, 3), (4, None)]
    assert [(r["id"], r["code"]) for r in big] == [(1, 1), (2, 2), (3, 3), (4, None)]


def test_broadcast_only_below_the_size_check(spark):
    dim = spark.range(10).withColumnRenamed("id", "k")
    fact = spark.range(100).select((F.col("id") % 10).alias("k"))
    small = fact.join(bounded_broadcast(dim, max_bytes=10_000), "k")
    large = fact.join(bounded_broadcast(dim, max_bytes=5), "k")
    small_plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small_plan or "BroadcastExchange" in small_plan
    assert large.count() == small.count() == 100
