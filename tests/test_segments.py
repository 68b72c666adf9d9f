"""Segments and intervals of conversion rates, against plain Python over the same rows."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickstar import queries as q
from clickstar import schema as S
from clickstar.plans import lifecycle
from clickstar.plans.segments import find_conversion_segments, rate_bounds


def segments_by_full_count(rows: list[tuple], top: int) -> list[tuple]:
    """``rows``: category values, then the label. Counts every combination there is."""
    width = len(rows[0]) - 1
    sessions, conversions = Counter(), Counter()
    for *values, label in rows:
        for fixed in itertools.product((False, True), repeat=width):
            segment = tuple(v if f else None for v, f in zip(values, fixed))
            sessions[segment] += 1
            conversions[segment] += label
    everything = (None,) * width
    found = []
    for s, n in sessions.items():
        freed = [s[:i] + (None,) + s[i + 1:] for i, v in enumerate(s) if v is not None]
        if freed and all(conversions[s] * sessions[w] > conversions[w] * n for w in freed):
            excess = conversions[s] * sessions[everything] - n * conversions[everything]
            found.append((-excess, len(freed), [(v is None, v) for v in s], s, n, conversions[s]))
    return [f[3:] for f in sorted(found)[:top]]


@pytest.mark.parametrize("top", [3, 20])
def test_segments_equal_a_full_count(spark, sf001, top):
    rows = lifecycle.model_rows(spark, sf001, with_ids=False).select(*S.CATEGORICAL_FEATURES, S.LABEL)
    found = find_conversion_segments(rows, top).collect()
    want = segments_by_full_count([tuple(r) for r in rows.collect()], top)
    assert [(tuple(r)[1:8], r.sessions, r.conversions) for r in found] == want
    assert [r["rank"] for r in found] == list(range(1, top + 1))


def test_few_segments_and_ties(spark):
    names = ["a", "b"]
    rows = [(1, "x", 1), (1, "y", 1), (2, "x", 0), (2, "y", 0), (3, "x", 1), (3, "y", 0)]
    df = spark.createDataFrame(rows, "a int, b string, converted int")
    found = find_conversion_segments(df, 20, names).collect()
    assert [(r.a, r.b, r.sessions, r.conversions) for r in found] == [(v[0], v[1], n, c) for v, n, c in segments_by_full_count(rows, 20)]
    assert find_conversion_segments(df.where("a = 1"), 20, names).count() == 0
    assert find_conversion_segments(df.where("a = 9"), 20, names).count() == 0


def test_bounds_equal_redrawing_visitor_by_visitor():
    rng = np.random.default_rng(5)
    sessions = rng.geometric(0.4, 1500)
    sessions[0] = 150  # one shared device
    conversions = rng.binomial(sessions, rng.beta(2, 8, 1500))
    alike = Counter(zip(sessions, conversions))
    lower, upper = rate_bounds(*np.array([(s, c, n) for (s, c), n in sorted(alike.items())]).T)
    drawn = rng.integers(0, 1500, (4000, 1500))
    low, high = np.quantile(conversions[drawn].sum(1) / sessions[drawn].sum(1), [0.025, 0.975])
    assert abs(lower - low) < 0.1 * (high - low) and abs(upper - high) < 0.1 * (high - low)


def test_intervals_cover_the_true_rate():
    rng, covered = np.random.default_rng(6), 0
    for _ in range(100):
        # Visitors differ in how readily they buy; on average one session in five is a purchase.
        sessions = rng.integers(1, 6, 1000)
        conversions = rng.binomial(sessions, rng.beta(1, 4, 1000))
        alike = Counter(zip(sessions, conversions))
        lower, upper = rate_bounds(*np.array([(s, c, n) for (s, c), n in sorted(alike.items())]).T)
        covered += lower <= 0.2 <= upper
    assert 88 <= covered


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_intervals_belong_to_the_marts(spark, request, name):
    folder = request.getfixturevalue(name)
    found = q.conversion_rate_intervals(spark, folder).collect()
    marts = defaultdict(tuple, {tuple(r)[:6]: tuple(r)[6:] for r in q.update_warehouse(spark, folder).collect()})
    assert {tuple(r)[:6]: tuple(r)[6:9] for r in found} == marts and len(found) == len(marts)
    for r in found:
        assert (r.lower is None) == (r.conversion_rate is None)
        if r.sessions > 300 and r.conversion_rate is not None:
            assert r.lower < r.conversion_rate < r.upper
