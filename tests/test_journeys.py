"""Visitor journeys and conversion over time, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar import queries as q
from clickstar.plans.ingest import landed_sessions
from clickstar.plans.journeys import SUMMARY_SIZE, removal_effects, visitor_overlap
from clickstar.plans.trends import cut_points
from clickstar.sources.exports import read_session_exports, table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def lines(spark, folder):
    return landed_sessions(read_session_exports(spark, table_path(folder, "session_exports"))).collect()


@pytest.fixture(scope="module")
def owners(spark, folder):
    found: dict[str, int] = {}
    for r in spark.read.parquet(table_path(folder, "session_visitors")).where("SessionKey is not null and visitor_key is not null").collect():
        found[r.SessionKey] = min(r.visitor_key, found.get(r.SessionKey, r.visitor_key))
    return found


def place(r) -> tuple:
    return r.exported_at, r.export_file, r.line_no


def current(lines) -> dict:
    return {r.session_key: r for r in sorted(lines, key=place) if r.session_key is not None}


def visits(lines, owners) -> dict[int, list]:
    found = defaultdict(list)
    for r in current(lines).values():
        if r.session_start and r.session_key in owners:
            found[owners[r.session_key]].append(r)
    return {v: sorted(rows, key=lambda r: (r.session_start, r.session_key)) for v, rows in found.items()}


def test_time_to_first_purchase(spark, folder, lines, owners):
    ways = visits(lines, owners)
    end = max(r.session_start for rows in ways.values() for r in rows)
    watched = defaultdict(list)
    for rows in ways.values():
        bought = next((r.session_start for r in rows if r.revenue == 1), None)
        watched[rows[0].visitor_type].append((((bought or end) - rows[0].session_start).days, bought is not None))
    want = {}
    for kind, visitors in watched.items():
        share = 1.0
        for day in sorted({d for d, bought in visitors if bought}):
            at_risk, purchases = sum(d >= day for d, _ in visitors), visitors.count((day, True))
            share *= 1 - purchases / at_risk
            want[kind, day] = (at_risk, purchases, pytest.approx(share, abs=1e-12))
    found = {(r.visitor_type, r.days): (r.at_risk, r.purchases, r.share_waiting) for r in q.time_to_first_purchase(spark, folder).collect()}
    assert found == want and len(want) > 20


def test_removal_effects_of_a_chain_solved_by_hand():
    # From the start to a; from a half to b, half to nothing; from b half to a purchase, half to nothing.
    steps = [("start", "a", 4), ("start", "c", 4), ("a", "b", 2), ("a", "none", 2), ("b", "purchase", 1), ("b", "none", 1), ("c", "purchase", 1), ("c", "none", 3)]
    # Chances: 1/2 * 1/2 * 1/2 by a and b, 1/2 * 1/4 by c.
    assert removal_effects(steps) == {"a": pytest.approx(0.5), "b": pytest.approx(0.5), "c": pytest.approx(0.5)}
    assert removal_effects([("start", "a", 1), ("a", "none", 1)]) is None


def test_attribution(spark, folder, lines, owners):
    steps, sessions, purchases = Counter(), Counter(), Counter()
    usable = [r for r in lines if r.session_key is not None]
    keep = {k for k, r in current(usable).items() if r.traffic_type is not None and r.revenue in (0, 1)}
    for rows in visits(usable, owners).values():
        at = "start"
        for r in (r for r in rows if r.session_key in keep):
            steps[at, r.traffic_type] += 1
            sessions[r.traffic_type] += 1
            purchases[r.traffic_type] += r.revenue
            at = r.traffic_type
            if r.revenue:
                steps[at, "purchase"] += 1
                at = "start"
        if at != "start":
            steps[at, "none"] += 1
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def chance(removed=None) -> float:
        states = ["start", *sessions]
        matrix, buys = np.eye(len(states)), np.zeros(len(states))
        for (a, b), n in steps.items():
            if b == "purchase":
                buys[states.index(a)] += n / leaving[a]
            elif b not in ("none", removed):
                matrix[states.index(a), states.index(b)] -= n / leaving[a]
        return np.linalg.solve(matrix, buys)[0]

    whole = chance()
    found = {r.traffic_type: r for r in q.attribute_purchases_to_traffic(spark, folder).collect()}
    assert {t: (r.sessions, r.purchases) for t, r in found.items()} == {t: (n, purchases[t]) for t, n in sessions.items()}
    for traffic in sorted(sessions)[:25]:
        assert found[traffic].removal_effect == pytest.approx(1 - chance(traffic) / whole, abs=1e-9)
    assert sum(r.attributed_purchases for r in found.values()) == pytest.approx(sum(purchases.values()))


def test_profile_versions(spark, folder, lines, owners):
    profiles = defaultdict(dict)
    for r in sorted((r for r in lines if r.session_key in owners), key=place):
        profiles[owners[r.session_key]][r.exported_at] = (r.region, r.operating_systems, r.browser)
    want = {}
    ways = visits(lines, owners)
    for visitor, seen in profiles.items():
        versions = [next(group) for _, group in itertools.groupby(seen.items(), key=lambda x: x[1])]
        ends = [*[since for since, _ in versions[1:]], None]
        for (since, profile), until in zip(versions, ends):
            own = [r for r in ways.get(visitor, []) if since <= r.session_start and (until is None or r.session_start < until)]
            want[visitor, since] = (until, *profile, len(own), sum(r.revenue == 1 for r in own))
    found = {(r.visitor_key, r.valid_from): tuple(r)[2:] for r in q.visitor_profile_versions(spark, folder).collect()}
    assert found == want and any(w[4] for w in want.values())


def test_shared_visitors(spark, folder, lines, owners):
    seen = defaultdict(set)
    for r in lines:
        if r.session_key in owners and r.session_start and r.traffic_type is not None:
            seen[r.session_start.date().replace(day=1), r.traffic_type].add(owners[r.session_key])
    want = {
        (month, a, b): (len(who), len(others), len(who & others))
        for (month, a), who in seen.items() for (other, b), others in seen.items() if month == other and a < b
    }
    # So few visitors are counted exactly.
    assert {tuple(r)[:3]: tuple(r)[3:] for r in q.visitor_overlap_by_traffic(spark, folder).collect()} == want


def test_summaries_of_many_visitors_are_close(spark):
    visits = spark.range(300_000).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("traffic_type"), "id").where("traffic_type = 1 or id % 3 = 0")
    visits = visits.withColumn("day", F.date_from_unix_date((F.col("id") % 5).cast("int")))
    summaries = visits.groupBy("day", "traffic_type").agg(F.theta_sketch_agg("id", SUMMARY_SIZE).alias("visitors"))
    found = visitor_overlap(summaries.where("day < '1970-01-04'"), F.lit("three days")).first()
    assert found.visitors_a == pytest.approx(180_000, rel=0.05) and found.visitors_b == pytest.approx(60_000, rel=0.05)
    assert abs(found.shared_visitors - 60_000) < 0.05 * 180_000


def test_restatements(spark, folder, lines):
    month = lambda day, later=0: dt.date(day.year + (day.month - 1 + later) // 12, (day.month - 1 + later) % 12 + 1, 1)
    exported = [r.exported_at for r in lines]
    want, cut_off = {}, month(min(exported), 1)
    while cut_off <= month(max(exported), 1):
        known = [r for r in lines if r.exported_at.date() < cut_off]
        by_month = defaultdict(list)
        for r in current(known).values():
            if r.session_start:
                by_month[month(r.session_start)].append(r.revenue == 1)
        want |= {(m, cut_off): (len(s), sum(s), sum(s) / len(s)) for m, s in by_month.items()}
        cut_off = month(cut_off, 1)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in q.conversion_restatements(spark, folder).collect()} == want


def test_cuts_are_the_best_of_all():
    def cost(s: int, c: int) -> float:
        return -sum(x * math.log(x / s) for x in (c, s - c) if x)

    rng = np.random.default_rng(1)
    for _ in range(30):
        sessions = rng.integers(1, 40, 8)
        conversions = rng.binomial(sessions, np.repeat(rng.random(2), 4))
        options = []
        for starts in itertools.chain.from_iterable(itertools.combinations(range(1, 8), k) for k in range(8)):
            parts = list(zip([0, *starts], [*starts, 8]))
            total = sum(math.log(8) + cost(sessions[a:b].sum(), conversions[a:b].sum()) for a, b in parts)
            options.append((round(total, 8), len(parts), [0, *starts][::-1]))
        assert cut_points(sessions, conversions) == min(options)[2][::-1]


def test_change_points_cover_each_series_once(spark, folder, lines):
    rows = [r for r in current(lines).values() if r.session_start and r.revenue in (0, 1)]
    found = q.conversion_change_points(spark, folder).collect()
    for traffic in {None, *[r.traffic_type for r in rows]}:
        own = [r for r in rows if traffic is None or r.traffic_type == traffic]
        periods = sorted((r for r in found if r.traffic_type == traffic), key=lambda r: r.first_date)
        assert all(a.last_date < b.first_date for a, b in itertools.pairwise(periods))
        for p in periods:
            inside = [r.revenue for r in own if p.first_date <= r.session_start.date() <= p.last_date]
            assert (p.sessions, p.conversions) == (len(inside), sum(inside))
        assert sum(p.sessions for p in periods) == len(own)
