"""Frequent paths against a search that follows every user event by event."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest

from clickstar import queries as q
from clickstar.plans.paths import frequent_event_paths

PAUSE = dt.timedelta(hours=6)


def paths_by_search(rows: list[tuple], share: Fraction) -> dict[tuple, int]:
    """``rows``: user, time, event type."""
    users = defaultdict(set)
    for user, time, kind in rows:
        if None not in (user, time, kind):
            users[user].add((time, kind))
    found, level = {}, {(): {u: None for u in users}}
    while level:
        grown = defaultdict(dict)
        for path, followers in level.items():
            for user, ends in followers.items():
                for time, kind in users[user]:
                    if ends is None or any(dt.timedelta(0) < time - end <= PAUSE for end in ends):
                        grown[path + (kind,)].setdefault(user, set()).add(time)
        level = {path: f for path, f in grown.items() if len(f) >= share * len(users)}
        found |= {path: len(f) for path, f in level.items()}
    return found


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_paths(spark, request, name):
    folder = request.getfixturevalue(name)
    events = spark.read.parquet(f"{folder}/events.parquet").select("user_id", "ts", "event_type")
    want = paths_by_search([tuple(r) for r in events.collect()], Fraction(1, 10))
    found = q.frequent_event_paths(spark, folder).collect()
    assert {tuple(r.path): r.users for r in found} == want and len(found) == len(want) > 5
    everyone = events.dropna().select("user_id").distinct().count()
    assert all(r.share == r.users / everyone for r in found)


def test_pauses_ties_and_a_busy_user(spark):
    at = lambda hours, micros=0: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours, microseconds=micros)
    rows = [
        (1, at(5), "view"), (1, at(11), "buy"), (1, at(11), "view"), (1, at(17, 1), "buy"),  # just in time, at once, too late
        (2, at(5, 999_999), "view"), (2, at(6), "view"), (2, at(12), "buy"),
        (3, at(0), None), (3, at(1), "buy"), (None, at(1), "view"),
        *[(4, at(40, i), "abc"[i % 3]) for i in range(12)],
    ]
    df = spark.createDataFrame(rows + rows[:5], "user_id long, ts timestamp_ntz, event_type string")
    found = {tuple(r.path): r.users for r in frequent_event_paths(df, least_share=Fraction(1, 2)).collect()}
    assert found == paths_by_search(rows, Fraction(1, 2))
    assert found == {("view",): 2, ("buy",): 3, ("view", "buy"): 2, ("view", "view"): 2}
    assert frequent_event_paths(df.where("user_id = 9")).count() == 0
