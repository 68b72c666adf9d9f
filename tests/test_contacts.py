"""The contact list's inputs, labels and ranks, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.plans import contacts
from clickstar.session import run_dir
from clickstar.sources.exports import read_session_exports, read_session_visitors, table_path


def _tables(spark, path):
    return read_session_exports(spark, table_path(path, "session_exports")), read_session_visitors(spark, table_path(path, "session_visitors"))


def _days(later, earlier) -> float:
    return max((later - earlier) / dt.timedelta(days=1), 0.0)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_inputs_and_labels_equal_brute_force(spark, request, folder):
    lines = contacts.visitor_lines(*_tables(spark, request.getfixturevalue(folder))).cache()
    time = dt.datetime(2026, 7, 1)
    border = F.lit(f"{time} UTC").cast("timestamp")
    sessions: dict[int, dict[str, list]] = {}
    for r in lines.orderBy("exported_at", "export_file", "line_no").collect():
        if r.exported_at < time:
            sessions.setdefault(r.visitor_key, {}).setdefault(r.session_key, []).append(r)
    found = {r.visitor_key: r for r in contacts.visitors_at(lines, border).collect()}
    assert set(found) == set(sessions) and sessions
    for visitor, of in sessions.items():
        row = found[visitor]
        bought = {k for k, rows in of.items() if any(r.revenue == 1 for r in rows)}
        ages = {k: _days(time, rows[-1].session_start) for k, rows in of.items() if rows[-1].session_start}
        assert (row.sessions, row.purchases) == (len(of), len(bought))
        assert (row.sessions_30, row.sessions_90) == tuple(sum(a < n for a in ages.values()) for n in (30, 90))
        assert row.purchases_90 == sum(a < 90 for k, a in ages.items() if k in bought)
        assert row.days_since_session == pytest.approx(min(ages.values(), default=contacts.NEVER))
        assert row.days_since_first == pytest.approx(max(ages.values(), default=contacts.NEVER))
        assert row.days_since_purchase == pytest.approx(min((a for k, a in ages.items() if k in bought), default=contacts.NEVER))
        assert row.pages == pytest.approx(sum(rows[-1].pages for rows in of.values()) / len(of))

    since = time - dt.timedelta(days=60)
    buyers = contacts.buyers_between(lines, F.lit(f"{since} UTC").cast("timestamp"), border).collect()
    want = {
        v for v, of in sessions.items()
        if any(r.revenue == 1 and r.session_start and since <= r.session_start < time for rows in of.values() for r in rows)
    }
    assert sorted(r.visitor_key for r in buyers) == sorted(want) and want


def test_every_visitor_is_ranked_and_the_saved_model_ranks_alike(spark, sf01):
    exports, visitors = _tables(spark, sf01)
    folder = run_dir(spark, "contacts")
    ranked = contacts.rank_visitors(exports, visitors, folder).collect()
    assert len(ranked) == contacts.visitor_lines(exports, visitors).select("visitor_key").distinct().count()
    assert all(0 <= r.purchase_probability <= 1 for r in ranked)
    best_first = sorted(ranked, key=lambda r: (-r.purchase_probability, r.visitor_key))
    assert [r.rank for r in best_first] == list(range(1, len(ranked) + 1))
    model = contacts.PipelineModel.load(f"{folder}/model")
    now = contacts.visitors_at(spark.read.parquet(f"{folder}/lines"), F.lit(contacts.NOW).cast("timestamp"))
    again = {r.visitor_key: r.purchase_probability for r in contacts.forecast(model, now).collect()}
    assert again == pytest.approx({r.visitor_key: r.purchase_probability for r in ranked})
    # The visitors kept out of the fit are all judged.
    judged = spark.read.parquet(f"{folder}/held_out").first()
    assert judged.positives + judged.negatives == spark.read.parquet(f"{folder}/past").where("held_out").count()


def test_frequent_buyers_rank_above_others(spark):
    """Visitors made up for the test: one in four buys every ten days, the others never do."""
    rows = [
        (v, f"{v}-{n}", now - dt.timedelta(days=10 * n + v % 7), "FALSE" if v % 4 else "TRUE")
        for now in [dt.datetime(2026, 12, 31)] for v in range(200) for n in range(12)
    ]
    sessions = spark.createDataFrame(rows, "visitor_key long, SessionKey string, SessionStart timestamp, Revenue string")
    numbers = {c: F.lit(1.0) for c in ("Administrative", "Informational", "ProductRelated", "PageValues")}
    texts = {c: F.lit(None).cast("string") for c in ("Month", "VisitorType", "Weekend")}
    exports = sessions.drop("visitor_key").withColumns(numbers | texts | {
        "exported_at": F.col("SessionStart") + F.expr("INTERVAL 1 HOUR"), "export_file": F.lit("a"), "line_no": F.lit(1).cast("long"),
    })
    folder = run_dir(spark, "contacts")
    ranked = contacts.rank_visitors(exports, sessions.select("SessionKey", "visitor_key"), folder).collect()
    assert {r.visitor_key for r in ranked if r["rank"] <= 50} == set(range(0, 200, 4))
    assert spark.read.parquet(f"{folder}/held_out").first().auc == 1
    nobody = contacts.rank_visitors(exports, sessions.select("SessionKey", "visitor_key").limit(0), run_dir(spark, "contacts"))
    assert nobody.count() == 0
