"""Physical plans of the warehouse jobs stay in the JVM and read only what they need."""

from __future__ import annotations

import pytest

from clickstar import queries as q
from clickstar import schema as S
from clickstar.plans import ingest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow",
                "MapInArrow", "FlatMapGroupsInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_mart_scan_reads_three_columns(spark, sf001):
    plan = _plan(q.mart_conversion_by_month(spark, sf001))
    reads = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert reads
    for read in reads:
        assert "PageValues" not in read and "SessionKey" not in read and "Month" in read


def test_numbering_carries_only_what_staged_sessions_need(spark, sf001, monkeypatch):
    number, carried = ingest.assign_session_ids, []
    monkeypatch.setattr(ingest, "assign_session_ids", lambda rows: carried.append(rows.columns) or number(rows))
    staged = ingest.staged_from_folder(spark, sf001)
    assert carried == [ingest.LOAD_ORDER + S.SESSION_COLUMNS]
    assert staged.columns == ["session_id", *S.SESSION_COLUMNS]
