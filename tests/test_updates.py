"""The stored warehouse is the same however its files arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickstar import queries, reference_sql
from clickstar.plans.updates import WarehouseUpdates
from clickstar.sources.exports import read_session_exports, table_path
from tests.compare import assert_same


def fact_files(folder: str) -> set[str]:
    return {f for _, _, files in os.walk(f"{folder}/fact") for f in files if f.startswith("part-")}


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_updates_in_batches_equal_a_rebuild(spark, request, scratch, name):
    folder = request.getfixturevalue(name)
    exports = read_session_exports(spark, table_path(folder, "session_exports"))
    WarehouseUpdates(spark, scratch).run(exports, files_per_batch=9, max_batches=1)
    # A stop within a batch leaves tables that were never marked as applied.
    unfinished = WarehouseUpdates(spark, scratch)
    unfinished.apply(exports.where("line_no < 5"), 2)
    assert unfinished.last_batch() == 1
    updates = WarehouseUpdates(spark, scratch)
    assert updates.run(exports, files_per_batch=9) > 1
    assert_same(updates.marts(), folder, reference_sql.UPDATE_WAREHOUSE)
    assert updates.run(exports) == 0
    fact = updates.fact()
    assert fact.count() == exports.select("SessionKey").where("SessionKey is not null").distinct().count()
    for dim in ("date", "visitor", "device", "geo", "traffic"):
        ids = updates.dim(dim).select(f"{dim}_id")
        assert ids.distinct().count() == ids.count()
        assert fact.where(f"{dim}_id is not null").join(ids, f"{dim}_id", "left_anti").isEmpty()
    checks = {r.check_name: r.status for r in updates.integrity_report().where(F.col("batch") == updates.last_batch()).collect()}
    assert checks["sessions_without_member"] == "PASS"


def test_only_touched_periods_are_rewritten(spark, sf001, scratch):
    exports = read_session_exports(spark, table_path(sf001, "session_exports")).where("SessionKey is not null")
    updates = WarehouseUpdates(spark, scratch)
    updates.run(exports)
    before, periods, sessions = fact_files(scratch), updates._periods(1), updates.fact().count()
    last = exports.orderBy(F.desc("exported_at")).where("SessionStart is not null and TrafficType is not null").limit(1)
    # A made-up delivery moves one session to a new traffic code and turns it into a purchase.
    sent_again = last.withColumns({
        "export_file": F.lit("zz_resent"), "exported_at": F.col("exported_at") + F.expr("INTERVAL 1 DAY"),
        "TrafficType": F.lit(999), "Revenue": F.lit("TRUE"),
    })
    updates.run(exports.unionByName(sent_again))
    moved = {period for period, batch in updates._periods(2).items() if batch == 2}
    assert len(moved) == 1 and updates._periods(2).keys() == periods.keys()
    assert before < fact_files(scratch) and updates.fact().count() == sessions
    new = updates.marts().where("traffic_type = 999").first()
    assert (new.sessions, new.conversions) == (1, 1)


def test_a_backlog_takes_few_updates(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(queries, "FILES_PER_UPDATE", 1)
    monkeypatch.setattr(queries, "job_dir", lambda spark, purpose: scratch)
    marts = queries.update_warehouse(spark, sf001)
    assert 1 < WarehouseUpdates(spark, scratch).last_batch() <= queries.MOST_UPDATES
    assert_same(marts, sf001, reference_sql.UPDATE_WAREHOUSE)
