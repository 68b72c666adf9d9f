"""Each query with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from clickstar import queries as q
from clickstar import reference_sql
from tests.compare import assert_same

CHECKED = sorted(
    name for name in reference_sql.by_query() if hasattr(q, name) and callable(getattr(q, name))
)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(q, name)(spark, sf001)
    assert_same(df, sf001, reference_sql.by_query()[name])


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_sessions",
        "session_upsert_changes",
    ],
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(q, name)(spark, odd_dir)
    assert_same(df, odd_dir, reference_sql.by_query()[name])
