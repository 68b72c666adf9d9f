"""Page funnel, input drift and accuracy of served scores, against plain Python counts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickstar import queries as q
from clickstar import schema as S
from clickstar.plans import lifecycle
from clickstar.plans.features import category_text


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_funnel_counts_sessions_at_least_that_deep(spark, request, folder):
    path = request.getfixturevalue(folder)
    fact = q.fct_sessions(spark, path).collect()
    groups = ["administrative", "informational", "product_related"]
    counts = {g: [(r[g], r.converted) for r in fact if r[g] is not None] for g in groups}
    counts["groups_reached"] = [(sum((r[g] or 0) > 0 for g in groups), r.converted) for r in fact]
    want = {}
    for group, rows in counts.items():
        for depth in {d for d, _ in rows if d > 0}:
            labels = [c for d, c in rows if d >= depth]
            known = [c for c in labels if c is not None]
            want[group, depth] = (len(labels), len(labels) / len(rows), sum(known) if known else None)
    found = q.session_funnel_by_page_group(spark, path).collect()
    assert {(r.page_group, r.depth): (r.sessions, r.share, r.conversions) for r in found} == want


def test_drift_shares_equal_plain_counts(spark, sf001):
    texts = [category_text(c).alias(c) for c in S.CATEGORICAL_FEATURES]
    columns = [*S.NUMERIC_FEATURES, *texts]
    training = lifecycle.model_rows(spark, sf001).select(*columns).collect()
    scoring = lifecycle.staged_scoring_rows(lifecycle.read_scoring(spark, sf001))
    asked = scoring.select(F.to_date("received_at").alias("day"), *columns).collect()
    days = Counter(r.day for r in asked)
    want = {}
    for c in S.NUMERIC_FEATURES + S.CATEGORICAL_FEATURES:
        value = lambda v: v
        if c in S.NUMERIC_FEATURES:
            ordered = sorted(r[c] for r in training)
            edges = [ordered[-(-k * len(ordered) // 10) - 1] for k in range(1, 10)]
            value = lambda v: None if v is None else str(1 + sum(e < v for e in edges))
        trained = Counter(value(r[c]) for r in training)
        requests = Counter((r.day, value(r[c])) for r in asked)
        for day in days:
            for v in set(trained) | {v for d, v in requests if d == day}:
                n = requests[day, v]
                want[day, c, v] = (n, pytest.approx(n / days[day]), pytest.approx(trained[v] / len(training)))
    found = {(r.received_date, r.input, r.value): (r.requests, r.share, r.training_share) for r in q.scoring_drift(spark, sf001).collect()}
    assert found == want


def test_served_scores_are_judged_by_known_outcomes(spark):
    # Scores and outcomes are made up for the test.
    scores = [(1, 0.9, 0.2), (2, 0.6, 0.7), (3, 0.4, 0.1), (4, None, None), (5, 0.8, 0.8), (6, 0.1, 0.9)]
    outcomes = [(1, "TRUE"), (2, "0"), (3, "1"), (4, "1"), (6, None), (9, "1")]
    rows = lifecycle.accuracy_of_served(
        spark.createDataFrame(scores, "request_id long, lr_score double, rf_score double"),
        spark.createDataFrame(outcomes, "request_id long, Revenue string"),
    ).orderBy("model").collect()
    assert [tuple(r) for r in rows] == [("logistic_regression", 3, 2, 2, 0.5, 0.5, 0.5), ("random_forest", 3, 2, 2, 0.0, 0.0, 0.0)]
