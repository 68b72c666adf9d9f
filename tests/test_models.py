"""Laws of the fitted models and their evaluation on the smallest tables."""

from __future__ import annotations

import datetime as dt

import pytest

from clickstar import queries as q
from clickstar.plans import lifecycle, models


def test_forest_importances_are_a_distribution(spark, sf001):
    rows = q.train_random_forest(spark, sf001).collect()
    names = q.feature_names(spark, sf001).orderBy("position").collect()
    assert [r["feature"] for r in rows] == [r["feature"] for r in names]
    assert all(r["importance"] >= 0 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
    top = q.forest_importance(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 16))
    values = [r["importance"] for r in top]
    assert values == sorted(values, reverse=True)


def test_logistic_coefficients_cover_every_slot_and_the_intercept(spark, sf001):
    rows = q.train_logistic_regression(spark, sf001).collect()
    names = q.feature_names(spark, sf001).count()
    assert len(rows) == names + 1
    assert rows[-1]["feature"] == "(intercept)"
    top = q.logistic_coefficients(spark, sf001).orderBy("rank").collect()
    values = [r["abs_coefficient"] for r in top]
    assert len(top) == 15 and values == sorted(values, reverse=True) and min(values) >= 0


def test_reloaded_models_score_identically(spark, sf001):
    rows = q.model_roundtrip(spark, sf001).collect()
    assert len(rows) == 2
    for r in rows:
        assert r["rows_scored"] > 0 and r["max_abs_difference"] == 0.0


def test_scores_are_stored_once_per_request_and_judged_as_stored(spark, sf001):
    scored = q.score_new_sessions(spark, sf001)
    rows = scored.collect()
    assert len({r["request_id"] for r in rows}) == len(rows)
    assert any(r["lr_score"] is None for r in rows)
    assert all((r["lr_predicted"], r["rf_predicted"]) == (None, None) for r in rows if r["lr_score"] is None)
    served = sum(r["lr_score"] is not None for r in rows)
    for r in q.model_accuracy_on_scored_requests(spark, sf001).collect():
        assert r["requests"] + r["awaiting"] == served and 0 < r["purchases"] < r["requests"]


def test_evaluation_keeps_the_document_entries_of_other_models(spark, sf001):
    entries = {r["model"]: r["replaced"] for r in q.merge_metrics_document(spark, sf001).collect()}
    assert entries.pop("logistic_regression") and entries.pop("random_forest")
    assert entries and not any(entries.values())


def test_cross_validation_reports_every_fold(spark, sf001):
    found = models.cross_validate(lifecycle.model_rows(spark, sf001), folds=2).collect()
    assert {r.model for r in found if r.chosen} == set(models.MODEL_NAMES)
    for row in found:
        assert len(row.fold_roc_auc) == 2 and sum(row.fold_roc_auc) / 2 == pytest.approx(row.mean_roc_auc)
