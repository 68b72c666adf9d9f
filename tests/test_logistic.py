"""The exact penalised logistic regression against an in-memory Newton solution."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clickstar.operators.logistic import PenalisedLogisticModel, fit_model, fit_penalised_logistic


def _newton(x, y, s, penalty):
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    k = x.shape[1]
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(xa @ w)))
        g = xa.T @ (s * (p - y))
        g[:k] += penalty * w[:k]
        h = (xa * (s * p * (1 - p))[:, None]).T @ xa
        h[np.arange(k), np.arange(k)] += penalty
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def _data(n=300, k=6, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, k))
    x[:, -1] = (rng.random(n) < 0.02).astype(float)  # a rare one-hot style column
    x[:, -2] = 0.0  # a constant column
    logits = x @ np.linspace(-1, 1, k) - 1.5
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(float)
    return x, y


def _frame(spark, x, y, s=None, parts=4):
    s = np.ones(len(y)) if s is None else s
    rows = [(Vectors.dense(r.tolist()), float(t), float(w)) for r, t, w in zip(x, y, s)]
    return spark.createDataFrame(rows, ["features", "label", "weight"]).repartition(parts).cache()


def _close(got, want):
    err = np.abs(got - want)
    return bool(np.all((err <= 1e-6) | (err <= 1e-3 * np.abs(want))))


def test_matches_newton_on_the_summed_objective(spark):
    x, y = _data()
    df = _frame(spark, x, y)
    coef, intercept, steps = fit_penalised_logistic(df)
    want = _newton(x, y, np.ones(len(y)), 1.0)
    assert steps < 30
    assert _close(np.append(coef, intercept), want)
    assert np.max(np.abs(np.append(coef, intercept) - want)) < 1e-8
    # The constant column is only penalised, so its weight is 0.
    assert abs(coef[-2]) < 1e-12


def test_weights_and_penalty_enter_the_objective(spark):
    x, y = _data(seed=5)
    s = np.where(y == 1, 3.0, 0.6)
    df = _frame(spark, x, y, s)
    coef, intercept, _ = fit_penalised_logistic(df, weight_col="weight", penalty=2.5)
    assert _close(np.append(coef, intercept), _newton(x, y, s, 2.5))


def test_result_does_not_depend_on_partitioning(spark):
    x, y = _data(seed=9)
    a = fit_penalised_logistic(_frame(spark, x, y, parts=1))
    b = fit_penalised_logistic(_frame(spark, x, y, parts=7))
    assert np.allclose(a[0], b[0], atol=1e-10) and abs(a[1] - b[1]) < 1e-10


def test_features_are_made_once_for_all_steps(spark):
    x, y = _data(seed=11)
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def label(value):
        made.add(1)
        return value

    df = _frame(spark, x, y).withColumn("label", label("label"))
    _, _, steps = fit_penalised_logistic(df)
    assert steps > 2 and len(y) <= made.value < 2 * len(y)


def test_model_scores_and_survives_a_save_and_load(spark, scratch):
    x, y = _data(seed=3)
    df = _frame(spark, x, y)
    model = fit_model(df)
    pipeline = PipelineModel(stages=[model])
    path = f"{scratch}/logistic"
    pipeline.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    assert isinstance(loaded.stages[0], PenalisedLogisticModel)
    a = pipeline.transform(df).select(vector_to_array("probability")[1].alias("p")).toPandas()["p"]
    b = loaded.transform(df).select(vector_to_array("probability")[1].alias("p")).toPandas()["p"]
    assert np.array_equal(np.sort(a.to_numpy()), np.sort(b.to_numpy()))
    w = np.append(model.coefficients.toArray(), model.intercept)
    margins = np.hstack([x, np.ones((len(x), 1))]) @ w
    assert np.allclose(np.sort(a.to_numpy()), np.sort(1 / (1 + np.exp(-margins))), atol=1e-12)


def test_a_score_of_one_half_predicts_one(spark):
    df = spark.createDataFrame([(Vectors.dense([0.0]),)], ["features"])
    model = PenalisedLogisticModel(coefficientList=[1.0], interceptValue=0.0)
    row = model.transform(df).select(vector_to_array("probability")[1].alias("p"), "prediction").first()
    assert row["p"] == 0.5 and row["prediction"] == 1.0
    assert model.transform(df.withColumn("features", F.col("features"))).count() == 1


def test_sums_are_the_same_from_sparse_and_dense_vectors():
    import pyarrow as pa

    from clickstar.operators.logistic import _entries, _weighted_products

    kind = pa.struct([("type", pa.int8()), ("size", pa.int32()), ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])
    sparse = [{"type": 0, "size": 4, "indices": i, "values": v} for i, v in (([0, 2], [2.0, 1.0]), ([0, 3], [3.0, 1.0]), ([], []))]
    dense = {"type": 1, "size": 4, "indices": None, "values": [5.0, 0.0, 0.0, 1.0]}
    x = np.array([[2, 0, 1, 0, 1], [3, 0, 0, 1, 1], [0, 0, 0, 0, 1], [5, 0, 0, 1, 1]], dtype=float)
    weights = np.array([1.0, 0.5, 2.0, 0.25])
    for rows in (slice(0, 2), slice(0, 4), slice(3, 4), slice(2, 3)):
        places, values = _entries(pa.array([*sparse, dense], kind)[rows], 4)
        assert np.allclose(_weighted_products(places, values, weights[rows], 5), (x[rows] * weights[rows, None]).T @ x[rows])
