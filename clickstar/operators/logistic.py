"""Exact L2-penalised logistic regression fitted by distributed Newton steps.

The objective is the summed (optionally weighted) log loss plus
``0.5 * penalty * |w|^2``, the intercept unpenalised, on the features exactly
as given. It is strictly convex, so Newton's method reaches the unique
minimiser in a handful of passes over the data, where a quasi-Newton solver
needs hundreds and stops short of it on poorly conditioned one-hot inputs.

The feature vectors are packed once into cached blocks of NumPy arrays. Each
Newton step is one Spark job: every task accumulates its share of the gradient
and Hessian from the entries of its blocks that are not zero; the shares are
cut into fixed-size chunks and summed in two small shuffles, first per chunk
within buckets of about sqrt(P) of the P tasks, then per chunk across the
buckets, so no task holds more than about sqrt(P) chunks however many tasks
there are. Only the summed
gradient and Hessian (the size of the feature count squared, independent of
the row count) reach the driver, which solves the Newton system. Rows never
leave the executors.

The fitted model is a pipeline stage that scores with built-in column
expressions and saves with its pipeline.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Doubles per summed chunk of the gradient and Hessian.
CHUNK = 8192
# The per-task functions below run in Python workers. Shipping this module's
# functions by value means workers need only NumPy and PyArrow, not this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sigmoid(m: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * m))


def _log1p_exp(m: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, m)


def _entries(vectors: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of each row's entries, as two matrices; the intercept's 1 comes last.

    Rows with fewer entries are filled up with zeros at the unused place ``width + 1``.
    """
    n, listed = len(vectors), vectors.field("values")
    sizes = np.diff(listed.offsets.to_numpy())
    row = np.repeat(np.arange(n), sizes)
    column = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    most = int(sizes.max())
    places, values = np.full((n, most + 1), width + 1), np.zeros((n, most + 1))
    # A dense vector lists no places: entry k is at place k.
    sparse = np.repeat(vectors.field("type").to_numpy() == 0, sizes)
    at = column.copy()
    at[sparse] = vectors.field("indices").flatten().to_numpy()
    places[row, column], values[row, column] = at, listed.flatten().to_numpy()
    places[:, most], values[:, most] = width, 1.0
    return places, values


def _weighted_products(places: np.ndarray, values: np.ndarray, weights: np.ndarray, dim: int) -> np.ndarray:
    """Sum over rows of weight times x times its transpose, from the entries of x.

    Entries at the same place in every row (numbers) are multiplied as a matrix.
    The others (one-hot categories) are added up by their places.
    """
    same = (places == places[0]).all(axis=0)
    numbers, at = values[:, same], places[0, same]
    weighted = (numbers * weights[:, None]).T.copy()
    total = np.zeros((dim + 1, dim + 1))
    total[np.ix_(at, at)] = weighted @ numbers
    # A column of entries covers a small range of places, and only that is counted.
    columns = []
    for i in np.flatnonzero(~same):
        first, last = places[:, i].min(), places[:, i].max()
        columns.append((places[:, i] - first, values[:, i].copy(), slice(first, last + 1), last + 1 - first))
    for i, (own, value, where, span) in enumerate(columns):
        for number, place in zip(weighted, at):
            summed = np.bincount(own, number * value, span)
            total[place, where] += summed
            total[where, place] += summed
        for other, factor, there, width in columns[:i]:
            summed = np.bincount(own * width + other, weights * value * factor, span * width).reshape(span, width)
            total[where, there] += summed
            total[there, where] += summed.T
        here = np.arange(where.start, where.stop)
        total[here, here] += np.bincount(own, weights * value * value, span)
    return total[:dim, :dim]


def _blocks(width: int):
    """Per-task packing of rows into blocks of arrays, which every Newton step reads as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            places, values = _entries(batch.column("_x"), width)
            y, s = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("_y", "_s"))
            packed = io.BytesIO()
            np.savez(packed, places=places.astype(np.min_scalar_type(width + 1)), values=values, y=y, s=s)
            yield pa.RecordBatch.from_pydict({"block": pa.array([packed.getvalue()], pa.binary())})

    return run


def _partials(coef: np.ndarray, width: int, buckets: int):
    """Per-task gradient, Hessian and loss of the unpenalised summed log loss."""
    dim = width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context = TaskContext.get()
        bucket = (context.partitionId() if context else 0) % buckets
        grad = np.zeros(dim)
        hess = np.zeros((dim, dim))
        loss = 0.0
        rows = 0
        for packed in (p for batch in batches for p in batch.column("block")):
            with np.load(io.BytesIO(packed.as_py())) as block:
                places, values, y, s = block["places"].astype(np.int64), block["values"], block["y"], block["s"]
            margin = (np.append(coef, 0.0)[places] * values).sum(axis=1)
            prob = _sigmoid(margin)
            loss += float(np.sum(s * (_log1p_exp(margin) - y * margin)))
            grad += np.bincount(places.ravel(), (values * (s * (prob - y))[:, None]).ravel(), dim + 1)[:dim]
            hess += _weighted_products(places, values, s * prob * (1.0 - prob), dim)
            rows += len(y)
        if rows == 0:
            return
        packed = np.concatenate([grad, hess.ravel(), [loss]])
        chunks = [packed[i:i + CHUNK] for i in range(0, packed.size, CHUNK)]
        yield pa.RecordBatch.from_pydict(
            {
                "chunk": pa.array(range(len(chunks)), pa.int32()),
                "bucket": pa.array([bucket] * len(chunks), pa.int32()),
                "part": pa.array([c.tolist() for c in chunks], pa.list_(pa.float64())),
            }
        )

    return run


def _sum_chunks(key, pdf):
    import pandas as pd

    total = np.sum(np.stack(pdf["part"].to_numpy()), axis=0)
    return pd.DataFrame({"chunk": [int(key[0])], "part": [total.tolist()]})


def _sum_bucket_chunks(key, pdf):
    import pandas as pd

    total = np.sum(np.stack(pdf["part"].to_numpy()), axis=0)
    return pd.DataFrame({"chunk": [int(key[0])], "bucket": [int(key[1])], "part": [total.tolist()]})


def _summed(blocks: DataFrame, tasks: int, coef: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, float]:
    buckets = max(1, math.isqrt(tasks))
    parts = blocks.coalesce(tasks).mapInArrow(_partials(coef, width, buckets), "chunk int, bucket int, part array<double>")
    per_bucket = parts.groupBy("chunk", "bucket").applyInPandas(
        _sum_bucket_chunks, "chunk int, bucket int, part array<double>"
    )
    summed = per_bucket.groupBy("chunk").applyInPandas(_sum_chunks, "chunk int, part array<double>")
    chunks = sorted(summed.collect(), key=lambda r: r["chunk"])
    if not chunks:
        raise ValueError("logistic regression needs at least one row")
    packed = np.concatenate([np.asarray(r["part"], dtype=float) for r in chunks])
    dim = width + 1
    grad = packed[:dim]
    hess = packed[dim:dim + dim * dim].reshape(dim, dim)
    return grad, hess, float(packed[-1])


def fit_penalised_logistic(
    rows: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    weight_col: str | None = None,
    penalty: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> tuple[np.ndarray, float, int]:
    """Minimise ``sum_i s_i * logloss_i + 0.5 * penalty * |w|^2`` exactly.

    ``rows`` holds a vector column of features, a 0/1 label and optionally a
    per-row weight ``s_i`` (1 otherwise). It is read once and packed into blocks
    of arrays, which are cached for the Newton steps. Returns (coefficients, intercept, Newton steps). A
    step that would raise the objective is halved until it does not, so the
    objective falls at every step.
    """
    width = len(rows.select(features_col).first()[0])
    inputs = rows.select(
        F.col(features_col).alias("_x"),
        F.col(label_col).cast("double").alias("_y"),
        (F.col(weight_col).cast("double") if weight_col else F.lit(1.0)).alias("_s"),
    )
    blocks = inputs.mapInArrow(_blocks(width), "block binary").cache()
    # A task's sums are as large for few rows as for many, so there are no more tasks than can run at once.
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    coef = np.zeros(width + 1)
    previous: tuple[np.ndarray, float] | None = None
    step = None
    for it in range(1, max_iter + 1):
        grad, hess, loss = _summed(blocks, tasks, coef, width)
        objective = loss + 0.5 * penalty * float(coef[:width] @ coef[:width])
        if previous is not None and objective > previous[1] * (1 + 1e-15) + 1e-300:
            step = 0.5 * step
            coef = previous[0] - step
            if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(coef))):
                coef = previous[0]
                break
            continue
        grad[:width] += penalty * coef[:width]
        hess[np.arange(width), np.arange(width)] += penalty
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        previous = (coef, objective)
        coef = coef - step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(coef))):
            break
    blocks.unpersist()
    return coef[:width], float(coef[width]), it


class PenalisedLogisticModel(Model, HasFeaturesCol, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted logistic model as a pipeline stage.

    Adds ``probability`` (a two-slot vector: no conversion, conversion),
    ``rawPrediction`` (negative and positive margin) and ``prediction``
    (1.0 when the conversion probability is at least one half). Scoring is
    a dot product in built-in array expressions, so it stays in the JVM.
    """

    coefficientList = Param(Params._dummy(), "coefficientList", "coefficients", TypeConverters.toListFloat)
    interceptValue = Param(Params._dummy(), "interceptValue", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol="features", probabilityCol="probability",
                 coefficientList=None, interceptValue=0.0):
        super().__init__()
        self._setDefault(featuresCol="features", probabilityCol="probability", interceptValue=0.0)
        self._set(**self._input_kwargs)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.coefficientList))

    @property
    def intercept(self) -> float:
        return float(self.getOrDefault(self.interceptValue))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.array(*[F.lit(float(v)) for v in self.getOrDefault(self.coefficientList)])
        x = vector_to_array(F.col(self.getFeaturesCol()))
        margin = F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        margin = margin + F.lit(self.intercept)
        positive = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        return dataset.withColumns(
            {
                "rawPrediction": array_to_vector(F.array(-margin, margin)),
                self.getProbabilityCol(): array_to_vector(F.array(F.lit(1.0) - positive, positive)),
                "prediction": F.when(positive >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0)),
            }
        )


def fit_model(rows: DataFrame, features_col: str = "features", label_col: str = "label",
              weight_col: str | None = None, penalty: float = 1.0) -> PenalisedLogisticModel:
    """Fit and wrap the exact penalised logistic regression as a pipeline stage."""
    coef, intercept, _ = fit_penalised_logistic(rows, features_col, label_col, weight_col, penalty)
    if not all(math.isfinite(v) for v in coef) or not math.isfinite(intercept):
        raise ArithmeticError("logistic regression did not converge to finite coefficients")
    return PenalisedLogisticModel(
        featuresCol=features_col, coefficientList=[float(v) for v in coef], interceptValue=intercept
    )
