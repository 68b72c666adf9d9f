"""The forest stage scores as MLlib's forest does, after a reload too."""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from clickstar.plans import models


def test_every_row_takes_part_in_a_large_fit(spark, monkeypatch):
    monkeypatch.setattr(models, "FOREST_ROWS", 100)
    # Made up: only rows with one of twelve rare marks convert, and each mark is on five rows of 600.
    made_up = [(*(float(i // 5 == mark) for mark in range(12)), float(i < 60)) for i in range(600)]
    marks = [f"m{i}" for i in range(12)]
    rows = spark.createDataFrame(made_up, ", ".join(f"{c} double" for c in [*marks, "_label"]))
    rows = VectorAssembler(inputCols=marks, outputCol="features").transform(rows).select("features", "_label")
    stage = models.fit_forest(rows, 600, max_depth=8)
    assert len(stage.nodes()["first"]) == models.FOREST_TREES
    assert all(v > 0 for v in stage.featureImportances)
    assert abs(sum(stage.featureImportances) - 1) < 1e-9
