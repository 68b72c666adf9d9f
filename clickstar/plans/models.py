"""Purchase-intent classifiers: fitting, persistence and scoring.

Both classifiers share one fitted preprocessing (scaler and one-hot) and are
saved as MLlib pipelines, so a reloaded model scores raw model-input rows
exactly as the in-memory one. Scores are probabilities of conversion; a
score of exactly 0.5 predicts 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.operators.forest import ForestModel, forest_stage
from clickstar.operators.logistic import fit_model as fit_penalised_logistic
from clickstar.plans.features import Preprocessing, fit_preprocessing
from clickstar.session import run_dir, shuffle_partitions

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
MODEL_NAMES = (LOGISTIC, FOREST)

THRESHOLD = 0.5

# The forest is defined without a depth limit; 30 is the deepest MLlib grows.
FOREST_MAX_DEPTH = 30
# Labelled rows (about) that a tree draws its bootstrap sample from. More rows are dealt
# into shares of this size, and into larger ones once every tree has a share of its own.
FOREST_ROWS = 20_000
FOREST_TREES = 200
# Least number of groups that the trees are grown in, side by side.
FOREST_GROUPS = 16
FOREST_SEED = 42


@dataclass
class FittedModels:
    """Both fitted pipelines, keyed by model name, with their preprocessing."""

    preprocessing: Preprocessing
    pipelines: dict[str, PipelineModel]
    train_rows: int


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_label", F.col(S.LABEL).cast("double"))


def _balanced(encoded: DataFrame) -> DataFrame:
    """Spread encoded rows evenly over the session's shuffle partitions, cached.

    Model rows arrive partitioned by whatever ranked or joined them last,
    which can leave a few tasks with most rows; every pass of a fit would
    then wait on them. One round-robin shuffle before caching evens the
    tasks for all passes.
    """
    return encoded.repartition(shuffle_partitions(encoded.sparkSession)).cache()


# Inverse penalty strength of the logistic regression: the objective is the
# summed log loss plus 0.5 / C * |w|^2, intercept unpenalised.
LOGISTIC_C = 1.0


def fit_logistic(encoded: DataFrame, weight_col: str | None = None):
    """The exact L2 logistic regression on assembled features, as a pipeline stage."""
    return fit_penalised_logistic(encoded, "features", "_label", weight_col, penalty=1.0 / LOGISTIC_C)


def logistic_regression(n_train: int, weight_col: str | None = None) -> LogisticRegression:
    """MLlib's logistic regression with the same penalty, for tuning grids.

    MLlib minimises mean loss + regParam/2 |w|^2 (weighted mean when weights
    are given), so regParam = 1 / (C * sum of weights) matches the summed
    objective. It is a quasi-Newton fit that stops near, not at, the optimum,
    which is enough to rank settings in cross-validation; the models that are
    reported and saved come from ``fit_logistic``.
    """
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="_label",
        maxIter=200,
        tol=1e-6,
        regParam=1.0 / (LOGISTIC_C * n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        family="binomial",
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def random_forest(max_depth: int = FOREST_MAX_DEPTH) -> RandomForestClassifier:
    """200 Gini trees on bootstrap samples, sqrt(features) tried per split.

    Each pass over the rows grows one level of as many trees as fit in
    ``maxMemoryInMB`` of split statistics, so a larger budget means fewer
    passes; node ids are cached with the rows so deep levels do not walk
    every tree from the root again.
    """
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="_label",
        numTrees=FOREST_TREES,
        seed=FOREST_SEED,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        maxDepth=max_depth,
        maxBins=32,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def fit_forest(encoded: DataFrame, n_rows: int, max_depth: int = FOREST_MAX_DEPTH) -> ForestModel:
    """The random forest on assembled features, as a pipeline stage.

    Every row takes part: the rows are dealt at random into shares, and the
    trees into groups that each learn from one share. A group's share is read by
    one task, so that the counts of its many nodes need not be sent around and
    added up, and the groups are fitted side by side.
    """
    spark = encoded.sparkSession
    shares = min(FOREST_TREES, max(1, -(-n_rows // FOREST_ROWS)))
    groups = min(FOREST_TREES, shares * -(-FOREST_GROUPS // shares))
    # Both classes are declared, as a share may lack one.
    label = F.col("_label").alias("_label", metadata={"ml_attr": {"type": "nominal", "name": "_label", "vals": ["0", "1"]}})
    dealt = encoded.select("features", label, F.floor(F.rand(FOREST_SEED) * shares).cast("int").alias("share"))
    path = run_dir(spark, "forest-rows")
    dealt.repartition(shares, "share").write.partitionBy("share").parquet(path)
    stored = spark.read.schema(dealt.drop("share").schema)

    def fit(group: int):
        rows = stored.parquet(f"{path}/share={group % shares}").coalesce(1)
        trees = len(range(group, FOREST_TREES, groups))
        return random_forest(max_depth).setNumTrees(trees).setSeed(FOREST_SEED + group).fit(rows)

    with ThreadPool(spark.sparkContext.defaultParallelism) as pool:
        fitted = pool.map(inheritable_thread_target(spark)(fit), range(groups), chunksize=1)
    return forest_stage(spark, *fitted)


def fit_models(train: DataFrame, max_depth: int = FOREST_MAX_DEPTH,
               preprocessing: Preprocessing | None = None,
               which: tuple[str, ...] = MODEL_NAMES) -> FittedModels:
    """Fit preprocessing on ``train`` and the named classifiers on the encoded rows.

    The encoded training rows are cached once and shared by the fits.
    """
    prep = preprocessing or fit_preprocessing(train)
    encode = prep.model(train)
    encoded = _balanced(encode.transform(_labelled(train)).select("features", "_label"))
    n_train = encoded.count()
    fits = {LOGISTIC: lambda: fit_logistic(encoded), FOREST: lambda: fit_forest(encoded, n_train, max_depth)}
    pipelines = {}
    for name in which:
        fitted = fits[name]()
        pipelines[name] = PipelineModel(stages=list(encode.stages) + [fitted])
    encoded.unpersist()
    return FittedModels(prep, pipelines, n_train)


def save_models(models: FittedModels, folder: str) -> dict[str, str]:
    """Save each pipeline (preprocessing included) under ``folder``, overwriting."""
    paths = {}
    for name, model in models.pipelines.items():
        path = f"{folder.rstrip('/')}/{name}"
        model.write().overwrite().save(path)
        paths[name] = path
    return paths


def load_models(folder: str) -> dict[str, PipelineModel]:
    """Reload both saved pipelines."""
    return {name: PipelineModel.load(f"{folder.rstrip('/')}/{name}") for name in MODEL_NAMES}


def _inputs_present() -> F.Column:
    ok = F.lit(True)
    for c in S.NUMERIC_FEATURES:
        ok = ok & F.col(c).isNotNull()
    for c in S.CATEGORICAL_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return ok


def score(model: PipelineModel, rows: DataFrame, score_col: str = "score") -> DataFrame:
    """Add the probability of conversion; NULL where an input is missing.

    Rows with missing inputs still pass through (the assembler keeps them as
    NaN) and have their score masked, so scoring is one pass with no union.
    """
    scored = model.transform(rows.withColumn("_inputs_ok", _inputs_present()))
    prob = vector_to_array(F.col("probability"))[1]
    out = scored.withColumn(score_col, F.when(F.col("_inputs_ok"), prob))
    return out.select(*rows.columns, score_col)


def predicted(score_col: str, threshold: float = THRESHOLD) -> F.Column:
    """1 when the score is at least the threshold, 0 below, NULL without a score."""
    return F.when(F.col(score_col) >= threshold, 1).when(F.col(score_col).isNotNull(), 0)


def coefficients(models: FittedModels) -> list[tuple[str, float]]:
    """Logistic coefficients by feature name, then the intercept."""
    lr = models.pipelines[LOGISTIC].stages[-1]
    names = models.preprocessing.feature_names
    values = list(lr.coefficients.toArray())
    return list(zip(names, [float(v) for v in values])) + [("(intercept)", float(lr.intercept))]


def importances(models: FittedModels) -> list[tuple[str, float]]:
    """Normalised impurity importances by feature name."""
    rf = models.pipelines[FOREST].stages[-1]
    names = models.preprocessing.feature_names
    values = rf.featureImportances.toArray()
    return [(n, float(v)) for n, v in zip(names, values)]


def class_weighted_coefficients(rows: DataFrame) -> DataFrame:
    """Balanced-class logistic regression coefficients over ``rows``.

    Each row's loss is weighted by N / (2 N_c), so both classes carry half
    of the total weight; the penalty stays 0.5 |w|^2 on the weighted sum.
    """
    spark = rows.sparkSession
    prep = fit_preprocessing(rows)
    encode = prep.model(rows)
    per_class = rows.groupBy(S.LABEL).agg(F.count(F.lit(1)).alias("_n_c"))
    total = per_class.agg(F.sum("_n_c").alias("_n")).withColumn("_k", F.lit(1))
    weights = per_class.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        F.col(S.LABEL).alias("_wl"), (F.col("_n") / (F.lit(2.0) * F.col("_n_c"))).alias("_weight")
    )
    weighted = rows.join(F.broadcast(weights), F.col(S.LABEL) == F.col("_wl"))
    encoded = _balanced(encode.transform(_labelled(weighted)).select("features", "_label", "_weight"))
    model = fit_logistic(encoded, "_weight")
    encoded.unpersist()
    values = [(name, float(v)) for name, v in zip(prep.feature_names, model.coefficients.toArray())]
    values.append(("(intercept)", float(model.intercept)))
    return spark.createDataFrame(values, "feature string, coefficient double")


def roundtrip_report(fitted: FittedModels, folder: str, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with in-memory and reloaded pipelines and compare.

    Saves both pipelines under ``folder`` (overwriting), reloads them, and
    reports per model the rows scored by both and the largest absolute
    difference between the two probabilities.
    """
    save_models(fitted, folder)
    reloaded = load_models(folder)
    scored, measures = rows, []
    for name in MODEL_NAMES:
        kept, loaded = f"_{name}_kept", f"_{name}_loaded"
        scored = score(reloaded[name], score(fitted.pipelines[name], scored, kept), loaded)
        difference = F.abs(F.col(kept) - F.col(loaded))
        measures.append(F.struct(
            F.lit(name).alias("model"), F.count(difference).alias("rows_scored"), F.max(difference).alias("max_abs_difference")
        ))
    return scored.agg(F.array(*measures).alias("models")).select(F.inline("models"))


def cross_validate(rows: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Tune both classifiers by k-fold cross-validation on ``rows``.

    Folds come from a seeded hash of the session id, so they do not depend
    on partitioning. The grid scales the logistic penalty and varies the
    forest's depth and size; each setting reports its mean and per-fold
    ROC AUC and whether it was chosen.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    spark = rows.sparkSession
    prep = fit_preprocessing(rows)
    encoded = _balanced(
        prep.model(rows)
        .transform(_labelled(rows))
        .select(
            "features", "_label", (F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(folds))).cast("int").alias("_fold")
        )
    )
    n = encoded.count()
    evaluator = BinaryClassificationEvaluator(
        labelCol="_label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0
    )
    lr = logistic_regression(max(1, int(n * (folds - 1) / folds)))
    rf = random_forest(max_depth=6).setNumTrees(50)
    grids = {
        LOGISTIC: (lr, ParamGridBuilder().addGrid(lr.regParam, [lr.getRegParam() * f for f in (0.1, 1.0, 10.0)]).build()),
        FOREST: (rf, ParamGridBuilder().addGrid(rf.maxDepth, [4, 6]).addGrid(rf.numTrees, [20, 50]).build()),
    }
    out = []
    for name, (estimator, grid) in grids.items():
        cv = CrossValidator(
            estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, foldCol="_fold", numFolds=folds,
            collectSubModels=True, parallelism=4,
        )
        model = cv.fit(encoded)
        best = max(range(len(grid)), key=lambda i: model.avgMetrics[i])
        held_out = [encoded.where(F.col("_fold") == fold) for fold in range(folds)]
        for i, params in enumerate(grid):
            settings = ", ".join(f"{p.name}={v:g}" for p, v in params.items())
            fold_scores = [evaluator.evaluate(fitted[i].transform(rows)) for fitted, rows in zip(model.subModels, held_out)]
            out.append((name, settings, float(model.avgMetrics[i]), fold_scores, i == best))
    encoded.unpersist()
    return spark.createDataFrame(
        out, "model string, settings string, mean_roc_auc double, fold_roc_auc array<double>, chosen boolean"
    )
