"""Model lifecycle jobs: train, evaluate, score, round-trip and metrics.

A training run stages the sessions, builds the feature table, splits it,
fits preprocessing and both classifiers on the training rows, saves the
pipelines under a run folder in the shared checkpoint location and writes
the metrics document. Within one Spark application a run is reused while the
landed files are unchanged, so evaluation and scoring jobs do not refit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.functions.columns import coerce_flag, missing_as_null, weekend_flag
from clickstar.plans import evaluation as E
from clickstar.plans import features as FT
from clickstar.plans import ingest, models
from clickstar.session import job_dir
from clickstar.sources import sinks
from clickstar.sources.exports import normalize_columns, read_prior_metrics, read_scoring_sessions, table_path

TOP_K = 15


@dataclass
class TrainingRun:
    """What a training run leaves behind."""

    folder: str
    split: DataFrame
    fitted: models.FittedModels
    model_dir: str
    metrics_path: str
    summary: DataFrame

    @property
    def scores_path(self) -> str:
        """Where the scores that these models gave to scoring requests are stored."""
        return f"{self.model_dir.rsplit('/', 1)[0]}/scores"


_RUNS: dict[tuple, TrainingRun] = {}


def landed_version(spark: SparkSession, folder: str) -> int:
    """A number that changes when session files are added, removed or rewritten."""
    files = spark.read.parquet(table_path(folder, "session_exports")).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files.distinct().agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]


def model_rows(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Model rows of the feature table built from the landed sessions.

    Without ids the sessions need not be numbered, which saves a shuffle of them all.
    """
    star = ingest.star_from_folder(spark, folder, with_ids)
    return FT.model_rows(FT.feature_table(star))


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows with the ``is_test`` flag of the seeded stratified split."""
    return FT.stratified_split(model_rows(spark, folder))


def train(spark: SparkSession, folder: str, max_depth: int = models.FOREST_MAX_DEPTH) -> TrainingRun:
    """Split, fit on training rows, save both pipelines and the summary."""
    split = split_rows(spark, folder).cache()
    train_rows = split.where(~F.col("is_test"))
    fitted = models.fit_models(train_rows, max_depth)
    base = job_dir(spark, "training")
    model_dir = f"{base}/models"
    models.save_models(fitted, model_dir)
    summary = FT.training_summary(split)
    metrics_path = f"{base}/metrics.json"
    sinks.write_metrics(sinks.metrics_document(summary), metrics_path)
    return TrainingRun(folder, split, fitted, model_dir, metrics_path, summary)


def training_run(spark: SparkSession, folder: str) -> TrainingRun:
    """The application's training run for what has landed in ``folder``, fitted on first use."""
    key = (spark.sparkContext.applicationId, folder, landed_version(spark, folder))
    if key not in _RUNS:
        _RUNS[key] = train(spark, folder)
    return _RUNS[key]


_FULL_FITS: dict[tuple, models.FittedModels] = {}


def full_fit(spark: SparkSession, folder: str, which: tuple[str, ...]) -> models.FittedModels:
    """The named models fitted on all model rows, once per application and folder."""
    key = (spark.sparkContext.applicationId, folder, landed_version(spark, folder), which)
    if key not in _FULL_FITS:
        # Scaler, categories and encoding each read all rows.
        rows = model_rows(spark, folder, with_ids=False).cache()
        _FULL_FITS[key] = models.fit_models(rows, which=which)
        rows.unpersist()
    return _FULL_FITS[key]


def scored_test_rows(run: TrainingRun, reload: bool = True) -> DataFrame:
    """Test rows scored by each (reloaded) model, stacked with a model column."""
    pipelines = models.load_models(run.model_dir) if reload else run.fitted.pipelines
    test = run.split.where(F.col("is_test"))
    parts = None
    for name in models.MODEL_NAMES:
        scored = models.score(pipelines[name], test).select(
            F.lit(name).alias("model"), "session_id", F.col(S.LABEL).alias("actual"), "score"
        )
        parts = scored if parts is None else parts.unionByName(scored)
    return parts


def evaluate(run: TrainingRun) -> dict[str, DataFrame]:
    """Metrics per model plus the explanation tables, from reloaded models."""
    scored = scored_test_rows(run).cache()
    spark = scored.sparkSession
    metrics = E.compare_models(scored)
    forest = scored.where(F.col("model") == models.FOREST)
    coefs = [(n, abs(v)) for n, v in models.coefficients(run.fitted) if n != "(intercept)"]
    imps = models.importances(run.fitted)
    return {
        "metrics": metrics,
        "roc_curve": E.roc_curve(scored),
        "confusion_matrix": E.confusion_matrix(forest),
        "forest_importance": top_k(spark.createDataFrame(imps, "feature string, importance double"), "importance"),
        "logistic_coefficients": top_k(
            spark.createDataFrame(coefs, "feature string, abs_coefficient double"), "abs_coefficient"
        ),
    }


def write_explanations(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Store every evaluation table except the metrics as Parquet under ``folder``.

    These are the tables behind the evaluation charts: ROC points per model,
    the forest's confusion cells and the top importances and coefficients.
    Each is small (bounded by distinct scores or by 15 rows), and each write
    overwrites, so a rerun replaces them.
    """
    paths = {}
    for name, table in tables.items():
        if name == "metrics":
            continue
        path = f"{folder.rstrip('/')}/{name}"
        sinks.replace_table(table, path)
        paths[name] = path
    return paths


def top_k(df: DataFrame, value: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest values, ties by feature name, with rank 1 the largest."""
    from pyspark.sql import Window

    top = df.orderBy(F.col(value).desc(), "feature").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), "feature")).cast("int"))
    return ranked.select("rank", "feature", value).orderBy("rank")


def merge_metrics(spark: SparkSession, path: str, fresh: DataFrame) -> DataFrame:
    """Merge fresh evaluation rows into the document at ``path`` and rewrite it.

    The stored document is checkpointed before the file is replaced, so the
    rewrite never reads the file it is overwriting.
    """
    stored = sinks.read_metrics(spark, path).checkpoint(eager=True)
    entries, document = sinks.merge_evaluation(stored, fresh)
    document = document.checkpoint(eager=True)
    sinks.write_metrics(document, path)
    return entries


def staged_scoring_rows(scoring: DataFrame) -> DataFrame:
    """Scoring requests staged like sessions, with the model's inputs."""
    df = normalize_columns(scoring).withColumns(
        {
            "weekend": coerce_flag(F.col("weekend"), "weekend"),
            "month": missing_as_null(F.col("month")),
            "visitor_type": missing_as_null(F.col("visitor_type")),
        }
    )
    df = ingest.session_measures(df)
    return df.withColumns(
        {
            "total_pageviews": F.col("total_pageviews").cast("double"),
            "month_name": F.col("month"),
            "is_weekend": weekend_flag(F.col("weekend")),
        }
    )


def score_requests(scoring: DataFrame, pipelines: dict) -> DataFrame:
    """Both models' scores and 0/1 predictions per scoring request."""
    rows = staged_scoring_rows(scoring)
    lr = models.score(pipelines[models.LOGISTIC], rows, "lr_score")
    both = models.score(pipelines[models.FOREST], lr, "rf_score")
    return both.select(
        "request_id",
        "session_key",
        "lr_score",
        models.predicted("lr_score").alias("lr_predicted"),
        "rf_score",
        models.predicted("rf_score").alias("rf_predicted"),
    )


def serve_scores(spark: SparkSession, folder: str, run: TrainingRun) -> DataFrame:
    """Score all requests and store the scores, and how many requests stayed unscored, beside the models."""
    scores = score_requests(read_scoring(spark, folder), models.load_models(run.model_dir))
    stored = sinks.replace_table(scores, run.scores_path)
    unscored = stored.agg(F.count("*").alias("requests"), F.count_if(F.col("lr_score").isNull()).alias("unscored"))
    sinks.replace_table(unscored, f"{run.scores_path}_counts")
    return stored


def served_scores(spark: SparkSession, folder: str, run: TrainingRun) -> DataFrame:
    """The stored scores of the requests; they are scored only if that never happened."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run.scores_path}/_SUCCESS")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.parquet(run.scores_path)
    return serve_scores(spark, folder, run)


def accuracy_of_served(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Judge stored scores by what became of the scored sessions.

    Requests without a score count nowhere; those whose outcome is missing
    or neither 0 nor 1 are counted as awaiting.
    """
    known = outcomes.select("request_id", coerce_flag(F.col("Revenue"), "revenue").alias("actual"))
    each = F.inline(F.array(
        F.struct(F.lit(models.LOGISTIC).alias("model"), F.col("lr_score").alias("score")),
        F.struct(F.lit(models.FOREST).alias("model"), F.col("rf_score").alias("score")),
    ))
    rows = scores.join(known, "request_id", "left").select("actual", each).where("score is not null")
    counts = rows.groupBy("model").agg(
        F.count_if(F.col("actual").isin(0, 1)).alias("requests"),
        F.count_if(F.col("actual") == 1).alias("purchases"),
        F.count_if(~F.coalesce(F.col("actual").isin(0, 1), F.lit(False))).alias("awaiting"),
    )
    judged = E.compare_models(rows.where(F.col("actual").isin(0, 1))).drop("f1")
    return counts.join(judged, "model", "left").select(
        "model", "requests", "purchases", "awaiting", "roc_auc",
        *[F.coalesce(m, F.lit(0.0)).alias(m) for m in ("precision", "recall")],
    )


def read_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return read_scoring_sessions(spark, table_path(folder, "scoring_sessions"))


def read_prior(spark: SparkSession, folder: str) -> DataFrame:
    return read_prior_metrics(spark, table_path(folder, "prior_metrics"))


def unseen_categories(scoring: DataFrame, known: DataFrame) -> DataFrame:
    """Scoring values of each categorical input that ``known`` never lists.

    ``known`` has one row per (column, category) seen in the model rows, as
    ``features.one_hot_categories`` returns. Values are compared exactly as
    text; NULLs are left out.
    """
    rows = staged_scoring_rows(scoring)
    values = None
    for c in S.CATEGORICAL_FEATURES:
        part = rows.select(F.lit(c).alias("column"), FT.category_text(c).alias("value")).where(
            F.col("value").isNotNull()
        )
        values = part if values is None else values.unionByName(part)
    counted = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("requests"))
    seen = known.select("column", F.col("category").alias("value"))
    return counted.join(seen, ["column", "value"], "left_anti")
