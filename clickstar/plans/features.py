"""Model inputs: the flattened feature table, the split and the preprocessing.

The feature table joins the fact to all five dimensions. Model rows are the
sessions with a 0/1 label and all 13 numeric inputs present. The split is
exact per class and depends only on the session id and the seed, so it does
not change with partitioning or reruns. Preprocessing (standardised
numbers, one-hot categories) is fitted from distributed aggregates; only
its parameters reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.operators.dimensions import surrogate_keys
from clickstar.operators.positions import with_group_positions
from clickstar.plans.warehouse import DIMENSIONS, ID_COLUMNS, Star

FEATURE_COLUMNS = ["session_id"] + S.NUMERIC_FEATURES + S.CATEGORICAL_FEATURES + [S.LABEL]

INTEGER_CATEGORIES = ["operating_systems", "browser", "region", "traffic_type"]
TEXT_CATEGORIES = ["visitor_type", "month_name"]
BOOLEAN_CATEGORIES = ["is_weekend"]

SPLIT_SEED = 42
TEST_FRACTION = 0.2


def feature_table(star: Star) -> DataFrame:
    """Fact inner-joined to every dimension: one model input row per session.

    A session with any NULL key drops out. Dimensions are the star's
    size-checked broadcasts, so the sessions are not shuffled.
    """
    df = star.fact()
    for name in DIMENSIONS:
        dim = star.dim(name)
        keep = [ID_COLUMNS[name]] + [c for c in dim.columns if c in S.CATEGORICAL_FEATURES]
        df = df.join(dim.select(*keep), ID_COLUMNS[name], "inner")
    return df.withColumn("total_pageviews", F.col("total_pageviews").cast("double")).select(
        *[c for c in FEATURE_COLUMNS if c in df.columns or c != "session_id"]
    )


def model_rows(features: DataFrame) -> DataFrame:
    """Rows usable for training and evaluation: 0/1 label, all numbers present."""
    ok = F.col(S.LABEL).isin(0, 1)
    for c in S.NUMERIC_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return features.where(ok)


def stratified_split(rows: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION,
                     label: str = S.LABEL) -> DataFrame:
    """Add ``is_test``: an exact per-class holdout keyed on session id and seed.

    The test set has ceil(f N) rows; class c gets floor(T N_c / N) of them
    and leftover seats go to the classes with the largest remainders. Inside
    each class, rows are ranked by a seeded hash of the session id, using
    the distributed position operator so the large class is not ranked in
    one task.
    """
    frac = Fraction(test_fraction).limit_denominator(1_000_000)
    # Decimals hold the product of two row counts at any size.
    per_class = rows.groupBy(label).agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("_n_c"))
    totals = per_class.agg(F.sum("_n_c").cast("decimal(18,0)").alias("_n")).withColumn("_k", F.lit(1))
    quotas = per_class.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k")
    test_total = F.expr(f"(_n * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}").cast("decimal(18,0)")
    quotas = quotas.select(
        label,
        "_n",
        (test_total * F.col("_n_c")).alias("_num"),
        test_total.alias("_t"),
    ).select(
        label,
        F.expr("_num div _n").alias("_base"),
        F.expr("_num % _n").alias("_rem"),
        F.col("_t").cast("long").alias("_t"),
    )
    leftover = F.col("_t") - F.sum("_base").over(_whole())
    seat_rank = F.row_number().over(_whole().orderBy(F.col("_rem").desc(), F.col(label)))
    quotas = quotas.select(
        F.col(label).alias("_quota_label"),
        (F.col("_base") + F.when(seat_rank <= leftover, 1).otherwise(0)).alias("_quota"),
    )
    ranked = with_group_positions(
        rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col("session_id"))),
        [label],
        [F.col("_h").asc(), F.col("session_id").asc()],
        "_class_rank",
    )
    joined = ranked.join(F.broadcast(quotas), F.col(label) == F.col("_quota_label"))
    return joined.withColumn("is_test", F.col("_class_rank") <= F.col("_quota")).drop(
        "_h", "_class_rank", "_quota_label", "_quota"
    )


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(1))


def training_summary(split: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Train and test counts and the positive rate over all model rows."""
    return split.agg(
        F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
        F.count(F.when(F.col("is_test"), 1)).alias("test_rows"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"),
    )


# Preprocessing -------------------------------------------------------------


def category_text(column: str) -> F.Column:
    """A categorical input as the text its one-hot slot is named after."""
    if column in BOOLEAN_CATEGORIES:
        return F.when(F.col(column), F.lit("True")).when(~F.col(column), F.lit("False"))
    return F.col(column).cast("string")


def _category_order(column: str) -> F.Column:
    if column in INTEGER_CATEGORIES:
        return F.col(column).cast("long")
    if column in BOOLEAN_CATEGORIES:
        return F.col(column).cast("int").cast("long")
    return F.lit(None).cast("long")


def scaler_parameters(rows: DataFrame, numeric: Sequence[str] = S.NUMERIC_FEATURES) -> DataFrame:
    """Mean and population deviation (1 when 0) of each numeric input."""
    aggs = []
    for c in numeric:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = rows.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("position"),
                    F.lit(c).alias("feature"),
                    F.col(f"m_{c}").alias("mean"),
                    F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("scale"),
                )
                for i, c in enumerate(numeric)
            ]
        )
    )
    return wide.select(stacked)


def one_hot_categories(rows: DataFrame) -> DataFrame:
    """Every observed category of the seven inputs with its vector slot.

    Categories sort integers numerically, text in binary order and false
    before true; slots follow the 13 numeric slots in column order.
    """
    values = F.array(*[
        F.struct(
            F.lit(i).alias("_col_pos"),
            F.lit(c).alias("column"),
            _category_order(c).alias("_num"),
            category_text(c).alias("category"),
        )
        for i, c in enumerate(S.CATEGORICAL_FEATURES)
    ])
    found = rows.select(F.inline(values)).where("category is not null").distinct()
    slotted = surrogate_keys(found, ["_col_pos", "_num", "category"], "_slot")
    return slotted.select(
        "column", "category", (F.col("_slot") + len(S.NUMERIC_FEATURES) - 1).cast("int").alias("slot")
    )


def feature_names(scaler: DataFrame, categories: DataFrame) -> DataFrame:
    """Name of every position of the assembled vector."""
    numeric = scaler.select(F.col("position").cast("int"), "feature")
    encoded = categories.select(
        F.col("slot").alias("position"), F.concat_ws("_", "column", "category").alias("feature")
    )
    return numeric.unionByName(encoded)


@dataclass
class Preprocessing:
    """Fitted preprocessing: scaler constants and per-column category labels."""

    means: list[float]
    scales: list[float]
    labels: list[list[str]]
    numeric: Sequence[str] = tuple(S.NUMERIC_FEATURES)

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for column, labels in zip(S.CATEGORICAL_FEATURES, self.labels):
            names += [f"{column}_{v}" for v in labels]
        return names

    def stages(self, rows: DataFrame) -> list[Transformer]:
        """Transformers producing ``features`` from a model-input row."""
        zs = [
            f"(`{c}` - {_sql_double(m)}) / {_sql_double(s)} AS `_z_{c}`"
            for c, m, s in zip(self.numeric, self.means, self.scales)
        ]
        texts = []
        for c in S.CATEGORICAL_FEATURES:
            if c in BOOLEAN_CATEGORIES:
                texts.append(f"CASE WHEN `{c}` THEN 'True' WHEN NOT `{c}` THEN 'False' END AS `_c_{c}`")
            else:
                texts.append(f"CAST(`{c}` AS STRING) AS `_c_{c}`")
        prepare = SQLTransformer(statement=f"SELECT *, {', '.join(zs + texts)} FROM __THIS__")
        # One indexer per column: a multi-column indexer pads shorter label
        # lists to the longest one, which corrupts the column metadata.
        indexers = [
            StringIndexerModel.from_labels(
                labels, inputCol=f"_c_{c}", outputCol=f"_i_{c}", handleInvalid="keep"
            )
            for c, labels in zip(S.CATEGORICAL_FEATURES, self.labels)
        ]
        # The encoder only needs each column's category count. Fitting it on
        # one row holding each column's "unseen" index (= its label count)
        # gives count + 1 categories, and dropLast then removes exactly the
        # unseen slot, so an unseen value encodes as all zeros.
        index_cols = [f"_i_{c}" for c in S.CATEGORICAL_FEATURES]
        sizes = rows.sparkSession.createDataFrame(
            [tuple(float(len(labels)) for labels in self.labels)],
            ", ".join(f"{c} double" for c in index_cols),
        )
        encoder = OneHotEncoder(
            inputCols=index_cols,
            outputCols=[f"_v_{c}" for c in S.CATEGORICAL_FEATURES],
            dropLast=True,
        ).fit(sizes)
        assembler = VectorAssembler(
            inputCols=[f"_z_{c}" for c in self.numeric] + [f"_v_{c}" for c in S.CATEGORICAL_FEATURES],
            outputCol="features",
            handleInvalid="keep",
        )
        return [prepare, *indexers, encoder, assembler]

    def model(self, rows: DataFrame) -> PipelineModel:
        return PipelineModel(stages=self.stages(rows))


def _sql_double(x: float) -> str:
    if x is None or math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    return f"CAST({float(x)!r} AS DOUBLE)"


def fit_preprocessing(rows: DataFrame, numeric: Sequence[str] = S.NUMERIC_FEATURES) -> Preprocessing:
    """Fit the scaler and the category labels on ``rows``.

    Only two scaler numbers per numeric input and the category lists reach the driver.
    """
    params = scaler_parameters(rows, numeric).orderBy("position").collect()
    cats = one_hot_categories(rows).orderBy("slot").collect()
    labels: list[list[str]] = [[] for _ in S.CATEGORICAL_FEATURES]
    index = {c: i for i, c in enumerate(S.CATEGORICAL_FEATURES)}
    for r in cats:
        labels[index[r["column"]]].append(r["category"])
    return Preprocessing(
        means=[r["mean"] for r in params], scales=[r["scale"] for r in params], labels=labels,
        numeric=tuple(numeric),
    )


def vector_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column by an array of doubles."""
    from pyspark.ml.functions import vector_to_array

    return df.withColumn(column, vector_to_array(F.col(column)))

