"""Which known visitors will buy soon, as a ranked contact list."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.operators.positions import with_positions
from clickstar.plans.deliveries import DELIVERY_ORDER
from clickstar.plans.evaluation import roc_auc
from clickstar.plans.ingest import landed_sessions
from clickstar.plans.visitors import session_owners
from clickstar.sources.sinks import replace_table

NOW = "2027-01-01 00:00:00 UTC"
DAYS_AHEAD = 30
# One visitor in this many is kept out of the fit, to measure how well it ranks.
HELD_OUT_IN = 5
SEED = 42
# Days since something that never happened.
NEVER = 1000.0

INPUTS = [
    "sessions", "purchases", "sessions_30", "sessions_90", "purchases_90", "pages", "page_value",
    "days_since_first", "days_since_session", "days_since_purchase",
]


def visitor_lines(exports: DataFrame, visitors: DataFrame) -> DataFrame:
    """The delivered lines of known visitors, with the few columns that a forecast needs."""
    pages = sum((F.coalesce(c, F.lit(0.0)) for c in ("administrative", "informational", "product_related")), F.lit(0.0))
    lines = landed_sessions(exports).where("session_key is not null").select(
        "session_key", *DELIVERY_ORDER, "session_start", "revenue", "page_values", pages.alias("pages")
    )
    return lines.join(session_owners(visitors), "session_key")


def visitors_at(lines: DataFrame, time: Column) -> DataFrame:
    """``INPUTS`` of every visitor, from the lines exported before ``time``.

    A session counts once, with its latest line, and as a purchase if any line
    says so. Both steps add up before they shuffle, so a shared device with
    very many sessions does not fill a task.
    """
    latest = F.struct("session_start", "page_values", "pages")
    sessions = lines.where(F.col("exported_at") < time).groupBy("visitor_key", "session_key").agg(
        F.max_by(latest, F.struct(*DELIVERY_ORDER)).alias("latest"),
        F.max(F.coalesce(F.col("revenue") == 1, F.lit(False))).alias("bought"),
    ).select("visitor_key", "latest.*", "bought")
    # A clock that runs ahead can date a session after its export.
    age = (F.unix_micros(time) - F.unix_micros("session_start")) / F.lit(86_400_000_000.0)
    age = F.when(age < 0, F.lit(0.0)).otherwise(age)
    within = lambda days: F.col("age") < days
    return sessions.withColumn("age", age).groupBy("visitor_key").agg(
        F.count("*").alias("sessions"),
        F.count_if("bought").alias("purchases"),
        F.count_if(within(30)).alias("sessions_30"),
        F.count_if(within(90)).alias("sessions_90"),
        F.count_if(F.col("bought") & within(90)).alias("purchases_90"),
        F.avg("pages").alias("pages"),
        F.avg(F.coalesce("page_values", F.lit(0.0))).alias("page_value"),
        F.coalesce(F.max("age"), F.lit(NEVER)).alias("days_since_first"),
        F.coalesce(F.min("age"), F.lit(NEVER)).alias("days_since_session"),
        F.coalesce(F.min(F.when(F.col("bought"), F.col("age"))), F.lit(NEVER)).alias("days_since_purchase"),
    )


def buyers_between(lines: DataFrame, since: Column, until: Column) -> DataFrame:
    """Visitors who began a session with a purchase in that time, as far as known at its end."""
    began = (F.col("session_start") >= since) & (F.col("session_start") < until)
    return lines.where(began & (F.col("exported_at") < until) & (F.col("revenue") == 1)).select("visitor_key").distinct()


def fit_forecast(rows: DataFrame) -> PipelineModel:
    """Logistic regression of ``label`` on the logarithms of ``INPUTS``, with its preprocessing."""
    logs = ", ".join(f"ln(1 + greatest({c}, 0)) AS log_{c}" for c in INPUTS)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=[f"log_{c}" for c in INPUTS], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=100, regParam=1e-4),
    ]).fit(rows)


def forecast(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``purchase_probability``."""
    chance = vector_to_array("probability")[1].alias("purchase_probability")
    return model.transform(rows).select(*rows.columns, chance)


def rank_visitors(exports: DataFrame, visitors: DataFrame, folder: str, now: str = NOW) -> DataFrame:
    """Rank every visitor known at ``now`` by the chance to buy within the next ``DAYS_AHEAD`` days.

    The model learns from the visitors known that many days ago and whether
    they have bought since. It is saved in ``folder``, beside ``held_out``: its
    ROC AUC on the visitors kept out of the fit. If nobody was known then,
    there is nothing to learn from and the chances are null.
    """
    lines = replace_table(visitor_lines(exports, visitors), f"{folder}/lines")
    now_ = F.lit(now).cast("timestamp")
    then = now_ - F.expr(f"INTERVAL {DAYS_AHEAD} DAYS")
    bought = buyers_between(lines, then, now_).withColumn("label", F.lit(1.0))
    held_out = F.pmod(F.xxhash64(F.lit(SEED), "visitor_key"), F.lit(HELD_OUT_IN)) == 0
    past = visitors_at(lines, then).join(bought, "visitor_key", "left").fillna(0.0, ["label"]).withColumn("held_out", held_out)
    past = replace_table(past, f"{folder}/past")
    known = visitors_at(lines, now_)
    if past.where("not held_out").isEmpty():
        ranked = known.withColumn("purchase_probability", F.lit(None).cast("double"))
    else:
        model = fit_forecast(past.where("not held_out"))
        model.write().overwrite().save(f"{folder}/model")
        judged = forecast(model, past.where("held_out")).select(
            F.lit("forecast").alias("model"), F.col("label").alias("actual"), F.col("purchase_probability").alias("score")
        )
        replace_table(roc_auc(judged).drop("model"), f"{folder}/held_out")
        ranked = forecast(model, known)
    ranked = ranked.select("visitor_key", "sessions", "purchases", "purchase_probability")
    return with_positions(ranked, [F.desc("purchase_probability"), "visitor_key"], "rank")
