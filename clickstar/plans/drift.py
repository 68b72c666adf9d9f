"""How the inputs of scoring requests drift away from the rows the models were trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar import schema as S
from clickstar.functions.columns import utc_date
from clickstar.operators.positions import with_running_totals
from clickstar.plans.features import category_text

BINS = 10


def _inputs(*keep: str) -> list[str | Column]:
    """One row per model input: its name, and its value as a number or as text."""
    numbers = [(c, F.col(c).cast("double"), F.lit(None).cast("string")) for c in S.NUMERIC_FEATURES]
    texts = [(c, F.lit(None).cast("double"), category_text(c)) for c in S.CATEGORICAL_FEATURES]
    return [*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("input"), number.alias("number"), text.alias("text")) for c, number, text in numbers + texts
    ]))]


def bin_edges(counts: DataFrame) -> DataFrame:
    """``(input, edges)``: the training values that part each numeric input's rows into tenths.

    ``counts`` has ``rows`` per ``input`` and ``number``. Edge k is the least value
    with at least k tenths of the rows at or below it.
    """
    reached = with_running_totals(counts, ["number"], ["rows"], groups=["input"])
    totals = counts.groupBy("input").agg(F.sum("rows").alias("all_rows"))
    reached = reached.join(F.broadcast(totals), "input")  # one row per input
    edges = [F.min(F.when(F.col("cum_rows") * BINS >= F.col("all_rows") * k, F.col("number"))) for k in range(1, BINS)]
    return reached.groupBy("input").agg(F.array(*edges).alias("edges"))


def _binned(counts: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``value``: a category's text, or the number of a numeric value's bin."""
    below = F.size(F.filter("edges", lambda edge: edge < F.col("number")))
    number = F.when(F.col("number").isNotNull(), (below + 1).cast("string"))
    return counts.join(F.broadcast(edges), "input", "left").withColumn("value", F.coalesce("text", number))


def scoring_drift(requests: DataFrame, training: DataFrame) -> DataFrame:
    """Share of each input value among a day's requests and among the training rows.

    ``requests`` are staged scoring rows with ``received_at``; ``training`` are
    model rows. Both are counted per value first, so that only counts are
    binned and compared. Values that a day lacks are listed with 0 requests.
    """
    trained = training.select(*_inputs()).groupBy("input", "number", "text").agg(F.count("*").alias("rows")).checkpoint()
    edges = bin_edges(trained.where("number is not null").select("input", "number", "rows")).checkpoint()
    known = _binned(trained, edges).groupBy("input", "value").agg(F.sum("rows").alias("trained"))
    dated = requests.withColumn("received_date", utc_date(F.col("received_at")))
    asked = dated.select(*_inputs("received_date")).groupBy("received_date", "input", "number", "text").agg(F.count("*").alias("rows"))
    asked = _binned(asked, edges).groupBy("received_date", "input", "value").agg(F.sum("rows").alias("requests")).checkpoint()
    expected = asked.select("received_date", "input").distinct().join(known, "input")
    both = asked.withColumn("trained", F.lit(0)).unionByName(expected.withColumn("requests", F.lit(0)))
    both = both.groupBy("received_date", "input", "value").agg(F.sum("requests").alias("requests"), F.sum("trained").alias("trained"))
    day = Window.partitionBy("received_date", "input")
    return both.select(
        "received_date", "input", "value", "requests",
        (F.col("requests") / F.sum("requests").over(day)).alias("share"),
        F.try_divide("trained", F.sum("trained").over(day)).alias("training_share"),
    )
