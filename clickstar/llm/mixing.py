"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are counted per combination of source, language and topic. A token
budget is dealt out to the target share of each source, language and topic, and
the combinations are raked: scaled in turn until all three agree. No document
is taken twice, so a combination is kept in full at most, and what it lacks is
taken from the others. What part of a combination's tokens is wanted is the
probability that each of its documents is sampled. The choice depends on the
document alone, so it is the same in every run.

Unless a budget is given, it is the largest one for which every source,
language and topic has enough tokens, except for small ones with ``SCARCE`` of
all tokens between them. Those are kept in full and do not hold back the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.session import run_dir, shared_dir

# Shares go with tokens to this power: below one, small groups gain weight.
TEMPER = 0.9
# Values of a margin with this part of all tokens may fall short of their share.
SCARCE = 0.01
TOLERANCE = 1e-6
MOST_ROUNDS = 60
ROUNDS_AT_ONCE = 4
SEED = 42


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def topic(text: str) -> Column:
    """A stand-in for a topic label: what kind of piece a text is, by its length."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 500, "note").when(size < 4000, "article").otherwise("long read")


def tempered_shares(cells: DataFrame, margin: str, temper: float = TEMPER) -> DataFrame:
    """``(value, tokens, share)``: target shares of a margin's values, with small ones raised."""
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    power = F.pow("tokens", F.lit(temper))
    total = sums.agg(F.sum(power).alias("total"))
    return sums.crossJoin(F.broadcast(total)).select(F.col(margin).alias("value"), "tokens", (power / F.col("total")).alias("share"))


def largest_budget(shares: Sequence[DataFrame]) -> float:
    """Most tokens that can be dealt out by ``shares`` before more than ``SCARCE`` of a margin runs short."""
    enough = F.percentile(F.col("tokens") / F.col("share"), F.lit(SCARCE), F.col("tokens"))
    found = [s.agg(F.least(enough, F.sum("tokens").cast("double"))).first()[0] for s in shares]
    return min((x for x in found if x is not None), default=0.0)


def deal_out(shares: DataFrame, budget: float) -> DataFrame:
    """Add ``goal``: each value's part of ``budget`` tokens, at most what it has; the others share what it lacks."""
    level, short = 0.0, F.lit(False)
    while True:
        had, left = shares.agg(F.sum(F.when(short, F.col("tokens"))), F.sum(F.when(~short, F.col("share")))).first()
        raised = (budget - (had or 0)) / left if left else level
        if raised <= level * (1 + 1e-12):
            return shares.withColumn("goal", F.least(F.col("tokens").cast("double"), F.lit(level) * F.col("share")))
        level = raised
        short = F.col("tokens") <= F.lit(level) * F.col("share")


def rake(cells: DataFrame, margins: Sequence[str], goals: Mapping[str, DataFrame], budget: float) -> DataFrame:
    """Add ``rate`` to ``cells``: the part of their tokens, one at most, that meets the goals of every margin.

    ``goals`` holds ``(value, tokens, goal)`` per margin. Nulls are a value
    like any other. Stops when every value is within ``TOLERANCE`` of the
    budget or after ``MOST_ROUNDS``, for goals that no rates can meet.
    """
    shared_dir(cells.sparkSession)
    found = cells.withColumn("rate", F.lit(1.0))
    for margin in margins:
        goal = goals[margin].select(F.col("value").alias("_value"), F.col("goal").alias(f"_{margin}"), F.col("tokens").alias(f"_all_{margin}"))
        found = found.join(goal, F.col(margin).eqNullSafe(F.col("_value"))).drop("_value")
    for _ in range(0, MOST_ROUNDS, ROUNDS_AT_ONCE):
        for margin in [*margins] * ROUNDS_AT_ONCE:
            # If only the cells up to this one are scaled and those of higher rates are kept in full,
            # this factor meets the goal. The largest factor is the one that keeps no cell more than in full.
            upto = Window.partitionBy(margin).orderBy("rate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            wanted = F.col(f"_{margin}") - (F.col(f"_all_{margin}") - F.sum("tokens").over(upto))
            found = found.withColumn("_factor", wanted / F.sum(F.col("tokens") * F.col("rate")).over(upto))
            found = found.withColumn("rate", F.col("rate") * F.max("_factor").over(Window.partitionBy(margin)))
        found = found.drop("_factor").checkpoint()
        kept = F.col("tokens") * F.least("rate", F.lit(1.0))
        off = found.select(*[F.abs(F.sum(kept).over(Window.partitionBy(m)) - F.col(f"_{m}")).alias(m) for m in margins])
        worst = max((x or 0.0 for x in off.agg(*[F.max(m) for m in margins]).first()), default=0.0)
        if worst <= TOLERANCE * budget:
            break
    return found.withColumn("rate", F.least("rate", F.lit(1.0))).drop(*[f"_{m}" for m in margins], *[f"_all_{m}" for m in margins])


def sampling(
    df: DataFrame, margins: Mapping[str, Column], tokens: Column, key: str = "doc_id", temper: float = TEMPER, seed: int = SEED,
    budget: float | None = None,
) -> DataFrame:
    """Add ``n_tokens``, ``probability`` and ``selected`` to every row.

    ``margins`` names each dimension to balance and says how it is computed.
    ``budget`` is the number of tokens to keep; without one, it is as large as
    the target shares allow (see ``largest_budget``).
    Rows without tokens belong to no share and have probability 1. Repeated
    rows share their fate; a row without a ``key`` is drawn by all its columns.
    Columns that already have the new names are replaced.
    """
    names = [f"_margin_{m}" for m in margins]
    rows = df.drop("n_tokens", "probability", "selected").withColumns(dict(zip(names, margins.values())) | {"n_tokens": tokens})
    folder = run_dir(df.sparkSession, "mixing")
    counted = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"))
    counted.write.parquet(f"{folder}/cells")
    cells = df.sparkSession.read.parquet(f"{folder}/cells").where("tokens > 0")
    shares = {n: tempered_shares(cells, n, temper).checkpoint() for n in names}
    most = largest_budget([*shares.values()]) if budget is None else budget
    raked = rake(cells, names, {n: deal_out(s, most) for n, s in shares.items()}, most)
    raked.select(*[F.col(n).alias(f"{n}_") for n in names], F.col("rate").alias("probability")).write.parquet(f"{folder}/rates")
    # Read back from a table of known size, so that Spark can decide how to join.
    rates = df.sparkSession.read.parquet(f"{folder}/rates")
    same = [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names]
    joined = rows.join(rates, same, "left").drop(*names, *[f"{n}_" for n in names])
    chance = F.coalesce("probability", F.lit(1.0))
    drawn_by = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed), F.to_json(F.struct(*df.columns)))).otherwise(F.xxhash64(F.lit(seed), F.col(key)))
    draw = drawn_by / F.lit(2.0**64) + 0.5
    return joined.withColumn("probability", chance).withColumn("selected", draw < F.col("probability"))


def document_margins() -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic("text")}


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability and decision for every document, balanced by source, language and topic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    facts = docs.select("doc_id", "source", "lang", topic("text").alias("topic"), word_count("text").alias("words"))
    margins = {m: F.col(m) for m in ("source", "lang", "topic")}
    return sampling(facts, margins, F.col("words")).drop("words")
