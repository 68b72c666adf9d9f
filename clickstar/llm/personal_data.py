"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks find the plain cases. In what they leave, wide
patterns propose further spans: numbers that ran together with their
neighbours, addresses spelled with "at" and "dot". Boosted trees score each
proposal by its form and by the text around it, and those above the threshold
of their kind are added.

No labelled texts are needed. The trees learn from all documents, with the
strict finds as positive examples and everything else that is proposed as
negative ones: a missed address looks like the found ones, so it scores high all
the same. Thresholds are set on a part of the examples kept out of the fit.

Everything runs as column expressions inside one scan of the texts, the trees
included. Patterns take time in proportion to the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import shared_dir

KINDS = ["email", "ip", "card", "phone"]

# Quantifiers ending in "+" never give back what they took, which keeps matching linear.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?i)(?:(?<![a-z0-9._%+-])|\G)[a-z0-9._%+-]++(?:\s?[\[(]\s?at\s?[\])]\s?|\s?@\s?|\sat\s)"
    r"[a-z0-9-]++(?:(?:\s?[\[(]\s?dot\s?[\])]\s?|\.|\sdot\s)[a-z0-9-]++)++(?<=[a-z])",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![A-Za-z0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}(?![A-Za-z0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
}
# Only texts in which these are found can hold a match.
STRICT_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
WIDE_HINTS = {"email": r"(?i)(?:@|\sat\s|[\[(]\s?at\s?[\])])\s?[a-z0-9-]++(?:\.[a-z0-9-]|\s?[\[(]\s?dot|\sdot\s)", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{4}", "phone": "[0-9]{4}"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Part of the added spans, judged by held-out examples, that must be right.
PRECISION = 0.95
TREES = 20
DEPTH = 4
CONTEXT = 30
CONTEXT_WORDS = ["mail|contact|write", "ip|host|server|addr", "card|visa|credit|pay", "phone|tel|call|fax|mobil", "id|no|number|version|order|token"]


@dataclass(frozen=True)
class Scorer:
    """Boosted trees as MLlib prints them, their weights, and the least score of each kind."""

    trees: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: dict[str, float]


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit of a card number."""
    doubled = lambda digit, i: digit.cast("int") * (1 + i % 2)
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(d, i) - F.when(doubled(d, i) > 9, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


def passes(kind: str, hit: Column) -> Column:
    """The check that a strict match must pass."""
    if kind == "ip":
        return hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    size = F.length(_digits(hit))
    if kind == "card":
        return F.when(size.between(12, 19), _luhn(_digits(hit))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def pieces(text: Column, pattern: str, hint: str) -> Column:
    """The text as an array of ``(0: text before a match, 1: match)``; the last match is null."""
    cut = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return F.when(text.rlike(hint), cut).otherwise(F.array(F.struct(text.alias("0"), F.lit(None).cast("string").alias("1"))))


def located(cut: Column) -> Column:
    """Matches of ``pieces`` with their place in code points and the text around them.

    Ends are running sums, added up in rounds over twice the distance each.
    """
    size = lambda part: F.coalesce(F.length(part), F.lit(0))
    spans = F.transform(cut, lambda p, i: F.struct(
        (size(p["0"]) + size(p["1"])).alias("end"), size(p["1"]).alias("size"), p["1"].alias("hit"),
        F.right(p["0"], F.lit(CONTEXT)).alias("before"), F.left(F.get(cut, i + 1)["0"], F.lit(1)).alias("after"),
    ))
    spans = F.when(F.size(cut) > 1, spans).otherwise(F.array())
    rounds = F.sequence(F.lit(0), F.length(F.bin(F.size(cut))))
    add = lambda done, k: F.transform(done, lambda s, i: s.withField(
        "end", s["end"] + F.coalesce(F.get(done, i - F.pow(F.lit(2), k).cast("int"))["end"], F.lit(0))
    ))
    summed = F.aggregate(rounds, spans, add)
    return F.transform(F.filter(summed, lambda s: s["hit"].isNotNull()), lambda s: s.withField("start", s["end"] - s["size"]))


def features(kind: str, span: Column) -> Column:
    """What the trees see of a span: its form, with spelled-out signs read as such, and its surroundings."""
    hit = span["hit"]
    if kind == "email":
        hit = F.regexp_replace(F.regexp_replace(hit, r"(?i)\s?[\[(]\s?at\s?[\])]\s?|\sat\s|\s?@\s?", "@"), r"(?i)\s?[\[(]\s?dot\s?[\])]\s?|\sdot\s", ".")
    found = [
        *[F.lit(kind == k) for k in KINDS],
        passes(kind, hit),
        F.length(hit),
        F.length(_digits(hit)),
        F.length(F.regexp_replace(hit, "[^A-Za-z]", "")),
        F.length(F.regexp_replace(hit, r"[^\x20().-]", "")),
        F.length(F.regexp_extract(hit, r"(?<![A-Za-z])[A-Za-z]*+$", 0)),
        hit.startswith("+"),
        F.coalesce(span["before"].rlike(r"[\p{L}0-9.+-]$"), F.lit(False)),
        F.coalesce(span["after"].rlike(r"^[\p{L}0-9+-]"), F.lit(False)),
        *[F.coalesce(span["before"].rlike(rf"(?i)\b(?:{words})"), F.lit(False)) for words in CONTEXT_WORDS],
    ]
    return F.array(*[f.cast("double") for f in found])


def _tree(lines: Iterator[str], inputs: Column) -> Column:
    """One printed tree as an expression."""
    line = next(lines)
    if "Predict" in line:
        return F.lit(float(line.split(":")[1]))
    feature, bound = re.search(r"feature (\d+) <= ([^)]+)\)", line).groups()
    low = _tree(lines, inputs)
    next(lines)
    return F.when(F.get(inputs, F.lit(int(feature))) <= float(bound), low).otherwise(_tree(lines, inputs))


def score(scorer: Scorer, inputs: Column) -> Column:
    """The trees' probability that a span with these features is personal data."""
    total = F.lit(0.0)
    for tree, weight in zip(scorer.trees, scorer.weights):
        total = total + weight * _tree(iter(tree.splitlines()[1:]), inputs)
    return 1 / (1 + F.exp(-2 * total))


def proposals(texts: DataFrame, text: str) -> DataFrame:
    """Add ``strict_<kind>``, the spans found by the strict patterns, and ``wide_<kind>``, those proposed in the rest."""
    cut = texts.withColumns({f"cut_{k}": pieces(F.col(text), STRICT[k], STRICT_HINTS[k]) for k in KINDS})
    blank = lambda hit: F.repeat(F.lit("\0"), F.length(hit))
    left = {
        f"left_{k}": F.when(F.size(f"cut_{k}") < 2, F.col(text)).otherwise(F.array_join(F.transform(
            f"cut_{k}", lambda p: F.concat(p["0"], F.coalesce(F.when(passes(k, p["1"]), blank(p["1"])).otherwise(p["1"]), F.lit("")))
        ), ""))
        for k in KINDS
    }
    strict = {f"strict_{k}": F.filter(located(F.col(f"cut_{k}")), lambda s: passes(k, s["hit"])) for k in KINDS}
    cut = cut.withColumns(left | strict).withColumns({f"cut_{k}": pieces(F.col(f"left_{k}"), WIDE[k], WIDE_HINTS[k]) for k in KINDS})
    return cut.withColumns({f"wide_{k}": located(F.col(f"cut_{k}")) for k in KINDS})


def fit(docs: DataFrame) -> Scorer | None:
    """Learn to score proposals from the proposals and strict finds of all documents.

    Examples that look alike to the trees are learned from as one, with their
    number as its weight. None if there are no strict finds or no other proposals.
    """
    shared_dir(docs.sparkSession)
    found = proposals(docs.select(F.coalesce("text", F.lit("")).alias("text")), "text")
    example = lambda k, name, label: F.transform(
        f"{name}_{k}", lambda s: F.struct(F.lit(k).alias("kind"), features(k, s).alias("inputs"), F.lit(label).alias("label"), (F.hash(s) % 4 == 0).alias("held_out"))
    )
    examples = F.concat(*[example(k, name, label) for k in KINDS for name, label in (("strict", 1.0), ("wide", 0.0))])
    rows = found.select(F.inline(examples)).groupBy("kind", "inputs", "label", "held_out").agg(F.count("*").alias("number")).checkpoint()
    learn = rows.where("not held_out").select(array_to_vector("inputs").alias("features"), "label", F.col("number").cast("double").alias("weight"))
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=42, weightCol="weight").fit(learn)
    scorer = Scorer(tuple(t.toDebugString for t in model.trees), tuple(model.treeWeights), {})
    # Held-out examples by kind and score, in steps of a hundredth.
    step = F.floor(100 * score(scorer, F.col("inputs")))
    counts = rows.where("held_out").groupBy("kind", step.alias("step")).agg(
        F.sum(F.col("label") * F.col("number")).alias("right"), F.sum("number").alias("all")
    )
    thresholds, sums = {}, {}
    for row in counts.orderBy(F.desc("step")).collect():
        right, total = sums.get(row["kind"], (0, 0))
        sums[row["kind"]] = right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            thresholds[row["kind"]] = row["step"] / 100
    return Scorer(scorer.trees, scorer.weights, thresholds)


def find(docs: DataFrame, scorer: Scorer | None, text: str = "text") -> DataFrame:
    """Add ``strict_spans`` and ``spans``: arrays of ``(start, place, end, score)``, ordered so.

    ``start`` and ``end`` count code points from 0, the end exclusive; ``place``
    is the kind's position in ``KINDS``. ``spans`` holds the strict finds, with
    score 1, and what the trees add; without trees they add nothing. A null
    text counts as empty. Each row is judged alone, so repeated rows and null
    ids do no harm; columns that already have the new names are replaced.
    """
    # The given columns stay inside one, so that no name clashes with those used here.
    rows = proposals(docs.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text")), "text")
    span = lambda k, s, chance: F.struct(s["start"].alias("start"), F.lit(KINDS.index(k)).alias("place"), s["end"].alias("end"), chance.alias("score"))
    strict = [F.transform(f"strict_{k}", lambda s: span(k, s, F.lit(1.0))) for k in KINDS]
    rows = rows.withColumn("strict", F.array_sort(F.concat(*strict)))
    added = []
    for kind, least in (scorer.thresholds if scorer else {}).items():
        seen = F.transform(f"wide_{kind}", lambda s: s.withField("inputs", features(kind, s)))
        scored = F.transform(seen, lambda s: span(kind, s, score(scorer, s["inputs"])))
        added.append(F.filter(scored, lambda s: s["score"] >= least))
    new = {"strict_spans": F.col("strict"), "spans": F.array_sort(F.concat("strict", *added))}
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *[c.alias(n) for n, c in new.items()])


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every whole text of ``documents``: strict finds by kind and their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find(docs, fit(docs))
    count = lambda place: F.size(F.filter("strict_spans", lambda s: s["place"] == place)).cast("long")
    return found.select(
        "doc_id", *[count(place).alias(f"n_{kind}") for place, kind in enumerate(KINDS)],
        F.sha2(written("strict_spans"), 256).alias("base_sha256"), written("spans").alias("spans"),
    )
