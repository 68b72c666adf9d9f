"""How far the sources of each language differ in the words they use.

Executors cut whole texts into words with Arrow's text kernels and count them
by language and source; one shuffle merges these partial counts. The words of
a language that are kept are dealt into shards, each a table of words by
sources, and every shard adds up its part of the divergence of each two
sources. All arithmetic is in whole numbers, so results are exact and don't
depend on how the work is split.

With ``p`` and ``q`` the smoothed frequencies of a word in billionths, the word
adds ``(p - q)^2 / (p + q)``, rounded down, to the divergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm.common import read_table
from clickstar.session import shared_dir

# Words are runs of letters A-Z, a-z and of all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# A language keeps the words that so many of its documents hold.
LEAST_DOCUMENTS = 10
TOP_WORDS = 10
# Words of one shard, cells of its table worked on at once, and counts held by a task.
SHARD_WORDS = 20_000
BLOCK_CELLS = 1 << 20
HELD_COUNTS = 1 << 20

COUNTS = "lang string, source string, term string, n long, docs long"
PARTS = "lang string, source string, part string, item string, value long"

# The same result, stated in SQL for DuckDB over the table ``documents``.
REFERENCE_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), words AS (
  SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10
), sizes AS (
  SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), places AS (
  SELECT d.lang, d.source, coalesce(sum(n), 0) AS total FROM (SELECT DISTINCT lang, source FROM docs) d
  LEFT JOIN counts c ON c.lang = d.lang AND c.source = d.source GROUP BY ALL
), shares AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
    1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (g.total + 2 * s.v) AS p,
    1 + 1000000000::HUGEINT * (k.n + 2) // (s.total + 2 * s.v) AS overall
  FROM places g JOIN kept k ON k.lang = g.lang JOIN sizes s ON s.lang = g.lang
  LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
    coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y ON x.term = y.term
      WHERE x.lang = a.lang AND y.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM places a JOIN places b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - overall) * (p - overall) // (p + overall) FROM shares WHERE n > 0 AND p > overall
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
  CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def word_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each word by language and source, for a batch of whole texts.

    Each language and source that occurs also has a row with a null word.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), BETWEEN_WORDS)
    flat = pc.list_flatten(words)
    coded = flat.dictionary_encode()
    row = pc.list_parent_indices(words)
    labels = {name: batch.column(name).dictionary_encode() for name in ("lang", "source")}
    seen = pa.table({"row": row, "term": coded.indices}).filter(pc.not_equal(flat, ""))
    seen = seen.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    keys = {name: column.indices.take(seen["row"]) for name, column in labels.items()}
    found = pa.table(keys | {"term": seen["term"], "n": seen["count_all"]})
    found = found.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    present = pa.table({name: column.indices for name, column in labels.items()})
    present = present.group_by(["lang", "source"], use_threads=False).aggregate([([], "count_all")])
    none = pa.nulls(len(present), pa.int32())
    columns = {}
    for name, column in labels.items():
        codes = pa.chunked_array([*found[name].chunks, *present[name].chunks], pa.int32())
        columns[name] = column.dictionary.take(codes)
    columns["term"] = coded.dictionary.take(pa.chunked_array([*found["term"].chunks, none], pa.int32()))
    for name, count in (("n", "n_sum"), ("docs", "n_count")):
        columns[name] = pa.chunked_array([*found[count].chunks, pa.repeat(pa.scalar(0, pa.int64()), len(present))], pa.int64())
    return pa.table(columns)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of a task's texts, merged whenever many are held."""
    held: list[pa.Table] = []

    def merged() -> pa.Table:
        sums = pa.concat_tables(held).group_by(["lang", "source", "term"], use_threads=False)
        sums = sums.aggregate([("n", "sum"), ("docs", "sum")])
        return sums.rename_columns(["lang", "source", "term", "n", "docs"])

    for batch in batches:
        held.append(word_counts(batch))
        if sum(len(t) for t in held) > HELD_COUNTS:
            held = [merged()]
            if len(held[0]) > HELD_COUNTS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from merged().to_batches()


def billionths(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10^9 * counts / total)``, by long division so that nothing overflows below 9 * 10^15 words."""
    share, rest = np.ones_like(counts), counts
    for place in (1_000_000, 1000, 1):
        digits, rest = np.divmod(rest * 1000, total)
        share = share + digits * place
    return share


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _shard_divergence(words: pa.Table, places: pa.Table) -> pa.Table:
    """A shard's part of each two sources' divergence, and each source's leading words in the shard."""
    lang, v = places["lang"][0].as_py(), places["v"][0].as_py()
    sources = pc.list_flatten(places["sources"]).combine_chunks()
    names, totals = pc.struct_field(sources, "source"), pc.struct_field(sources, "total").to_numpy()
    pairs = np.zeros((len(names), len(names)), np.int64)
    coded = words["term"].combine_chunks().dictionary_encode()
    term, column = coded.indices.to_numpy(), pc.index_in(words["source"], names).to_numpy()
    n = words["n"].to_numpy()
    leading = []
    step = max(1, BLOCK_CELLS // len(names))
    order = np.argsort(term, kind="stable")
    for first in range(0, len(coded.dictionary), step):
        here = order[slice(*np.searchsorted(term[order], [first, first + step]))]
        counts = np.zeros((min(step, len(coded.dictionary) - first), len(names)), np.int64)
        counts[term[here] - first, column[here]] = n[here]
        shares = billionths(counts + 2, totals + 2 * v)
        overall = billionths(counts.sum(axis=1, keepdims=True) + 2, int(totals.sum()) + 2 * v)
        for i in range(len(names)):
            pairs[i] += _difference(shares, shares[:, i : i + 1]).sum(axis=0)
        row, place = np.nonzero((counts > 0) & (shares > overall))
        value = _difference(shares[row, place], overall[row, 0])
        leading.append(pa.table({"source": names.take(pa.array(place)), "item": coded.dictionary.take(pa.array(row + first)), "value": value}))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    found = pa.table({"source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": pairs[one, other]})
    part = ["pair"] * len(found)
    if leading:
        top = pa.concat_tables(leading).sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
        codes = top["source"].combine_chunks().dictionary_encode().indices.to_numpy()
        start = np.searchsorted(codes, codes)
        top = top.take(pa.array(np.flatnonzero(np.arange(len(codes)) - start < TOP_WORDS)))
        found, part = pa.concat_tables([found, top]), part + ["term"] * len(top)
    return pa.table({
        "lang": pa.array([lang] * len(found), pa.string()), "source": found["source"], "part": pa.array(part, pa.string()),
        "item": found["item"], "value": found["value"],
    })


def source_divergence(docs: DataFrame) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` holds the divergence from every other source of the
    language; part ``term`` the ten words that the source overuses most,
    measured against the whole language. Only ``lang``, ``source`` and
    ``text`` are read; a null counts as an empty text. Each row is a document
    of its own, repeated or not. Languages without any frequent word have
    divergences of 0; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_texts, COUNTS).repartition("lang", "term")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    word = Window.partitionBy("lang", "term")
    counts = counts.withColumns({
        "docs": F.sum("docs").over(word),
        "first": F.when(F.col("term").isNotNull(), F.row_number().over(word.orderBy("source")) == 1),
    })
    kept = counts.where((F.col("docs") >= LEAST_DOCUMENTS) | F.col("term").isNull()).checkpoint()

    places = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("v"))
    places = places.groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("sources"), F.sum("v").alias("v"))
    shards = F.floor(F.col("v") / SHARD_WORDS).cast("int")
    dealt = places.select(F.col("lang").alias("lang"), "sources", "v", F.explode(F.sequence(F.lit(0), shards)).alias("shard"))
    words = kept.where("term is not null").join(places.select("lang", shards.alias("last")), "lang")
    words = words.select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), F.col("last") + 1).cast("int").alias("shard"))
    by_shard = words.groupBy("lang", "shard").cogroup(dealt.groupBy("lang", "shard"))
    found = by_shard.applyInArrow(_shard_divergence, PARTS)
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where(f"part = 'pair' or rank <= {TOP_WORDS}")


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of ``documents``, by language."""
    return source_divergence(read_table(spark, folder, "documents"))
