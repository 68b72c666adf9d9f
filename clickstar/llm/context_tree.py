"""Language-model scores of whole texts by context-tree weighting.

Every byte is predicted as eight binary decisions. The nodes of the tree are
the decisions seen after each context of 0 to ``DEPTH`` preceding bytes. A node
estimates its decision from its own counts (Krichevsky-Trofimov) and weighs
that estimate against those of the longer contexts below it, by how well each
would have coded the whole training corpus. A decision never seen after the
longer context is left to the shorter one.

Contexts that end in the same ``GROUPED`` bytes are weighed in one task, with no
node left out. The nodes of shorter contexts, whose number is bounded by that of
such byte strings, are held by every worker. So each distinct gram, a byte with
its context, gets its exact chance once. The most frequent grams are looked up
in a table of fixed size; all others are joined to their chances.

A baseline score, the smoothed frequency of each word, is computed beside it.
The most frequent words are looked up in a table of fixed size; all others are
joined to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import bound_batches, byte_rows, read_table
from clickstar.session import run_dir, shuffle_partitions

DEPTH = 5
# Latest context bytes shared by the grams that one task weighs together.
GROUPED = 3
# Grams weighed at once, if their groups are not larger.
GRAMS_AT_ONCE = 250_000
# Every worker holds the chances of up to 2 ** HELD_BITS frequent grams; the others are joined.
HELD_BITS = 22
# Most frequent words held by every worker; the others are joined.
HELD_WORDS = 1 << 17
# Bytes of text counted or scored at once.
BLOCK = 6_000_000

# No UTF-8 text holds this byte: it fills the context before a text and ends the text.
EDGE = 0xFF
# Words are never empty, so the hash of nothing stands for the end of a text.
END = xxhash.xxh64_intdigest(b"")

SPREAD = np.uint64(0x9E3779B97F4A7C15)
# A node's number has the place of its bit in the byte from here on, above context and earlier bits.
PLACE = np.uint64(50)


def blocks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``BLOCK`` bytes with the index of their first."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK or i == len(texts) - 1:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts, and each text's end, with the ``DEPTH`` bytes before it.

    The latest byte is the lowest. Also returns each text's bounds in the result.
    """
    edge = bytes([EDGE])
    stream = np.frombuffer(edge * DEPTH + (edge * DEPTH).join(texts) + edge, np.uint8)
    codes = np.zeros(len(stream) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        codes <<= np.uint64(8)
        codes |= stream[i : len(codes) + i]
    sizes = np.array([len(t) + 1 for t in texts])
    wanted = np.ones(len(codes), bool)
    ends = np.cumsum(sizes + DEPTH - 1)[:-1]
    for i in range(1, DEPTH):
        wanted[ends - i] = False
    return codes[wanted], np.concatenate([[0], np.cumsum(sizes)])


def word_hashes(text: bytes) -> list[int]:
    return list(map(xxhash.xxh64_intdigest, text.split()))


def corpus_counts(df: DataFrame, text: str = "text", learnt: Column | None = None) -> DataFrame:
    """``(word, key, n, times)``: how often each gram (``word`` false) and word hash (true) occurs.

    ``n`` counts the texts to learn from, ``times`` all texts.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            every, known = [t.lower() for t in byte_rows(batch.column(0))], batch.column(1).to_pylist()
            for learn in (True, False):
                for _, texts in blocks([t for t, k in zip(every, known) if k == learn]):
                    words = [h for t in texts for h in word_hashes(t)] + [END] * len(texts)
                    for is_word, keys in ((False, grams(texts)[0]), (True, np.array(words, np.uint64))):
                        key, times = np.unique(keys, return_counts=True)
                        columns = [pa.array(np.full(len(key), is_word)), pa.array(key.view(np.int64)), pa.array(times * learn), pa.array(times)]
                        yield pa.RecordBatch.from_arrays(columns, ["word", "key", "n", "times"])

    learnt = F.lit(True) if learnt is None else F.coalesce(learnt, F.lit(False))
    found = df.select(text, learnt.alias("_learnt")).mapInArrow(batches, "word boolean, key long, n long, times long")
    return found.groupBy("word", "key").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series six steps up."""
    y = x + 6
    steps = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps)


def node_ids(codes: np.ndarray, depth: int) -> np.ndarray:
    """The nodes after ``depth`` bytes that decide the bits of each gram's last byte, one row a bit."""
    place = np.arange(8, dtype=np.uint64)[:, None]
    return (place << PLACE) | ((codes & np.uint64((1 << (8 * depth + 8)) - 1)) >> (np.uint64(8) - place))


def grow(depths: range, ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[dict, list[np.ndarray]]:
    """Weigh the nodes of ``depths``, from long contexts to short ones.

    Takes the decisions seen at the first depth: node, zeros, ones, and the log
    probability that longer contexts give them. Returns per depth the nodes in
    order, their chance of a one and the weight of that estimate against those
    of longer contexts; and what the next depth takes.
    """
    levels = {}
    for depth in depths:
        ids, at = np.unique(ids, return_inverse=True)
        zeros, ones, below = (np.bincount(at, x, len(ids)) for x in (zeros, ones, below))
        own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)
        weight = 1 / (1 + np.exp(np.clip(below - own, -700, 700)))
        levels[depth] = ids, (ones + 0.5) / (zeros + ones + 1), weight
        # At full depth there is nothing below to weigh against.
        below = own if depth == DEPTH else np.logaddexp(own, below) - np.log(2)
        if depth:
            place = ids >> PLACE
            ids = (place << PLACE) | (ids & ((np.uint64(1) << (np.uint64(8 * depth - 8) + place)) - np.uint64(1)))
    return levels, [ids, zeros, ones, below]


def grow_longest(codes: np.ndarray, n: np.ndarray) -> tuple[dict, list[np.ndarray]]:
    """Weigh the nodes of contexts of at least ``GROUPED`` bytes, from how often each gram was seen."""
    codes, n = codes[n > 0], n[n > 0]
    ones = (codes >> np.arange(7, -1, -1, dtype=np.uint64)[:, None]) & np.uint64(1)
    ids = node_ids(codes, DEPTH).ravel()
    return grow(range(DEPTH, GROUPED - 1, -1), ids, ((1 - ones.astype(np.int64)) * n).ravel(), (ones.astype(np.int64) * n).ravel(), np.zeros(len(ids)))


def log_chances(levels: dict, codes: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each gram after the bytes before it."""
    chance, settled, left = np.full((8, len(codes)), 0.5), np.zeros((8, len(codes))), np.ones((8, len(codes)))
    for depth in range(DEPTH + 1):
        nodes, estimates, weights = levels[depth]
        if not len(nodes):
            break
        ids = node_ids(codes, depth)
        at = np.searchsorted(nodes, ids).clip(0, len(nodes) - 1)
        seen, own = nodes[at] == ids, estimates[at]
        # The longest context ever seen takes all that the shorter ones left.
        chance = np.where(seen, settled + left * own, chance)
        weight = np.where(seen, weights[at], 0.0)
        settled += left * weight * own
        left *= 1 - weight
    one = (codes >> np.arange(7, -1, -1, dtype=np.uint64)[:, None]) & np.uint64(1) == 1
    return np.log10(np.where(one, chance, 1 - chance)).sum(axis=0)


def whole_groups(rows: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of rows sorted by their first one, in runs that never part equal values of it."""
    held, size, most = [], 0, GRAMS_AT_ONCE
    for batch in rows:
        held.append([c.to_numpy() for c in batch.columns])
        size += len(batch)
        if size >= most:
            columns = [np.concatenate(c) for c in zip(*held)]
            end = int(np.searchsorted(columns[0], columns[0][-1]))
            if end:
                yield [c[:end] for c in columns]
            held, size = [[c[end:] for c in columns]], size - end
            most = max(GRAMS_AT_ONCE, 2 * size)
    if size:
        yield [np.concatenate(c) for c in zip(*held)]


def held_slot(codes: np.ndarray) -> np.ndarray:
    return (codes * SPREAD) >> np.uint64(64 - HELD_BITS)


def gram_chances(counts: DataFrame) -> DataFrame:
    """``(key, times, slot, chance)`` of every gram of ``(key, n, times)``; those with ``n`` above zero make the model.

    ``chance`` is a log10 probability; ``slot`` is the gram's place in the table of frequent ones.
    """
    spark = counts.sparkSession
    group = F.shiftright("key", 8).bitwiseAND((1 << (8 * GROUPED)) - 1).alias("group")
    grouped = counts.select(group, "key", "n", "times").repartition(shuffle_partitions(spark), "group").sortWithinPartitions("group")

    def weigh(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, key, n, _ in whole_groups(rows):
            ids, *sums = grow_longest(key.view(np.uint64), n)[1]
            ids, at = np.unique(ids, return_inverse=True)
            columns = [pa.array(ids.view(np.int64)), *[pa.array(np.bincount(at, x, len(ids))) for x in sums]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "zeros", "ones", "below"])

    sums = [F.sum(x).alias(x) for x in ("zeros", "ones", "below")]
    short = grouped.mapInArrow(weigh, "id long, zeros double, ones double, below double").groupBy("id").agg(*sums).toArrow()
    ids, *rest = (short.column(i).to_numpy() for i in range(4))
    shared = spark.sparkContext.broadcast(grow(range(GROUPED - 1, -1, -1), ids.view(np.uint64), *rest)[0])

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, key, n, times in whole_groups(rows):
            codes = key.view(np.uint64)
            levels = shared.value | grow_longest(codes, n)[0]
            columns = [key, times, held_slot(codes).astype(np.int32), log_chances(levels, codes)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "times", "slot", "chance"])

    return grouped.mapInArrow(score, "key long, times long, slot int, chance double")


def frequent_grams(chances: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent gram of every slot, and its chance."""
    best = chances.groupBy("slot").agg(F.max(F.struct("times", "key", "chance")).alias("best"))
    found = best.select("slot", "best.key", "best.chance").toArrow()
    codes, values = np.full(1 << HELD_BITS, np.uint64(0xFFFFFFFFFFFFFFFF)), np.zeros(1 << HELD_BITS)
    slot = found.column("slot").to_numpy()
    codes[slot], values[slot] = found.column("key").to_numpy().view(np.uint64), found.column("chance").to_numpy()
    return codes, values


def _outside(keys: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Per text, which begin at ``starts``, its keys that are not in a held table."""
    left = np.concatenate([[0], np.cumsum(np.add.reduceat((~inside).astype(np.int64), starts))])
    return pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(keys[~inside].view(np.int64)))


def score_texts(df: DataFrame, frequent: Broadcast, held: Broadcast, text: str = "text") -> DataFrame:
    """Per row of ``(doc_id, text)``: words, and the held grams' and words' part of the scores.

    ``rare`` lists the hashes of words outside the held table, ``rare_grams`` the grams outside theirs.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes_held, chances = frequent.value
        keys, counts = held.value
        for batch in rows:
            texts = [t.lower() for t in byte_rows(batch.column(1))]
            scores, words, part, known, rare, rare_grams = [], [], [], [], [], []
            for _, group in blocks(texts):
                codes, bounds = grams(group)
                at = held_slot(codes)
                inside = codes_held[at] == codes
                scores.append(np.add.reduceat(np.where(inside, chances[at], 0.0), bounds[:-1]))
                rare_grams.append(_outside(codes, inside, bounds[:-1]))
                hashes = [word_hashes(t) for t in group]
                sizes = np.array([len(h) + 1 for h in hashes])
                flat = np.array([x for h in hashes for x in (*h, END)], np.uint64)
                at = np.searchsorted(keys, flat).clip(0, len(keys) - 1)
                inside = keys[at] == flat
                starts = np.cumsum(sizes) - sizes
                words.append(sizes)
                part.append(np.add.reduceat(np.where(inside, np.log10(counts[at] + 0.1), 0.0), starts))
                known.append(np.add.reduceat(inside.astype(np.int64), starts))
                rare.append(_outside(flat, inside, starts))
            if texts:
                columns = [pa.array(np.concatenate(x)) for x in (scores, words, part, known)]
                names = ["doc_id", "score", "n_tokens", "held_score", "held_known", "rare", "rare_grams"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.concat_arrays(rare), pa.concat_arrays(rare_grams)], names)

    schema = "doc_id long, score double, n_tokens long, held_score double, held_known long, rare array<long>, rare_grams array<long>"
    return df.select(F.col("doc_id").cast("long"), text).mapInArrow(batches, schema)


def score_documents(df: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """Score every text by a model of the rows where ``held_out`` is false.

    Texts are lower-cased (A-Z). Null texts count as empty; an empty text has
    the probability of ending at once. Without any training text every
    decision is even and the baseline is undefined (null).
    """
    spark = df.sparkSession
    bound_batches(spark)
    folder = run_dir(spark, "context-tree")
    corpus_counts(df, text, ~held_out).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.where("word and n > 0").select("key", "n")
    total, distinct = words.agg(F.sum("n"), F.count("*")).first()
    gram_chances(counts.where("not word")).write.parquet(f"{folder}/chances")
    chances = spark.read.parquet(f"{folder}/chances")
    frequent = spark.sparkContext.broadcast(frequent_grams(chances))
    common = words.orderBy(F.desc("n"), "key").limit(HELD_WORDS).toArrow()
    keys = common.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    pair = (keys[order], common.column("n").to_numpy()[order]) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1))
    held = spark.sparkContext.broadcast(pair)

    scored = score_texts(df.select("doc_id", text), frequent, held, text)
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = scores.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rest = rare.join(words, "key", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(n + 0.1)).alias("rare_score"),
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"),
    )
    rare_grams = scores.select("row", F.explode("rare_grams").alias("key")).join(chances.select("key", "chance"), "key")
    rare_grams = rare_grams.groupBy("row").agg(F.sum("chance").alias("rare_chance"))
    base = F.col("held_score") + F.coalesce("rare_score", F.lit(0.0))
    size = F.lit(total).cast("double") + 0.1 * (distinct + 1)
    return scores.drop("rare", "rare_grams").join(rest, "row", "left").join(rare_grams, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("held_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.coalesce(F.lit(total), F.lit(0)).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * F.log10(size)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_chance", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; those with crc32(doc_id) divisible by ten are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_documents(read_table(spark, folder, "documents"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
