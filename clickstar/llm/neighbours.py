"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

Vectors are turned by fast pseudo-random rotations (sign flips and Hadamard
transforms) and belong to the signed axis they point at most. Two rotations
give a bucket, and each of ``TABLES`` tables uses rotations of its own. A query
looks into the likeliest buckets of every table, ``PROBES`` or, where a table of
few vectors fills them thinly, more; all vectors found there are compared by
their exact inner product.

Hashing sees directions only, so vectors are kept in bands of similar length,
where the nearest direction is the largest inner product, and a query looks
into every band. Equal vectors are searched once. A query that finds too few
vectors is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm.common import bound_batches, read_table
from clickstar.session import run_dir, shuffle_partitions

NEAREST = 20
TABLES = 24
PROBES = 112
# Below so many vectors a query looks into more buckets, to meet as many vectors as here.
FILLED = 10_000
AXES = 64
SEED = 42
# Bands of length per factor of two.
BANDS = 4
# Most vectors of a bucket group compared in one task; larger groups are split.
GROUP = 20_000
# Candidate pairs held in a task before only the best are kept.
HELD_PAIRS = 1_000_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row, scaled to keep lengths."""
    rows, size = x.shape
    width = 1
    while width < size:
        pairs = x.reshape(rows, -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        width *= 2
    return x / np.float32(np.sqrt(size))


def axis_scores(x: np.ndarray, turn: int) -> np.ndarray:
    """How far each row points along every signed axis after rotation number ``turn``."""
    size = max(AXES, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1]))).astype(np.float32)
    rng = np.random.default_rng([SEED, turn])
    for _ in range(3):
        x = hadamard(x * rng.choice(np.array([-1, 1], np.float32), size))
    return np.concatenate([x[:, :AXES], -x[:, :AXES]], axis=1)


def buckets(x: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """First and second axis of each row in a table."""
    return axis_scores(x, 2 * table).argmax(axis=1), axis_scores(x, 2 * table + 1).argmax(axis=1)


def probe_count(vectors: int) -> int:
    """How many buckets of a table a query looks into, among so many vectors."""
    return min(max(PROBES, PROBES * FILLED // max(vectors, 1)), 4 * AXES * AXES - 1)


def probes(x: np.ndarray, table: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` likeliest buckets of each row in a table, as first and second axes."""
    first, second = axis_scores(x, 2 * table), axis_scores(x, 2 * table + 1)
    both = (first[:, :, None] + second[:, None, :]).reshape(len(x), -1)
    best = np.argpartition(-both, count, axis=1)[:, :count]
    return best // (2 * AXES), best % (2 * AXES)


def best_pairs(query: np.ndarray, vec: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` nearest different vectors of each query."""
    order = np.lexsort((vec, -score, query))
    query, vec = query[order], vec[order]
    new = np.ones(len(order), bool)
    new[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])
    order, query = order[new], query[new]
    start = np.searchsorted(query, query)
    return order[np.arange(len(order)) - start < most]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in column])


def _compare(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` best vectors for each query among the rows of its places (see ``PLACED``).

    Rows of a place are sorted with its queries first, so vectors pass by in
    batches and are never gathered.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        pairs = 0

        def keep_best() -> None:
            nonlocal held, pairs
            query, vec, score = (np.concatenate(x) for x in zip(*held))
            kept = best_pairs(query, vec, score, most)
            held, pairs = [(query[kept], vec[kept], score[kept])], len(kept)

        def release() -> pa.RecordBatch:
            nonlocal held, pairs
            columns, held, pairs = held[0], [], 0
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query", "vec_id", "score"])

        place, known, wanted, vectors = None, [], [], []
        for batch in batches:
            places, is_vector, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            bounds = np.flatnonzero(np.diff(places, prepend=places[0] - 1, append=places[-1] + 1))
            for a, b in zip(bounds, bounds[1:]):
                if places[a] != place:
                    place, known, wanted, vectors = places[a], [], [], []
                middle = a + int(np.searchsorted(is_vector[a:b], True))
                if middle > a:
                    known.append(ids[a:middle])
                    vectors.append(_matrix(batch.column(4)[a:middle]))
                    wanted += batch.column(3)[a:middle].to_pylist()
                if middle == b or not known:
                    continue
                # Each query's second axes against the vectors of the same second axis.
                mine, axes = np.concatenate(known), batch.column(3)[middle:b].flatten().to_numpy()
                order = np.argsort(axes, kind="stable")
                sizes = [len(w) for w in wanted]
                probe = np.concatenate([np.array(w, np.int64) for w in wanted])
                low, high = np.searchsorted(axes[order], probe), np.searchsorted(axes[order], probe, side="right")
                count = high - low
                who = np.repeat(np.repeat(np.arange(len(sizes)), sizes), count)
                which = order[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]
                query_vectors, found = np.concatenate(vectors), _matrix(batch.column(4)[middle:b])
                for i in range(0, len(who), HELD_PAIRS // 4):
                    q, v = who[i : i + HELD_PAIRS // 4], which[i : i + HELD_PAIRS // 4]
                    held.append((mine[q], ids[middle:b][v], (query_vectors[q] * found[v]).sum(axis=1)))
                    pairs += len(q)
                    if pairs > HELD_PAIRS:
                        keep_best()
                        # With very many queries even the best pairs are let go, to be merged later.
                        if pairs > HELD_PAIRS // 2:
                            yield release()
        if held:
            keep_best()
            yield release()

    placed = rows.repartition(shuffle_partitions(rows.sparkSession), "place").sortWithinPartitions("place", "is_vector")
    return placed.mapInArrow(compare, "query long, vec_id long, score double")


def _hashed(df: DataFrame, bands: list[tuple[int, int]], count: int = 0) -> DataFrame:
    """``(place, is_vector, id, axes, vector)``: each vector in its bucket of every table, or each query in ``count``.

    A place is a band, a table and a first axis; ``axes`` are second axes.
    """

    query = count > 0

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, raw, band = batch.column(0).to_numpy(), batch.column(1), batch.column(2).to_numpy()
            size = batch.column(3).to_numpy()
            for number, (length, own) in enumerate(bands):
                inside = np.flatnonzero((size == length) & (query | (band == own)))
                for start in range(0, len(inside), 512):
                    part = inside[start : start + 512]
                    taken = raw.take(pa.array(part))
                    x = _matrix(taken)
                    x = x / np.linalg.norm(x, axis=1, keepdims=True)
                    for table in range(TABLES):
                        first, second = probes(x, table, count) if query else (a[:, None] for a in buckets(x, table))
                        order = np.argsort(first, axis=1, kind="stable")
                        first, second = np.take_along_axis(first, order, 1), np.take_along_axis(second, order, 1)
                        new = np.ones(first.shape, bool)
                        new[:, 1:] = first[:, 1:] != first[:, :-1]
                        row, at = np.nonzero(new)
                        place = (number * TABLES + table) * 2 * AXES + first[row, at]
                        bounds = np.append(np.flatnonzero(new.ravel()), new.size).astype(np.int32)
                        columns = [
                            pa.array(place), pa.array(np.full(len(row), not query)), pa.array(ids[part][row]),
                            pa.ListArray.from_arrays(pa.array(bounds), pa.array(second.ravel().astype(np.int32))), taken.take(pa.array(row)),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["place", "is_vector", "id", "axes", "vector"])

    return df.select("id", "vector", "band", "size").mapInArrow(spread, PLACED)


PLACED = "place long, is_vector boolean, id long, axes array<int>, vector binary"


def _packed(df: DataFrame) -> DataFrame:
    """``(id, vector, band, size)`` of the usable rows; ``vector`` holds doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [np.array(v, np.float64) for v in batch.column(1).to_pylist()]
            norms = np.array([np.linalg.norm(v) for v in made])
            band = np.floor(BANDS * np.log2(norms) + 0.5).astype(np.int32)
            columns = [pa.array([v.tobytes() for v in made], pa.binary()), pa.array(band), pa.array([len(v) for v in made], pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "vector", "band", "size"])

    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = df.where(finite & F.exists(value, lambda x: x != 0))
    return usable.select("vec_id", value).mapInArrow(pack, "id long, vector binary, band int, size int")


def _search(points: DataFrame, queries: DataFrame, bands: list[tuple[int, int]], most: int, folder: str) -> DataFrame:
    """Best pairs among the vectors in each query's likeliest buckets."""
    spark = points.sparkSession
    placed = _hashed(points, bands)
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    # Places are at most one per band, table and axis.
    parts = placed.groupBy("place").count().select("place", F.ceil(F.col("count") / GROUP).cast("long").alias("parts"))
    parts = F.broadcast(parts)
    salted = placed.join(parts, "place").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    sought = _hashed(queries.repartition(shuffle_partitions(spark), "id"), bands, probe_count(placed.count() // TABLES)).join(parts, "place")
    sought = sought.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    both = salted.select(*placed.columns, "part").union(sought.select(*placed.columns, "part"))
    split = both.withColumn("place", F.shiftleft("place", 24) + F.col("part")).drop("part")
    _compare(split, most).write.parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")


def _compare_all(points: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """Best pairs of the queries and all vectors, which are dealt out in blocks."""
    blocks = shuffle_partitions(points.sparkSession)
    place = lambda block: (F.shiftleft(F.col("size").cast("long"), 32) + block).alias("place")
    rest = ["id", F.array(F.lit(0)).alias("axes"), "vector"]
    every = points.select(place(F.pmod(F.xxhash64("id"), F.lit(blocks))), F.lit(True).alias("is_vector"), *rest)
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = queries.withColumn("block", blocks).select(place(F.col("block")), F.lit(False).alias("is_vector"), *rest)
    return _compare(every.union(asked), most)


def nearest(df: DataFrame, is_query: Column, most: int = NEAREST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``most`` nearest found of every query row of ``(vec_id, embedding)``.

    Nearness is the inner product of the original vectors in double precision;
    ties go to the smaller ``vec_id``, and a query is not its own neighbour.
    Rows whose vector is null, zero, or holds a null or non-finite component take no
    part; vectors are only compared with others of their length. Other columns
    are ignored. Vector ids should be unique: rows that repeat an id count once.
    """
    spark = df.sparkSession
    bound_batches(spark)
    folder = run_dir(spark, "neighbours")
    asked = df.where(is_query).select(F.col("vec_id").alias("id")).distinct()
    _packed(df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    # One more than is wanted of each set of equal vectors serves every query, itself left out.
    copies = Window.partitionBy("vector").orderBy("id")
    points = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most + 1).drop("copy")
    # Equal queries are searched once, under the smallest of their ids.
    own = rows.join(asked, "id", "left_semi")
    classes = own.groupBy("vector", "band", "size").agg(F.min("id").alias("id"))
    members = own.select("vector", F.col("id").alias("query_id")).join(classes.select("vector", "id"), "vector").select("query_id", "id")
    # One row per vector size and band: the range of a double's exponent bounds their number.
    bands = sorted((r["size"], r["band"]) for r in rows.select("size", "band").distinct().collect())

    found = _search(points, classes, bands, most + 1, folder)
    # Several tasks may have met the same vector.
    enough = found.groupBy(F.col("query").alias("id")).agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") > most)
    short = classes.join(enough, "id", "left_anti")
    if not short.isEmpty():
        found = found.union(_compare_all(points, short, most + 1))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= most + 1)
    each = members.join(listed, members.id == listed["query"]).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return each.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
