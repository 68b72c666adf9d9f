"""SimHash near-duplicates: every pair of fingerprints within a few bits, found by ball hashing.

Two fingerprints that differ in at most ``2 r`` bits share a value that differs
from each of them in at most ``r`` bits, and two fingerprints that share such a
value differ in at most ``2 r`` bits. So every fingerprint emits all its
variants within half the distance, and equal variants mark the links. Variants
are spread over tasks by their first bits: a fingerprint is shipped once for
each distinct beginning among its variants, and the variants that start so are
formed and compared where it arrives. No task sees all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.common import bound_batches, byte_rows, read_table
from clickstar.llm.components import components
from clickstar.llm.shingles import shingle_hashes
from clickstar.session import shuffle_partitions

SHINGLE_WORDS = 4
MOST_BITS = 4

# Leading bits by which variants are spread over tasks.
ROUTE_BITS = 16
# Variants formed at once in a task; larger groups are split by further bits.
MOST_VARIANTS = 4_000_000


def fingerprint(hashes: np.ndarray) -> int:
    """64-bit fingerprint: a bit is set where more than half the hashes have it."""
    if not len(hashes):
        return 0
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def flips(bits: int, most: int) -> np.ndarray:
    """All masks over the lowest ``bits`` bits with at most ``most`` of them set, fewest first."""
    return np.array(
        [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)], np.uint64
    )


def fingerprints(df: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of each whole text as a signed long; no words give 0."""
    bound_batches(df.sparkSession)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([fingerprint(shingle_hashes(t, words)) for t in byte_rows(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return df.select(F.col("doc_id").cast("long"), text).mapInArrow(batches, "doc_id long, fp long")


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of ``size`` indexes by the links ``a``-``b``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def mask_tables(most: int) -> dict[int, list[np.ndarray]]:
    """For each count of free bits that a group can have, the masks by how many bits may change."""
    return {free: [flips(free, n) for n in range(most + 1)] for free in range(8, 65 - ROUTE_BITS, 8)}


def link_group(prints: np.ndarray, used: int, left: np.ndarray, masks: dict[int, list[np.ndarray]]) -> np.ndarray:
    """Index pairs that link ``prints`` through variants with the same beginning.

    The first ``used`` bits of the variants are settled and equal; ``left`` is
    how many of the other bits each fingerprint may still change.
    """
    free = 64 - used
    table = masks[free]
    variants_of = np.array([len(m) for m in table])
    # A variant's free bits and its owner's index share one 64-bit number.
    if (len(prints) >> used or variants_of[left].sum() > MOST_VARIANTS) and free > 16:
        pairs = []
        part = (prints >> np.uint64(free - 8)) & np.uint64(255)
        for value in range(256):
            still = left - np.bitwise_count(part ^ np.uint64(value)).astype(np.int64)
            inside = np.flatnonzero(still >= 0)
            if len(inside) > 1:
                pairs.append(inside[link_group(prints[inside], used + 8, still[inside], masks)])
        return np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)
    packed = []
    keep = np.uint64((1 << free) - 1)
    for n, mask in enumerate(table):
        who = np.flatnonzero(left == n)
        variants = (prints[who] & keep)[:, None] ^ mask[None, :]
        packed.append(((variants << np.uint64(used)) | who.astype(np.uint64)[:, None]).ravel())
    packed = np.sort(np.concatenate(packed))
    same = np.flatnonzero((packed[1:] >> np.uint64(used)) == (packed[:-1] >> np.uint64(used)))
    owner = (packed & np.uint64((1 << used) - 1)).astype(np.int64)
    pairs = np.unique((owner[same] << used) | owner[same + 1]) if used < 32 else owner[same] << 32 | owner[same + 1]
    shift = min(used, 32)
    return np.stack([pairs >> shift, pairs & ((1 << shift) - 1)], axis=1)


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints ``fp`` within ``most_bits`` bits of each other.

    ``prints`` holds distinct fingerprints. Within one task, linked
    fingerprints are joined to the first of their group rather than pairwise.
    ``most_bits`` must be even.
    """
    if most_bits % 2:
        raise ValueError("the distance must be an even number of bits")
    most = most_bits // 2
    masks, heads = mask_tables(most), flips(ROUTE_BITS, most).tolist()
    start, tasks = F.shiftrightunsigned("fp", 64 - ROUTE_BITS), shuffle_partitions(prints.sparkSession)
    routed = prints.repartition(tasks, "fp").select("fp", start.alias("start"), F.explode(F.array(*map(F.lit, heads))).alias("mask")).select(
        F.col("start").bitwiseXOR(F.col("mask")).alias("key"), "fp"
    )
    routed = routed.repartition(tasks, "key").sortWithinPartitions("key")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            found = []
            for a, b in zip(bounds, bounds[1:]):
                own = values[a:b]
                left = most - np.bitwise_count((own >> np.uint64(64 - ROUTE_BITS)) ^ np.uint64(keys[a])).astype(np.int64)
                pairs = link_group(own, ROUTE_BITS, left, masks) if b - a > 1 else ()
                if len(pairs):
                    near = np.bitwise_count(own[pairs[:, 0]] ^ own[pairs[:, 1]]) <= most_bits
                    root = _roots(b - a, *pairs[near].T)
                    member = np.flatnonzero(root != np.arange(b - a))
                    found.append(np.stack([own[root[member]], own[member]]))
            a, b = np.concatenate(found, axis=1).view(np.int64) if found else np.empty((2, 0), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in rows:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            values = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if whole:
                yield linked(keys[:whole], values[:whole])
            held_keys, held = keys[whole:], values[whole:]
        if len(held):
            yield linked(held_keys, held)

    return routed.mapInArrow(batches, "a long, b long").distinct()


def near_duplicates(df: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    Documents are linked where their fingerprints differ in ``most_bits`` bits
    or fewer; ``component_id`` is the smallest document id reachable over links,
    the document's own included. Equal texts share a fingerprint and are
    handled as one until the end. Null and empty texts have fingerprint zero
    and are linked like any other; repeated rows stay repeated; an empty table
    gives an empty result.
    """
    docs = fingerprints(df, text, words).checkpoint()
    classes = docs.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(links(classes.select("fp"), most_bits))
    grouped = classes.join(roots, classes.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "root").select("fp", "component_id")
    return docs.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
