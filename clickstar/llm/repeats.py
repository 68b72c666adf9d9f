"""Removal of passages that repeat across or within documents.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier is
removed. All strings that could be equal are brought to one task: each string
is known by its anchor, the place inside it whose ``ANCHOR`` bytes have the
smallest hash, so equal strings have equal anchors at the same place. Neighbouring
strings with one anchor travel together as one fragment, and only fragments
whose anchor occurs more than once travel at all.

In each task the fragments, lined up by their anchors, are sorted column by
column from the right: every round puts one more symbol before each fragment's
suffix. The round's symbols in the order of the suffixes are the collection's
Burrows-Wheeler transform, which gives the next order, and lengths of common
prefixes are carried along. Suffixes that share ``LENGTH`` symbols are equal
strings. The symbols lie in a temporary file, column after column, and only
order and common prefixes stay in memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm.common import bound_batches, byte_rows, free_name, read_table, schema_with, with_columns
from clickstar.session import shuffle_partitions

LENGTH = 100
ANCHOR = 16
# Places at which a string can have its anchor.
PLACES = LENGTH - ANCHOR + 1
# Columns of the lined-up fragments: up to PLACES - 1 symbols stand before the anchor.
WIDTH = PLACES - 1 + LENGTH

BLOCK_BITS = 22
NONE = 0xFF  # no UTF-8 text holds this byte


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor in the texts ``data[bounds[i]:bounds[i + 1]]``.

    Returns for each run the anchor's hash, the first string's start, how far
    behind it the anchor is, and the number of strings.
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3
    hashes, width, power = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(power) + hashes[width:]
        width, power = 2 * width, power * power % (1 << 64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    # Low bits hold the place, so that the first of equal hashes is the smallest.
    low = np.uint64((1 << BLOCK_BITS + 1) - 1)
    least, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while width < PLACES:
        more = min(width, PLACES - width)
        least, width = np.minimum(least[:-more], least[more:]), width + more
    whole = np.zeros(len(data) + 1, np.int8)
    np.add.at(whole, bounds[:-1], 1)
    np.add.at(whole, np.maximum(bounds[:-1], bounds[1:] - LENGTH + 1), -1)
    whole = np.cumsum(whole[: len(least)], dtype=np.int8).astype(bool)
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(new)
    first, count = edges[:-1], np.diff(edges)
    used = whole[first]
    first, count = first[used], count[used]
    anchor = (least[first] & low).astype(np.int64)
    return hashes[anchor], first, anchor - first, count


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """``(key, known, doc_id, run)``: every run of strings by its anchor's hash.

    ``run`` packs the first string's start, the anchor's place and the number
    of strings. Anchors that repeat within a batch are known to repeat; all but
    the first of them get scattered keys, so no key gathers more than a row a batch.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
            docs, offsets, texts = zip(*pieces)
            bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            key, first, place, count = anchors(np.frombuffer(b"".join(texts), np.uint8), bounds)
            piece = np.searchsorted(bounds, first, side="right") - 1
            start = first - bounds[piece] + np.array(offsets)[piece]
            order = np.argsort(key, kind="stable")
            again = np.flatnonzero(key[order][1:] == key[order][:-1])
            known = np.zeros(len(key), bool)
            known[order[again]] = known[order[again + 1]] = True
            doc = np.array(docs, np.int64)[piece]
            later = order[again + 1]
            key[later] = (doc[later].astype(np.uint64) << np.uint64(32)) ^ (start[later].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            run = (start << 16) | (place << 8) | count
            columns = [pa.array(key.view(np.int64)), pa.array(known), pa.array(doc), pa.array(run)]
            return pa.RecordBatch.from_arrays(columns, ["key", "known", "doc_id", "run"])

        most = 1 << BLOCK_BITS
        for batch in rows:
            pieces, size = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), byte_rows(batch.column(1))):
                # Very long texts are read in pieces that share all but one byte of a string.
                for at in range(0, max(1, len(text) - LENGTH + 1), most // 2):
                    part = text[at : at + most // 2 + LENGTH - 1]
                    pieces.append((doc, at, part))
                    size += len(part)
                    if size >= most // 2:
                        yield block(pieces)
                        pieces, size = [], 0
            if pieces:
                yield block(pieces)

    return docs.mapInArrow(batches, "key long, known boolean, doc_id long, run long")


def _fragments(marked: DataFrame, text: str, runs_in: str, parts: int) -> DataFrame:
    """``(part, docs, runs, fragments)``: the text around each marked run, for the task that gets its anchor.

    Fragments of a batch that go to one task are compressed together, ordered
    by anchor, since those with one anchor look alike. Of equal fragments within a
    batch only the earliest goes on. The others are removed already: they come
    out as spans, packed start and end, without text.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in rows:
            first: dict[bytes, tuple[int, int]] = {}
            removed = []
            for doc, text_bytes, runs in zip(*(batch.column(n).to_pylist() for n in ("doc_id", text, runs_in))):
                for run in runs or ():
                    start, count = run >> 16, run & 255
                    fragment = text_bytes[start : start + count + LENGTH - 1]
                    own = (doc, run)
                    other = first.setdefault(fragment, own)
                    if other != own:
                        if own < other:
                            first[fragment], own = own, other
                        removed.append(own)
            sent: list[list[tuple[bytes, int, int, bytes]]] = [[] for _ in range(parts)]
            for fragment, (doc, run) in first.items():
                anchor = fragment[(run >> 8) & 255 :][:ANCHOR]
                sent[xxhash.xxh64_intdigest(anchor) % parts].append((anchor, doc, run, fragment))
            out = []
            for part, found in enumerate(sent):
                if found:
                    found.sort(key=itemgetter(0))
                    _, docs, runs, texts = zip(*found)
                    out.append((part, docs, runs, packer.compress(b"".join(texts))))
            spans = _merged(removed)
            if spans:
                out.append((spans[0][0] % parts, *zip(*spans), None))
            if out:
                kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "docs", "runs", "fragments"])

    schema = "part int, docs array<long>, runs array<long>, fragments binary"
    return marked.withColumn(text, F.col(text).cast("binary")).mapInArrow(batches, schema)


def _merged(removed: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The bytes covered by runs of removed strings: document and packed start and end of each stretch."""
    spans: list[tuple[int, int]] = []
    owner, start, end = None, 0, 0
    for doc, run in sorted(removed):
        if doc != owner or run >> 16 > end:
            if owner is not None:
                spans.append((owner, start << 32 | end))
            owner, start = doc, run >> 16
        end = (run >> 16) + (run & 255) + LENGTH - 1
    return [*spans, (owner, start << 32 | end)] if removed else []


class Columns:
    """Lined-up fragments in a temporary file, read back one column at a time."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()
        self.blocks: list[tuple[int, int]] = []

    def add(self, fragments: bytes, sizes: np.ndarray, first: np.ndarray) -> None:
        """Append fragments of the given sizes that begin at the columns ``first``."""
        rows = np.full((len(sizes), WIDTH), NONE, np.uint8)
        flat = np.frombuffer(fragments, np.uint8)
        inside = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows.ravel()[np.repeat(np.arange(len(sizes)) * WIDTH + first, sizes) + inside] = flat
        self.blocks.append((self.file.seek(0, 2), len(rows)))
        self.file.write(np.ascontiguousarray(rows.T))

    def read(self, column: int) -> np.ndarray:
        parts = []
        for start, rows in self.blocks:
            self.file.seek(start + column * rows)
            parts.append(np.frombuffer(self.file.read(rows), np.uint8))
        return np.concatenate(parts)


def repeated_starts(columns: Columns, rank: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """From right to left, each column and the fragments with a string starting there that starts earlier elsewhere.

    ``rank`` orders the fragments by where they come from; equal ranks are the same place.
    """
    order = np.arange(len(rank))
    common = np.zeros(len(rank), np.uint8)  # symbols shared with the suffix before
    length = np.zeros(len(rank) + 1, np.int64)  # whole part of the binary logarithm
    length[1:] = np.log2(np.arange(1, len(rank) + 1))
    for column in range(WIDTH - 1, -1, -1):
        symbols = columns.read(column)[order]
        after = np.argsort(symbols, kind="stable")
        # The least common length between two suffixes is that of all steps between them.
        levels = [common]
        for i in range(int(length[len(rank)])):
            levels.append(np.minimum(levels[-1], np.append(levels[-1][1 << i :], np.zeros(min(1 << i, len(rank)), np.uint8))))
        table = np.concatenate(levels)
        same = symbols[after[1:]] == symbols[after[:-1]]
        same &= symbols[after[1:]] != NONE
        a, b = after[:-1][same] + 1, after[1:][same] + 1
        level = length[b - a]
        shared = np.minimum(table[level * len(rank) + a], table[level * len(rank) + b - (1 << level)])
        common = np.zeros(len(rank), np.uint8)
        common[1:][same] = shared + 1
        order = order[after]
        if column < PLACES:
            equal = common >= LENGTH
            group = np.flatnonzero(~equal)
            earliest = np.minimum.reduceat(rank[order], group)
            earliest = np.repeat(earliest, np.diff(group, append=len(rank)))
            yield column, order[rank[order] > earliest]


def _removed(fragments: DataFrame) -> DataFrame:
    """``(doc_id, span)``: removed bytes of each document as start and end, packed; spans may overlap."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array((start << 32) | end)], ["doc_id", "span"])

        columns, docs, origins = Columns(), [], []
        for batch in rows:
            for i, fragments in enumerate(batch.column(3)):
                doc, run = (batch.column(n)[i].values.to_numpy() for n in (1, 2))
                if not fragments.is_valid:
                    yield spans(doc, run >> 32, run & 0xFFFFFFFF)
                    continue
                first = PLACES - 1 - ((run >> 8) & 255)
                columns.add(zstandard.decompress(fragments.as_py()), (run & 255) + LENGTH - 1, first)
                docs.append(doc)
                origins.append((run >> 16) - first)
        if not docs:
            return
        doc, origin = np.concatenate(docs), np.concatenate(origins)
        order = np.lexsort((origin, doc))
        new = np.ones(len(order), bool)
        new[1:] = (doc[order][1:] != doc[order][:-1]) | (origin[order][1:] != origin[order][:-1])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        # Starts next to each other make one span.
        last = np.full(len(doc), -1)
        for column, repeated in repeated_starts(columns, rank):
            now = np.zeros(len(doc), bool)
            now[repeated] = True
            over = np.flatnonzero(~now & (last >= 0))
            if len(over):
                yield spans(doc[over], origin[over] + column + 1, origin[over] + last[over] + LENGTH)
                last[over] = -1
            last[now & (last < 0)] = column
        over = np.flatnonzero(last >= 0)
        yield spans(doc[over], origin[over], origin[over] + last[over] + LENGTH)

    return fragments.mapInArrow(batches, "doc_id long, span long")


def remove_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row of ``df``.

    A string of ``LENGTH`` bytes is removed where it starts earlier in a
    document with a smaller ``doc_id`` or in the same one; all strings are judged on
    the texts as given. Null texts count as empty, rows without a ``doc_id``
    are left whole and not compared, and rows that share a ``doc_id`` must
    hold the same text and lose the same parts. Other columns are kept;
    columns that already have the new names are replaced.
    """
    spark = df.sparkSession
    bound_batches(spark)
    runs_in, spans_in = free_name(df, "runs"), free_name(df, "spans")
    found = _anchor_rows(df.where("doc_id is not null").select(F.col("doc_id").cast("long"), text))
    often = F.col("known") | (F.count("*").over(Window.partitionBy("key")) > 1)
    runs = found.withColumn("often", often).where("often").groupBy("doc_id").agg(F.collect_list("run").alias(runs_in))
    parts = shuffle_partitions(spark)
    # Both joins keep all rows and columns of ``df``, so that its texts are shuffled once for both.
    fragments = _fragments(df.join(runs, "doc_id", "left"), text, runs_in, parts).repartitionById(parts, F.col("part"))
    spans = _removed(fragments).groupBy("doc_id").agg(F.collect_list("span").alias(spans_in))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            new: dict[str, list] = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
            for data, packed in zip(byte_rows(batch.column(text)), batch.column(spans_in).to_pylist()):
                kept, end, count = [], 0, 0
                for span in sorted(packed or ()):
                    start, stop = span >> 32, span & 0xFFFFFFFF
                    if start > end or not count:
                        kept.append(data[end:start])
                        count += 1
                    end = max(end, stop)
                kept.append(data[end:])
                rest = b"".join(kept)
                for name, value in zip(new, (rest, len(data), len(data) - len(rest), count)):
                    new[name].append(value)
            rows_kept = batch.select([n for n in batch.schema.names if n != spans_in])
            yield with_columns(rows_kept, {n: pa.array(v, pa.binary() if n == "kept" else pa.int64()) for n, v in new.items()})

    schema = schema_with(df, "kept binary, n_bytes long, n_removed long, n_spans long")
    return df.join(spans, "doc_id", "left").mapInArrow(batches, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
